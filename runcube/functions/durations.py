"""ISO-8601 durations as Spark column expressions (JVM-side, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign, days, hours, minutes and seconds of a duration such as PT27M42.758S.
_DURATION = r"^([-+]?)P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?)?$"
_EMPTY = r"^[-+]?PT?$"


def _part(col: Column, idx: int) -> Column:
    text = F.regexp_extract(col, _DURATION, idx)
    return F.when(text == "", F.lit(0.0)).otherwise(text.cast("double"))


def duration_seconds(col: Column) -> Column:
    """Signed length of an ISO-8601 duration in seconds (double), else null."""
    ok = col.rlike(_DURATION) & ~col.rlike(_EMPTY) & ~col.rlike(r"T$")
    total = _part(col, 2) * 86400 + _part(col, 3) * 3600 + _part(col, 4) * 60 + _part(col, 5)
    signed = F.when(F.regexp_extract(col, _DURATION, 1) == "-", -total).otherwise(total)
    return F.when(ok, signed)


def run_seconds(stored: Column, duration: Column) -> Column:
    """Stored seconds when present, else the duration rounded down (bigint)."""
    return F.coalesce(stored.cast("bigint"), F.floor(duration_seconds(duration)).cast("bigint"))


def millis_to_duration(ms: Column) -> Column:
    """Milliseconds as an ISO-8601 duration of hours, minutes and seconds.

    Zero parts are left out and zero prints as ``PT0S``; seconds keep up to
    three decimals without trailing zeros. Parts of a negative length carry
    the sign each, as ``java.time.Duration`` prints them.
    """
    ms = ms.cast("bigint")
    hours = (ms / 3600000).cast("bigint")
    minutes = ((ms % 3600000) / 60000).cast("bigint")
    rem = ms % 60000
    whole = (rem / 1000).cast("bigint")
    frac = F.abs(rem % 1000)
    frac_txt = F.regexp_replace(F.lpad(frac.cast("string"), 3, "0"), "0+$", "")
    sec_txt = F.when(
        frac > 0,
        F.concat(F.when((rem < 0) & (whole == 0), F.lit("-")).otherwise(F.lit("")),
                 whole.cast("string"), F.lit("."), frac_txt),
    ).otherwise(whole.cast("string"))
    body = F.concat(
        F.when(hours != 0, F.concat(hours.cast("string"), F.lit("H"))).otherwise(F.lit("")),
        F.when(minutes != 0, F.concat(minutes.cast("string"), F.lit("M"))).otherwise(F.lit("")),
        F.when(rem != 0, F.concat(sec_txt, F.lit("S"))).otherwise(F.lit("")),
    )
    return F.when(ms.isNull(), F.lit(None).cast("string")).when(
        ms == 0, F.lit("PT0S")).otherwise(F.concat(F.lit("PT"), body))
