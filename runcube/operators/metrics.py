"""Run metrics over the cube ``scope x (platform | ALL) x (status | ALL)``.

The scope is in every grouping set, so it is never rolled up; subtotals are
labelled ``ALL`` through ``grouping()``, so a real null never looks like a
subtotal. A group exists when it holds at least one run with a non-null
status; measures use every row of the group, null-status rows included.

Dense arrays (time series, histogram) are computed from a bin index per row:
runs with equal bins are counted, then subtotals and arrays are laid
out scope by scope (:mod:`runcube.operators.cube`). No per-bin conditional
column is generated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcube.functions import times
from runcube.operators.cube import lay_out

ALL = "ALL"
MEASURES = {
    "seconds": "execution_time_seconds",
    "cpu": "cpu",
    "memory_gb": "memory_gb",
    "cost": "cost_value",
}
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Run-time histogram edges in seconds (bin i is [edge[i], edge[i+1])): 0, then
# near-logarithmic steps from 10 s to 100 h, then +infinity.
RUN_TIME_EDGES = [
    0, 10, 12, 14, 17, 21, 25, 30, 36, 42, 50, 60,
    72, 87, 105, 125, 150, 180, 215, 255, 300, 360, 425, 505, 600,
    720, 870, 1050, 1250, 1500, 1800, 2150, 2550, 3000, 3600,
    4320, 5220, 6300, 7500, 9000, 10800, 12900, 15300, 18000, 21600, 25500, 30300, 36000,
    43200, 52200, 63000, 75000, 90000, 108000, 129000, 153000, 180000, 216000, 255000, 303000, 360000,
    float("inf"),
]

DEFAULT_NOW = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _grouping_sets(runs: DataFrame, scope: list[str], dims: tuple[str, str], extra: list[str] | None = None):
    a, b = dims
    extra = extra or []
    sets = [[*scope, a, b, *extra], [*scope, a, *extra], [*scope, b, *extra], [*scope, *extra]]
    return runs.groupingSets(sets, *scope, a, b, *extra)


def _labels(dims: tuple[str, str]) -> list[Column]:
    return [F.when(F.col("_g_" + d) == 1, F.lit(ALL)).otherwise(F.col(d)).alias(d) for d in dims]


def _flags(dims: tuple[str, str]) -> list[Column]:
    return [F.grouping(d).alias("_g_" + d) for d in dims]


STATUS_DIMS = ("platform", "execution_status")


def status_counts(runs: DataFrame, scope: list[str]) -> DataFrame:
    """Runs per scope, platform and status, with ALL subtotals."""
    out = _grouping_sets(runs, scope, STATUS_DIMS).agg(
        F.count("execution_status").alias("run_count"), *_flags(STATUS_DIMS))
    return out.filter(F.col("run_count") > 0).select(*scope, *_labels(STATUS_DIMS), "run_count")


def _stat_aggs() -> list[Column]:
    aggs = []
    for name, col in MEASURES.items():
        x = F.col(col).cast("double")
        aggs += [F.min(x).alias(f"{name}_min"), F.avg(x).alias(f"{name}_avg"),
                 F.max(x).alias(f"{name}_max"), F.count(x).alias(f"{name}_n")]
    return aggs


STAT_COLUMNS = [f"{m}_{s}" for m in MEASURES for s in ("min", "avg", "max", "n")]


def measure_stats(runs: DataFrame, scope: list[str], with_count: bool = False) -> DataFrame:
    """Minimum, average, maximum and non-null count of each measure per cube group."""
    out = _grouping_sets(runs, scope, STATUS_DIMS).agg(
        F.count("execution_status").alias("run_count"), *_stat_aggs(), *_flags(STATUS_DIMS))
    out = out.filter(F.col("run_count") > 0)
    keep = ["run_count"] if with_count else []
    return out.select(*scope, *_labels(STATUS_DIMS), *keep, *STAT_COLUMNS)


def measure_percentiles(runs: DataFrame, scope: list[str], exact: bool = False,
                        accuracy: int = 10000) -> DataFrame:
    """5th, 50th and 95th percentiles of each measure per cube group.

    Approximate by default (one mergeable sketch per measure and group);
    ``exact`` uses ``percentile_disc`` instead, for checks on small data.
    """
    qs = list(PERCENTILES.values())
    aggs = []
    for name, col in MEASURES.items():
        x = F.col(col).cast("double")
        if exact:
            aggs += [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY double({col}))").alias(f"{name}_{label}")
                     for label, q in PERCENTILES.items()]
        else:
            aggs.append(F.percentile_approx(x, qs, accuracy).alias(f"_{name}_q"))
    out = _grouping_sets(runs, scope, STATUS_DIMS).agg(
        F.count("execution_status").alias("run_count"), *aggs, *_flags(STATUS_DIMS))
    out = out.filter(F.col("run_count") > 0)
    cols = []
    for name in MEASURES:
        for i, label in enumerate(PERCENTILES):
            cols.append(F.col(f"{name}_{label}") if exact else F.col(f"_{name}_q")[i].alias(f"{name}_{label}"))
    return out.select(*scope, *_labels(STATUS_DIMS), *cols)


# Ranks read from a sketch of this size are off by about a quarter of a percent; up to as many values it is exact.
SKETCH_SIZE = 2000


def sketch(x: Column) -> Column:
    """Aggregate: a quantile sketch of a group's values, which can be stored and merged."""
    return F.kll_sketch_agg_double(x.cast("double"), SKETCH_SIZE)


def quantile(stored: Column, q: float) -> Column:
    """The value at rank ``q`` of a sketch, null if it holds none."""
    return F.when(F.kll_sketch_get_n_double(stored) > 0, F.kll_sketch_get_quantile_double(stored, F.lit(q)))


def measure_sketches(runs: DataFrame, scope: list[str]) -> DataFrame:
    """A sketch of each measure per scope, platform and status, without subtotals."""
    return runs.groupBy(*scope, *STATUS_DIMS).agg(
        F.count("execution_status").alias("run_count"), *[sketch(F.col(c)).alias(name) for name, c in MEASURES.items()])


def sketched_percentiles(sketches: DataFrame, scope: list[str]) -> DataFrame:
    """As :func:`measure_percentiles`, from stored sketches: subtotals merge them and no run is read."""
    merged = _grouping_sets(sketches, scope, STATUS_DIMS).agg(
        F.sum("run_count").alias("run_count"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES],
        *_flags(STATUS_DIMS)).filter("run_count > 0")
    return merged.select(*scope, *_labels(STATUS_DIMS), *[
        quantile(F.col(name), q).alias(f"{name}_{label}") for name in MEASURES for label, q in PERCENTILES.items()])


@dataclass(frozen=True)
class Binner:
    """A dense count array: ``index`` maps a row to its bin, or null."""

    name: str
    index: Column
    bins: int


def _day_index(ts: Column, now_day: dt.date, bins: int) -> Column:
    d = times.local_date(ts)
    idx = F.lit(bins - 1) - F.datediff(F.lit(now_day), d)
    return F.when((idx >= 0) & (idx < bins), idx)


def _week_index(ts: Column, now_week: dt.date, bins: int) -> Column:
    w = times.week_start(times.local_date(ts))
    idx = F.lit(bins - 1) - (F.datediff(F.lit(now_week), w) / 7).cast("int")
    return F.when((idx >= 0) & (idx < bins), idx)


def _month_index(ts: Column, now_month: dt.date, bins: int) -> Column:
    m = times.month_start(times.local_date(ts))
    diff = (F.lit(now_month.year) - F.year(m)) * 12 + (F.lit(now_month.month) - F.month(m))
    idx = F.lit(bins - 1) - diff
    return F.when((idx >= 0) & (idx < bins), idx)


def _sunday_of(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def _add_months(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + day.month - 1 + months
    return dt.date(total // 12, total % 12 + 1, 1)


def series_window(unit: str, bins: int, now: dt.datetime = DEFAULT_NOW) -> tuple[dt.datetime, dt.datetime]:
    """(begins, ends) instants of a dense series whose last bin holds ``now``."""
    today = times.local_day_of(now)
    if unit == "DAY":
        first, after = today - dt.timedelta(days=bins - 1), today + dt.timedelta(days=1)
    elif unit == "WEEK":
        last = _sunday_of(today)
        first, after = last - dt.timedelta(weeks=bins - 1), last + dt.timedelta(weeks=1)
    elif unit == "MONTH":
        last = today.replace(day=1)
        first, after = _add_months(last, -(bins - 1)), _add_months(last, 1)
    else:
        raise ValueError(unit)
    return times.local_midnight_utc(first), times.local_midnight_utc(after)


SERIES_BINS = {"DAY": 63, "WEEK": 53, "MONTH": 61}


def series_binner(unit: str, bins: int | None = None, now: dt.datetime = DEFAULT_NOW,
                  date_col: str = "date_executed", name: str | None = None, ts: Column | None = None) -> Binner:
    """Bin of a run's local (UTC-4) day, Sunday week or month; the last bin holds ``now``.

    ``ts`` is the already parsed instant, when several binners share it.
    """
    bins = bins or SERIES_BINS[unit]
    ts = times.parse_instant(F.col(date_col)) if ts is None else ts
    today = times.local_day_of(now)
    if unit == "DAY":
        idx = _day_index(ts, today, bins)
    elif unit == "WEEK":
        idx = _week_index(ts, _sunday_of(today), bins)
    elif unit == "MONTH":
        idx = _month_index(ts, today.replace(day=1), bins)
    else:
        raise ValueError(unit)
    return Binner(name or unit.lower(), idx, bins)


def bin_of(x: Column, edges: list[float]) -> Column:
    """Index i with edges[i] <= x < edges[i+1], as a balanced comparison tree;
    null for null input or x below the first edge."""
    def tree(lo: int, hi: int) -> Column:  # bins lo..hi inclusive
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x >= F.lit(float(edges[mid])), tree(mid, hi)).otherwise(tree(lo, mid - 1))
    last = len(edges) - 2
    inside = x >= F.lit(float(edges[0]))
    if edges[-1] != float("inf"):
        inside = inside & (x < F.lit(float(edges[-1])))
    return F.when(x.isNotNull() & inside, tree(0, last))


def histogram_binner(column: str = "execution_time_seconds", edges: list[float] | None = None,
                     name: str = "histogram") -> Binner:
    edges = edges or RUN_TIME_EDGES
    return Binner(name, bin_of(F.col(column).cast("double"), edges), len(edges) - 1)


def _cube_bins(runs: DataFrame, scope: list[str], binners: list[Binner],
               measures: dict[str, Column] | None = None) -> DataFrame:
    """Per cube group: ``run_count``, optional measure min/sum/max/count, and a
    dense count array per binner.

    Runs of the same scope, platform, status and bins are counted first, so the
    rows of a scope that meet in one task are bounded by its platforms, statuses
    and bins, however many runs it has. Subtotals and arrays then come from these
    rows, a few scopes at a time.
    """
    measures = measures or {}
    rows = runs.select(*scope, *STATUS_DIMS, *[b.index.cast("int").alias(b.name) for b in binners],
                       *[x.alias(n) for n, x in measures.items()]).hint("rebalance", *scope, *STATUS_DIMS)
    aggs = [F.count(F.lit(1)).alias("c")]
    for n in measures:
        aggs += [F.min(n).alias(f"{n}_min"), F.sum(n).alias(f"{n}_sum"),
                 F.max(n).alias(f"{n}_max"), F.count(n).alias(f"{n}_n")]
    counted = rows.groupBy(*scope, *STATUS_DIMS, *[b.name for b in binners]).agg(*aggs)
    counted = counted.repartition(*scope).sortWithinPartitions(*scope)
    columns = [*[f"{c} string" for c in (*scope, *STATUS_DIMS)], "run_count bigint"]
    columns += [f"{n}_{k} {t}" for n in measures for k, t in (("min", "double"), ("sum", "double"), ("max", "double"), ("n", "bigint"))]
    columns += [f"{b.name} array<bigint>" for b in binners]
    return counted.mapInArrow(lay_out(scope, STATUS_DIMS, {b.name: b.bins for b in binners}, list(measures)), ", ".join(columns))


def binned_counts(runs: DataFrame, scope: list[str], binners: list[Binner]) -> DataFrame:
    """Dense count arrays per cube group, one array column per binner.

    Every row of a group counts in its bin (null-status rows in status ALL
    groups); groups are those of :func:`status_counts`.
    """
    out = _cube_bins(runs, scope, binners)
    return out.select(*scope, *STATUS_DIMS, "run_count", *[b.name for b in binners])


def run_series(runs: DataFrame, scope: list[str], unit: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Dense zero-filled run counts per cube group, oldest first, ending at ``now``."""
    binner = series_binner(unit, now=now, name="counts")
    begins, ends = series_window(unit, binner.bins, now)
    out = binned_counts(runs, scope, [binner])
    return out.select(*scope, *STATUS_DIMS, "counts",
                      F.lit(begins).cast("timestamp").alias("begins"),
                      F.lit(ends).cast("timestamp").alias("ends"))


def run_time_histogram(runs: DataFrame, scope: list[str], edges: list[float] | None = None) -> DataFrame:
    """Dense run-time histogram per cube group, with its edges."""
    edges = edges or RUN_TIME_EDGES
    out = binned_counts(runs, scope, [histogram_binner(edges=edges, name="frequencies")])
    edge_lit = F.array(*[F.lit(float(e)) for e in edges])
    return out.select(*scope, *STATUS_DIMS, edge_lit.alias("edges"), "frequencies")


METRIC_COLUMNS = ["run_count", *STAT_COLUMNS, "daily_counts", "weekly_counts", "monthly_counts", "frequencies"]


def all_run_metrics(runs: DataFrame, scope: list[str], now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Counts, statistics, three series and the histogram per cube group, in
    one pass over the runs (see :func:`_cube_bins`)."""
    runs = runs.withColumn("_ts", times.parse_instant(F.col("date_executed")))
    binners = [series_binner("DAY", now=now, name="daily_counts", ts=F.col("_ts")),
               series_binner("WEEK", now=now, name="weekly_counts", ts=F.col("_ts")),
               series_binner("MONTH", now=now, name="monthly_counts", ts=F.col("_ts")),
               histogram_binner(name="frequencies")]
    measures = {name: F.col(col).cast("double") for name, col in MEASURES.items()}
    out = _cube_bins(runs, scope, binners, measures)
    stats = []
    for n in measures:
        stats += [F.col(f"{n}_min"), (F.col(f"{n}_sum") / F.col(f"{n}_n")).alias(f"{n}_avg"),
                  F.col(f"{n}_max"), F.col(f"{n}_n")]
    return out.select(*scope, *STATUS_DIMS, "run_count", *stats,
                      *[b.name for b in binners])
