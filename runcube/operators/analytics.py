"""Lake-wide run analytics over deduplicated runs and validations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcube.functions import times
from runcube.operators.executions import RUN_KIND, flatten_runs
from runcube.operators.metrics import PERCENTILES, quantile, sketch
from runcube.schemas import SCOPE_ENTRY


def top_entries_by_runs(entry_runs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` entries with the most runs and their success share.

    The ranking window runs over one row per entry after aggregation, and
    ``k`` is the report size, so the single ordered partition holds at most
    the entry count before the limit prunes it.
    """
    per_entry = entry_runs.groupBy(*SCOPE_ENTRY).agg(
        F.count("execution_status").alias("runs"),
        F.count_if(F.col("execution_status") == "SUCCESSFUL").alias("successful"))
    per_entry = per_entry.filter(F.col("runs") > 0)
    order = [F.col("runs").desc(), *[F.col(c).asc() for c in SCOPE_ENTRY]]
    top = per_entry.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *SCOPE_ENTRY, "runs", "successful",
                         (F.lit(100.0) * F.col("successful") / F.col("runs")).alias("success_pct"))


def weekly_failure_rate(version_runs: DataFrame) -> DataFrame:
    """Share of runs with a FAILED* status per platform and local Sunday week."""
    ts = times.parse_instant(F.col("date_executed"))
    rows = version_runs.filter(F.col("execution_status").isNotNull()).select(
        "platform", times.week_start(times.local_date(ts)).alias("week"),
        F.col("execution_status").startswith("FAILED").alias("failed"))
    out = rows.filter(F.col("week").isNotNull()).groupBy("platform", "week").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("failed").alias("failed"))
    return out.withColumn("failed_pct", F.lit(100.0) * F.col("failed") / F.col("runs"))


def monthly_cost(version_runs: DataFrame) -> DataFrame:
    """Run cost per platform, local month and currency (task sets left out)."""
    ts = times.parse_instant(F.col("date_executed"))
    rows = version_runs.filter((F.col("kind") == RUN_KIND) & F.col("cost_value").isNotNull()).select(
        "platform", times.month_start(times.local_date(ts)).alias("month"), "currency", "cost_value")
    return rows.filter(F.col("month").isNotNull()).groupBy("platform", "month", "currency").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("cost_value").alias("total_cost"))


def late_arrivals(version_runs: DataFrame, late_days: int = 30) -> DataFrame:
    """Runs per platform and UTC file month, with how many arrived late."""
    ts = times.parse_instant(F.col("date_executed"))
    lag = F.floor((F.unix_micros(F.col("file_time")) - F.unix_micros(ts)) / F.lit(86400 * 1000000)).cast("bigint")
    rows = version_runs.select("platform", F.trunc(times.utc_date(F.col("file_time")), "month").alias("file_month"),
                               lag.alias("lag_days")).filter(F.col("lag_days").isNotNull())
    return rows.groupBy("platform", "file_month").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("lag_days") >= late_days).alias("late"),
        F.max("lag_days").alias("max_lag_days"))


def approx_distinct_executions(subs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct execution ids per platform and local day (HyperLogLog++)."""
    runs = flatten_runs(subs.filter(F.col("platform") != "ALL"), drop_all_status=False)
    ts = times.parse_instant(F.col("date_executed"))
    rows = runs.filter(F.col("execution_id").isNotNull()).select(
        "platform", times.local_date(ts).alias("day"), "execution_id").filter(F.col("day").isNotNull())
    return rows.groupBy("platform", "day").agg(F.approx_count_distinct("execution_id", rsd).alias("distinct_ids"))


def platform_run_time_percentiles(entry_runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """n, p50, p90 and p99 of run time per platform and status."""
    rows = entry_runs.filter(F.col("execution_status").isNotNull() & F.col("execution_time_seconds").isNotNull())
    out = rows.groupBy("platform", "execution_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("execution_time_seconds").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q"))
    return out.select("platform", "execution_status", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def validator_monthly_pass_rate(validations: DataFrame) -> DataFrame:
    """Pass rate per validator tool and UTC month of the validation."""
    ts = times.parse_instant(F.col("date_executed"))
    rows = validations.select("validator_tool", F.trunc(times.utc_date(ts), "month").alias("month"), "is_valid")
    out = rows.filter(F.col("month").isNotNull()).groupBy("validator_tool", "month").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.coalesce("is_valid", F.lit(False))).alias("passed"))
    return out.withColumn("pass_pct", F.lit(100.0) * F.col("passed") / F.col("runs"))


def run_time_trend(entry_runs: DataFrame, months: int = 12) -> DataFrame:
    """Per entry and month with successful runs: run-time percentiles over the ``months`` months that end with it.

    Each month's runs are read once, into a sketch; a year merges the sketches of its months.
    """
    ts = times.parse_instant(F.col("date_executed"))
    runs = entry_runs.filter((F.col("execution_status") == "SUCCESSFUL") & F.col("execution_time_seconds").isNotNull())
    monthly = runs.select(*SCOPE_ENTRY, times.month_start(times.local_date(ts)).alias("month"), "execution_time_seconds").filter(
        "month is not null").groupBy(*SCOPE_ENTRY, "month").agg(
        F.count("*").alias("month_runs"), sketch(F.col("execution_time_seconds")).alias("times"))
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy(*SCOPE_ENTRY).orderBy(number).rangeBetween(1 - months, 0)
    merged = monthly.withColumn("year_runs", F.sum("month_runs").over(year)).withColumn(
        "times", F.kll_merge_agg_double("times").over(year))
    return merged.select(*SCOPE_ENTRY, "month", "month_runs", "year_runs",
                         *[quantile(F.col("times"), q).alias(name) for name, q in PERCENTILES.items()])
