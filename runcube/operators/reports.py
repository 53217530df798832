"""Reports for people who run the registry: bad values, releases compared, and the state of each version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runcube.functions import times
from runcube.functions.durations import run_seconds
from runcube.operators.executions import SUCCESSFUL, is_legacy, leaf_zip
from runcube.schemas import SCOPE_ENTRY, SCOPE_VERSION

KNOWN_STATUSES = [SUCCESSFUL, "FAILED", "FAILED_RUNTIME_INVALID", "FAILED_SEMANTIC_INVALID", "ABORTED"]
_LEAVES = {"execution_status": "execution_status", "date_executed": "date_executed",
           "execution_time_seconds": "execution_time_seconds", "execution_time": "execution_time",
           "memory": "memory_requirements_gb", "cpu": "cpu_requirements", "cost": "cost.value"}
_VALUES = ("array<struct<execution_status: string, date_executed: string, execution_time_seconds: bigint, "
           "execution_time: string, memory: double, cpu: double, cost: double>>")


def _all_executions() -> Column:
    """Every run and every task of every task set in one array of the values that metrics use."""
    def values(task: Column) -> Column:
        return F.struct(*[(task["cost"]["value"] if name == "cost" else task[path]).alias(name)
                          for name, path in _LEAVES.items()])

    none = F.array().cast(_VALUES)
    runs = F.coalesce(leaf_zip("run_executions", _LEAVES).cast(_VALUES), none)
    tasks = F.transform("task_executions", lambda s: F.coalesce(F.transform(s["tasks"], values).cast(_VALUES), none))
    return F.concat(runs, F.coalesce(F.flatten(tasks), none))


def submission_quality(subs: DataFrame) -> DataFrame:
    """Executions with values that metrics can't use, per platform and submitter.

    Every copy of an execution counts, superseded ones too, and one execution
    can have several faults. Submissions without executions count as well.
    """
    rows = subs.select("platform", "owner", is_legacy().alias("legacy"), F.posexplode_outer(_all_executions()).alias("pos", "e"))
    seconds = run_seconds(F.col("e.execution_time_seconds"), F.col("e.execution_time"))
    faults = {
        "bad_status": ~F.coalesce(F.col("e.execution_status").isin(KNOWN_STATUSES), F.lit(False)),
        "bad_date": times.parse_instant(F.col("e.date_executed")).isNull(),
        "bad_time": F.coalesce(seconds < 0, F.col("e.execution_time").isNotNull()),
        "bad_measure": F.coalesce(F.least("e.memory", "e.cpu", "e.cost") < 0, F.lit(False)),
    }
    rows = rows.select("platform", "owner", "legacy", "pos", *[c.alias(name) for name, c in faults.items()])
    first, found = F.coalesce(F.col("pos") == 0, F.lit(True)), F.col("pos").isNotNull()
    clean = ~(F.col("bad_status") | F.col("bad_date") | F.col("bad_time") | F.col("bad_measure"))
    return rows.groupBy("platform", "owner").agg(
        F.count_if(first).alias("submissions"), F.count_if(first & F.col("legacy")).alias("legacy"),
        F.count("pos").alias("executions"), *[F.count_if(found & F.col(name)).alias(name) for name in faults],
        F.count_if(found & clean).alias("clean"))


def release_comparison(version_runs: DataFrame) -> DataFrame:
    """Success rate and median run time of each version on each platform, beside those of the version before it.

    Versions follow each other by their first run. The median is a run's own
    time; it is held as counts per distinct second, so a version with very many
    runs stays small.
    """
    ok = F.col("execution_status") == SUCCESSFUL
    runs = version_runs.select(*SCOPE_ENTRY, "platform", "version", times.parse_instant(F.col("date_executed")).alias("ran"),
                               ok.alias("ok"), F.when(ok, F.col("execution_time_seconds")).cast("double").alias("seconds"))
    per_version = runs.where(F.col("ok").isNotNull() & F.col("ran").isNotNull()).groupBy(*SCOPE_ENTRY, "platform", "version").agg(
        F.min("ran").alias("first_run"), F.count(F.lit(1)).alias("runs"),
        (F.lit(100.0) * F.count_if("ok") / F.count(F.lit(1))).alias("success_pct"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").alias("median_seconds"))
    releases = Window.partitionBy(*SCOPE_ENTRY, "platform").orderBy("first_run", "version")
    before = F.lag("median_seconds").over(releases)
    return per_version.select("*", F.lag("version").over(releases).alias("previous_version"),
                              F.lag("success_pct").over(releases).alias("previous_success_pct"),
                              F.when(before > 0, F.col("median_seconds") / before).alias("slowdown"))


def catalog_health(catalog: DataFrame, descriptors: DataFrame, version_runs: DataFrame, rates: DataFrame,
                   timings: DataFrame) -> DataFrame:
    """One row per published catalog row: descriptor, recorded runs, failing validators and latest test run.

    ``descriptors``, ``rates`` and ``timings`` come from the operators that
    attach descriptors, rate validations per version and time test runs. A
    validator fails if its latest validation over all platforms and tool
    versions isn't valid. Versions that nothing is known of have zeros, an empty
    list and nulls.
    """
    found = descriptors.select("catalog_id", F.col("error").isNull().alias("has_descriptor"))
    runs = version_runs.groupBy(*SCOPE_VERSION).agg(
        F.count("execution_status").alias("runs"), F.count_if(F.col("execution_status") == SUCCESSFUL).alias("successful"))
    failing = rates.where(F.col("is_subtotal_platform") & F.col("is_subtotal_version")
                          & ~F.coalesce("latest_is_valid", F.lit(False)))
    failing = failing.groupBy(*SCOPE_VERSION).agg(F.array_sort(F.collect_set("validator_tool")).alias("failing"))
    tests = timings.groupBy("trs_id", "version").agg(
        F.count(F.lit(1)).alias("tests"), F.max(F.struct("date_executed", "run_id", "execution_status")).alias("last"))
    rows = (catalog.where("published").select("catalog_id", "trs_id", *SCOPE_VERSION).join(found, "catalog_id", "left")
            .join(runs, list(SCOPE_VERSION), "left").join(failing, list(SCOPE_VERSION), "left")
            .join(tests, ["trs_id", "version"], "left"))
    return rows.select(
        "catalog_id", "trs_id", "version", "has_descriptor",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("runs", "successful")],
        F.coalesce("failing", F.array().cast("array<string>")).alias("failing_validators"),
        F.coalesce("tests", F.lit(0)).cast("bigint").alias("test_runs"),
        F.col("last.execution_status").alias("last_test_status"), F.col("last.date_executed").alias("last_test_date"))
