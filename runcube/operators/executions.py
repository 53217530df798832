"""Deduplicated run sets: the input of every run metric.

A submission holds three arrays (runs, task sets, validations). Corrections
arrive as new files repeating an execution id, so per scope, platform and
execution id only the element from the newest file survives (ties: larger
file path, then later array position). Task sets fold into one run each.

Deduplication is a ``max(struct(file_time, file_path, pos, payload))``
aggregation rather than a window: partial aggregation collapses repeated keys
on the map side, so a hot key (one popular workflow, or every null id of a
platform) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcube.functions.durations import run_seconds
from runcube.schemas import RUN, SCOPE_ENTRY, SCOPE_VERSION

RUN_KIND = "run"
TASK_SET_KIND = "task_set"
SUCCESSFUL = "SUCCESSFUL"


def _absent(array_col: str) -> Column:
    """True when an array-of-struct column is null.

    It tests one leaf (``execution_id`` of every element), which is null
    exactly when the array is, so Parquet nested-column pruning reads that leaf
    instead of every field of every element.
    """
    return F.col(f"{array_col}.execution_id").isNull()


def is_legacy() -> Column:
    """A legacy submission file: all three arrays are null."""
    return _absent("run_executions") & _absent("task_executions") & _absent("validation_executions")


def classify_submissions(subs: DataFrame) -> DataFrame:
    """Add ``outcome``/``reason``: legacy files (all three arrays null) and
    submissions on the reserved platform ``ALL`` are rejected."""
    legacy = is_legacy()
    reason = F.when(legacy, F.lit("legacy")).when(F.col("platform") == "ALL", F.lit("all_platform"))
    return subs.withColumn("reason", reason).withColumn(
        "outcome", F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))


def usable_submissions(subs: DataFrame) -> DataFrame:
    """Submissions that feed metrics: not legacy, platform not ``ALL``."""
    return subs.filter((F.col("platform") != "ALL") & ~is_legacy())


def scope_columns(grain: str) -> list[str]:
    if grain == "version":
        return list(SCOPE_VERSION)
    if grain == "entry":
        return list(SCOPE_ENTRY)
    raise ValueError(f"unknown grain {grain!r}; use 'version' or 'entry'")


def latest_per_key(df: DataFrame, key: list[str], payload: list[str]) -> DataFrame:
    """Keep, per key, the payload of the row with the greatest
    (file_time, file_path, pos). Nulls in the key form one group."""
    winner = F.max(F.struct("file_time", "file_path", "pos", *payload)).alias("w")
    out = df.groupBy(*key).agg(winner)
    return out.select(*key, "w.file_time", *[F.col("w." + c).alias(c) for c in payload])


def _task_fold(tasks: Column) -> list[Column]:
    """One run from a task list: earliest date string, SUCCESSFUL only if every
    task is, largest seconds, memory, CPU and cost value."""
    def ok(t: Column) -> Column:
        return F.coalesce(t["execution_status"] == SUCCESSFUL, F.lit(False))

    failed = F.size(F.filter(tasks, lambda t: ~ok(t)))
    return [
        F.array_min(F.transform(tasks, lambda t: t["date_executed"])).alias("date_executed"),
        F.when(failed == 0, F.lit(SUCCESSFUL)).otherwise(F.lit("FAILED")).alias("execution_status"),
        F.array_max(F.transform(tasks, lambda t: run_seconds(
            t["execution_time_seconds"], t["execution_time"]))).alias("execution_time_seconds"),
        F.array_max(F.transform(tasks, lambda t: t["memory_requirements_gb"])).alias("memory_gb"),
        F.array_max(F.transform(tasks, lambda t: t["cpu_requirements"])).alias("cpu"),
        F.array_max(F.transform(tasks, lambda t: t["cost"]["value"])).alias("cost_value"),
        F.lit(None).cast("string").alias("currency"),
        F.size(tasks).alias("n_tasks"),
        failed.alias("failed_tasks"),
    ]


# Run fields the metrics read; region and the free-form properties are left
# unread.
RUN_LEAVES = {
    "execution_id": "execution_id", "date_executed": "date_executed", "execution_status": "execution_status",
    "execution_time_seconds": "execution_time_seconds", "execution_time": "execution_time",
    "memory_requirements_gb": "memory_requirements_gb", "cpu_requirements": "cpu_requirements",
    "cost_value": "cost.value", "currency": "cost.currency",
}


def leaf_zip(array_col: str, leaves: dict[str, str]) -> Column:
    """The array of structs cut down to some fields, element by element.

    Built from one array per field (``array_col.field``), so the Parquet scan
    reads only those leaves instead of whole elements; a null array stays
    null and a null element becomes a struct of nulls.
    """
    return F.arrays_zip(*[F.col(f"{array_col}.{path}").alias(name) for name, path in leaves.items()])


RUN_FIELDS = ["date_executed", "execution_status", "execution_time_seconds", "memory_gb",
              "cpu", "cost_value", "currency", "n_tasks", "failed_tasks"]


def flatten_runs(subs: DataFrame, drop_all_status: bool = True) -> DataFrame:
    """One row per run element (status ``ALL`` dropped unless asked), measures projected."""
    rows = subs.select(*SCOPE_VERSION, "platform", "file_time", "file_path", "submission_id",
                       F.posexplode(leaf_zip("run_executions", RUN_LEAVES)).alias("pos", "r"))
    if drop_all_status:
        rows = rows.filter(F.col("r.execution_status").isNull() | (F.col("r.execution_status") != "ALL"))
    return rows.select(
        *SCOPE_VERSION, "platform", "file_time", "file_path", "submission_id", "pos",
        F.col("r.execution_id").alias("execution_id"),
        F.col("r.date_executed").alias("date_executed"),
        F.col("r.execution_status").alias("execution_status"),
        run_seconds(F.col("r.execution_time_seconds"), F.col("r.execution_time")).alias("execution_time_seconds"),
        F.col("r.memory_requirements_gb").alias("memory_gb"),
        F.col("r.cpu_requirements").alias("cpu"),
        F.col("r.cost_value").alias("cost_value"),
        F.col("r.currency").alias("currency"),
        F.lit(None).cast("int").alias("n_tasks"),
        F.lit(None).cast("int").alias("failed_tasks"),
    )


def flatten_task_sets(subs: DataFrame) -> DataFrame:
    """One row per task-set element, already folded into one run."""
    rows = subs.select(*SCOPE_VERSION, "platform", "file_time", "file_path", "submission_id",
                       F.posexplode("task_executions").alias("pos", "ts"))
    tasks = F.coalesce(F.col("ts.tasks"), F.array().cast(F.ArrayType(RUN)))
    return rows.select(*SCOPE_VERSION, "platform", "file_time", "file_path", "submission_id", "pos",
                       F.col("ts.execution_id").alias("execution_id"), *_task_fold(tasks))


def dedup_runs(subs: DataFrame, grain: str = "version") -> DataFrame:
    """Deduplicated runs and folded task sets of usable submissions.

    Columns: scope, version, platform, execution_id, kind, date_executed,
    execution_status, execution_time_seconds, memory_gb, cpu, cost_value,
    currency, n_tasks, failed_tasks, file_time, submission_id. At entry grain
    the key leaves out the version, and each survivor keeps its own version.
    """
    scope = scope_columns(grain)
    key = [*scope, "platform", "execution_id"]
    payload = [c for c in SCOPE_VERSION if c not in scope] + RUN_FIELDS + ["submission_id"]
    usable = usable_submissions(subs)
    runs = latest_per_key(flatten_runs(usable), key, payload).withColumn("kind", F.lit(RUN_KIND))
    sets = latest_per_key(flatten_task_sets(usable), key, payload).withColumn("kind", F.lit(TASK_SET_KIND))
    cols = [*SCOPE_VERSION, "platform", "execution_id", "kind", *RUN_FIELDS, "file_time", "submission_id"]
    return runs.select(*cols).unionByName(sets.select(*cols))


RUN_SET_COLUMNS = ["entity", "registry", "org", "name", "version", "platform", "execution_id", "kind",
                   "date_executed", "execution_status", "execution_time_seconds", "memory_gb", "cpu",
                   "cost_value", "file_time"]


def run_set(subs: DataFrame, grain: str = "version") -> DataFrame:
    """The published run-set columns of :func:`dedup_runs`."""
    return dedup_runs(subs, grain).select(*RUN_SET_COLUMNS)


def task_set_folds(subs: DataFrame) -> DataFrame:
    """Surviving task sets at version grain with their task and failure counts."""
    usable = usable_submissions(subs)
    key = [*SCOPE_VERSION, "platform", "execution_id"]
    sets = latest_per_key(flatten_task_sets(usable), key, RUN_FIELDS)
    return sets.select(*key, "n_tasks", "failed_tasks", "execution_status", "date_executed",
                       "execution_time_seconds")


def corrected_runs(subs: DataFrame) -> DataFrame:
    """Run ids seen more than once in a version, with the surviving copy and
    whether the copies disagree on status (null counts as a status)."""
    runs = flatten_runs(subs.filter(F.col("platform") != "ALL"), drop_all_status=False)
    runs = runs.filter(F.col("execution_id").isNotNull())
    key = [*SCOPE_VERSION, "platform", "execution_id"]
    out = runs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count("execution_status").alias("n_status"),
        F.min("execution_status").alias("lo"),
        F.max("execution_status").alias("hi"),
        F.max(F.struct("file_time", "file_path", "pos", "submission_id")).alias("w"),
    )
    changed = (F.col("lo") != F.col("hi")) | ((F.col("n_status") > 0) & (F.col("n_status") < F.col("copies")))
    return out.filter(F.col("copies") >= 2).select(
        *key, "copies", F.col("w.submission_id").alias("winner_submission_id"),
        F.coalesce(changed, F.lit(False)).alias("status_changed"))


def shared_execution_ids(subs: DataFrame) -> DataFrame:
    """Run ids reused across versions of one entry (entry-grain dedup counts them once)."""
    runs = flatten_runs(subs.filter(F.col("platform") != "ALL"), drop_all_status=False)
    runs = runs.filter(F.col("execution_id").isNotNull())
    key = [*SCOPE_ENTRY, "platform", "execution_id"]
    out = runs.groupBy(*key).agg(F.array_sort(F.collect_set("version")).alias("versions"),
                                 F.count(F.lit(1)).alias("copies"))
    return out.filter(F.size("versions") >= 2)
