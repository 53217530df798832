"""Run and validation metric queries over a folder of registry tables.

Each function takes ``(spark, root)``, reads ``root/<table>.parquet`` and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runcube.operators import analytics as an
from runcube.operators import copies as cp
from runcube.operators import documents as docs
from runcube.operators import executions as ex
from runcube.operators import lake
from runcube.operators import metrics as m
from runcube.operators import validations as val
from runcube.operators.compaction import compact_submissions, compaction_report
from runcube.schemas import SCOPE_ENTRY, SCOPE_VERSION, SUBMISSIONS
from runcube.session import run_dir
from runcube.sources.documents import publish_documents, read_documents
from runcube.sources.files import write_csv
from runcube.sources.lake import compact
from runcube.sources.tables import read_submissions_table, read_table
from runcube.streaming import refresh as sr

NOW = m.DEFAULT_NOW


def _subs(spark: SparkSession, root: str) -> DataFrame:
    return read_submissions_table(spark, root)


def version_runs(spark: SparkSession, root: str) -> DataFrame:
    """Latest copy of each run and each folded task set per version."""
    return ex.run_set(_subs(spark, root), "version")


def entry_runs(spark: SparkSession, root: str) -> DataFrame:
    """Latest copy of each run and task set per entry, across its versions."""
    return ex.run_set(_subs(spark, root), "entry")


def _vruns(spark, root):
    return ex.dedup_runs(_subs(spark, root), "version")


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return m.status_counts(_vruns(spark, root), list(SCOPE_VERSION))


def measure_stats(spark: SparkSession, root: str) -> DataFrame:
    return m.measure_stats(_vruns(spark, root), list(SCOPE_VERSION))


def measure_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return m.measure_percentiles(_vruns(spark, root), list(SCOPE_VERSION))


def daily_run_series(spark: SparkSession, root: str) -> DataFrame:
    return m.run_series(_vruns(spark, root), list(SCOPE_VERSION), "DAY", NOW)


def weekly_run_series(spark: SparkSession, root: str) -> DataFrame:
    return m.run_series(_vruns(spark, root), list(SCOPE_VERSION), "WEEK", NOW)


def monthly_run_series(spark: SparkSession, root: str) -> DataFrame:
    return m.run_series(_vruns(spark, root), list(SCOPE_VERSION), "MONTH", NOW)


def run_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    return m.run_time_histogram(_vruns(spark, root), list(SCOPE_VERSION))


def task_set_folds(spark: SparkSession, root: str) -> DataFrame:
    return ex.task_set_folds(_subs(spark, root))


def latest_run_copy(spark: SparkSession, root: str) -> DataFrame:
    return ex.corrected_runs(_subs(spark, root))


def shared_execution_ids(spark: SparkSession, root: str) -> DataFrame:
    return ex.shared_execution_ids(_subs(spark, root))


def validation_rates(spark: SparkSession, root: str) -> DataFrame:
    return val.rates_for(_subs(spark, root), "version")


def entry_validation_rates(spark: SparkSession, root: str) -> DataFrame:
    return val.rates_for(_subs(spark, root), "entry")


def validator_summary(spark: SparkSession, root: str) -> DataFrame:
    return val.validator_summary(validation_rates(spark, root), list(SCOPE_VERSION))


def version_metrics(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Every run metric per version cube group, computed but not published."""
    return m.all_run_metrics(_vruns(spark, root), list(SCOPE_VERSION), now)


def entry_metrics(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Every run metric per entry cube group, computed but not published."""
    return m.all_run_metrics(ex.dedup_runs(_subs(spark, root), "entry"), list(SCOPE_ENTRY), now)


@dataclass(frozen=True)
class Published:
    """What one grain of a metrics refresh wrote, read back from its files."""

    metrics: DataFrame
    documents: DataFrame
    totals: DataFrame


def publish_metrics(spark: SparkSession, subs: DataFrame, out: str, now: dt.datetime = NOW,
                    grains: tuple[str, ...] = ("entry", "version"), buckets: int = 64) -> dict[str, Published]:
    """Whole metrics refresh: per grain, in the order given (entries before
    their versions), deduplicate, compute every run metric, nest them with the
    validator metrics into one document per scope and publish the documents
    under ``out/<grain>/documents``, replacing each scope's previous one.

    Flat cube rows go to ``out/<grain>/metrics`` (written once, then both the
    documents and the caller read that table), totals to ``out/<grain>/totals``.
    A scope with no metrics publishes nothing.
    """
    result, base = {}, run_dir(spark, "latest-copies")
    # The lake is read and deduplicated once; an entry's copies follow from those of its versions.
    cp.RUNS.latest(cp.run_copies(subs)).write.parquet(f"{base}/runs")
    cp.VALIDATIONS.latest(cp.validation_copies(subs)).write.parquet(f"{base}/validations")
    for grain in grains:
        scope, base_out = ex.scope_columns(grain), f"{out}/{grain}"
        runs, validations = spark.read.parquet(f"{base}/runs"), spark.read.parquet(f"{base}/validations")
        if grain == "entry":
            runs, validations = cp.RUNS.latest(runs, grain), cp.VALIDATIONS.latest(validations, grain)
        m.all_run_metrics(runs, scope, now).write.mode("overwrite").parquet(f"{base_out}/metrics")
        flat = spark.read.parquet(f"{base_out}/metrics")
        summary = val.validator_summary(val.validation_rates(validations, scope), scope)
        new_docs = publish_documents(docs.nest_documents(flat, summary, scope), f"{base_out}/documents", scope, buckets)
        docs.publish_totals(subs, new_docs, scope, grain).coalesce(1).write.mode("overwrite").parquet(
            f"{base_out}/totals")
        result[grain] = Published(flat, read_documents(spark, f"{base_out}/documents"),
                                  spark.read.parquet(f"{base_out}/totals"))
    return result


def aggregate_version_metrics(spark: SparkSession, root: str, now: dt.datetime = NOW,
                              out: str | None = None) -> DataFrame:
    """Version-grain refresh: publishes one document per version under ``out``
    (a fresh folder in the shared folder by default) and returns every run
    metric per version cube group, the flat rows of those documents."""
    out = out or run_dir(spark, "metrics")
    return publish_metrics(spark, _subs(spark, root), out, now, ("version",))["version"].metrics


def aggregate_entry_metrics(spark: SparkSession, root: str, now: dt.datetime = NOW,
                            out: str | None = None) -> DataFrame:
    """Whole refresh, entries first, then their versions; returns every run
    metric per entry cube group, deduplicated at entry grain."""
    out = out or run_dir(spark, "metrics")
    return publish_metrics(spark, _subs(spark, root), out, now, ("entry", "version"))["entry"].metrics


def assemble_metric_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which platforms each version document holds, and what each platform has."""
    subs = _subs(spark, root)
    counts = m.status_counts(ex.dedup_runs(subs, "version"), list(SCOPE_VERSION))
    rates = val.rates_for(subs, "version")
    return docs.document_platforms(counts, rates, list(SCOPE_VERSION))


def load_submissions(spark: SparkSession, subs: DataFrame, out: str | None = None) -> DataFrame:
    """Outcome, reason and array sizes of every submission, path parts decoded.

    ``subs`` come from :func:`runcube.sources.lake.read_submission_files` or from
    the columnar lake. Also writes the compact columnar copy of accepted
    submissions (file time kept) to ``out/compact`` and the rejected files with
    their reason to ``out/rejected``.
    """
    out = out or run_dir(spark, "lake")
    # Submissions may come from very many small files, which are read once.
    path = run_dir(spark, "lake-files")
    subs.select(*SUBMISSIONS.names).hint("rebalance").write.parquet(path)
    subs = spark.read.parquet(path)
    checked = ex.classify_submissions(subs)
    compact(checked.filter(F.col("outcome") == "accepted"), f"{out}/compact")
    write_csv(checked.filter(F.col("outcome") == "rejected").select(
        "file_path", *SCOPE_VERSION, "platform", "file_time", "reason"), f"{out}/rejected")
    return lake.classify_lake(subs)


def load_submission_lake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """:func:`load_submissions` for the columnar lake."""
    return load_submissions(spark, _subs(spark, root), out)


def lake_version_catalog(spark: SparkSession, root: str) -> DataFrame:
    return lake.version_catalog(_subs(spark, root))


def lake_entry_catalog(spark: SparkSession, root: str) -> DataFrame:
    return lake.entry_catalog(_subs(spark, root))


LAST_REFRESH = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def refresh_metrics(spark: SparkSession, root: str, out: str | None = None, now: dt.datetime = NOW,
                    last_refresh: dt.datetime | None = None, dry_run: bool = False,
                    buckets: int = 64) -> DataFrame:
    """Incremental refresh: recompute only entries with new submissions.

    A version is stale when it has a file at or after ``last_refresh`` or,
    without one, a submission that the metrics published under ``out`` don't
    cover yet, however old (all of them before the first refresh). Every version
    of an entry with a stale version is recomputed, entries first. Returns the
    plan; a dry run returns it without publishing anything.
    """
    subs, out = _subs(spark, root), out or run_dir(spark, "refresh")
    state = sr.read_state(spark, out)
    plan = lake.plan_refresh_with_state(subs, state) if last_refresh is None else lake.plan_refresh(subs, last_refresh)
    if dry_run:
        return plan
    path = run_dir(spark, "refresh-plan")
    plan.write.parquet(path)
    arrived = lake.mark_covered(subs, state)
    again = F.lit(False) if last_refresh is None else F.col("file_time") >= F.lit(last_refresh)
    sr.refresh(spark, arrived.filter(~F.col("covered") | again).select(subs.columns), out, now, buckets)
    return spark.read.parquet(path)


def plan_refresh(spark: SparkSession, root: str, last_refresh: dt.datetime = LAST_REFRESH) -> DataFrame:
    """Dry run of :func:`refresh_metrics` against a last refresh time."""
    return refresh_metrics(spark, root, last_refresh=last_refresh, dry_run=True)


SELECTED_IDS = ["#workflow/github.com/helixworks/germline/short-variant-calling",
                "#workflow/github.com/no-such/entry"]


def refresh_selected_entries(spark: SparkSession, root: str, ids: list[str] | None = None) -> DataFrame:
    """Version metrics of the listed entries only; selection happens before the lake is read."""
    subs = lake.select_by_ids(_subs(spark, root), ids or SELECTED_IDS)
    out = m.all_run_metrics(ex.dedup_runs(subs, "version"), list(SCOPE_VERSION), NOW)
    return out.select(*SCOPE_VERSION, "platform", "execution_status", "run_count", "seconds_avg")


def catalog_versions_without_runs(spark: SparkSession, root: str) -> DataFrame:
    """Published catalog versions with no submission, and the entry's other submissions."""
    catalog = read_table(spark, root, "workflow_catalog").filter(F.col("published"))
    subs = _subs(spark, root).select(*SCOPE_VERSION)
    missing = catalog.join(subs.select(*SCOPE_VERSION).distinct(), list(SCOPE_VERSION), "left_anti")
    per_entry = subs.groupBy(*SCOPE_ENTRY).agg(F.count(F.lit(1)).alias("runs_in_other_versions"))
    out = missing.join(per_entry, list(SCOPE_ENTRY), "left")
    return out.select("catalog_id", "trs_id", "version",
                      F.coalesce("runs_in_other_versions", F.lit(0)).cast("bigint").alias("runs_in_other_versions"))


def lake_storage_by_entry(spark: SparkSession, root: str) -> DataFrame:
    return lake.storage_by_entry(_subs(spark, root))


def top_entries_by_runs(spark: SparkSession, root: str) -> DataFrame:
    return an.top_entries_by_runs(ex.dedup_runs(_subs(spark, root), "entry"), 100)


def weekly_failure_rate_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return an.weekly_failure_rate(_vruns(spark, root))


def monthly_cost_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return an.monthly_cost(_vruns(spark, root))


def late_run_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return an.late_arrivals(_vruns(spark, root))


def approx_distinct_executions(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_distinct_executions(_subs(spark, root))


def platform_run_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return an.platform_run_time_percentiles(ex.dedup_runs(_subs(spark, root), "entry"))


def validator_monthly_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    return an.validator_monthly_pass_rate(val.validation_set(_subs(spark, root), "version"))


def compact_lake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the lake to ``out/lake`` without superseded copies of runs, task sets and validations.

    The lake itself stays as it is. Returns what was kept and removed per
    version and platform.
    """
    out, subs = out or run_dir(spark, "compacted"), _subs(spark, root)
    compact_submissions(subs).write.parquet(f"{out}/lake")
    return compaction_report(subs, spark.read.parquet(f"{out}/lake"))


def entry_run_time_trend(spark: SparkSession, root: str) -> DataFrame:
    """Run-time percentiles of each entry's successful runs over the twelve months that end with each month."""
    return an.run_time_trend(ex.dedup_runs(_subs(spark, root), "entry"))
