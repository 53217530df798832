"""Test-run log queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcube.operators import runlogs as rl
from runcube.session import run_dir
from runcube.sources.files import write_csv
from runcube.sources.lake import append_submissions
from runcube.sources.tables import read_table

TIMING_COLUMNS = ["run_id", "trs_id", "version", "execution_id", "platform", "execution_status", "date_executed",
                  "n_tasks", "total_task_ms", "wall_clock_ms"]


def _timings(spark, root):
    return rl.run_timings(read_table(spark, root, "run_logs"))


def run_timings(spark: SparkSession, root: str) -> DataFrame:
    return _timings(spark, root).select(*TIMING_COLUMNS)


def run_utilization(spark: SparkSession, root: str) -> DataFrame:
    return rl.run_utilization(_timings(spark, root), read_table(spark, root, "utilization_samples"))


def test_run_records(spark: SparkSession, root: str) -> DataFrame:
    """Run records of finished test runs, computed but not written."""
    timings = _timings(spark, root)
    return rl.test_run_records(timings, rl.run_utilization(timings, read_table(spark, root, "utilization_samples")))


def record_test_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run records of finished test runs (returned, and kept in ``out/records``),
    each appended to ``out/lake`` as its own submission per version and platform."""
    out = out or run_dir(spark, "test-runs")
    test_run_records(spark, root).write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    refused = append_submissions(rl.records_to_submissions(records), f"{out}/lake")
    write_csv(refused.select("entity", "registry", "org", "name", "version", "platform"), f"{out}/refused")
    return records


def run_log_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return rl.log_outcomes(read_table(spark, root, "run_logs"))


def utilization_vs_request(spark: SparkSession, root: str) -> DataFrame:
    logs = read_table(spark, root, "run_logs")
    util = rl.run_utilization(rl.run_timings(logs), read_table(spark, root, "utilization_samples"))
    return rl.cpu_vs_request(util, logs)
