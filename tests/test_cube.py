"""Cube groups whose rows reach Python in many batches, and how often wide rows are written."""

from __future__ import annotations

import glob

from runcube.operators.metrics import all_run_metrics

RUNS = ("name string, platform string, execution_status string, date_executed string, execution_time_seconds double, "
        "cpu double, memory_gb double, cost_value double")


def test_scopes_that_span_batches_keep_one_row_per_group(spark):
    rows = [(name, platform, status, f"2025-01-{day:02d}T12:00:00Z", float(day), None, float("nan"), 1.0)
            for name in ("a", None, "b", "c") for platform in ("AGC", "TERRA") for status in ("FAILED", None) for day in range(1, 10)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        found = all_run_metrics(spark.createDataFrame(rows, RUNS), ["name"]).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {(r.name, r.platform, r.execution_status): (r.run_count, r.seconds_n, r.seconds_min, r.seconds_avg, r.cpu_avg, r.cost_n)
            for r in found} == {(name, platform, status): (9 * k, 9 * k * n, 1.0, 5.0, None, 9 * k * n)
                                for name in ("a", None, "b", "c") for platform, k in (("AGC", 1), ("TERRA", 1), ("ALL", 2))
                                for status, n in (("FAILED", 1), ("ALL", 2))}
    assert len(found) == 4 * 3 * 2 and all(r.memory_gb_min != r.memory_gb_min for r in found)
    assert all(sum(r.daily_counts) == sum(r.monthly_counts) == sum(r.frequencies) == r.seconds_n for r in found)


def test_runs_are_not_multiplied_for_subtotals_and_series(spark):
    plan = all_run_metrics(spark.createDataFrame([], RUNS), ["name"])._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "Generate" not in plan
