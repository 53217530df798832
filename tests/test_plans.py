"""Plan shape of the core jobs: JVM-only expressions and pruned scans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from runcube.operators import analytics as an
from runcube.operators import executions as ex
from runcube.plans import metrics
from runcube.sources.tables import read_submissions_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_schemas(df) -> list[str]:
    """Required schema of every file scan in the executed plan."""
    found = []

    def walk(node):
        if node.nodeName().startswith("Scan") and hasattr(node, "requiredSchema"):
            found.append(node.requiredSchema().simpleString())
        children = node.children().iterator()
        while children.hasNext():
            walk(children.next())

    plan = df._jdf.queryExecution().executedPlan()
    walk(plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    return found


def test_run_scan_reads_only_needed_leaves(spark):
    schemas = scan_schemas(metrics.status_counts(spark, data_dir("sf0.001")))
    assert schemas
    for s in schemas:
        assert "owner" not in s and "description" not in s
        assert "validation_executions:array<struct<execution_id:string>>" in s
    runs = [s for s in schemas if "run_executions:array<struct<execution_id:string,date_executed" in s]
    assert runs and all("additional_properties" not in s.split("task_executions")[0] for s in runs)


def test_run_time_percentiles_within_one_percent_of_rank(spark):
    entry = ex.dedup_runs(read_submissions_table(spark, data_dir("sf0.001")), "entry")
    approx = {(r.platform, r.execution_status): r for r in an.platform_run_time_percentiles(entry).collect()}
    values = entry.filter(F.col("execution_status").isNotNull() & F.col("execution_time_seconds").isNotNull())
    groups = values.groupBy("platform", "execution_status").agg(
        F.sort_array(F.collect_list(F.col("execution_time_seconds").cast("double"))).alias("xs")).collect()
    assert groups
    for g in groups:
        row = approx[(g.platform, g.execution_status)]
        n = len(g.xs)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            want = max(math.ceil(q * n), 1)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(g.xs) if x == got]
            assert ranks and any(abs(r - want) <= slack for r in ranks)


def pushed_filters(df) -> list[str]:
    """Source filters handed to every file scan of the executed plan."""
    found = []

    def walk(node):
        if node.nodeName().startswith("Scan") and hasattr(node, "pushedDownFilters"):
            found.append(node.pushedDownFilters().toString())
        children = node.children().iterator()
        while children.hasNext():
            walk(children.next())

    plan = df._jdf.queryExecution().executedPlan()
    walk(plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    return found


def test_selected_entries_are_chosen_in_the_scan(spark):
    pushed = pushed_filters(metrics.refresh_selected_entries(spark, data_dir("sf0.001")))
    assert pushed and all("EqualTo(org,helixworks)" in f for f in pushed)
