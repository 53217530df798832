"""Publishing metric documents: one per scope, replaced on refresh, nothing
for scopes without metrics, and totals that account for every submission."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from conftest import data_dir
from runcube.operators.metrics import all_run_metrics
from runcube.plans import metrics
from runcube.schemas import SCOPE_ENTRY, SCOPE_VERSION, SUBMISSIONS
from runcube.sources.tables import read_submissions_table

T0 = dt.datetime(2024, 5, 1, 12, 0)


def run(eid, status, secs=None):
    return (eid, "2024-05-01T10:00:00Z", status, None, secs, None, None, None, None, None)


def sub(sid, version, platform, t, runs=None, validations=None, name="wf"):
    return (sid, f"{name}/{version}/{sid}.json", "workflow", "github.com", "org", name, version, platform, t, 100,
            None, None, runs, None, validations)


def totals_of(published) -> dict:
    return {(r.item, r.outcome, r.reason): r["count"] for r in published.totals.collect()}


def test_documents_replace_per_scope_and_skip_empty_scopes(spark, scratch):
    first = [
        sub(1, "1.0", "TERRA", T0, runs=[run("a", "SUCCESSFUL", 10), run("b", "FAILED", 20)]),
        sub(2, "2.0", "AGC", T0, runs=[run("c", "SUCCESSFUL", 5)]),
        sub(3, "3.0", "TERRA", T0, runs=[run("d", "ALL", 1)]),          # only an ALL-labelled run
        sub(4, "4.0", "ALL", T0, runs=[run("e", "SUCCESSFUL", 1)]),     # reserved platform
        sub(5, "5.0", "TERRA", T0),                                     # legacy file
    ]
    out = f"{scratch}/published"
    done = metrics.publish_metrics(spark, spark.createDataFrame(first, SUBMISSIONS), out)
    version_docs = {r.version: r.document for r in done["version"].documents.collect()}
    assert set(version_docs) == {"1.0", "2.0"}
    assert set(version_docs["1.0"]) == {"TERRA", "ALL"}
    assert version_docs["1.0"]["ALL"].execution_status["ALL"].run_count == 2
    assert [r.name for r in done["entry"].documents.collect()] == ["wf"]
    totals = totals_of(done["version"])
    assert totals[("submission", "accepted", None)] == 2 + 1
    assert totals[("submission", "rejected", "legacy")] == 1
    assert totals[("submission", "rejected", "all_platform")] == 1
    assert totals[("run", "rejected", "all_status")] == 1
    assert totals[("document", "published", None)] == 2
    assert totals[("scope", "skipped", "no_metrics")] == 1

    # A correction for 1.0 replaces its document; 2.0 publishes nothing new
    # this time and keeps its stored document.
    second = [sub(6, "1.0", "TERRA", T0 + dt.timedelta(days=1), runs=[run("a", "FAILED", 30)])]
    again = metrics.publish_metrics(spark, spark.createDataFrame(first[:1] + second, SUBMISSIONS), out)
    stored = {r.version: r.document for r in again["version"].documents.collect()}
    assert set(stored) == {"1.0", "2.0"}
    assert stored["1.0"]["TERRA"].execution_status["FAILED"].run_count == 2
    assert stored["2.0"] == version_docs["2.0"]


def test_published_rows_equal_the_computed_metrics(spark, scratch):
    root = data_dir("sf0.001")
    subs = read_submissions_table(spark, root)
    done = metrics.publish_metrics(spark, subs, f"{scratch}/published")
    for grain, computed in (("version", metrics.version_metrics(spark, root)),
                            ("entry", metrics.entry_metrics(spark, root))):
        ok, detail = same_rows(computed.collect(), done[grain].metrics.collect())
        assert ok, f"{grain}: {detail}"
        scope = list(SCOPE_VERSION if grain == "version" else SCOPE_ENTRY)
        with_real_platform = computed.filter(F.col("platform") != "ALL").select(*scope).distinct()
        assert done[grain].documents.count() >= with_real_platform.count() > 0
        processed = done[grain].totals.filter(F.col("item") == "submission").agg(F.sum("count")).first()[0]
        assert processed == subs.count()


def test_runs_of_a_scope_come_together_before_they_are_cubed(spark):
    runs = spark.createDataFrame([("wf", "AGC", "SUCCESSFUL", None, 5.0, 1.0, 1.0, 1.0)], "name string, platform string, "
        "execution_status string, date_executed string, execution_time_seconds double, cpu double, memory_gb double, cost_value double")
    found = all_run_metrics(runs, ["name"])
    assert "REBALANCE_PARTITIONS_BY_COL" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 4
