"""Deduplication, task folding, the status cube and the lake round trip on
small submissions built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from conftest import data_dir
from runcube.operators import analytics as an
from runcube.operators import executions as ex
from runcube.operators import metrics as m
from runcube.schemas import SCOPE_VERSION, SUBMISSIONS
from runcube.sources.tables import read_submissions_table

T0 = dt.datetime(2024, 5, 1, 12, 0)


def run(eid, status, secs=None, dur=None, date="2024-05-01T10:00:00Z", cost=None, cpu=None):
    return (eid, date, status, dur, secs, None, cpu, (cost, "USD") if cost is not None else None, None, None)


def sub(sid, path, version, platform, t, runs=None, task_sets=None, validations=None, name="wf"):
    return (sid, path, "workflow", "github.com", "org", name, version, platform, t, 100, None, None,
            runs, task_sets, validations)


def subs_df(spark, rows):
    return spark.createDataFrame(rows, SUBMISSIONS)


def test_newest_copy_wins_with_path_and_position_ties(spark):
    rows = [
        sub(1, "a/1.json", "1.0", "TERRA", T0, runs=[run("x", "FAILED", 5)]),
        sub(2, "a/2.json", "1.0", "TERRA", T0 + dt.timedelta(days=1), runs=[run("x", "SUCCESSFUL", 7)]),
        sub(3, "b/1.json", "1.0", "AGC", T0, runs=[run("y", "FAILED", 1)]),
        sub(4, "b/2.json", "1.0", "AGC", T0, runs=[run("y", "ABORTED", 2), run("y", "SUCCESSFUL", 3)]),
        sub(5, "c/1.json", "1.0", "AGC", T0, runs=[run(None, "FAILED", 1), run(None, "FAILED", 9)]),
        sub(6, "d/1.json", "1.0", "ALL", T0, runs=[run("z", "FAILED", 1)]),
        sub(7, "e/1.json", "1.0", "TERRA", T0, runs=[run("w", "ALL", 1)]),
        sub(8, "f/1.json", "1.0", "TERRA", T0),
    ]
    got = {(r.platform, r.execution_id): (r.execution_status, r.execution_time_seconds)
           for r in ex.run_set(subs_df(spark, rows)).collect()}
    assert got == {("TERRA", "x"): ("SUCCESSFUL", 7), ("AGC", "y"): ("SUCCESSFUL", 3),
                   ("AGC", None): ("FAILED", 9)}


def test_task_sets_fold_to_one_run(spark):
    tasks_ok = [run("t1", "SUCCESSFUL", 10, date="2024-05-02T00:00:00Z", cost=1.0),
                run("t2", "SUCCESSFUL", None, dur="PT20S", date="2024-05-01T00:00:00Z", cost=3.0)]
    tasks_bad = [run("t1", "SUCCESSFUL", 10), run("t2", "ABORTED", 20)]
    tasks_null = [run("t1", None, 10)]
    rows = [sub(1, "a/1.json", "1.0", "TERRA", T0,
                task_sets=[("s1", tasks_ok), ("s2", tasks_bad), ("s3", []), ("s4", tasks_null), ("s5", None)])]
    got = {r.execution_id: r for r in ex.task_set_folds(subs_df(spark, rows)).collect()}
    assert (got["s1"].execution_status, got["s1"].execution_time_seconds, got["s1"].date_executed) == (
        "SUCCESSFUL", 20, "2024-05-01T00:00:00Z")
    assert (got["s2"].execution_status, got["s2"].execution_time_seconds, got["s2"].failed_tasks) == ("FAILED", 20, 1)
    assert (got["s3"].execution_status, got["s3"].n_tasks) == ("SUCCESSFUL", 0)
    assert got["s4"].execution_status == "FAILED"
    assert got["s5"].execution_status == "SUCCESSFUL"


def test_entry_grain_counts_a_shared_id_once(spark):
    rows = [sub(1, "a/1.json", "1.0", "TERRA", T0, runs=[run("x", "FAILED", 5)]),
            sub(2, "a/2.json", "2.0", "TERRA", T0 + dt.timedelta(hours=1), runs=[run("x", "SUCCESSFUL", 6)])]
    df = subs_df(spark, rows)
    assert ex.run_set(df, "version").count() == 2
    entry = ex.run_set(df, "entry").collect()
    assert [(r.version, r.execution_status) for r in entry] == [("2.0", "SUCCESSFUL")]


def test_cube_labels_and_null_status(spark):
    rows = [sub(1, "a/1.json", "1.0", "TERRA", T0,
                runs=[run("a", "SUCCESSFUL", 10), run("b", None, 30), run("c", "FAILED", 20)]),
            sub(2, "a/2.json", "1.0", "AGC", T0, runs=[run("d", None, 40)])]
    runs = ex.dedup_runs(subs_df(spark, rows))
    counts = {(r.platform, r.execution_status): r.run_count
              for r in m.status_counts(runs, list(SCOPE_VERSION)).collect()}
    assert counts == {("TERRA", "SUCCESSFUL"): 1, ("TERRA", "FAILED"): 1, ("TERRA", "ALL"): 2,
                      ("ALL", "SUCCESSFUL"): 1, ("ALL", "FAILED"): 1, ("ALL", "ALL"): 2}
    stats = {(r.platform, r.execution_status): (r.seconds_min, r.seconds_avg, r.seconds_max, r.seconds_n)
             for r in m.measure_stats(runs, list(SCOPE_VERSION)).collect()}
    assert stats[("ALL", "ALL")] == (10.0, 25.0, 40.0, 4)
    assert stats[("TERRA", "ALL")] == (10.0, 20.0, 30.0, 3)


def test_all_counts_equal_the_sum_of_their_parts(spark):
    runs = ex.dedup_runs(read_submissions_table(spark, data_dir("sf0.001")))
    counts = m.status_counts(runs, list(SCOPE_VERSION))
    parts = counts.filter((F.col("platform") != "ALL") & (F.col("execution_status") != "ALL")).groupBy(
        *SCOPE_VERSION).agg(F.sum("run_count").alias("parts"))
    totals = counts.filter((F.col("platform") == "ALL") & (F.col("execution_status") == "ALL"))
    joined = totals.join(parts, list(SCOPE_VERSION), "full_outer")
    assert joined.filter(~F.col("run_count").eqNullSafe(F.col("parts"))).count() == 0


def test_deduplication_is_idempotent(spark):
    subs = read_submissions_table(spark, data_dir("sf0.001"))
    once = ex.run_set(subs)
    again = ex.run_set(subs.unionByName(subs))
    ok, detail = same_rows(once.collect(), again.collect())
    assert ok, detail


def test_series_sum_to_counts_inside_their_window(spark):
    runs = ex.dedup_runs(read_submissions_table(spark, data_dir("sf0.001")))
    out = m.all_run_metrics(runs, list(SCOPE_VERSION))
    for r in out.collect():
        assert len(r.daily_counts) == 63 and len(r.weekly_counts) == 53 and len(r.monthly_counts) == 61
        assert len(r.frequencies) == 61
        assert sum(r.frequencies) <= r.seconds_n + r.run_count
        assert sum(r.daily_counts) <= sum(r.weekly_counts) <= sum(r.monthly_counts)


def test_approximate_distinct_ids_within_five_percent(spark):
    subs = read_submissions_table(spark, data_dir("sf0.001"))
    approx = an.approx_distinct_executions(subs)
    rows = ex.flatten_runs(subs.filter(F.col("platform") != "ALL"), drop_all_status=False)
    from runcube.functions.times import local_date, parse_instant
    exact = rows.filter(F.col("execution_id").isNotNull()).select(
        "platform", local_date(parse_instant(F.col("date_executed"))).alias("day"), "execution_id").filter(
        F.col("day").isNotNull()).groupBy("platform", "day").agg(F.countDistinct("execution_id").alias("n"))
    joined = exact.join(approx, ["platform", "day"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r.n is not None and r.distinct_ids is not None
        assert abs(r.distinct_ids - r.n) <= max(2 if r.n < 40 else 0, 0.05 * r.n)
