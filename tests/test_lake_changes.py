"""Compaction, records that join the lake, and what two publications differ in."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from conftest import data_dir
from runcube.operators import deliveries as dv
from runcube.operators import executions as ex
from runcube.operators import metrics as m
from runcube.operators import validations as val
from runcube.operators.compaction import compact_submissions
from runcube.schemas import SUBMISSIONS
from runcube.sources.tables import read_submissions_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compaction_changes_no_metric(spark, folder, scratch):
    subs = read_submissions_table(spark, data_dir(folder))
    old, new = subs.filter("submission_id % 3 > 0"), subs.filter("submission_id % 3 = 0")
    compact_submissions(old).write.parquet(f"{scratch}/once")
    once = spark.read.parquet(f"{scratch}/once")
    compact_submissions(once).write.parquet(f"{scratch}/twice")
    assert same_rows(once.collect(), spark.read.parquet(f"{scratch}/twice").collect())[0]
    compact_submissions(once.unionByName(new, allowMissingColumns=True)).write.parquet(f"{scratch}/joined")
    for before, after in ((old, once), (subs, once.select(*SUBMISSIONS.names).unionByName(new)),
                          (subs, spark.read.parquet(f"{scratch}/joined"))):
        for grain in ("version", "entry"):
            scope = ex.scope_columns(grain)
            for rows in (lambda s: m.all_run_metrics(ex.dedup_runs(s, grain), scope), lambda s: val.rates_for(s, grain)):
                ok, detail = same_rows(rows(before).collect(), rows(after).collect())
                assert ok, f"{grain}: {detail}"


def test_compacted_elements_are_whole_and_keep_their_places(spark):
    t = dt.datetime(2024, 1, 1)
    run = lambda eid, note: (eid, "2024-05-01T10:00:00Z", "FAILED", None, 1, None, None, None, "eu", note)
    sub = lambda sid, day, runs: (sid, f"{sid}.json", "workflow", "r", "o", "n", "1", "AGC", t + dt.timedelta(days=day), 1,
                                  "owner", "about", runs, None, None)
    rows = [sub(1, 0, [run("a", "old"), run("b", "kept"), run("c", "old")]), sub(2, 1, [run("a", "new"), run("c", "x"), run("c", "y")]),
            sub(3, 0, [run("a", "older")])]
    once = compact_submissions(spark.createDataFrame(rows, SUBMISSIONS))
    for got in (once, compact_submissions(once)):
        assert {r.submission_id: ([tuple(x) for x in r.run_executions], r.run_executions_positions, r.owner) for r in got.collect()} == {
            1: ([run("b", "kept")], [1], "owner"), 2: ([run("a", "new"), run("c", "y")], [0, 2], "owner")}


def test_deliveries_without_event_type_miss_a_field(spark):
    # Made-up deliveries: whole JSON objects, some with repeated keys.
    texts = {'{"body": {"a": 1}}': "missing_field", '{"body": {"a": 1}, "body": {"a": 2}}': "missing_field",
             '{"eventType": "push", "eventType": "release", "body": {"a": 1, "a": 2}}': None,
             "{'eventType': 'release', 'body': {}}": "bad_json", '{"eventType": "release", "body": {}} x': "bad_json"}
    rows = [(f"2024-01-01/00/{k}", "2024-01-01", "00", str(k), text) for k, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "object_key string, day string, hour string, delivery_id string, content string")
    got = dv.route_deliveries(frame).select("delivery_id", "reason").orderBy(F.col("delivery_id").cast("int")).collect()
    assert [r.reason for r in got] == list(texts.values())
