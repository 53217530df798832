"""Column functions and single operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runcube.functions.durations import millis_to_duration, run_seconds
from runcube.functions.times import parse_instant
from runcube.operators import deliveries as dv
from runcube.operators.metrics import RUN_TIME_EDGES, bin_of


def one_col(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_duration_seconds_round_down_and_sign(spark):
    rows = one_col(spark, ["PT27M42.758S", "-PT1M30.5S", "PT1H", "PT", "9 minutes", None, "PT0.2S"], "string")
    got = [r[0] for r in rows.select(run_seconds(F.lit(None), F.col("x"))).collect()]
    assert got == [1662, -91, 3600, None, None, None, 0]


def test_stored_seconds_win_over_duration(spark):
    df = spark.createDataFrame([(5, "PT1H"), (None, "PT1H")], "s int, d string")
    assert [r[0] for r in df.select(run_seconds(F.col("s"), F.col("d"))).collect()] == [5, 3600]


def test_millis_to_duration(spark):
    rows = one_col(spark, [0, 1000, 61_500, 3_600_000, 3_723_004, 450, None], "bigint")
    got = [r[0] for r in rows.select(millis_to_duration(F.col("x"))).collect()]
    assert got == ["PT0S", "PT1S", "PT1M1.5S", "PT1H", "PT1H2M3.004S", "PT0.45S", None]


def test_instants_need_a_zone(spark):
    rows = one_col(spark, ["2024-01-01T10:00:00Z", "2024-01-01T10:00:00.5+02:00", "2024/01/01 10:00",
                           "2024-01-01T10:00:00", "yesterday", "", "2024-02-30T00:00:00Z"], "string")
    got = [r[0] for r in rows.select(parse_instant(F.col("x"))).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 10, 0)
    assert got[1] == dt.datetime(2024, 1, 1, 8, 0, 0, 500000)
    assert got[2:] == [None, None, None, None, None]


def test_histogram_bins_are_half_open(spark):
    values = [0.0, 9.99, 10.0, 359999.0, 360000.0, 1e12, -1.0, None]
    got = [r[0] for r in one_col(spark, values, "double").select(bin_of(F.col("x"), RUN_TIME_EDGES)).collect()]
    assert got == [0, 0, 1, 59, 60, 60, None, None]
    assert len(RUN_TIME_EDGES) == 62


def test_delivery_routing_odd_payloads(spark):
    # Made-up webhook payloads for the test.
    rows = [
        ("d/1/a", '{"eventType":"push","body":{"deleted":true,"ref":"refs/heads/x","repository":{"full_name":"o/r"}}}'),
        ("d/1/b", '{"eventType":"push","body":{"deleted":false,"extra":1}}'),
        ("d/1/c", '{"eventType":"push","body":{"ref":"x"}}'),
        ("d/1/d", '{"eventType":"push","body":{"deleted":"true"}}'),
        ("d/1/e", '{"eventType":"release","body":{"release":{"tag_name":"v1"}}}'),
        ("d/1/f", '{"eventType":"installation_repositories","body":{"installation":{"id":42}}}'),
        ("d/1/g", '{"eventType":"issues","body":{}}'),
        ("d/1/h", '{"eventType":"push"}'),
        ("d/1/i", '{"eventType":"push","body":{"deleted":tr'),
        ("d/1/j", '{"eventType":"release","body":null}'),
        ("d/1/k", '{"eventType":"release","body":{}} trailing'),
        ("d/1/l", '{"eventType":"release","body":{}}{"a":1}'),
        ("d/1/m", '{"eventType":"release","body":{}},{"a":1}'),
        ("d/1/n", '{"eventType":"push","eventType":"release","body":{"release":{"tag_name":"v1","tag_name":"v2"}}}'),
    ]
    df = spark.createDataFrame(rows, "object_key string, content string").select(
        "object_key", F.lit("d").alias("day"), F.lit("1").alias("hour"), "content")
    got = {r.object_key: r for r in dv.route_deliveries(df).collect()}
    assert (got["d/1/a"].action, got["d/1/a"].repository, got["d/1/a"].ref) == ("branch_deletion", "o/r", "refs/heads/x")
    assert got["d/1/b"].action == "release"
    assert got["d/1/c"].reason == "missing_deleted" and got["d/1/d"].reason == "missing_deleted"
    assert (got["d/1/e"].action, got["d/1/e"].tag_name) == ("tagged_release", "v1")
    assert (got["d/1/f"].action, got["d/1/f"].installation_id) == ("installation", 42)
    assert got["d/1/g"].reason == "unsupported_event"
    assert got["d/1/h"].reason == "missing_field" and got["d/1/j"].reason == "missing_field"
    assert {got[f"d/1/{k}"].reason for k in "iklm"} == {"bad_json"}
    assert (got["d/1/n"].action, got["d/1/n"].tag_name) == ("tagged_release", "v2")
    assert all(got[k].delivery_id == k[-1] for k in got)
