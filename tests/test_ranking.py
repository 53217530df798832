"""Row numbers over more rows than a range exchange samples."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from runcube.operators.ranking import rank_within_groups


def test_ranks_equal_row_numbers_on_large_input(spark):
    rows = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("g"), F.xxhash64("id").alias("o"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    got = rank_within_groups(rows, ["g"], ["o"]).select("g", "o", "rank")
    want = rows.select("g", "o", F.row_number().over(Window.partitionBy("g").orderBy("o")).cast("long").alias("rank"))
    assert got.count() == 200_000
    assert got.exceptAll(want).isEmpty()
