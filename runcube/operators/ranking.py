"""Exact row numbers within groups that may be very large.

A window ``partitionBy(group).orderBy(...)`` sorts each group in one task, so
one hot group (a third of the data) would land on one executor. Here rows are
range-partitioned on (group, order), so a hot group spans many partitions, and
written once with their partition, since a second run of the same exchange may
draw other boundaries;
each (group, partition) slice is numbered locally and shifted by the row
counts of the same group in earlier partitions (a small table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runcube.session import run_dir


def rank_within_groups(df: DataFrame, group: list[str], order: list[Column | str],
                       partitions: int | None = None, name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row in its group by ``order``.

    ``order`` must be a total order within a group for the result to be
    deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = df.repartitionByRange(n, *[F.col(g) for g in group], *order_cols).withColumn(
        "_slice", F.spark_partition_id())
    path = run_dir(spark, "ranked")
    keyed.write.parquet(path)
    keyed = spark.read.schema(keyed.schema).parquet(path)
    local = keyed.withColumn("_local", F.row_number().over(
        Window.partitionBy(*group, "_slice").orderBy(*order_cols)))
    sizes = local.groupBy(*group, "_slice").agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = local.join(offsets, [*group, "_slice"], "inner")
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_slice", "_local", "_offset")
