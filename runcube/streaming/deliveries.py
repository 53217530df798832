"""Stream: route webhook deliveries as they are archived.

Routed rows and rejects go to separate append-only tables partitioned by
batch_id; a replayed batch overwrites only its own partitions, so
each delivery appears exactly once across stops and restarts. Hourly volumes
are kept as per-batch partial counts per (hour, outcome, repository), which
add up exactly at read time, late rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runcube.operators import deliveries as dv
from runcube.schemas import DELIVERIES
from runcube.streaming.store import path_exists

ROUTED = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ["object_key", "day", "hour", "delivery_id", "action", "reason",
                                                 "repository", "sender", "ref"]],
    T.StructField("installation_id", T.LongType()), T.StructField("tag_name", T.StringType()),
    T.StructField("batch_id", T.LongType())])
VOLUME = T.StructType([
    T.StructField("day", T.StringType()), T.StructField("hour", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("deliveries", T.LongType()),
    T.StructField("repositories", T.LongType())])


def _write_batch(df: DataFrame, path: str) -> None:
    """Overwrite this batch's partition only, so a replay leaves one copy."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    """Routed rows and rejects written so far, in the routing columns."""
    parts = [spark.read.schema(ROUTED).parquet(p) for p in (f"{out}/routed", f"{out}/rejects")
             if path_exists(spark, p)]
    if not parts:
        return spark.createDataFrame([], ROUTED).select(*dv.ROUTE_COLUMNS)
    df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return df.select(*dv.ROUTE_COLUMNS)


PARTIALS = T.StructType([
    T.StructField("day", T.StringType()), T.StructField("hour", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("repository", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType())])


def read_volume(spark: SparkSession, out: str) -> DataFrame:
    """Hourly volumes from the per-batch partial counts: deliveries add up, and
    distinct repositories are counted over the (hour, outcome, repository) keys."""
    path = f"{out}/volume_partials"
    if not path_exists(spark, path):
        return spark.createDataFrame([], VOLUME)
    parts = spark.read.schema(PARTIALS).parquet(path)
    per_repo = parts.groupBy("day", "hour", "outcome", "repository").agg(F.sum("n").alias("n"))
    return per_repo.groupBy("day", "hour", "outcome").agg(
        F.sum("n").cast("bigint").alias("deliveries"), F.count("repository").alias("repositories"))


def route_batch(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> None:
    routed = dv.route_deliveries(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
    try:
        _write_batch(routed.filter(F.col("reason").isNull()), f"{out}/routed")
        _write_batch(routed.filter(F.col("reason").isNotNull()), f"{out}/rejects")
        outcome = F.coalesce(F.col("action"), F.concat(F.lit("reject:"), F.col("reason")))
        partials = routed.groupBy("day", "hour", outcome.alias("outcome"), "repository", "batch_id").agg(
            F.count(F.lit(1)).alias("n"))
        _write_batch(partials, f"{out}/volume_partials")
    finally:
        routed.unpersist()


def start(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
          available_now: bool = True):
    """Start routing Parquet delivery rows landing in ``landing``."""
    reader = spark.readStream.schema(DELIVERIES).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(landing)

    def each(df: DataFrame, batch_id: int) -> None:
        route_batch(spark, df, out, batch_id)

    writer = src.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/offsets")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
