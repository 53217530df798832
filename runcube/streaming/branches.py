"""Stream: keep the state of every branch and tag as webhook deliveries arrive.

Counts and newest deliveries are kept in the query's own state, so each delivery
is read once and the order of arrival doesn't matter. A batch gives the states
that it changed as a whole, and writing them twice after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcube.operators import deliveries as dv
from runcube.schemas import DELIVERIES
from runcube.streaming.store import read_stored, replace_rows


def start(spark: SparkSession, landing: str, table: str, checkpoint: str, buckets: int = 16,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over Parquet delivery rows landing in ``landing``."""
    reader = spark.readStream.schema(DELIVERIES).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()  # reading it again would update the state again
        try:
            replace_rows(changed, changed, table, ["repository", "version"], buckets)
        finally:
            changed.unpersist()

    writer = dv.branch_states(reader.parquet(landing)).writeStream.outputMode("update").foreachBatch(each).option(
        "checkpointLocation", f"{checkpoint}/offsets")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_branches(spark: SparkSession, table: str) -> DataFrame:
    return read_stored(spark, table)
