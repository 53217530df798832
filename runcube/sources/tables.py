"""Parquet tables of the registry, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcube.schemas import SUBMISSIONS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_submissions_table(spark: SparkSession, root: str) -> DataFrame:
    """The compacted submission table, read with its fixed schema."""
    return spark.read.schema(SUBMISSIONS).parquet(f"{root.rstrip('/')}/submissions.parquet")
