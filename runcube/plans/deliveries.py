"""Webhook delivery queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcube.operators import deliveries as dv
from runcube.sources.files import read_deliveries
from runcube.sources.tables import read_table

REPLAY_DAY = "2024-03-15"


def route_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return dv.route_deliveries(read_table(spark, root, "deliveries"))


def replay_deliveries_day(spark: SparkSession, root: str, day: str = REPLAY_DAY, hour: str | None = None) -> DataFrame:
    """Routed deliveries of one day (or one hour); the selection reaches the scan."""
    return dv.route_deliveries(dv.select_archive(read_table(spark, root, "deliveries"), day, hour))


def replay_archive(spark: SparkSession, archive: str, day: str | None = None, hour: str | None = None,
                   delivery_id: str | None = None) -> DataFrame:
    """Routed deliveries of an archive of one file each; only selected files are listed and read."""
    return dv.route_deliveries(read_deliveries(spark, archive, day, hour, delivery_id))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return dv.duplicate_deliveries(read_table(spark, root, "deliveries"))


def catalog_replay_effects(spark: SparkSession, root: str) -> DataFrame:
    """Catalog versions that a replay of the whole delivery archive would refresh or remove."""
    return dv.catalog_effects(read_table(spark, root, "deliveries"), read_table(spark, root, "workflow_catalog"))


def delivery_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    return dv.hourly_volume(route_deliveries(spark, root))
