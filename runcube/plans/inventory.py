"""Backup inventory and issue-tracker queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcube.operators import inventory as inv
from runcube.operators import trackers as tr
from runcube.sources.tables import read_table

BACKUP_PREFIX = "backups/quay.io/"


def backup_version_report(spark: SparkSession, root: str) -> DataFrame:
    return inv.version_report(read_table(spark, root, "backup_manifest"))


def backup_storage_totals(spark: SparkSession, root: str, prefix: str = BACKUP_PREFIX) -> DataFrame:
    return inv.storage_totals(inv.manifest_paths(read_table(spark, root, "backup_manifest")), prefix)


def milestone_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return tr.milestone_mismatches(read_table(spark, root, "issues"))


def reconcile_milestones(spark: SparkSession, root: str) -> DataFrame:
    issues = read_table(spark, root, "issues")
    return tr.reconcile_milestones(tr.milestone_mismatches(issues), read_table(spark, root, "tickets"), issues)


def open_but_done(spark: SparkSession, root: str) -> DataFrame:
    return tr.open_but_done(read_table(spark, root, "issues"), read_table(spark, root, "tickets"))
