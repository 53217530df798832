"""Reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcube.operators import executions as ex
from runcube.operators import reports
from runcube.operators import runlogs as rl
from runcube.operators import topics as tp
from runcube.operators import validations as val
from runcube.sources.tables import read_submissions_table, read_table


def submission_quality(spark: SparkSession, root: str) -> DataFrame:
    return reports.submission_quality(read_submissions_table(spark, root))


def release_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.release_comparison(ex.dedup_runs(read_submissions_table(spark, root), "version"))


def catalog_health(spark: SparkSession, root: str) -> DataFrame:
    catalog, subs = read_table(spark, root, "workflow_catalog"), read_submissions_table(spark, root)
    descriptors = tp.attach_descriptors(catalog, read_table(spark, root, "descriptor_files"))
    return reports.catalog_health(catalog, descriptors, ex.dedup_runs(subs, "version"), val.rates_for(subs, "version"),
                                  rl.run_timings(read_table(spark, root, "run_logs")))
