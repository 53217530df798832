"""What the ingest, test-run, lake and topic jobs write beside their results:
lake files read back by the lake reader, rejects with reasons, totals."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import functions as F

from conftest import data_dir
from runcube.plans import metrics


def csv_rows(spark, path):
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)


def test_lake_load_writes_compact_copy_and_rejects(spark, scratch):
    out = f"{scratch}/lake"
    classified = metrics.load_submission_lake(spark, data_dir("odd"), out=out)
    compact = spark.read.parquet(f"{out}/compact")
    assert compact.count() == classified.filter(F.col("outcome") == "accepted").count()
    assert compact.filter(F.col("file_time").isNull()).count() == 0
    rejected = csv_rows(spark, f"{out}/rejected")
    assert rejected.count() == classified.filter(F.col("outcome") == "rejected").count() > 0
