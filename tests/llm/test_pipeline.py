"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

import corpus_pipeline


def test_line_stage_keeps_columns_named_like_its_own(spark):
    rows = [(1, "a line of text\nfirst", 5, 7, 20), (2, "A line of text\nsecond", 6, 8, 21), (3, None, 1, 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_dropped int, n_lines int, n_chars long")
    stage = dict(corpus_pipeline.STAGES)["line dedup"]
    got = sorted(tuple(r) for r in stage(spark, docs, "").collect())
    assert got == [(1, "a line of text\nfirst", 5, 7, 20), (2, "second", 6, 8, 6), (3, "", 1, 2, None)]
