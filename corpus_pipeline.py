"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents kept so far and the folder of the
other tables. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runcube.llm import benchmark_leaks, bpe, line_dedup, quality, similar_texts
from runcube.llm.queries import table, tokenizer_file
from runcube.llm.staging import staged

MIN_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    stats = staged(quality.statistics(docs), "text-statistics")
    model = quality.fit(stats, table(spark, folder, "labels"))
    rejected = stats.where(model.score() < MIN_QUALITY).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that an earlier document has out of later ones; every document stays, if only with an empty text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    own = {c: f"own_{c}" for c in others}  # the operator adds columns that documents may have too
    kept = line_dedup.drop_repeated_lines(docs.withColumnsRenamed(own), carry=list(own.values()))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("own_n_chars", F.when(F.col("n_dropped") == 0, F.col("own_n_chars"))
                               .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return kept.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of similar texts."""
    others = similar_texts.similar_texts(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold items of the benchmark."""
    leaks = benchmark_leaks.benchmark_leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_and_decode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left, and the digest of the text that they give back."""
    decoded = bpe.decode(bpe.encode(docs, tokenizer_file()), tokenizer_file())
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
