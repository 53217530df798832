"""Each operator applied to its whole table, with its production parameters.

Every function takes the session and a folder of Parquet tables.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runcube.llm import (backoff_scores, benchmark_leaks, bpe, divergence, line_dedup, manifest, mixing, near_vectors,
                         quality, repeated_passages, similar_texts, warc)
from runcube.llm.staging import staged
from runcube.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each document loses to an earlier one, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back from them."""
    archives = warc.archive_pages(table(spark, folder, "pages"), run_dir(spark, "warc"))
    return warc.read_archives(archives, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to_id").cast("long").alias("refers_to"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded to token ids and decoded again."""
    tokens = bpe.encode(table(spark, folder, "documents"), tokenizer_file())
    return bpe.decode(tokens, tokenizer_file()).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return similar_texts.similar_texts(table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages of 50 words or more with others, and where these lie."""
    return repeated_passages.repeated_passages(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fifth of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    stats = staged(quality.statistics(table(spark, folder, "documents")), "text-statistics")
    model = quality.fit(stats, table(spark, folder, "labels").where(~held_out))
    return stats.select("doc_id", held_out.alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items they hold."""
    return benchmark_leaks.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under a language model of all documents."""
    return backoff_scores.backoff_scores(table(spark, folder, "documents"))


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, held against a copy in which a fifth of the texts lost its capitals."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = F.when(changed, manifest.leaf(text=lower)).otherwise(manifest.leaf())
    proofs = manifest.manifest(table(spark, folder, "documents"), found)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         manifest.fold(F.col("found"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes from each document, by its source's weight."""
    return mixing.mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def source_word_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that set each one apart."""
    return divergence.source_divergence(table(spark, folder, "documents"))
