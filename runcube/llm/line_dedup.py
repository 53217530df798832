"""Drop lines that repeat across documents, keeping the first document's copy.

A first pass marks line hashes in two Bloom filters (seen once, seen twice).
Only lines that the second filter suspects are shuffled, as digests, for exact
confirmation and the choice of the smallest document id. A last pass rewrites
the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from runcube.llm.seen_twice import MARKS_SCHEMA, marks, maybe_repeated, twice_filter
from runcube.llm.staging import batch, staged

SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    return line.strip(SPACE).lower()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)


def _texts(rows: pa.RecordBatch, column: int) -> list[bytes]:
    return [t or b"" for t in rows.column(column).cast(pa.large_binary()).to_pylist()]


def _keys(text: bytes, min_chars: int) -> set[bytes]:
    return {k for k in map(line_key, text.split(b"\n")) if _long_enough(k, min_chars)}


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10, filter_bits: int = 1 << 27, carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row: ``id_col``, ``text``, ``n_lines`` (before dropping), ``n_dropped``, then ``carry``.

    Lines compare without surrounding white space and ASCII case. A line of at
    least ``min_chars`` characters held by two or more documents stays only in
    the document with the smallest id, there as often as it occurs. Null and
    empty texts are one empty line. Rows sharing an id count as one document.
    Rows without an id are returned unchanged and make no other line a repeat.
    Columns named in ``carry`` are passed on, others are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.struct(*carry, F.lit(None).cast("int").alias("_")).alias("carried"))
    known = rows.where("id is not null").select("id", "text")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hashes = [xxhash.xxh3_64_intdigest(k) for t in _texts(b, 0) for k in _keys(t, min_chars)]
            yield marks(np.array(hashes, dtype=np.uint64), filter_bits)

    twice = spark.sparkContext.broadcast(
        twice_filter(known.select("text").mapInArrow(mark, MARKS_SCHEMA), filter_bits))

    suspect_schema = StructType([StructField("line", BinaryType()), StructField("id", known.schema["id"].dataType)])

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(i, k) for i, t in enumerate(_texts(b, 1)) for k in _keys(t, min_chars)]
            hashes = np.array([xxhash.xxh3_64_intdigest(k) for _, k in found], dtype=np.uint64)
            kept = np.flatnonzero(maybe_repeated(hashes, twice.value, filter_bits)).tolist()
            yield batch(suspect_schema, [_digest(found[j][1]) for j in kept],
                        b.column(0).take(pa.array([found[j][0] for j in kept], pa.int64())))

    held = staged(known.mapInArrow(suspects, suspect_schema), "line-suspects")
    first = held.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    drops = (held.join(first, "line").where("id > first").groupBy("id")
             .agg(F.collect_set("line").alias("lines")))

    out_schema = StructType([StructField(id_col, rows.schema["id"].dataType), StructField("text", StringType()),
                             StructField("n_lines", LongType()), StructField("n_dropped", LongType()), rows.schema["carried"]])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, totals, dropped = [], [], []
            for text, drop in zip(_texts(b, 1), b.column(2).to_pylist(), strict=True):
                lines = text.split(b"\n")
                kept = lines
                if drop:
                    gone = set(drop)
                    kept = [x for x in lines if not (_long_enough(k := line_key(x), min_chars) and _digest(k) in gone)]
                texts.append(b"\n".join(kept))
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield batch(out_schema, b.column(0), pa.array(texts, pa.binary()).cast(pa.string()), totals, dropped,
                        b.column(3))

    kept = rows.join(drops, "id", "left").select("id", "text", "lines", "carried").mapInArrow(rewrite, out_schema)
    return kept.select(id_col, "text", "n_lines", "n_dropped", *(F.col("carried")[c].alias(c) for c in carry))
