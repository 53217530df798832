"""How far the sources of each language differ in their words.

A source's counts over the numbered terms of its language are the leaves of a
segment tree. Equal subtrees are one node, whichever tree they are in: frequent
terms come first, so the long tail of terms that a source lacks is a few nodes.
Two trees are compared by walking down both at once. Pairs of nodes that meet
again are counted, not walked again, so equal pairs of counts are priced once.
Terms are cut into blocks, and a task holds the trees of one block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcube.llm.staging import batch, staged
from runcube.operators.ranking import rank_within_groups

BLOCK_TERMS = 1024
SCALE_STEPS = (1000, 1000, 1000)
HELD_TERMS = 1 << 19
COUNT_SCHEMA = "lang string, source string, term string, count long, docs long"
PRICE_SCHEMA = "lang string, source string, part string, item string, value long"
# Terms are runs of ASCII letters and of all characters beyond ASCII; only A-Z lose their case.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the words of every ``source`` of a ``lang`` with each other source and with the whole language.

    A term counts if at least ``min_docs`` documents of the language have it. A
    group with N such words gives a term it has c times the weight
    1 + floor(10**9 * (c + 2) / (N + 2 * terms)), and weights p and q lie
    floor((p - q)**2 / (p + q)) apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has each other source with the sum over all terms, part ``term`` the
    ``top`` terms that the source has more often than its language. Equal values
    rank by ``item``. Null texts, languages and sources count as empty ones,
    repeated rows each count, other columns and ids don't matter. A language
    with one source has no pairs; sources without terms have theirs. The
    sources of a language are assumed to fit one task, its documents and terms aren't.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = staged(texts.mapInArrow(_count, COUNT_SCHEMA).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs")), "term-counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_docs)
    terms = staged(rank_within_groups(kept, ["lang"], [F.desc("docs"), "term"], name="number").select(
        "lang", "term", F.floor((F.col("number") - 1) / BLOCK_TERMS).alias("block"),
        ((F.col("number") - 1) % BLOCK_TERMS).cast("int").alias("slot")), "terms")
    cells = staged(counts.drop("docs").join(terms, ["lang", "term"]), "kept-counts")
    sums = cells.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    groups = counts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").fillna(0, ["words"])
    places = staged(groups.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")
    plans = places.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "source", "words"))).alias("sources"))
    plans = plans.join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0, ["terms"])
    blocks = cells.join(places, ["lang", "source"]).groupBy("lang", "block").agg(
        F.collect_list(F.struct("place", "slot", "count")).alias("cells"))
    names = terms.groupBy("lang", "block").agg(F.array_sort(F.collect_list(F.struct("slot", "term"))).alias("names"))
    held = staged(plans, "language-sources").join(blocks.join(names, ["lang", "block"]), "lang", "left")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    priced = held.select("lang", "terms", "sources.source", "sources.words", "cells.place", "cells.slot", "cells.count",
                         "names.term").repartition(tasks).mapInArrow(lambda rows: _compare(rows, top), PRICE_SCHEMA)
    total = priced.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return total.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; one row without a term per group."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            names = list(found)
            yield batch(COUNT_SCHEMA, [lang] * (len(names) + 1), [source] * (len(names) + 1), [*names, None],
                        [*found.values(), 0], [*map(docs[lang, source].__getitem__, names), 0])
        counts.clear()
        docs.clear()

    for b in batches:
        for lang, source, text in zip(*(b.column(k).to_pylist() for k in (0, 1)), b.column(2).cast(pa.binary()), strict=True):
            words = text.as_py().translate(_TERM_BYTES).split()
            counts[lang, source].update(words)
            docs[lang, source].update(set(words))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from held()
    yield from held()


class Forest:
    """Segment trees over the rows of ``counts``; equal subtrees are one node, numbered by level."""

    def __init__(self, counts: np.ndarray):
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        self.leaf_of = nodes = nodes.reshape(counts.shape)
        self.levels = []
        while nodes.shape[1] > 1:
            width = nodes.max() + 1
            pairs, nodes = np.unique(nodes[:, ::2] * width + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(counts.shape[0], -1)
            self.levels.append(np.divmod(pairs, width))
        self.roots = nodes[:, 0]

    def meeting(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of leaves that meet when trees ``a`` and ``b`` are laid over each other, and how often."""
        x, y, times = self.roots[a:a + 1], self.roots[b:b + 1], np.ones(1, np.int64)
        for left, right in reversed(self.levels):
            x, y = np.concatenate([left[x], right[x]]), np.concatenate([left[y], right[y]])
            width = y.max() + 1
            pairs, which = np.unique(x * width + y, return_inverse=True)
            times = np.bincount(which, np.concatenate([times, times])).astype(np.int64)
            x, y = np.divmod(pairs, width)
        return x, y, times


def _weights(counts: np.ndarray, words: int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (words + 2 * terms)) by long division, as the product can pass 64 bits."""
    rest, whole, below = counts + 2, np.zeros_like(counts), words + 2 * terms
    for step in SCALE_STEPS:
        digits, rest = np.divmod(rest * step, below)
        whole = whole * step + digits
    return 1 + whole


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for row in b.to_pylist():
            found = list(_compare_block(row, top))
            yield batch(PRICE_SCHEMA, [row["lang"]] * len(found), *([r[k] for r in found] for k in range(4)))


def _compare_block(row: dict, top: int) -> Iterator[tuple[str, str, str, int]]:
    """``source``, ``part``, ``item`` and ``value`` over the terms of one block."""
    sources, terms = row["source"], row["term"] or []
    counts = np.full((len(sources) + 1, 1 << max(0, len(terms) - 1).bit_length()), -1)  # -1 where there is no term
    counts[:, :len(terms)] = 0
    if terms:
        counts[row["place"], row["slot"]] = row["count"]
        counts[-1, :len(terms)] = counts[:-1, :len(terms)].sum(axis=0)
    forest = Forest(counts)
    below = [*row["words"], sum(row["words"])]
    weights = [_weights(forest.leaves, n, max(1, row["terms"])) for n in below]

    def priced(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        x, y, times = forest.meeting(a, b)
        return x, y, times, np.where(forest.leaves[x] < 0, 0, _apart(weights[a][x], weights[b][y]))

    for a, source in enumerate(sources):
        for b in range(a):
            _, _, times, prices = priced(a, b)
            value = int((times * prices).sum())
            yield source, "pair", sources[b], value
            yield sources[b], "pair", source, value
        x, y, _, prices = priced(a, len(sources))
        more = (forest.leaves[x] > 0) & (weights[a][x] > weights[-1][y])
        price = dict(zip(zip(x[more].tolist(), y[more].tolist()), prices[more].tolist()))
        met = zip(forest.leaf_of[a].tolist(), forest.leaf_of[-1].tolist())
        strong = [(-price[pair], term) for pair, term in zip(met, terms) if pair in price]
        for value, term in nsmallest(top, strong):
            yield source, "term", term, -value
