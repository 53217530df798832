"""Documents that hold benchmark items, word for word or rephrased.

Documents are cut into overlapping passages, described by the benchmark's words
in them (TF-IDF, with frequencies over the whole corpus; other words can't make
a passage more like an item). A randomised SVD, summed over all tasks, gives a
latent space; passages whose cosine with an item is high enough there become
candidates. A candidate is a leak when the longest common subsequence of
passage and item carries most of the item's weight and the item's rarest words,
which stand for its answer, are there too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcube.llm.staging import batch, staged
from runcube.llm.words import hashed_words, ranges

PASSAGE_WORDS = 96
STEP_WORDS = 32
COUNT_SCHEMA = "word int, n long"
PASSAGE_SCHEMA = "id long, first int, words array<int>"
SUM_SCHEMA = "word int, total binary"
LEAK_SCHEMA = "id long, item long, cosine double, matched double, first int"


@dataclass
class Items:
    """Benchmark pieces as sequences of word numbers; ``hashes`` holds the sorted words."""

    hashes: np.ndarray
    ids: list[int]
    words: list[np.ndarray]
    weights: np.ndarray | None = None
    answers: list[np.ndarray] = field(default_factory=list)

    def weigh(self, counts: np.ndarray, total: int) -> None:
        self.weights = np.log((total + 1) / (counts + 1)) + 1e-3
        for words in self.words:
            own = np.unique(words)
            self.answers.append(own[np.argsort(-self.weights[own], kind="stable")][:max(1, len(own) // 3)])

    def with_answers(self, passages: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Which passages hold half of some item's answer words, given each word and its passage."""
        answers, sizes = np.concatenate(self.answers), np.array([len(a) for a in self.answers])
        order = np.argsort(answers, kind="stable")
        items = np.repeat(np.arange(len(sizes)), sizes)[order]
        pairs = np.unique(passages * len(self.hashes) + words)
        passages, words = pairs // len(self.hashes), pairs % len(self.hashes)
        first, last = (np.searchsorted(answers[order], words, side) for side in ("left", "right"))
        found, held = np.unique(np.repeat(passages, last - first) * len(sizes) + items[ranges(first, last - first)],
                                return_counts=True)
        return np.unique(found[2 * held >= sizes[found % len(sizes)]] // len(sizes))


def read_items(benchmark: DataFrame, id_col: str, text_col: str) -> Items:
    """Items longer than a passage step count in pieces, so that some passage holds each whole."""
    rows = benchmark.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).dropna().distinct().toArrow()
    ids, words = [], []
    for w in hashed_words(rows.column(1).combine_chunks() if rows.num_rows else pa.array([], pa.string()), punctuation=False):
        for row in range(w.rows):
            own = w.hashes[w.bounds[row]:w.bounds[row + 1]]
            pieces = np.array_split(own, max(1, math.ceil(len(own) / (PASSAGE_WORDS - STEP_WORDS))))
            words += [p for p in pieces if len(p)]
            ids += [rows.column(0)[w.first_row + row].as_py() for p in pieces if len(p)]
    hashes = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
    return Items(hashes, ids, [np.searchsorted(hashes, w) for w in words])


def _numbers(hashes: np.ndarray, known: np.ndarray, maybe: np.ndarray) -> np.ndarray:
    """Number of each word among the ``known`` ones, -1 for others."""
    out = np.full(len(hashes), -1, dtype=np.int64)
    at = np.flatnonzero(maybe[hashes >> np.uint64(44)])
    place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
    right = known[place] == hashes[at]
    out[at[right]] = place[right]
    return out


def _maybe(known: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 20, dtype=bool)
    table[known >> np.uint64(44)] = True
    return table


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", min_cosine: float = 0.2,
                    min_matched: float = 0.6, rank: int = 256) -> DataFrame:
    """One row per document and item it holds: ``id_col``, ``item_col``, ``cosine``, ``matched``, ``first``.

    ``matched`` is the share of the item's weight in the common subsequence,
    ``first`` the first word of the best passage. Words compare without ASCII
    case and marks. Rows without id or text hold nothing, nor do items without
    words. The benchmark is the small side and is sent to every executor;
    ``rank`` bounds the latent space.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where(
        "id is not null and text is not null")
    items = read_items(benchmark, item_col, item_text_col)
    spark = docs.sparkSession
    if not items.words:
        return spark.createDataFrame([], LEAK_SCHEMA).toDF(id_col, item_col, "cosine", "matched", "first")
    items.weigh(*_frequencies(rows, items.hashes))
    sent = spark.sparkContext.broadcast(items)
    passages = staged(_passages(rows, sent), "passages")
    basis = spark.sparkContext.broadcast(_latent_space(passages, sent, min(rank, len(items.hashes))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        wanted = _directions(np.concatenate(own.words), np.array([len(w) for w in own.words]), own.weights, basis.value)
        for b in batches:
            for lo in range(0, b.num_rows, 1000):
                yield _leaks(b.slice(lo, 1000), own, wanted, basis.value, min_cosine, min_matched)

    found = passages.mapInArrow(search, LEAK_SCHEMA)
    return found.groupBy("id", "item").agg(F.max(F.struct("matched", "cosine", "first")).alias("best")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.cosine", "best.matched", "best.first")


def _frequencies(rows: DataFrame, known: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many stretches of ``STEP_WORDS`` words each word occurs, and how many stretches there are."""
    sent = rows.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total, maybe = np.zeros(len(sent.value), np.int64), 0, _maybe(sent.value)
        for b in batches:
            for w in hashed_words(b.column(0), punctuation=False):
                per_row = -(-np.diff(w.bounds) // STEP_WORDS)
                row = w.row_of_word()
                stretch = (np.cumsum(per_row) - per_row)[row] + (np.arange(len(row)) - w.bounds[row]) // STEP_WORDS
                number = _numbers(w.hashes, sent.value, maybe)
                seen = np.unique(stretch[number >= 0] * len(counts) + number[number >= 0])
                counts += np.bincount(seen % len(counts), minlength=len(counts))
                total += int(per_row.sum())
        kept = np.flatnonzero(counts)
        yield batch(COUNT_SCHEMA, np.append(kept, -1), np.append(counts[kept], total))

    counts = np.zeros(len(known), np.int64)
    total = 0
    for word, n in rows.select("text").mapInArrow(run, COUNT_SCHEMA).groupBy("word").agg(F.sum("n")).collect():
        if word < 0:
            total = n
        else:
            counts[word] = n
    return counts, total


def _passages(rows: DataFrame, sent) -> DataFrame:
    """Passages with enough answer words for some item; no other can be a leak."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        maybe, answer = _maybe(items.hashes), np.zeros(len(items.hashes), dtype=bool)
        answer[np.concatenate(items.answers)] = True
        for b in batches:
            ids = b.column(0).to_numpy()
            for w in hashed_words(b.column(1), punctuation=False):
                number = _numbers(w.hashes, items.hashes, maybe)
                telling = np.flatnonzero((number >= 0) & answer[number])
                length = np.diff(w.bounds)
                per_row = np.where(length > 0, 1 + np.maximum(0, -(-(length - PASSAGE_WORDS) // STEP_WORDS)), 0)
                row = np.repeat(np.arange(w.rows), per_row)
                first = (np.arange(len(row)) - (np.cumsum(per_row) - per_row)[row]) * STEP_WORDS
                begin = w.bounds[row] + first
                end = np.minimum(begin + PASSAGE_WORDS, w.bounds[row + 1])
                lo, hi = np.searchsorted(telling, begin), np.searchsorted(telling, end)
                kept = items.with_answers(np.repeat(np.arange(len(row)), hi - lo), number[telling[ranges(lo, hi - lo)]])
                held = np.flatnonzero(number >= 0)
                lo, hi = np.searchsorted(held, begin[kept]), np.searchsorted(held, end[kept])
                words = number[held]
                yield batch(PASSAGE_SCHEMA, ids[w.first_row + row[kept]], first[kept],
                            [words[x:y] for x, y in zip(lo, hi, strict=True)])

    return rows.mapInArrow(run, PASSAGE_SCHEMA)


def _project(words: np.ndarray, sizes: np.ndarray, weights: np.ndarray, onto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF rows of length one times ``onto``, and each word's entry in its row."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, same, times = np.unique(row * len(weights) + words, return_inverse=True, return_counts=True)
    norm = np.sqrt(np.maximum(np.bincount(row, weights[words] ** 2 * times[same], len(sizes)), 1e-30))
    entries = weights[words] / norm[row]
    sums = np.zeros((len(sizes) + 1, onto.shape[1]), dtype=np.float64)
    if len(words):
        full = np.flatnonzero(sizes > 0)
        sums[full] = np.add.reduceat(onto[words] * entries[:, None], (np.cumsum(sizes) - sizes)[full], axis=0)
    return sums[:-1], entries


def _directions(words: np.ndarray, sizes: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Each row's direction in the latent space, of length one: its length there shrinks as the benchmark grows."""
    found = _project(words, sizes, weights, basis)[0]
    return found / np.maximum(np.sqrt((found ** 2).sum(axis=1, keepdims=True)), 1e-12)


def _latent_space(passages: DataFrame, sent, rank: int) -> np.ndarray:
    """Leading right singular vectors of all passages and items, from one randomised sketch.

    Items together weigh as much as all passages, so that the space can tell them apart.
    """
    items = sent.value
    probes = np.random.default_rng(11).standard_normal((len(items.hashes), rank))

    def add(total: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> None:
        sketch, entries = _project(words, sizes, items.weights, probes)
        order = np.argsort(words, kind="stable")
        firsts = np.flatnonzero(np.append(True, words[order][1:] != words[order][:-1]))
        rows = sketch[np.repeat(np.arange(len(sizes)), sizes)[order]] * entries[order][:, None]
        total[words[order][firsts]] += np.add.reduceat(rows, firsts, axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(probes.shape)
        for b in batches:
            for lo in range(0, b.num_rows, 1000):
                words = b.column(0).slice(lo, 1000)
                if len(flat := words.flatten().to_numpy().astype(np.int64)):
                    add(total, flat, words.value_lengths().to_numpy().astype(np.int64))
        kept = np.flatnonzero(np.abs(total).sum(axis=1))
        yield batch(SUM_SCHEMA, kept, [total[k].astype(np.float32).tobytes() for k in kept])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for b in batches:
            for word, data in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                totals[word] = totals.get(word, 0) + np.frombuffer(data, np.float32).astype(np.float64)
        yield batch(SUM_SCHEMA, list(totals), [t.tobytes() for t in totals.values()])

    image = np.zeros(probes.shape)
    add(image, np.concatenate(items.words), np.array([len(w) for w in items.words]))
    image *= max(1.0, passages.count() / len(items.words))
    for row in passages.select("words").mapInArrow(run, SUM_SCHEMA).repartition("word").mapInArrow(merge, SUM_SCHEMA).collect():
        image[row.word] += np.frombuffer(row.total)
    values, turned = np.linalg.eigh((probes.T @ image + image.T @ probes) / 2)
    kept = values > 1e-9 * values.max()
    return np.linalg.svd(image @ turned[:, kept] / np.sqrt(values[kept]), full_matrices=False)[0]


def common_weight(passage: np.ndarray, item: np.ndarray, weights: np.ndarray) -> float:
    """Greatest weight of a common subsequence."""
    best = np.zeros(len(passage) + 1)
    for word in item:
        taken = np.where(passage == word, best[:-1] + weights[word], 0)
        best[1:] = np.maximum(best[1:], taken)
        np.maximum.accumulate(best, out=best)
    return float(best[-1])


def _leaks(b: pa.RecordBatch, items: Items, wanted: np.ndarray, basis: np.ndarray, min_cosine: float,
           min_matched: float) -> pa.RecordBatch:
    sizes = b.column(2).value_lengths().to_numpy().astype(np.int64)
    words = b.column(2).flatten().to_numpy().astype(np.int64)
    cosine = _directions(words, sizes, items.weights, basis) @ wanted.T
    ends, found = np.cumsum(sizes), []
    for i, j in zip(*np.nonzero(cosine >= min_cosine), strict=True):
        passage, item = words[ends[i] - sizes[i]:ends[i]], items.words[j]
        if 2 * np.isin(items.answers[j], passage).sum() < len(items.answers[j]):
            continue
        matched = common_weight(passage, item, items.weights) / float(items.weights[item].sum())
        if matched >= min_matched:
            found.append((int(i), items.ids[j], float(cosine[i, j]), matched))
    at = pa.array([f[0] for f in found], pa.int64())
    return batch(LEAK_SCHEMA, b.column(0).take(at), [f[1] for f in found], [f[2] for f in found],
                 [f[3] for f in found], b.column(1).take(at))
