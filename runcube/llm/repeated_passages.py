"""Passages that several documents share, found with a sparse suffix array.

Of all word positions only those stay whose run of ``GRAM`` words has the
smallest hash in some window; equal passages pick equal positions, and every
passage of ``min_words`` words holds at least one. Suffixes that begin alike
meet in one partition, are sorted by the words that follow, and each is
compared with its neighbours; the match is then extended to the left and to
the right. Where these matches leave words around a suffix uncovered, all
suffixes of its group are looked up by every stretch of ``min_words`` around
them, so that none is missed. Matches of one suffix overlap in its first words,
so their union is one span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcube.llm.seen_twice import MARKS_SCHEMA, marks, maybe_repeated, twice_filter
from runcube.llm.staging import batch
from runcube.llm.words import Words, hashed_words, mix, ngram_hashes

GRAM = 10
PLACE_BITS = np.uint64(28)
SUFFIX_SCHEMA = "gram long, around binary, ids array<long>, places array<int>"
SPAN_SCHEMA = "id long, first int, last int"
PASSAGE_SCHEMA = "id long, n_passages long, n_repeated_words long, firsts array<int>, lasts array<int>"


def anchors(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Chosen positions in ``words`` and the hashes of the runs that begin there."""
    grams = ngram_hashes(words.hashes, GRAM)
    n, width = len(grams), min_words - GRAM + 1
    if len(words.hashes) < min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place = np.arange(n, dtype=np.uint64)
    lowest, done = (grams >> PLACE_BITS << PLACE_BITS) | place, 1
    while done < width:
        step = min(done, width - done)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        done += step
    row_end = words.bounds[1:][words.row_of_word()]
    whole = np.arange(len(lowest)) + min_words <= row_end[:len(lowest)]
    chosen = np.unique(lowest[whole] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    return chosen, grams[chosen]


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50, filter_bits: int = 1 << 27) -> DataFrame:
    """One row per document that shares a passage of ``min_words`` words or more with another.

    ``firsts`` and ``lasts`` bound its repeated passages, as word positions
    (``lasts`` exclusive); ``n_passages`` and ``n_repeated_words`` sum them up.
    Words compare without ASCII case. Null, empty and short texts repeat
    nothing; rows without an id are ignored, rows sharing an id are one
    document. Other columns are ignored.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for w in hashed_words(b.column(0)):
                at, grams = anchors(w, min_words)
                own = np.unique(np.stack([w.row_of_word()[at].astype(np.uint64), grams]), axis=1)
                found.append(own[1])
            yield marks(np.concatenate([np.zeros(0, np.uint64), *found]), filter_bits)

    twice = rows.sparkSession.sparkContext.broadcast(
        twice_filter(rows.select("text").mapInArrow(mark, MARKS_SCHEMA), filter_bits))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, parts = b.column(0).to_numpy(), []
            for w in hashed_words(b.column(1)):
                at, grams = anchors(w, min_words)
                kept = maybe_repeated(grams, twice.value, filter_bits)
                at, grams = at[kept], grams[kept]
                row = w.row_of_word()[at]
                parts.append((grams, _around(w, at, row, min_words - GRAM), ids[w.first_row + row],
                              (at - w.bounds[row]).astype(np.int32)))
            if parts and sum(len(p[0]) for p in parts):
                yield _collapse(*(np.concatenate(x) for x in zip(*parts, strict=True)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for b in batches:
            if not b.num_rows:
                continue
            table = pa.Table.from_batches([b]) if held is None else pa.concat_tables([held, pa.Table.from_batches([b])])
            grams = table.column(0).to_numpy()
            last = int(np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))[-1])
            held = table.slice(last)
            if last:
                yield _spans(table.slice(0, last), min_words)
        if held is not None:
            yield _spans(held, min_words)

    spans = (rows.mapInArrow(suffixes, SUFFIX_SCHEMA).repartition("gram").sortWithinPartitions("gram", "around")
             .mapInArrow(compare, SPAN_SCHEMA))
    per_doc = spans.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))
    return (per_doc.select("id", "spans.first", "spans.last").mapInArrow(_merge, PASSAGE_SCHEMA)
            .withColumnRenamed("id", id_col))


def _around(w: Words, at: np.ndarray, row: np.ndarray, reach: int) -> np.ndarray:
    """Short hashes of the words after and before each run, and how many of each there are."""
    short = np.append((w.hashes & np.uint64(0xFFFF)).astype(np.uint16), np.uint16(0))
    steps = np.arange(reach)
    after = np.minimum(w.bounds[row + 1] - at - GRAM, reach)
    before = np.minimum(at - w.bounds[row], reach)
    right = np.where(steps < after[:, None], short[np.minimum(at[:, None] + GRAM + steps, len(short) - 1)], 0)
    left = np.where(steps < before[:, None], short[np.maximum(at[:, None] - 1 - steps, 0)], 0)
    return np.concatenate([right, left, after[:, None], before[:, None]], axis=1).astype(np.uint16)


def _collapse(grams: np.ndarray, around: np.ndarray, ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row for equal suffixes of a batch, with all documents and places that hold them."""
    factors = mix(np.arange(1, around.shape[1] + 1)) | np.uint64(1)
    key = mix(grams + mix((around.astype(np.uint64) + np.uint64(1)) @ factors))
    order = np.argsort(key, kind="stable")
    firsts = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    ends = pa.array(np.append(firsts, len(order)).astype(np.int32))
    heads = order[firsts]
    rows = [r.tobytes() for r in around[heads]]
    return batch(SUFFIX_SCHEMA, grams[heads].view(np.int64), rows,
                 pa.ListArray.from_arrays(ends, pa.array(ids[order])), pa.ListArray.from_arrays(ends, pa.array(places[order])))


def _alike(x: np.ndarray, y: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many leading entries of each row are equal, ``most`` at most."""
    differ = np.concatenate([x != y, np.ones((len(x), 1), bool)], axis=1)
    return np.minimum(differ.argmax(axis=1), most)


def _spans(table: pa.Table, min_words: int) -> pa.RecordBatch:
    table = table.combine_chunks()
    reach = min_words - GRAM
    grams = table.column(0).to_numpy().view(np.uint64)
    around = np.frombuffer(b"".join(table.column(1).to_pylist()), np.uint16).reshape(len(grams), -1).astype(np.int64)
    right, left, after, before = around[:, :reach], around[:, reach:2 * reach], around[:, -2], around[:, -1]
    lists = table.column(2).combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    ids, places = lists.flatten().to_numpy(), table.column(3).combine_chunks().flatten().to_numpy()
    firsts = np.cumsum(sizes) - sizes
    low, high = np.minimum.reduceat(ids, firsts), np.maximum.reduceat(ids, firsts)
    own = (low < high) & (after + before >= reach)
    best_right, best_left = np.where(own, after, -1), np.where(own, before, 0)

    def better(at: np.ndarray, r: np.ndarray, l: np.ndarray) -> None:
        best_right[at], best_left[at] = np.maximum(best_right[at], r), np.maximum(best_left[at], l)

    i = np.flatnonzero(grams[1:] == grams[:-1])
    r = _alike(right[i], right[i + 1], np.minimum(after[i], after[i + 1]))
    l = _alike(left[i], left[i + 1], np.minimum(before[i], before[i + 1]))
    long = (r + l >= reach) & (np.minimum(low[i], low[i + 1]) < np.maximum(high[i], high[i + 1]))
    for side in (i, i + 1):
        better(side[long], r[long], l[long])
    _, group, members = np.unique(grams, return_inverse=True, return_counts=True)
    unsure = np.zeros(len(members), dtype=bool)
    unsure[group[((best_right < after) | (best_left < before)) & (members[group] > 2)]] = True
    rest = np.flatnonzero(unsure[group])
    if len(rest):
        factors = mix(np.arange(1, reach + 1)) | np.uint64(1)
        sums = [np.concatenate([np.zeros((len(rest), 1), np.uint64),
                                np.cumsum((x[rest].astype(np.uint64) + np.uint64(1)) * factors, axis=1)], axis=1)
                for x in (right, left)]
        for k in range(reach + 1):
            fits = (before[rest] >= k) & (after[rest] >= reach - k)
            at = rest[fits]
            if not len(at):
                continue
            key = mix(grams[at] + mix(sums[0][fits, reach - k]) + np.uint64(3) * mix(sums[1][fits, k]))
            _, same = np.unique(key, return_inverse=True)
            lowest, highest = np.full(len(at), np.iinfo(np.int64).max), np.full(len(at), np.iinfo(np.int64).min)
            np.minimum.at(lowest, same, low[at])
            np.maximum.at(highest, same, high[at])
            shared = at[lowest[same] < highest[same]]
            better(shared, np.full(len(shared), reach - k), np.full(len(shared), k))
    found = np.repeat(best_right >= 0, sizes)
    return batch(SPAN_SCHEMA, ids[found], (places - np.repeat(best_left, sizes))[found],
                 (places + GRAM + np.repeat(best_right, sizes))[found])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join spans that overlap or touch; spans come sorted by their first word."""
    for b in batches:
        firsts, lasts = [], []
        for own_firsts, own_lasts in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True):
            merged: list[list[int]] = []
            for first, last in zip(own_firsts, own_lasts, strict=True):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], last)
                else:
                    merged.append([first, last])
            firsts.append([m[0] for m in merged])
            lasts.append([m[1] for m in merged])
        yield batch(PASSAGE_SCHEMA, b.column(0), [len(f) for f in firsts],
                    [sum(y) - sum(x) for x, y in zip(firsts, lasts, strict=True)], firsts, lasts)
