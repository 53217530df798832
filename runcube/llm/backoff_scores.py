"""How likely each text is to a language model of the whole corpus (stupid backoff).

A run of words, ``order`` long at most, that other texts have too scores its
count there / the count there of the run without its last word: a text never
vouches for itself, however often it repeats a phrase. Other runs back off to
the run without their first word, times a factor, and at last to the last
word's count in other texts, 1 at least, as a share of all words.

Each word travels with the words before it to the part of the word just before
it, where all runs through that word and their beginnings are counted. Frequent
words are split: their parts go by the two words before, which is enough for
runs of three words and more. For shorter runs the word then travels a second
time, by its pair with the word before, or by itself where its count isn't at
hand. Both parts see whether a longer run occurs elsewhere, so exactly one of
them scores the word. Scores are added up by text before they leave the task,
packed by blocks of texts; each block then sums its texts' parts.

Words with counts at hand travel as their number among these, the most frequent
first, others as 63-bit hashes. With each travels how often its text has it and
the word before it; longer runs of a text are counted where they meet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcube.llm.staging import batch, staged
from runcube.llm.words import hashed_words, mix, ranges

COUNT_SCHEMA = "word long, n long"
RUN_SCHEMA = "part int, n int, runs binary"
SCORE_SCHEMA = "block int, ids binary, words binary, scores binary"
SUM_SCHEMA = "id long, n_words long, score double"
BEGIN = 0
OUTSIDE = np.uint64(1 << 62)
RARE = np.uint64(1 << 63)
SLICE_ROWS = 2000
HELD_SUMS = 1 << 20


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", factor: float = 0.4,
                   frequent: int = 1 << 20, part_words: int = 1_000_000, order: int = 3) -> DataFrame:
    """One row per id: ``id_col``, ``n_words``, ``log10_score`` and ``mean_log10`` (per word).

    The first word of a text follows a mark that begins every text; no run
    reaches beyond it. Texts without words score 0, with a null mean. Rows
    without an id are ignored. Rows sharing an id are summed, and don't vouch for
    each other's runs, only for single words. The counts of the
    most frequent words, ``frequent`` at most, are sent to every executor.
    """
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = staged(rows.select("text").mapInArrow(_count, COUNT_SCHEMA).groupBy("word").agg(F.sum("n").alias("n")),
                    "word-counts")
    total = counts.where(F.col("word") != BEGIN).agg(F.sum("n")).first()[0] or 0
    known = counts.where((F.col("n") >= _least_count(counts, frequent)) | (F.col("word") == BEGIN)).toArrow().sort_by("word")
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(_numbered(*(known.column(c).to_numpy().astype(np.int64) for c in range(2))))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(4 * tasks, total // part_words)
    most = part_words // 8
    width = max(order, 3)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, numbers, times = sent.value
        for b in (whole.slice(lo, SLICE_ROWS) for whole in batches for lo in range(0, whole.num_rows, SLICE_ROWS)):
            ids, found = b.column(0).to_numpy(), []
            for w in hashed_words(b.column(1)):
                row, words = _runs(_numbers(_wide(w.hashes), names, numbers), w.bounds, width)
                found.append((ids[w.first_row + row], words, _own(row, words)))
            if not found:
                continue
            texts, words, own = (np.concatenate(x, axis=-1) for x in zip(*found, strict=True))
            before, last = words[-2], words[-1]
            split, rare = _split(before, times, most), last >= RARE
            first = np.flatnonzero(before != BEGIN)
            second = np.flatnonzero((last != OUTSIDE) & (split | rare))
            part = np.concatenate([
                mix(before + np.where(split, mix(words[-3] + np.uint64(1)), np.uint64(0)))[first] % np.uint64(parts),
                mix(last + np.where(rare, np.uint64(0), mix(before + np.uint64(1))))[second] % np.uint64(parts) + np.uint64(parts),
            ]).astype(np.int32)
            by_part = np.argsort(part, kind="stable")
            place = np.concatenate([first, second])[by_part]
            found_parts, starts = np.unique(part[by_part], return_index=True)
            cuts, sent_runs = [*starts.tolist(), len(place)], np.vstack([texts.view(np.uint64), words, own])[:, place]
            yield batch(RUN_SCHEMA, found_parts, np.diff(cuts),
                        [_squeezed(sent_runs[:, x:y]) for x, y in zip(cuts[:-1], cuts[1:], strict=True)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _NO_SUMS
        for part, held in _parts(batches):
            sums = _added(sums, _score(held, part >= parts, sent.value[2], most, total, factor, order))
            if len(sums[0]) > HELD_SUMS:
                yield _packed(sums, tasks)
                sums = _NO_SUMS
        yield _packed(sums, tasks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _NO_SUMS
        for b in batches:
            sums = _added(sums, *(_unpacked(packed) for packed in zip(*(b.column(c).to_pylist() for c in (1, 2, 3)), strict=True)))
        yield batch(SUM_SCHEMA, *sums)

    sums = (rows.mapInArrow(runs, RUN_SCHEMA).repartition(tasks, "part").sortWithinPartitions("part")
            .mapInArrow(score, SCORE_SCHEMA).repartition(tasks, "block").mapInArrow(add, SUM_SCHEMA))
    return rows.select("id").distinct().join(sums, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.coalesce("score", F.lit(0.0)).alias("log10_score"), (F.col("score") / F.col("n_words")).alias("mean_log10"))


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest count that no more than ``most`` words reach."""
    held, least = 0, None
    for n, words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        held += words
        if held > most:
            break
        least = n
    return least if least is not None else 1 << 62


def _wide(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> np.uint64(1), np.uint64(1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found, texts = [], 0
        for w in hashed_words(b.column(0)):
            found.append(_wide(w.hashes))
            texts += int((np.diff(w.bounds) > 0).sum())
        words, times = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
        yield batch(COUNT_SCHEMA, np.append(words, BEGIN), np.append(times, texts))


def _numbered(names: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted words, the number of each, and the counts by number; ``BEGIN`` keeps its own, then the most frequent come first."""
    by_count = np.lexsort((-times, names != BEGIN))
    numbers = np.empty(len(names), np.uint64)
    numbers[by_count] = np.arange(len(names), dtype=np.uint64)
    return names, numbers, times[by_count]


def _numbers(words: np.ndarray, names: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Number of each word among those sent along; others keep their hash, marked as rare."""
    at = np.minimum(np.searchsorted(names, words), len(names) - 1)
    return np.where(names[at] == words, numbers[at], words.astype(np.uint64) | RARE)


def _runs(numbers: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row of each word, and the word with those before it, one array per place; each text's end counts as a word too."""
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    begins = bounds[full] + np.arange(len(full)) * width + width - 1
    line = np.full(len(numbers) + len(full) * width, OUTSIDE)
    line[begins - 1] = BEGIN
    line[np.arange(len(numbers)) + np.repeat(begins - bounds[full], sizes[full])] = numbers
    at = ranges(begins, sizes[full] + 1)
    return np.repeat(full, sizes[full] + 1), np.stack([line[at - k] for k in range(width - 1, -1, -1)])


def _own(row: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How often each place's text has the last word (lower half) and the one before it (upper half)."""
    last = _times(mix(row.astype(np.uint64)) + mix(words[-1])).astype(np.uint64)
    before = np.where(words[-2] == BEGIN, np.uint64(1), np.append(np.uint64(0), last[:-1]))
    return before << np.uint64(32) | last


def _split(words: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Which words are too frequent for one part; the mark that begins texts always is."""
    return (words == BEGIN) | (_counts(words, counts) > most)


def _counts(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count of each word where it was sent along, else 0."""
    return np.where(words < len(counts), counts[np.minimum(words, np.uint64(len(counts) - 1)).astype(np.int64)], 0)


def _squeezed(columns: np.ndarray) -> bytes:
    """Ids as steps, then words; all first bytes of a column stand together, then all second ones and so on."""
    steps = columns.copy()
    steps[0, 1:] -= columns[0, :-1]
    return pa.compress(steps.view(np.uint8).reshape(*steps.shape, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unsqueezed(data: bytes, n: int, columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n * columns, "zstd"), np.uint8).reshape(columns, 8, n)
    out = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]
    return np.vstack([np.cumsum(out[0], dtype=np.uint64), out[1:]])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list]]:
    """Each part with its slices, which lie next to each other."""
    current, held = None, []
    for b in batches:
        for part, *data in zip(*(c.to_pylist() for c in b.columns), strict=True):
            if part != current and held:
                yield current, held
                held = []
            current = part
            held.append(data)
    if held:
        yield current, held


_SUM_TYPES = (np.int64, np.int64, np.float64)
_NO_SUMS = [np.zeros(0, kind) for kind in _SUM_TYPES]


def _block(ids: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(blocks)).astype(np.int32)


def _packed(sums: list[np.ndarray], blocks: int) -> pa.RecordBatch:
    """One row per block of texts."""
    block = _block(sums[0], blocks)
    order = np.argsort(block, kind="stable")
    names, starts = np.unique(block[order], return_index=True)
    cuts = [*starts, len(order)]
    slices = [order[x:y] for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
    return batch(SCORE_SCHEMA, names, [zlib.compress(np.diff(sums[0][s], prepend=0).tobytes(), 1) for s in slices],
                 *([zlib.compress(x[s].tobytes(), 1) for s in slices] for x in sums[1:]))


def _unpacked(columns: tuple[bytes, ...]) -> list[np.ndarray]:
    steps, words, scores = (np.frombuffer(zlib.decompress(x), kind) for x, kind in zip(columns, _SUM_TYPES, strict=True))
    return [np.cumsum(steps), words, scores]


def _added(*sums: list[np.ndarray]) -> list[np.ndarray]:
    """Word counts and scores per id, added up over several lists of them."""
    ids, words, scores = (np.concatenate(x) for x in zip(*sums, strict=True))
    names, place = np.unique(ids, return_inverse=True)
    return [names, np.bincount(place, words, len(names)).astype(np.int64), np.bincount(place, scores, len(names))]


def _times(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs."""
    order = np.argsort(keys)
    firsts = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]])[:len(keys)])
    lengths = np.diff(np.append(firsts, len(keys)))
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(lengths, lengths)
    return out


def _elsewhere(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How often each key occurs in other texts."""
    return _times(keys) - _times(mix(keys) + texts)


def _score(held: list, second: bool, counts: np.ndarray, most: int, total: int, factor: float, order: int) -> list[np.ndarray]:
    """(ids, words, scores) of the words that this part scores; ``second`` parts hold words that travelled twice."""
    words = np.concatenate([_unsqueezed(data, n, 2 + max(order, 3)) for n, data in held], axis=1)
    ids, own_words, words = words[0].view(np.int64), words[-1], words[1:-1]
    before, last, text = words[-2], words[-1], mix(ids.view(np.uint64))
    split = _split(before, counts, most)
    begins = [mix(before)]
    for k in range(3, order + 1):
        begins.append(mix(begins[-1] + words[-k] * np.uint64(0xD6E8FEB86659FD93)))
    ends = mix(last) * np.uint64(0xD6E8FEB86659FD93)
    left, scored, score = last != OUTSIDE, np.zeros(len(ids), bool), np.zeros(len(ids))
    for k in range(order, 1, -1):
        here = np.flatnonzero(~split) if k == 2 and not second else np.arange(len(ids))
        times = _elsewhere((begins[k - 2] + ends)[here], text[here])
        whole = left[here] & (words[-k][here] != OUTSIDE)
        seen = whole & (times > 0)
        score[here[whole & ~seen]] += np.log10(factor)
        left[here[seen]] = False
        if second and k > 2:
            continue
        own = np.flatnonzero(seen & split[here] if second else seen)
        if second:
            starts = _counts(before[here[own]], counts) - (own_words[here[own]] >> np.uint64(32)).astype(np.int64)
        else:
            starts = _elsewhere(begins[k - 2][here], text[here])[own]
        score[here[own]] += np.log10(times[own]) - np.log10(starts)
        scored[here[own]] = True
    alone = np.flatnonzero(left if second else left & ~split & (last < RARE))
    count = _counts(last[alone], counts)
    if second:
        count = np.where(last[alone] >= RARE, _times(last)[alone], count)
    others = count - (own_words[alone] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    score[alone] += np.log10(np.maximum(others, 1) / total)
    scored[alone] = True
    docs, place = np.unique(ids[scored], return_inverse=True)
    return [docs, np.bincount(place, minlength=len(docs)), np.bincount(place, score[scored], len(docs))]
