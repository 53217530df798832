"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into words; each distinct word of a batch is encoded once. All
words of a batch are merged together: an index maps each pair of neighbouring
symbols to every position that holds it, the pairs present are taken in
ascending rank, and each merge updates the lists of the pairs it creates.
A merge can only create pairs of a higher rank, so one ascending sweep gives
each word the same tokens as merging it alone.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from runcube.llm.words import ranges

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE_PAIR = re.compile(f"[{_SPACES}][{_SPACES}]")
SPACE_RUN = re.compile(f"([{_SPACES}]+(?=[{_SPACES}][^{_SPACES}])|[{_SPACES}][{_SPACES}]+\\Z)")
CHUNK_CHARS = 4 << 20
ENCODED_ROWS = 1500
DECODED_ROWS = 500


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file:
    itself where it is printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Bpe:
    """A byte-level BPE vocabulary read from the text of a tokenizer file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.byte_ids = np.array([vocab[c] for c in letters], dtype=np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        keys = self.left << 32 | self.right
        self.rank_of_key = np.argsort(keys)
        self.keys = keys[self.rank_of_key]
        size = max([*vocab.values(), *self.special.values()]) + 1
        pieces = [b""] * size
        for token, i in vocab.items():
            pieces[i] = bytes(byte_of[c] for c in token) if i not in self.special.values() else b""
        for text, i in self.special.items():
            pieces[i] = text.encode()
        self.piece_bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.piece_ends = np.cumsum([len(p) for p in pieces])
        self.piece_sizes = np.diff(self.piece_ends, prepend=0)
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it has none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank_of_key[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in order, and how many each word has."""
        encoded = [w.encode() for w in words]
        sizes = np.array([len(w) for w in encoded], dtype=np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        n = len(symbols)
        ends = np.cumsum(sizes)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends[ends > 0] - 1] = n
        starts = (ends - sizes)[sizes > 0]
        before[starts] = n
        before = np.append(before[:n], n)
        symbols = np.append(symbols, -1)
        after[n] = n
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        ranks_left: list[int] = []

        def add(at: np.ndarray) -> None:
            ranks = self._ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(at)]
            for rank, lo, hi in zip(ranks[bounds[:-1]].tolist(), bounds[:-1], bounds[1:], strict=True):
                if rank not in index:
                    heapq.heappush(ranks_left, rank)
                index[rank].append(at[lo:hi])

        at = np.arange(n)
        add(at[after[:n] < n])
        while ranks_left:
            rank = heapq.heappop(ranks_left)
            lists = index.pop(rank)
            a, b = self.left[rank], self.right[rank]
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = at[(symbols[at] == a) & (symbols[after[at]] == b)]
            if not len(at):
                continue
            at = np.unique(at)
            if a == b:
                at = at[_every_other(after, at)]
            gone = after[at]
            following = after[gone]
            symbols[at] = self.merged[rank]
            symbols[gone] = -1
            after[at] = following
            before[following] = at
            before[n] = n
            previous = before[at]
            add(np.concatenate([previous[previous < n], at[following < n]]))
        kept = symbols[:n] >= 0
        counts = np.add.reduceat(np.append(kept, False), np.minimum(ends - sizes, n), dtype=np.int64) if len(words) \
            else np.zeros(0, np.int64)
        return symbols[:n][kept], np.where(sizes > 0, counts, 0)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in order, and how many each text has."""
        parts, whole, per_text = [], [], []
        for text in texts:
            found = self._parts(text)
            parts += found
            whole += [bool(k % 2) for k in range(len(found))]
            per_text.append(len(found))
        whole = np.array(whole, dtype=bool)
        lists = pc.split_pattern(pa.array([p for p, w in zip(parts, whole, strict=True) if not w], pa.large_string()), " ")
        pieces = lists.flatten().dictionary_encode()
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy().astype(np.int64)))
        code = pieces.indices.to_numpy().astype(np.int64) * 2
        code[ends[:-1]] += 1
        strings = pieces.dictionary.to_pylist()
        size = 2 * len(strings)
        wholes = [p for p, w in zip(parts, whole, strict=True) if w]
        code = np.append(code, size + np.arange(len(wholes)))
        present = np.zeros(size + len(wholes), dtype=bool)
        present[code] = True
        words, per_piece, in_piece = _numbered(), [], []
        for c in np.flatnonzero(present).tolist():
            if c >= size:
                found = [wholes[c - size]]
            else:
                found = WORD.findall(strings[c // 2] if c % 2 else " " + strings[c // 2])
            in_piece += map(words.__getitem__, found)
            per_piece.append(len(found))
        flat, sizes = _gather(*self._encode_distinct(list(words)), np.array(in_piece, dtype=np.int64))
        flat, sizes = _gather(flat, _sums(sizes, per_piece), (np.cumsum(present) - 1)[code])
        begins, counts = np.empty(len(parts), np.int64), np.ones(len(parts), np.int64)
        begins[~whole], counts[~whole] = ends[:-1], np.diff(ends)
        begins[whole] = ends[-1] + np.arange(len(wholes))
        if len(wholes):
            flat, sizes = _gather(flat, sizes, ranges(begins, counts))
        return flat, _sums(_sums(sizes, counts), per_text)

    def _parts(self, text: str) -> list[str]:
        """Cut a text so that every part at an odd place is one word: an added
        token, or a run of white space but for the character before the next word."""
        parts = self.splitter.split(text) if any(x in text for x in self.special) else [text]
        if not SPACE_PAIR.search(text):
            return parts
        return [x for k, p in enumerate(parts) for x in ([p] if k % 2 else SPACE_RUN.split(p))]

    def _encode_distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``, with added tokens as words of their own."""
        special = [i for i, w in enumerate(words) if w in self.special]
        if not special:
            return self.encode_words(words)
        flat, sizes = self.encode_words(["" if w in self.special else w for w in words])
        ends = np.cumsum(sizes)
        sizes[special] = 1
        return np.insert(flat, ends[special], [self.special[words[i]] for i in special]), sizes

    def decode(self, tokens: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts of consecutive runs of tokens; bytes that are not UTF-8 become U+FFFD."""
        sizes = self.piece_sizes[tokens]
        data = self.piece_bytes[ranges(self.piece_ends[tokens] - sizes, sizes)]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        raw = pa.Array.from_buffers(pa.large_binary(), len(counts),
                                    [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        try:
            return raw.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.large_string())


def _numbered() -> dict:
    """A table that gives each new key the next number."""
    table: dict = defaultdict()
    table.default_factory = table.__len__
    return table


def _gather(flat: np.ndarray, sizes: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contents and sizes of the lists numbered ``used``, of lists that lie one after another in ``flat``."""
    firsts = np.cumsum(sizes) - sizes
    return flat[ranges(firsts[used], sizes[used])], sizes[used]


def _sums(sizes: np.ndarray, per_group) -> np.ndarray:
    ends = np.append(0, np.cumsum(sizes))[np.cumsum(np.array(per_group, dtype=np.int64))]
    return np.diff(ends, prepend=0)


def _every_other(after: np.ndarray, at: np.ndarray) -> np.ndarray:
    """In runs of overlapping pairs of one symbol, the pairs taken from left to right."""
    first = np.append(True, after[at[:-1]] != at[1:])
    place = np.arange(len(at))
    return (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0


@lru_cache(maxsize=2)
def _load(source: str) -> Bpe:
    return Bpe(source)


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    first, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= CHUNK_CHARS:
            yield first, i + 1
            first, chars = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and ``tokens``, the ids of the whole text.

    ``tokenizer_path`` names a tokenizer file with a byte-level BPE model; the
    caller's process reads it. Strings of added tokens become their own ids.
    Null and empty texts have no tokens. Rows are never merged or dropped, and
    other columns of ``docs`` are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = StructType([StructField(id_col, rows.schema[0].dataType),
                         StructField("tokens", ArrayType(IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(source.value)
        for b in (whole.slice(lo, ENCODED_ROWS) for whole in batches for lo in range(0, whole.num_rows, ENCODED_ROWS)):
            texts = b.column(1).to_pylist()
            for lo, hi in _chunks(texts):
                tokens, counts = bpe.encode(texts[lo:hi])
                ends = np.append(0, np.cumsum(counts)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.astype(np.int32)),
                                                 type=pa.list_(pa.field("element", pa.int32(), nullable=False)))
                yield pa.RecordBatch.from_arrays([b.column(0).slice(lo, hi - lo), lists], names=[id_col, "tokens"])

    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_path: str, tokens_col: str = "tokens") -> DataFrame:
    """All columns of ``encoded`` and ``decoded``, the text of ``tokens_col``; no tokens give an empty text."""
    with open(tokenizer_path, encoding="utf-8") as file:
        source = encoded.sparkSession.sparkContext.broadcast(file.read())
    kept = encoded.drop("decoded")
    schema = StructType([*kept.schema.fields, StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(source.value)
        for b in (whole.slice(lo, DECODED_ROWS) for whole in batches for lo in range(0, whole.num_rows, DECODED_ROWS)):
            lists = b.column(b.schema.get_field_index(tokens_col))
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = bpe.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([*b.columns, texts.cast(pa.string())], names=[*b.schema.names, "decoded"])

    return kept.mapInArrow(run, schema)
