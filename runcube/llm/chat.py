"""Chat conversations as token sequences with a loss mask.

Each turn becomes ``[INST]role[/INST]text</s>``. The three marks are reserved
token ids behind the tokenizer's own; role and text are encoded apart from
them, so no text can produce a mark. Where a text contains the string of a
mark, a backslash goes after its first character, which keeps marks unique in
the rendered string too, and is undone on reading.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from runcube.llm.staging import batch

MARKS = ("[INST]", "[/INST]", "</s>")
_ESCAPE = re.compile(r"(\[|<)(\\*)(/?INST\]|/s>)")
_UNESCAPE = re.compile(r"(\[|<)\\(\\*)(/?INST\]|/s>)")
TURN_COLUMNS = "tokens array<int>, loss array<boolean>, formatted string"
READ_COLUMNS = "role string, text string, loss_text string"
DIGEST_COLUMNS = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                  "formatted_chars long, n_tokens long, n_loss_tokens long")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


@lru_cache(maxsize=2)
def _tokenizer(source: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


def _source(df: DataFrame, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def format_turns(conversations: DataFrame, tokenizer_path: str, trained_role: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``tokens``, ``loss`` (one flag per token), ``formatted``.

    A conversation is its turns in order, one after another. ``loss`` is true
    for the text of turns by ``trained_role``. Null roles and texts are empty.
    """
    source = _source(conversations, tokenizer_path)
    rows = conversations.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = StructType([*rows.schema.fields[:2], *StructType.fromDDL(TURN_COLUMNS).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source.value)
        begin, middle, end = (tokenizer.get_vocab_size() + k for k in range(3))
        for b in batches:
            for lo in range(0, b.num_rows, 500):
                part = b.slice(lo, 500)
                roles, texts = part.column(2).to_pylist(), [escape(t) for t in part.column(3).to_pylist()]
                coded = tokenizer.encode_batch([escape(r) for r in roles] + texts, add_special_tokens=False)
                tokens, losses = [], []
                for role, r, t in zip(roles, coded[:len(roles)], coded[len(roles):], strict=True):
                    tokens.append([begin, *r.ids, middle, *t.ids, end])
                    change = np.zeros(len(tokens[-1]), dtype=np.int8)
                    if role == trained_role:
                        change[len(r.ids) + 2] += 1
                        change[-1] -= 1
                    losses.append(np.cumsum(change, dtype=np.int8).astype(bool))
                strings = [f"{MARKS[0]}{escape(r)}{MARKS[1]}{t}{MARKS[2]}" for r, t in zip(roles, texts, strict=True)]
                yield batch(schema, part.column(0), part.column(1), tokens, losses, strings)

    return rows.mapInArrow(run, schema)


def read_turns(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read turns back from ``tokens`` and ``loss``: adds ``role``, ``text`` and ``loss_text``, all unescaped.

    ``loss_text`` is what the flagged tokens say, null where none is flagged.
    """
    source = _source(formatted, tokenizer_path)
    rows = formatted.drop("role", "text", "loss_text")
    schema = StructType([*rows.schema.fields, *StructType.fromDDL(READ_COLUMNS).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source.value)
        marks = tokenizer.get_vocab_size()
        for b in batches:
            pieces = []
            for tokens, loss in zip(b.column("tokens").to_pylist(), b.column("loss").to_pylist(), strict=True):
                middle = tokens.index(marks + 1)
                if tokens[0] != marks or tokens[-1] != marks + 2:
                    raise ValueError("a turn must begin and end with its marks")
                pieces += [tokens[1:middle], tokens[middle + 1:-1],
                           [t for t, kept in zip(tokens, loss, strict=True) if kept]]
            said = [unescape(x) for x in tokenizer.decode_batch(pieces, skip_special_tokens=False)]
            flagged = [any(x) for x in b.column("loss").to_pylist()]
            yield batch(schema, *b.columns, said[::3], said[1::3],
                        [x if f else None for x, f in zip(said[2::3], flagged, strict=True)])

    return rows.mapInArrow(run, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation: sizes and digests of what ``read_turns`` returned.

    Turns are sorted and hashed as they stream by, so a conversation of any
    length takes constant memory. Equal turn numbers follow role, then text;
    turns without a number come last.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(DIGEST_COLUMNS).fields])
    ordered = (turns.select("conv_id", "turn", "role", "text", "loss_text", F.length("formatted").alias("chars"),
                            F.size("tokens").alias("n"), F.size(F.filter("loss", lambda x: x)).alias("n_loss"))
               .repartition("conv_id")
               .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, first = [], None, True
        for b in batches:
            for conv, _, role, text, loss, chars, n, n_loss in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if first or conv != current["id"]:
                    if not first:
                        done.append(current)
                    first = False
                    current = {"id": conv, "turns": 0, "all": hashlib.sha256(), "loss_chars": 0,
                               "loss": hashlib.sha256(), "chars": 0, "n": 0, "n_loss": 0}
                current["turns"] += 1
                current["all"].update(f"{role}\n{text}\n".encode())
                current["loss"].update((loss or "").encode())
                current["loss_chars"] += len(loss or "")
                current["chars"] += chars
                current["n"] += n
                current["n_loss"] += n_loss
            if len(done) >= 1000:
                yield _digest_rows(schema, done)
                done = []
        yield _digest_rows(schema, [*done, *([] if first else [current])])

    return ordered.mapInArrow(run, schema)


def _digest_rows(schema: StructType, done: list[dict]) -> pa.RecordBatch:
    return batch(schema, [d["id"] for d in done], [d["turns"] for d in done], [d["all"].hexdigest() for d in done],
                 [d["loss_chars"] for d in done], [d["loss"].hexdigest() for d in done], [d["chars"] for d in done],
                 [d["n"] for d in done], [d["n_loss"] for d in done])
