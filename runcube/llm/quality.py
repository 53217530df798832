"""A text quality classifier made of short rules.

Shallow trees are grown over statistics of each text; every path from a root
becomes a rule, a conjunction of comparisons. A logistic model with a lasso
penalty keeps few of them, and the model is a Spark column expression over the
statistics, so scoring needs nothing but the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from runcube.llm.staging import batch, staged
from runcube.llm.words import hashed_words, ngram_hashes

STATISTICS = ["log_words", "word_bytes", "words_per_line", "upper_share", "digit_share", "mark_share",
              "symbol_share", "distinct_share", "top_word_share", "repeated_triples"]
_CONDITION = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-\d.eE+]+)\)$")


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``STATISTICS`` of each whole text; all are 0 for null and empty ones."""
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = StructType([rows.schema.fields[0], *(StructField(s, DoubleType()) for s in STATISTICS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in hashed_words(b.column(1)):
                yield batch(schema, b.column(0).slice(w.first_row, w.rows), *_statistics(w))

    return rows.mapInArrow(run, schema)


def _statistics(w) -> list[np.ndarray]:
    words = np.diff(w.bounds)
    row = w.row_of_word()
    many = np.maximum(words, 1)
    size = w.ends - w.starts
    kinds = np.zeros(256, dtype=np.int64)
    kinds[97:123], kinds[65:91], kinds[48:58] = 1, 2, 3
    kinds[[ord(c) for c in "!?|"]], kinds[[ord(c) for c in "#$%&*+<=>@[\\]^_`{}~/"]], kinds[10] = 4, 5, 6
    edges = np.append(w.starts, len(w.data))[w.bounds]
    edges[0] = 0
    counts = np.stack([np.diff(np.append(0, np.cumsum(kinds[w.data] == k))[edges]) for k in range(1, 7)])
    letters = np.maximum(counts[0] + counts[1], 1)
    held = np.maximum(np.bincount(row, size, w.rows), 1)
    keys = np.sort((w.hashes >> np.uint64(24)) | (row.astype(np.uint64) << np.uint64(40)))
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    times, owner = np.diff(np.append(firsts, len(keys))), (keys[firsts] >> np.uint64(40)).astype(np.int64)
    top = np.zeros(w.rows)
    np.maximum.at(top, owner, times)
    triples = ngram_hashes(w.hashes, 3)
    inside = row[:len(triples)] == row[2:] if len(triples) else np.zeros(0, bool)
    triple_row = row[:len(triples)][inside]
    distinct = np.unique((triples[inside] >> np.uint64(24)) | (triple_row.astype(np.uint64) << np.uint64(40)))
    n_triples = np.bincount(triple_row, minlength=w.rows)
    n_distinct = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=w.rows)
    return [np.log1p(words), held / many * (words > 0), words / (counts[5] + 1), counts[1] / letters, counts[2] / held,
            counts[3] / many, counts[4] / many, np.bincount(owner, minlength=w.rows) / many, top / many,
            (n_triples - n_distinct) / np.maximum(n_triples, 1)]


@dataclass(frozen=True)
class RuleModel:
    """``rules``: conjunctions of (statistic, "<=" or ">", value), each with its weight."""

    rules: list[tuple[tuple[tuple[str, str, float], ...], float]]
    bias: float

    def score(self) -> Column:
        """The probability of label 1, as an expression over the statistics."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _holds(rule: tuple[tuple[str, str, float], ...]) -> Column:
    found = F.lit(True)
    for name, sign, value in rule:
        found = found & (F.col(name) <= value if sign == "<=" else F.col(name) > value)
    return found


def tree_rules(described: str) -> list[tuple[tuple[str, str, float], ...]]:
    """Every path of the printed trees, without repeats, in a fixed order."""
    rules, path = set(), []
    for line in described.splitlines():
        if found := _CONDITION.match(line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(found[3])], found[4], float(found[5])))]
            rules.add(tuple(sorted({c for _, c in path})))
        elif line.lstrip().startswith("Tree "):
            path = []
    return sorted(rules)


def fit(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
        max_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.0001) -> RuleModel:
    """Learn from about ``max_rows`` labelled rows, taken by a hash of the id.

    ``label_col`` is 1 or 0; other labels are ignored. With labels of one kind
    only, every text gets that label's probability, with none 0.5.
    """
    named = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        id_col, F.col(label_col).cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, named.count()))
    taken = named.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < round(share * 1_000_000))
    rows = staged(VectorAssembler(inputCols=STATISTICS, outputCol="features")
                  .transform(stats.join(taken, id_col)).select("label", "features", *STATISTICS).coalesce(8), "labelled")
    kinds = [r[0] for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return RuleModel([], {(): 0.0, (0.0,): -5.0, (1.0,): 5.0}[tuple(kinds)])
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(rows)
    rules = tree_rules(forest.toDebugString)
    held = rows.select("label", F.array(*(_holds(r).cast("double") for r in rules)).alias("held"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        held.select("label", array_to_vector("held").alias("features")))
    return RuleModel([(r, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w], float(lasso.intercept))
