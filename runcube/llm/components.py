"""Connected components of a link table, by repeated contraction.

In each round every task first replaces its share of the links by stars: each
node linked to the one of its nodes reachable there that comes first in a fixed
random order. Then every node joins the neighbour (or itself) that comes first
in that order, links are rewritten to the nodes joined, and links inside a node
vanish. The link table shrinks by a constant share each round, whatever the
shape of the components; links that fit one share are done after one round.
Links and labels stay in distributed tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcube.llm.staging import batch, staged

SHARE_LINKS = 1 << 20
STAR_SCHEMA = "node long, into long"


def components(links: DataFrame, share: int = SHARE_LINKS) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    A task holds about ``share`` links at once.
    """
    left = staged(_normal(links), "links")
    steps = []
    while count := left.count():
        stars = staged(_stars(left, -(-count // share), share), "stars")
        if count <= share:  # one task held all links, so its stars are whole components
            steps.append(stars)
            break
        both = stars.unionByName(stars.select(F.col("into").alias("node"), F.col("node").alias("into")))
        first = F.min(F.struct(F.xxhash64("into").alias("place"), "into"))["into"]
        joined = staged(both.groupBy("node").agg(first.alias("into")), "joined")
        steps.append(joined)
        into = lambda end: joined.select(F.col("node").alias(end), F.col("into").alias(f"{end}_into"))
        ends = stars.select(F.col("node").alias("a"), F.col("into").alias("b"))
        left = staged(_normal(ends.join(into("a"), "a").join(into("b"), "b")
                              .select(F.col("a_into").alias("a"), F.col("b_into").alias("b"))), "links")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    for step in reversed(steps):
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"))
        found = step.join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    found = staged(found, "roots") if steps else found
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")


def _normal(links: DataFrame) -> DataFrame:
    return (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _stars(links: DataFrame, tasks: int, share: int) -> DataFrame:
    """Each node of ``share`` links at a time with the first node that these links reach from it, itself included."""
    schema = STAR_SCHEMA

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for b in batches:
            held.append([c.to_numpy() for c in b.columns])
            rows += b.num_rows
            if rows >= share:
                yield batch(schema, *_reached(*map(np.concatenate, zip(*held, strict=True))))
                held, rows = [], 0
        if rows:
            yield batch(schema, *_reached(*map(np.concatenate, zip(*held, strict=True))))

    return links.select("a", "b", F.xxhash64("a"), F.xxhash64("b")).coalesce(tasks).mapInArrow(run, schema)


def _reached(a: np.ndarray, b: np.ndarray, place_a: np.ndarray, place_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of some links, and for each the node with the first place that it reaches."""
    nodes, firsts, ends = np.unique(np.concatenate([a, b]), return_index=True, return_inverse=True)
    order = np.lexsort((nodes, np.concatenate([place_a, place_b])[firsts]))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    x, y = np.split(rank[ends], 2)
    root = np.arange(len(order))
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != (further := root[root])).any():
            root = further
        x, y = root[x], root[y]
        apart = x != y
        x, y = x[apart], y[apart]
    return nodes[order], nodes[order][root]
