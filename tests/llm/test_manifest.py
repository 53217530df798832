"""Merkle manifests against a plain tree built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from runcube.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, path string, tree int"


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, per leaf, the joined siblings before and after it on each level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place // 16 * 16
            proofs[k].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 16])))
            at[k] = place // 16
        nodes = [digest(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], proofs


def rows(sizes: dict) -> list[tuple]:
    out = []
    for source, n in sizes.items():
        out += [(len(out) + k, source, "en" if k % 3 else None, k, None if k % 7 == 1 else f"Téxt {k} 🙂", "x", 1) for k in range(n)]
    return out


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_a_plain_tree(spark, levels):
    docs = rows({None: 17, "": 1, "a": 256, "b": 257, "é": 5, "c": 4200 if levels == 3 else 300})
    docs += [(None, "a", None, None, None, "x", 1), docs[20], (docs[20][0], "a", None, None, "other", "x", 1)]
    frame = spark.createDataFrame(docs, DOCS)
    later = F.when(F.col("doc_id") % 5 == 0, manifest.leaf(text=F.lower("text"))).otherwise(manifest.leaf())
    got = manifest.manifest(frame, later, levels).withColumn("folded", manifest.fold(F.col("found"), F.col("path"))).collect()
    by_source = {}
    for row in docs:
        by_source.setdefault(row[1], []).append((-1 if row[0] is None else row[0], plain_leaf(row)))
    trees = {s: plain_tree([leaf for _, leaf in sorted(by_source[s])]) for s in by_source}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, upper = plain_tree([trees[s][0] for s in order])
    expected = sorted((s or "", leaf, trees[s][0], root, trees[s][1][k] + upper[order.index(s)])
                      for s in trees for k, (_, leaf) in enumerate(sorted(by_source[s])))
    assert expected == sorted((r.source or "", r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in got)
    for r in got:
        assert (r.folded == r.root) == (r.found == r.leaf)
    assert 0 < sum(r.found != r.leaf for r in got) < len(got)


def test_one_row_and_none(spark):
    only = rows({"a": 1})
    got = manifest.manifest(spark.createDataFrame(only, DOCS)).collect()
    assert [(r.leaf, r.subroot, r.root, r.path) for r in got] == [(plain_leaf(only[0]),) * 3 + ([],)]
    assert manifest.manifest(spark.createDataFrame([], DOCS)).collect() == []
