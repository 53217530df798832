"""Large groups of near copies around the threshold against all pairs."""

from __future__ import annotations

import random

import pytest

from runcube.llm import similar_texts


@pytest.mark.parametrize("seed, percent", [(1, 75), (2, 75), (3, 50)])
def test_groups_equal_all_pairs(spark, seed, percent):
    rng = random.Random(seed)
    docs = []
    for _ in range(12):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(40, 160))]
        for _ in range(rng.randrange(5, 60)):
            if rng.random() < 0.2:  # drift away, so that ends of a chain of copies don't link
                words = [w if rng.random() > 0.02 else f"w{rng.randrange(10 ** 6)}" for w in words]
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.04]) else "x" for w in words]
            docs.append((len(docs), " ".join(copy[rng.randrange(6):])))
    rng.shuffle(docs)
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in docs}
    found = {i: i for i in sets}

    def root(i):
        while found[i] != i:
            i = found[i]
        return i

    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        found[b] = a
    got = similar_texts.similar_texts(spark.createDataFrame(docs, "doc_id long, text string"), percent=percent).collect()
    assert len(links) > 300 and {r.doc_id: r.component_id for r in got} == {i: root(i) for i in sets}
