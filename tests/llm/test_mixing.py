"""Training mixes against plain apportionment, and their picks against the texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from heapq import heapify, heapreplace

import pytest

from runcube.llm import mixing

DOCS = "doc_id long, source string, text string, size int, target string"


def plain_targets(sizes: dict, weights: tuple, words: float, repeats: int) -> dict:
    """Share by weight, stop full sources, share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets, left = {}, words * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in targets]
        unit = left / sum(weight[s] for s in open_) if open_ else 0
        full = [s for s in open_ if unit * weight[s] > repeats * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: repeats * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)


def plain_seats(groups: list[tuple], total: int) -> dict:
    """One seat after another to the greatest share / (2 * seats + 1)."""
    seats = {g: 0 for g, *_ in groups}
    queue = [(-share if most else 0, g, share, most) for g, share, most in groups]
    heapify(queue)
    for _ in range(min(total, sum(most for *_, most in groups))):
        _, g, share, most = queue[0]
        seats[g] += 1
        heapreplace(queue, (-share / (2 * seats[g] + 1) if seats[g] < most else 0, g, share, most))
    return seats


@pytest.mark.parametrize("seed", range(4))
def test_seats_equal_one_by_one_dealing(spark, seed):
    rng = random.Random(seed)
    pools = {f"p{k}": [(g, rng.random() ** 4 * 100 + 0.001, rng.choice([0, 3, 10 ** 6])) for g in range(rng.randrange(1, 30))]
             for k in range(4)}
    totals = {p: rng.randrange(300) for p in pools}
    rows = [(p, g, share, most, totals[p]) for p in pools for g, share, most in pools[p]]
    got = mixing.apportion(spark.createDataFrame(rows, "pool string, place int, share double, most long, total long"), ["pool"])
    assert {(r.pool, r.place): r.seats for r in got.collect()} == {
        (p, g): n for p in pools for g, n in plain_seats(pools[p], totals[p]).items()}


def sample() -> list[tuple]:
    rng = random.Random(8)
    docs = [(k, rng.choice(["a", "b", "b", "b", "ü", None, ""]), "wörd \t\n" * rng.randrange(300), 1, "x") for k in range(400)]
    return [*docs, (400, "long", "w " * 200_000, 1, "x"), (401, "blank", None, 1, "x"), (402, "blank", " \n", 1, "x"), docs[0], docs[0],
            (None, "a", "w w", 1, "x")]


@pytest.mark.parametrize("options", [{}, {"block_words": 7, "shards": 5}, {"weights": (1,), "words": 2.0}, {"words": 0.3, "repeats": 1}])
def test_mix_meets_its_targets(spark, options):
    docs, rules = sample(), {"weights": (5, 2, 1), "words": 1.5, "repeats": 2, "block_words": 64} | options
    sizes = defaultdict(int)
    for _, source, text, *_ in docs:
        sizes[source] += len(re.findall("[^\x20\x09-\x0D]+", text or ""))
    wanted = plain_targets(sizes, rules["weights"], rules["words"], rules["repeats"])
    frame = spark.createDataFrame(docs, DOCS)
    got, taken = mixing.mix(frame, **options).collect(), defaultdict(int)
    assert len(got) == len(docs)
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
        times = [0] * r.size
        for p in r.picks:
            for w in range(p.first, p.first + p.words):
                times[w] += p.times
        assert sum(times) == r.taken and max(times, default=0) <= rules["repeats"]
    assert all(abs(taken[s] - wanted[s]) <= 2 * rules["block_words"] for s in sizes)
    again = mixing.mix(frame.repartition(7), **options).collect()
    key = lambda r: (r.doc_id or -1, r.taken, repr(r.picks))
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], DOCS)).collect() == []
