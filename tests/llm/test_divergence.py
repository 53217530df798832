"""Word differences between sources against sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from runcube.llm import divergence

DOCS = "doc_id long, lang string, source string, text string, term string, value int"


def plain(docs: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in docs:
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        seen[lang or ""].update(set(found))
    out = set()
    for lang in seen:
        terms = [t for t, n in seen[lang].items() if n >= min_docs]
        own = {s: {t: counts[lang, s][t] for t in terms} for l, s in counts if l == lang}
        own[None] = {t: sum(c[t] for c in own.values()) for t in terms}
        p = {s: {t: 1 + 10 ** 9 * (c[t] + 2) // (sum(c.values()) + 2 * len(terms)) for t in terms} for s, c in own.items()}
        far = lambda a, b, t: (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])
        for s in own.keys() - {None}:
            pairs = [(-sum(far(s, o, t) for t in terms), o) for o in own if o not in (s, None)]
            words = [(-far(s, None, t), t) for t in terms if own[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out |= {(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("min_docs, size", [(10, 3000), (1, 3000), (10, 12)])
def test_differences_equal_sums_over_all_terms(spark, min_docs, size):
    rng = random.Random(2)
    words = [f"Wörd{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676)}" for k in range(2500)]
    docs = [(k, rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "ü", None]),
             " ".join(words[int(2500 * rng.random() ** 3)] for _ in range(rng.randrange(40))) + "_x1 y", "t", 1)
            for k in range(size)]
    docs += [(-1, "en", "blank", None, "t", 1), (-2, "one", "only", "", "t", 1), (-3, "en", "a", "b" * 100_000, "t", 1), docs[0]]
    got = divergence.source_divergence(spark.createDataFrame(docs, DOCS), min_docs=min_docs).collect()
    assert {tuple(r) for r in got} == plain(docs, min_docs, 10) and len(got) == len({tuple(r) for r in got})


def test_counts_beyond_64_bits(spark):
    import numpy as np
    counts = np.array([0, 5, 7 * 10 ** 12])
    assert divergence._weights(counts, 9 * 10 ** 12, 10 ** 6).tolist() == [
        1 + 10 ** 9 * (int(c) + 2) // (9 * 10 ** 12 + 2 * 10 ** 6) for c in counts]


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []
