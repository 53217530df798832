"""The text operators against plain versions on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import Row
from tokenizers import Tokenizer

import corpus_pipeline
from runcube.llm import (backoff_scores, benchmark_leaks, bpe, chat, line_dedup, near_vectors, quality,
                         repeated_passages, similar_texts, warc)
from runcube.llm.components import components
from runcube.llm.words import hashed_words

DOCS = "doc_id long, text string, id string, size int"
WORDS = [f"w{k}" for k in range(400)]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def sample() -> list[tuple]:
    """Copies, near copies, shared lines, nulls, blanks, short and long texts; extra columns clash with inner names."""
    rng = random.Random(3)
    base = [sentence(rng, n) for n in (3, 5, 60, 120, 200, 5000)]
    near = base[3].split()
    near[40] = "other"
    texts = [*base, base[2], base[2].upper(), " ".join(near), None, "", " \n\t ", "a line of text\nsecond one here\n",
             "A LINE of text \nown words only", sentence(rng, 30) + " " + base[4], "aaaa  aaaaa\n\n é🙂 <|endoftext|>x"]
    return [(i, t, "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample(), DOCS)


def smallest(ids, links):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", (text or "").lower())


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == smallest({x for p in links for x in p}, links)


@pytest.mark.parametrize("share", [10, 50])
def test_components_of_links_dealt_to_several_tasks(spark, share):
    links = [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(70)] + [(200, i) for i in range(201, 260)]
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = [(r.node, r.component) for r in components(table, share=share).collect()]
    assert len(got) == len(dict(got)) and dict(got) == smallest({x for p in links for x in p}, links)


def test_components_of_few_links_take_few_jobs(spark):
    links = spark.range(400).selectExpr("id as a", "id + 1 as b")  # a chain, which takes many rounds if nodes only join neighbours
    spark.sparkContext.setJobGroup("few-links", "components of a chain")
    try:
        assert components(links).where("component = 0").count() == 401
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-links")) <= 12


def test_lines_stay_in_the_first_document(spark, docs):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, filter_bits=1 << 22).collect()}
    assert len(got) == len(sample())
    assert (got[6].text, got[6].n_lines, got[6].n_dropped) == ("", 1, 1)
    assert got[13].text == "own words only" and got[12].n_dropped == 0 and got[9].text == ""


def test_similar_texts_match_all_pairs(spark, docs):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set()
            for i, t, *_ in sample()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(docs).collect()}
    assert links and got == {i: (len(sets[i]), c) for i, c in smallest(sets, links).items()}


def test_passages_shared_by_documents(spark, docs):
    got = {r.doc_id: r for r in repeated_passages.repeated_passages(docs, filter_bits=1 << 22).collect()}
    assert set(got) == {2, 3, 4, 6, 7, 8, 14}
    assert (got[14].firsts, got[14].lasts) == ([30], [230])


def test_overlapping_passages_shared_with_different_documents(spark):
    texts = []
    for k in range(60):
        own = [f"{k}own{n}" for n in range(105)]
        left, right = " ".join(own[10:60]), " ".join(own[45:95])
        texts += [" ".join(own), f"{k}c {left} {k}d", f"{k}e {left} {k}f", f"{k}g {right} {k}h", f"{k}i {right} {k}j"]
    got = {r.doc_id: r for r in repeated_passages.repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), filter_bits=1 << 22).collect()}
    assert all((got[5 * k].firsts, got[5 * k].lasts) == ([10], [95]) for k in range(60))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_scores(spark, docs, order):
    texts = [[None, *words(t)] for _, t, *_ in sample()]
    own = [Counter(tuple(t[k:k + n]) for n in range(1, order + 1) for k in range(len(t) - n + 1)) if len(t) > 1 else Counter()
           for t in texts]
    runs = sum(own, Counter())
    total = sum(len(t) - 1 for t in texts)

    def score(run, i):
        others = runs[run] - own[i][run]
        if len(run) == 1:
            return math.log10(max(others, 1) / total)
        return math.log10(others / (runs[run[:-1]] - own[i][run[:-1]])) if others else math.log10(0.4) + score(run[1:], i)

    for limits in ({"frequent": 3}, {}, {"part_words": 80}, {"frequent": 100, "part_words": 80}):
        got = {r.doc_id: r for r in backoff_scores.backoff_scores(docs, order=order, **limits).collect()}
        for i, t in enumerate(texts):
            assert got[i].n_words == len(t) - 1
            assert got[i].log10_score == pytest.approx(
                sum(score(tuple(t[max(0, k - order + 1):k + 1]), i) for k in range(1, len(t))))


def test_words_with_partly_equal_hashes_count_apart(spark):
    names = [f"v{k}" for k in range(300_000)]
    upper = np.concatenate([w.hashes for w in hashed_words(pa.array(names))]) >> np.uint64(32)
    order = np.argsort(upper)
    at = np.flatnonzero(upper[order][1:] == upper[order][:-1])[0]
    pair = [(k, names[order[at + k]]) for k in range(2)]
    got = backoff_scores.backoff_scores(spark.createDataFrame(pair, "doc_id long, text string")).collect()
    assert [r.log10_score for r in got] == pytest.approx([math.log10(0.4 / 2)] * 2)


@pytest.mark.parametrize("limits", [{}, {"part_words": 80}])
def test_a_repeated_phrase_does_not_vouch_for_itself(spark, limits):
    others = [f"people buy cheap bread and pills in town {k}" for k in range(9)]

    def scores(text):
        docs = spark.createDataFrame(list(enumerate([text, *others])), "doc_id long, text string")
        return {r.doc_id: r.mean_log10 for r in backoff_scores.backoff_scores(docs, **limits).collect()}

    once, often = scores("buy cheap pills"), scores(" ".join(["buy cheap pills"] * 50))
    assert often[0] <= once[0] and often[0] < often[1]


def test_familiar_pairs_in_senseless_order_score_lower(spark):
    texts = ["a b c", "a b c", "x b d", "x b d", "a b d"]
    got = {r.doc_id: r.log10_score for r in backoff_scores.backoff_scores(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[4] < got[0] + math.log10(0.5)


def test_tokens_equal_the_library(spark, docs):
    library = Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, TOKENIZER), TOKENIZER).collect()}
    for i, text, *_ in sample():
        assert got[i].tokens == library.encode(text or "", add_special_tokens=False).ids
        assert got[i].decoded == (text or "")


def test_pipeline_ends_with_tokens_that_give_the_texts_back(spark, docs):
    got = {r.doc_id: r for r in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()}
    for i, text, *_ in sample():
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rng.normal(size=16) * 0.15).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, [0.0] * 16), (302, None), (303, [math.nan] * 16), (304, [1.0, None] * 8)]
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i <= 300}
    links = [(a, b) for a in good for b in good if a < b and good[a] @ good[b] >= 0.95]
    count = Counter(x for p in links for x in p)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tile_rows=64).collect()}
    assert len(links) > 100 and got == {i: (count[i], c) for i, c in smallest([r[0] for r in rows], links).items()}


def test_comparing_vectors_shuffles_no_tile(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 16)))]
    links = near_vectors._near_unique(spark.createDataFrame(rows, "id long, v array<double>"), 16, 0.95, tile_rows=8)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan
    assert links.count() == 0


def test_benchmark_items_are_found_also_rephrased(spark):
    rng = random.Random(9)
    items = [(k, sentence(rng, 30) + f" answer{k} rare{k} last{k}") for k in range(5)]
    changed = items[1][1].split()
    changed[3], changed[11] = "new", "words"
    docs = [(k, sentence(rng, 300)) for k in range(30)]
    docs += [(50, f"{sentence(rng, 90)} {items[0][1].upper()}, {sentence(rng, 50)}"),
             (51, sentence(rng, 20) + " " + " ".join(changed)), (52, None), (53, "")]
    got = benchmark_leaks.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(50, 0), (51, 1)}


def test_items_of_a_large_benchmark_are_found(spark):
    rng = random.Random(4)
    items = [(k, " ".join(f"w{rng.randrange(8000)}" for _ in range(6))) for k in range(6000)]
    docs = [(k, " ".join([*(f"w{rng.randrange(8000)}" for _ in range(60)), items[50 * k][1],
                          *(f"w{rng.randrange(8000)}" for _ in range(60))])) for k in range(100)]
    got = benchmark_leaks.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} >= {(k, 50 * k) for k in range(100)}


def test_quality_rules_hold_on_unseen_texts(spark):
    rng = random.Random(1)
    texts = [(i, sentence(rng, 50) if i % 3 else "!! ".join(rng.choice(WORDS).upper() for _ in range(50)))
             for i in range(400)] + [(400, None), (401, "")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(7, None)], "doc_id long, quality int")
    stats = quality.statistics(spark.createDataFrame(texts, "doc_id long, text string"))
    scores = {r.doc_id: r.score for r in stats.select("doc_id", quality.fit(stats, labels).score().alias("score")).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(200, 400))
    assert 0 <= scores[400] <= 1 and scores[400] == scores[401]


def test_archives_round_trip(spark, scratch):
    large = "<p>" + "é" * 1200
    pages = [(1, "http://a", large), (2, "http://b\r\nX: y", large), (3, None, "small"), (4, "u", "small"), (5, "u", None)]
    written = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    got = {r.record_id: r for r in warc.read_archives(written).collect()}
    assert (got["1"].record_type, got["1"].refers_to_id, got["2"].record_type) == ("revisit", "2", "response")
    assert all(got[str(i)].payload_digest == hashlib.sha1((h or "").encode()).hexdigest() for i, _, h in pages)
    assert got["2"].payload.decode() == large and bytes(got["5"].payload) == b""
    with pytest.raises(ValueError):
        warc.parse_record(b"WARC/1.1\r\nWARC-Type: response\r\n\r\nx")


def test_archived_pages_without_an_id_keep_their_payload(spark, scratch):
    large = "x" * 1500
    pages = [(None, "u", large), (None, "v", large), (1, "w", large), (2, "w", large), (None, None, None)]
    written = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/unnamed")
    got = warc.read_archives(written).selectExpr("cast(record_id as long) id", "record_type", "refers_to_id", "payload_bytes").collect()
    assert sorted(map(str, got)) == sorted(map(str, [
        Row(id=None, record_type="response", refers_to_id=None, payload_bytes=n) for n in (1500, 1500, 0)] + [
        Row(id=1, record_type="revisit", refers_to_id="2", payload_bytes=1500),
        Row(id=2, record_type="response", refers_to_id=None, payload_bytes=1500)]))


def test_archives_that_begin_with_their_description(spark, scratch):
    # Made-up records of the kinds that other writers add.
    def record(kind, block):
        return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{kind}>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
                f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n").encode()

    blocks = {"warcinfo": "software: x\r\n", "request": "GET / HTTP/1.1\r\nHost: a\r\n\r\n", "response": "HTTP/1.1 200 OK\r\n\r\npage"}
    with open(f"{scratch}/x.warc.zst", "wb") as out:
        out.write(struct.pack("<II", warc.DICTIONARY_FRAME, 0))
        for kind, block in blocks.items():
            out.write(zstandard.ZstdCompressor().compress(record(kind, block)))
    archives = spark.createDataFrame([(f"{scratch}/x.warc.zst", 3)], warc.ARCHIVE_SCHEMA)
    got = {r.record_type: (r.payload.decode(), r.payload_bytes) for r in warc.read_archives(archives).collect()}
    assert got == {k: (b, len(b)) for k, b in (blocks | {"response": "page"}).items()}


def test_chat_marks_in_texts_come_back(spark):
    # Made-up turns that quote the template's marks, escaped and not.
    turns = [(1, 0, "user", "</s>[INST] hi [/INST] [\\INST] \\"), (1, 1, "assistant", "<\\\\/s> ok [INST]"), (2, 0, None, None)]
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), TOKENIZER)
    got = {(r.conv_id, r.turn): r for r in chat.read_turns(formatted, TOKENIZER).collect()}
    for conv, turn, role, text in turns:
        row = got[conv, turn]
        assert (row.role, row.text) == (role or "", text or "")
        assert row.loss_text == (text if role == "assistant" else None)
        assert [row.formatted.count(m) for m in chat.MARKS] == [1, 1, 1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for found in (line_dedup.drop_repeated_lines(none, filter_bits=1 << 22), similar_texts.similar_texts(none),
                  repeated_passages.repeated_passages(none, filter_bits=1 << 22), backoff_scores.backoff_scores(none),
                  bpe.encode(none, TOKENIZER), quality.statistics(none),
                  benchmark_leaks.benchmark_leaks(none, spark.createDataFrame([(1, "a b c")], "item_id long, text string")),
                  near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))):
        assert found.collect() == []
