"""Groups of texts whose shingle sets reach a Jaccard similarity, found exactly.

A set is kept as hashes in one global order, rarer shingles first. Two sets
that reach the threshold share a shingle among their first ones (the prefix),
so an index from prefix shingle to sets holds every pair that can link.

Very similar sets are found first and grouped: they share most of their
smallest hashes, so in the list of each of these a set is compared with one
neighbour, in another random order per list, which soon links a large group.
Long lists are cut into random pieces.

One set answers for its group: every other member is compared with it once,
which tells how many shingles it has beyond it. All sets enter the index with
those first shingles that another set may have. A list whose sets are all in one
group is skipped; in other lists pairs are left out whose sizes differ too much
or whose remaining shingles are too few. What is left are pairs of groups. Most
of them are ruled out by what their two sets can share at most, going by small
bitmaps, and what the members have beyond these. The others' two sets are
compared; a link joins their groups. Only members of groups that may still link
meet, in lists of the larger group, and are compared in full if their bitmaps allow.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcube.llm.components import components
from runcube.llm.seen_twice import MARKS_SCHEMA, marks, maybe_repeated, twice_filter
from runcube.llm.staging import batch, staged
from runcube.llm.words import hashed_words, mix, ranges, shingle_rows
from runcube.session import run_dir

SET_SCHEMA = "id long, size int, signature binary, tokens binary, marks binary"
INDEX_SCHEMA = "entry long, id long, part long, size int"
PLACE_BITS = 20
PAIR_SCHEMA = "a long, b long"
SHARED_SCHEMA = "a long, b long, size_a long, size_b long, shared long"
TOKEN_BYTES = 5
MARK_BITS = 1024
SKETCH_SCHEMA = "token long, piece long, id long"
SKETCH_TOKENS = 8
PIECE_ROWS = 512
COMMON_SAMPLE = 16
COMMON_LIMIT = 1 << 18
PAIRS_AT_ONCE = 1 << 21


def pack(hashes: np.ndarray) -> bytes:
    """The upper 40 bits of each hash."""
    return (hashes >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def unpack(data: bytes, count: int | None = None) -> np.ndarray:
    rows = np.frombuffer(data, dtype=np.uint8).reshape(-1, TOKEN_BYTES)[:count]
    out = np.zeros((len(rows), 8), dtype=np.uint8)
    out[:, :TOKEN_BYTES] = rows
    return out.view("<u8").ravel().astype(np.int64)


def _marks(hashes: np.ndarray) -> bytes:
    """One bit per residue of the packed hashes: whether an odd number of them has it."""
    residues = ((hashes >> np.uint64(24)) % np.uint64(MARK_BITS)).astype(np.int64)
    return np.packbits(np.bincount(residues, minlength=MARK_BITS).astype(np.uint8) & 1).tobytes()


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  words: int = 5, percent: int = 75, filter_bits: int = 1 << 27) -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles`` and ``component_id``.

    A text's set holds its distinct runs of ``words`` words, or its whole word
    sequence if that is shorter. Texts link when 100 * |intersection| >=
    ``percent`` * |union|; ``component_id`` is the smallest id reachable by
    links. Texts without words link with nothing, rows without an id neither.
    Rows sharing an id and a text are one text. Other columns are ignored. The
    filter that finds shingles of a single text takes ``filter_bits``; more
    shingles than it can tell apart only lengthen the index.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    common, times = _common_shingles(rows, words)
    sets = _stored_by_id(_sets(rows, words, common))
    kinds = staged(sets.where("size > 0 and id is not null").groupBy("signature").agg(F.min("id").alias("id")), "kinds")
    # By id alone, as the sets are stored: a second key would have them all shuffled.
    unique = sets.where("size > 0").join(kinds.select("id"), "id", "left_semi")
    shuffled = Window.partitionBy("token", "piece").orderBy(F.xxhash64("id", "token"), "id")
    neighbours = _sketch(unique, common, times).select("id", F.lag("id").over(shuffled).alias("other")).where("id <> other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    close = _confirmed(neighbours, sets, percent)
    parts = staged(components(close).select(F.col("node").alias("id"), F.col("component").alias("part")), "groups")
    grouped = unique.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
    members = staged(_members(grouped, sets), "group-members")
    near, unsure = _near_groups(grouped, members, sets, percent, filter_bits)
    invited = staged(_invited(grouped, members, unsure, percent), "invited-sets")  # whole sets join only where they are stored
    meeting = _across_groups(_index(sets.where("size > 0").join(invited, "id"), percent), percent, "id").distinct()
    rest = _confirmed(meeting, sets, percent)
    labels = components(close.unionByName(near).unionByName(rest)).withColumnRenamed("node", "id")
    of_kind = kinds.join(labels, "id", "left").select("signature", F.coalesce("component", "id").alias("component"))
    return sets.select("id", "size", "signature").join(of_kind, "signature", "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def _stored_by_id(sets: DataFrame) -> DataFrame:
    """Store the sets in buckets of their id, so that joins on it read them in place."""
    spark = sets.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"text_sets_{uuid.uuid4().hex}"
    (sets.repartition(buckets, "id").write.bucketBy(buckets, "id").format("parquet")
     .option("path", run_dir(spark, "text-sets")).saveAsTable(name))
    return spark.table(name)


def _distinct(texts: pa.Array, words: int, common: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, bounds, hashes): each row's distinct shingles, common ones last."""
    for chunk in hashed_words(texts):
        rows, found = shingle_rows(chunk, words)
        late = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found if len(common) \
            else np.zeros(len(found), dtype=bool)
        order = np.lexsort((found, late, rows))
        rows, found = rows[order], found[order]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
        rows, found = rows[new], found[new]
        yield chunk.first_row, chunk.rows, np.searchsorted(rows, np.arange(chunk.rows + 1)), found


def _sets(rows: DataFrame, words: int, common: np.ndarray) -> DataFrame:
    common = rows.sparkSession.sparkContext.broadcast(common)
    schema = SET_SCHEMA

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, count, bounds, found in _distinct(b.column(1), words, common.value):
                own = [found[lo:hi] for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
                yield batch(schema, b.column(0).slice(first, count), np.diff(bounds),
                            [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in own],
                            [pack(x) for x in own], [_marks(x) for x in own])

    return rows.mapInArrow(run, schema)


def _common_shingles(rows: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of shingles that several of one in ``COMMON_SAMPLE`` documents share, and how many do.

    They only come last in the global order, which keeps index lists short; any
    choice gives the same groups. At most ``COMMON_LIMIT`` are taken.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, _, _, found in _distinct(b.column(0), words, np.zeros(0, np.uint64)):
                seen, times = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(times)], names=["token", "n"])

    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(COMMON_SAMPLE)) == 0).select("text")
    shared = (sample.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).where("n >= 3")
              .orderBy(F.desc("n"), "token").limit(COMMON_LIMIT).toArrow())
    tokens, times = shared.column(0).to_numpy().astype(np.int64).view(np.uint64), shared.column(1).to_numpy()
    order = np.argsort(tokens)
    return tokens[order], times[order]


def _sketch(sets: DataFrame, common: np.ndarray, times: np.ndarray) -> DataFrame:
    """The ``SKETCH_TOKENS`` smallest hashes of each set.

    ``piece`` deals the sets of a common hash at random to pieces of about ``PIECE_ROWS``.
    """
    sent = sets.sparkSession.sparkContext.broadcast(
        ((common >> np.uint64(24)).astype(np.int64), 1 + times * COMMON_SAMPLE // PIECE_ROWS))
    schema = SKETCH_SCHEMA

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, pieces = sent.value
        for b in batches:
            if not b.num_rows:
                continue
            least = [np.sort(unpack(t.as_buffer()))[:SKETCH_TOKENS] for t in b.column(1)]
            tokens, ids = np.concatenate(least), np.repeat(b.column(0).to_numpy(), [len(x) for x in least])
            piece = np.zeros(len(tokens), dtype=np.int64)
            if len(names):
                at = np.minimum(np.searchsorted(names, tokens), len(names) - 1)
                own = np.where(names[at] == tokens, pieces[at], 1).astype(np.uint64)
                piece = (mix(ids.view(np.uint64) ^ mix(tokens)) % own).astype(np.int64)
            yield batch(schema, tokens, piece, ids)

    return sets.select("id", "tokens").mapInArrow(run, schema)


def _members(grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """Every other set of a group with the number of its shingles ``beyond`` those of the set that answers for it."""
    members = grouped.where("id <> part").select(F.col("part").alias("a"), F.col("id").alias("b"))
    pieces = members.groupBy("a").agg(F.ceil(F.count("*") / PIECE_ROWS).alias("pieces"))
    dealt = members.join(pieces, "a").select("a", "b", F.pmod(F.xxhash64("b"), "pieces").alias("piece"))
    return _compared(dealt, sets).select(F.col("a").alias("part"), F.col("b").alias("id"), F.col("size_b").alias("size"),
                                         (F.col("size_b") - F.col("shared")).alias("beyond")).distinct()


def _near_groups(grouped: DataFrame, members: DataFrame, sets: DataFrame, percent: int,
                 filter_bits: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (``a``, ``b``) of groups, named by the set that answers for each: those whose sets link, and those
    that aren't joined by such links, but may have other members that link.

    A shingle that two members share is one that their groups' sets share, or
    one that a member has beyond its group's.
    """
    beyond = members.groupBy(F.col("part").alias("id")).agg(
        F.max("beyond").alias("beyond"), F.min("size").alias("least"), F.count("*").alias("others"))
    heads = grouped.where("id = part").select("id", "size", "marks").join(beyond, "id", "left").select(
        "id", "size", "marks", F.coalesce("beyond", F.lit(0).cast("long")).alias("beyond"),
        F.least("least", F.col("size").cast("long")).alias("least"), F.coalesce("others", F.lit(0)).alias("others"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield marks(mix(np.concatenate([x for x, _ in _firsts(b.column(0), b.column(1), percent)]).view(np.uint64)), filter_bits)

    twice = twice_filter(grouped.select("size", "tokens").mapInArrow(mark, MARKS_SCHEMA), filter_bits)
    index = _index(grouped.withColumn("pair", F.lit(0).cast("long")), percent, twice, filter_bits)
    heads = staged(heads, "group-sets")
    met = _possible(_across_groups(index, percent, "part").distinct(), heads, percent).withColumn("piece", F.lit(0).cast("long"))
    found = staged(_compared(staged(met, "near-groups"), sets).withColumn("link", _reached(percent)), "compared-groups")
    links = found.where("link").select("a", "b")
    joined = staged(components(links), "joined-groups")
    for end in ("a", "b"):
        of_end = heads.select(F.col("id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("beyond", "least", "others")])
        found = found.join(of_end, end).join(joined.select(F.col("node").alias(end), F.col("component").alias(f"into_{end}")), end, "left")
    most = F.expr("shared + beyond_a + beyond_b")
    apart = F.coalesce("into_a", "a") != F.coalesce("into_b", "b")
    return links, staged(found.where(apart & ((100 + percent) * most >= percent * F.expr("least_a + least_b"))), "unsure-groups")


def _invited(grouped: DataFrame, members: DataFrame, unsure: DataFrame, percent: int) -> DataFrame:
    """Members that may link with a member of another group, in the lists (``pair``) where they meet.

    The smaller group of each ``unsure`` pair visits the lists of the larger one,
    whose members are thus listed once for all visitors. ``part`` tells hosts (1)
    from visitors (0): only a host and a visitor are compared.
    """
    host = F.when(F.col("others_a") > F.col("others_b"), F.col("a")).otherwise(F.col("b"))
    ends = [unsure.select(F.col(a).alias("part"), host.alias("host"),
                          F.expr(f"{100 + percent} * (shared + beyond_{b}) - {percent} * least_{b}").alias("room"))
            for a, b in ("ab", "ba")]
    lists = ends[0].unionByName(ends[1]).groupBy("part", "host").agg(F.max("room").alias("room"))
    able = F.expr(f"room + {100 + percent} * coalesce(beyond, 0) >= {percent} * size")
    return grouped.select("id", "part", "size").join(members.select("id", "beyond"), "id", "left").join(lists, "part").where(
        able).select("id", (F.col("part") == F.col("host")).cast("long").alias("part"), F.xxhash64("host").alias("pair"))


def _firsts(sizes: pa.Array, tokens: pa.Array, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """The first shingles of each set, among which sets that reach the threshold share one, and their number."""
    for size, data in zip(sizes.to_pylist(), tokens, strict=True):
        length = size - (percent * size + 99) // 100 + 1
        yield unpack(data.as_buffer(), length), length


def _index(sets: DataFrame, percent: int, twice: np.ndarray | None = None, filter_bits: int = 0) -> DataFrame:
    """One row per first shingle of each set, without those that ``twice`` knows of one set only.

    ``entry`` holds the shingle and, in its lower bits, the place in the set.
    Sets of another ``pair`` have other lists.
    """
    schema, sent = INDEX_SCHEMA, sets.sparkSession.sparkContext.broadcast(twice)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            firsts, lengths = zip(*_firsts(b.column(2), b.column(3), percent), strict=True)
            tokens, lengths = np.concatenate(firsts), np.array(lengths)
            place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            ids, parts, sizes, pairs = (np.repeat(b.column(k).to_numpy(), lengths) for k in (0, 1, 2, 4))
            own_list = np.where(pairs == 0, np.uint64(0), mix(pairs.view(np.uint64)) >> np.uint64(24)).astype(np.int64)
            entries = (tokens ^ own_list) << PLACE_BITS | np.minimum(place, (1 << PLACE_BITS) - 1)
            kept = np.ones(len(tokens), dtype=bool) if sent.value is None else maybe_repeated(
                mix(tokens.view(np.uint64)), sent.value, filter_bits)
            yield batch(schema, *(c[kept] for c in (entries, ids, parts, sizes)))

    return sets.select("id", "part", "size", "tokens", "pair").mapInArrow(run, schema)


def _across_groups(index: DataFrame, percent: int, of: str) -> DataFrame:
    """Sets in different groups that their index lists don't rule out: pairs of their ``id`` or ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        for b in batches:
            columns = [np.concatenate([h, c.to_numpy().astype(np.int64)]) for h, c in zip(held, b.columns, strict=True)]
            token = columns[0] >> PLACE_BITS
            last = np.searchsorted(token, token[-1]) if len(token) else 0
            held = [c[last:] for c in columns]
            yield from _list_pairs([c[:last] for c in columns], percent, of)
        yield from _list_pairs(held, percent, of)

    token = F.shiftright("entry", PLACE_BITS)
    return index.repartition(token).sortWithinPartitions(token, "size").mapInArrow(run, PAIR_SCHEMA)


def _outside_largest(lists: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Rows that aren't of their list's largest group."""
    order = np.lexsort((part, lists))
    new = np.append(True, (lists[order][1:] != lists[order][:-1]) | (part[order][1:] != part[order][:-1]))
    run, length = np.cumsum(new) - 1, np.diff(np.append(np.flatnonzero(new), len(order)))
    of_list = lists[order][new]
    by_length = np.lexsort((-length, of_list))
    largest = np.zeros(len(length), dtype=bool)
    largest[by_length[np.append(True, of_list[by_length][1:] != of_list[by_length][:-1])]] = True
    out = np.zeros(len(order), dtype=bool)
    out[order] = ~largest[run]
    return np.flatnonzero(out)


def _list_pairs(columns: list[np.ndarray], percent: int, of: str) -> Iterator[pa.RecordBatch]:
    """Pairs from whole lists, sorted by size; each row outside a list's largest group meets those of a fitting size."""
    entry, ids, part, size = columns
    if not len(entry):
        return
    token, place = entry >> PLACE_BITS, entry & ((1 << PLACE_BITS) - 1)
    lists = np.cumsum(np.append(True, token[1:] != token[:-1]))
    named, widest = ids if of == "id" else part, int(size.max()) + 1
    left = _outside_largest(lists, part)
    key, own = lists * widest + size, lists[left] * widest
    begins = np.searchsorted(key, own + (percent * size[left] + 99) // 100)
    counts = np.searchsorted(key, own + np.minimum(100 * size[left] // percent, widest - 1), side="right") - begins
    chunk = np.cumsum(counts) // PAIRS_AT_ONCE
    for rows in np.split(np.arange(len(left)), np.flatnonzero(np.diff(chunk)) + 1):
        x, y = np.repeat(left[rows], counts[rows]), ranges(begins[rows], counts[rows])
        possible = np.minimum(size[x] - place[x], size[y] - place[y])
        met = (part[x] != part[y]) & ((100 + percent) * possible >= percent * (size[x] + size[y]))
        x, y = named[x[met]], named[y[met]]
        if len(x):
            pairs = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)]), axis=1)
            yield batch(PAIR_SCHEMA, pairs[0], pairs[1])


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that may reach the threshold, judged by their sets' ``marks``.

    Every mark that differs stands for a shingle that only one of the two has.
    ``beyond`` more may be shared, by sets of ``least`` shingles. This spares
    sending whole sets for most pairs and never leaves out a link.
    """
    def side(end: str) -> DataFrame:
        return sets.select(F.col("id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("size", "beyond", "least", "marks")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, y = (np.frombuffer(b"".join(b.column(k).to_pylist()), np.uint64).reshape(b.num_rows, -1) for k in (5, 6))
            sizes, beyond, least = (b.column(k).to_numpy() for k in (2, 3, 4))
            shared = (sizes - np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)) // 2 + beyond
            yield b.select([0, 1]).filter(pa.array((100 + percent) * shared >= percent * least))

    sums = [(F.col(f"{c}_a").cast("long") + F.col(f"{c}_b")).alias(c) for c in ("size", "beyond", "least")]
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", *sums, "marks_a", "marks_b")
    return both.mapInArrow(run, PAIR_SCHEMA)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the threshold."""
    alone = sets.where("size > 0").select("id", "size", "marks", F.lit(0).alias("beyond"), F.col("size").alias("least"))
    left = staged(_possible(pairs, alone, percent).withColumn("piece", F.lit(0).cast("long")), "set-pairs")
    return staged(_compared(left, sets).where(_reached(percent)).select("a", "b"), "set-links")


def _reached(percent: int) -> F.Column:
    return 100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Sizes of both sets of each pair and their ``shared`` shingles; each ``b`` is compared as it streams by.

    Pairs of one ``a`` can be dealt to several tasks by their ``piece``.
    """
    wanted = pairs.select("a", "piece", F.col("b").alias("id")).unionByName(
        pairs.select("a", "piece", F.col("a").alias("id")).distinct())
    held = (wanted.join(sets.where("size > 0"), "id").select("a", "id", "tokens", "piece")
            .repartition("a", "piece").sortWithinPartitions("a", "piece", F.col("id") != F.col("a")))
    schema = SHARED_SCHEMA

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, own = None, np.zeros(0, np.int64)
        for b in batches:
            rows = []
            for a, other, tokens in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), strict=True):
                found = unpack(tokens.as_buffer())
                if a == other:
                    pivot, own = a, np.sort(found)
                elif a == pivot:
                    at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                    rows.append((a, other, len(own), len(found), int((own[at] == found).sum())))
            yield batch(schema, *([r[k] for r in rows] for k in range(5)))

    return held.mapInArrow(run, schema)
