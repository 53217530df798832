"""A training mix: how many words every source gives, and which ones.

All words of a source lie on one line, its documents in a seeded random order,
and are cut into blocks of equal length. Blocks are dealt to the sources by
Sainte-Laguë: the next one always goes to the source with the greatest
``target / (2 * blocks + 1)``. A source's blocks are dealt to the shards of its
line in the same way, and each shard picks its blocks at equal distances from a
seeded start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcube.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 50_000


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), words: float = 1.5, repeats: int = 2,
        block_words: int = 64, shards: int = 128, seed: int = 1) -> DataFrame:
    """Take ``words`` times the words of ``docs`` (``doc_id``, ``source``, ``text``) from its sources by weight.

    Sources take ``weights`` in turn, by name, null last; none gives more than
    ``repeats`` times its words, and what it can't give falls to the others by
    weight. Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``taken`` (words of the source to take, and of this document
    taken, repeats counted) and ``picks``: first word, number of words and times
    of each stretch to take.

    The same documents give the same mix however they are partitioned. A
    source's sum differs from its target by two blocks at most. Null and
    blank texts have no words; rows that share an id count each; other columns
    are left out. No documents give no rows. One row per source is assumed to
    fit one task, documents of a source aren't.
    """
    sizes = staged(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                               .alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("turn")), "document-sizes")
    # The leading bits of the random order: slices of a source that follow one another.
    bits = max(0, (sizes.count() // SLICE_ROWS).bit_length())
    sizes = sizes.withColumn("slice", F.shiftright("turn", 63 - bits))
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sources = targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, words, repeats)
    plan = source_plans(sources, repeats, block_words, shards, seed)
    begins = slices.withColumn("begins", _before("words", Window.partitionBy("source").orderBy("slice"))).alias("s")
    plan = begins.join(plan.alias("p"), F.expr("s.source <=> p.source")).select("s.*", *[
        f"p.{c}" for c in ("source_size", "target", "blocks", "dealt")])
    inside = Window.partitionBy("source", "slice").orderBy("turn", "doc_id", "size")
    placed = sizes.withColumn("at", _before("size", inside)).alias("d")
    joined = placed.join(staged(plan, "mix-plan").alias("p"), F.expr("d.source <=> p.source and d.slice = p.slice"))
    return joined.withColumn("at", F.expr("at + begins")).withColumn("picks", _picks(block_words)).select(
        "doc_id", "d.source", "size", "source_size", "target",
        F.aggregate("picks", F.lit(0).cast("long"), lambda n, p: n + p["words"] * p["times"]).alias("taken"), "picks")


def _div(a: F.Column, b: F.Column) -> F.Column:
    """Whole quotient of two whole numbers."""
    return F.call_function("div", a, b)


def _before(column: str, window) -> F.Column:
    """Sum of a column over all earlier rows."""
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))


def targets(sources: DataFrame, weights: tuple[int, ...], words: float, repeats: int) -> DataFrame:
    """Add each source's ``target``: its share by weight, or all it can give.

    Sources run full in the order of size by weight, so the first one that
    doesn't shows what one unit of weight is worth.
    """
    named = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighed = named.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
    order, everyone = Window.orderBy(F.col("source_size") / F.col("weight"), "place"), Window.partitionBy()
    wanted = words * F.sum("source_size").over(everyone) - repeats * _before("source_size", order)
    unit = wanted / (F.sum("weight").over(everyone) - _before("weight", order))
    most = repeats * F.col("source_size")
    filled = weighed.withColumn("unit", F.when(unit * F.col("weight") <= most, unit)).withColumn("unit", F.first(
        "unit", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return filled.withColumn("target", F.least(F.col("unit") * F.col("weight"), most.cast("double"))).select(
        *sources.columns, "place", "target")


def apportion(groups: DataFrame, pool: list[str]) -> DataFrame:
    """Add ``seats`` to ``groups``: ``total`` seats of each pool dealt by Sainte-Laguë.

    A group has a ``share``, takes ``most`` seats at most, and goes before
    equals by ``place``, which is unique in its pool. Rounded shares are such a
    deal for about as many seats; the seats that are missing go to the highest
    quotients, and those too many come back from the lowest.
    """
    everyone = Window.partitionBy(*pool)
    fair = F.round(F.try_divide(F.col("total") * F.col("share"), F.sum("share").over(everyone))).cast("long")
    first = groups.withColumn("sure", F.least(F.coalesce(fair, F.lit(0).cast("long")), "most"))
    first = first.withColumn("gap", F.col("total") - F.sum("sure").over(everyone))
    first = first.withColumn("top", F.least(F.expr("sure + greatest(gap, 0)"), "most")).withColumn(
        "sure", F.expr("greatest(sure + least(gap, 0), 0)"))
    first = first.withColumn("open", F.col("total") - F.sum("sure").over(everyone))
    seats = first.select("*", F.explode_outer(F.expr("if(top > sure, sequence(sure, top - 1), null)")).alias("seat"))
    quotient = (F.col("share") / (2 * F.col("seat") + 1)).desc_nulls_last()
    ranked = seats.withColumn("rank", F.row_number().over(everyone.orderBy(quotient, "place", "seat")))
    won = ranked.groupBy(*groups.columns, "sure").agg(F.count_if(F.expr("rank <= open and seat is not null")).alias("won"))
    return won.select(*groups.columns, (F.col("sure") + F.col("won")).alias("seats"))


def source_plans(sources: DataFrame, repeats: int, block_words: int, shards: int, seed: int) -> DataFrame:
    """Add to each source its number of ``blocks`` and, per shard, what it was ``dealt``."""
    blocks = F.ceil(F.col("source_size") / block_words).alias("blocks")
    total = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long").alias("total")
    dealt = apportion(sources.select("*", blocks, total, F.col("target").alias("share")).withColumn(
        "most", repeats * F.col("blocks")), [])
    cut = dealt.drop("share", "most", "total").withColumnRenamed("seats", "total").withColumnRenamed("place", "number")
    cut = cut.withColumn("shards", F.least(F.lit(shards), F.greatest("blocks", F.lit(1)))).select(
        "*", F.explode(F.expr("sequence(0, shards - 1)")).alias("place"))
    cut = cut.withColumn("first", F.expr("place * blocks div shards")).withColumn(
        "length", F.expr("(place + 1) * blocks div shards - first"))
    cut = apportion(cut.withColumn("share", F.col("length").cast("double")).withColumn(
        "most", repeats * F.col("length")), ["number"])
    start = F.pmod(F.xxhash64("source", "place", F.lit(seed)), F.greatest("length", F.lit(1))).alias("start")
    return cut.groupBy("source", "source_size", "target", "blocks").agg(F.array_sort(F.collect_list(
        F.struct("first", "length", "seats", start))).alias("dealt"))


def _picks(block_words: int) -> F.Column:
    """The stretches of a document, ``size`` words from ``at`` on, that lie in picked blocks."""
    def stretch(block):
        shard = F.get("dealt", _div(F.size("dealt") * (block + 1) - 1, F.col("blocks")).cast("int"))
        picked = lambda n: _div(n * shard["seats"] + shard["start"], shard["length"])
        begins = F.greatest(block * block_words - F.col("at"), F.lit(0))
        ends = F.least((block + 1) * block_words - F.col("at"), "size")
        turn = block - shard["first"]
        return F.struct(begins.alias("first"), (ends - begins).alias("words"), (picked(turn + 1) - picked(turn)).alias("times"))

    last = _div(F.col("at") + F.col("size") - 1, F.lit(block_words))
    span = F.when(F.col("size") > 0, F.sequence(_div(F.col("at"), F.lit(block_words)), last)).otherwise(
        F.array().cast("array<bigint>"))
    return F.filter(F.transform(span, stretch), lambda p: p["times"] > 0)
