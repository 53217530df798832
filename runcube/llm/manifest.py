"""A Merkle manifest: one digest that vouches for every row of a dataset.

Each row is a leaf of its source's tree and each source a leaf of the dataset's.
Trees are worked through in blocks of consecutive nodes, which span several
levels. In a block, digests travel as messages in a priority queue ordered by
the label of the node that receives them, so every node finds its children's
digests when its turn comes. The tops of the blocks are the next round's nodes.
A sweep in reverse order then hands every node the rest of its proof, down to
the leaves.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runcube.llm.staging import staged
from runcube.operators.ranking import rank_within_groups

FAN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def leaf(**changed: F.Column) -> F.Column:
    """Digest of a row's fields: ``-`` for null, else length in bytes, ``:`` and the value."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(digest: F.Column, path: F.Column) -> F.Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def manifest(docs: DataFrame, found: F.Column | None = None, levels: int = 3) -> DataFrame:
    """Leaf, subroot and root of every row of ``docs`` (``doc_id``, ``source``, ``lang``, ``n_chars``, ``text``).

    Returns ``doc_id``, ``source``, ``leaf``, ``subroot`` (of the source),
    ``root``, ``path`` (the siblings before and after the row's node on each
    level, leaves first) and ``found``: the digest given, of a later copy of the
    row for example, which :func:`fold` holds against ``root``; the leaf by default.

    Leaves of a source ascend by id, null first, and rows that share an id by
    their digest. A null source comes before all others, an empty one counts as
    a name. Nulls and empty texts have different digests. Other columns are
    left out. No rows give no rows. A task works on blocks of ``16 ** levels``
    nodes, which has no effect on the result.
    """
    tree = F.coalesce(F.concat(F.lit("."), F.col("source")), F.lit(""))  # no name sorts before this one of null
    leaves = staged(docs.select("doc_id", "source", tree.alias("tree"), leaf().alias("leaf"),
                                (leaf() if found is None else found).alias("found")), "leaves")
    ranked = rank_within_groups(leaves, ["tree"], ["doc_id", "leaf", "found"], name="at")
    nodes = staged(ranked.withColumn("at", F.col("at") - 1).withColumn("digest", F.col("leaf")), "ranked-leaves")
    *rounds, subroots = _rounds(nodes, levels)
    named = subroots.select(F.col("tree").alias("name"), F.lit("").alias("tree"), "digest", (F.row_number().over(
        Window.orderBy("tree")).cast("long") - 1).alias("at"))
    *upper, root = _rounds(staged(named, "subroots"), levels)
    top = root.select("tree", "at", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    sources = _proofs(upper, top, levels).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path", "root",
                                         F.col("digest").alias("subroot"))
    return _proofs(rounds, sources, levels).select("doc_id", "source", "leaf", "subroot", "root", "path", "found")


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` (``tree``, ``at``, ``digest``), the tops of their blocks, and so on up to one node per tree."""
    rounds = [nodes]
    while len(rounds) == 1 or not rounds[-1].where("at > 0").isEmpty():
        lower = rounds[-1].select("tree", "at", "digest")
        tops = lower.groupBy("tree", _block(levels)).applyInArrow(
            lambda block: _top(levels, block), "tree string, at long, digest string")
        rounds.append(staged(tops, "block-tops"))
    return rounds


def _proofs(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The nodes of the first round with their ``path`` and the other columns of ``above``, their trees' roots."""
    given = above.drop("tree", "at")
    for nodes in reversed(rounds):
        schema = StructType([*nodes.schema, *given.schema])
        above = above.select("tree", "at", *given.columns).groupBy("tree", "at")
        above = nodes.groupBy("tree", _block(levels)).cogroup(above).applyInArrow(
            lambda block, top: _handed_down(levels, block, top), schema)
    return above


def _block(levels: int) -> F.Column:
    return F.floor(F.col("at") / FAN ** levels)


def _sweep(levels: int, nodes: pa.Table) -> tuple[pa.Table, int, int, str, list]:
    """Sorted nodes of a block, its number and height, its top and the runs of children by their parent's label.

    The first block of a tree is as high as it takes to reach one node; later ones have all levels.
    """
    nodes = nodes.sort_by("at")
    digests = nodes.column("digest").to_pylist()
    block = nodes.column("at")[0].as_py() // FAN ** levels
    height = levels if block else next(n for n in range(levels + 1) if FAN ** n >= len(digests))
    queue = [((1, k // FAN), k, d) for k, d in enumerate(digests)] if height else []
    runs, digest = [], digests[0]
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        runs.append((label, children))
        digest = sha256("".join(children).encode()).hexdigest()
        level, k = label
        if level < height:
            heappush(queue, ((level + 1, k // FAN), k, digest))
    return nodes, block, height, digest, runs


def _top(levels: int, nodes: pa.Table) -> pa.Table:
    nodes, block, _, digest, _ = _sweep(levels, nodes)
    return pa.table({"tree": nodes.column("tree")[:1], "at": [block], "digest": [digest]})


def _handed_down(levels: int, nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Give each node of a block the steps of its proof: its own siblings, then what its parent was given."""
    nodes, _, height, _, runs = _sweep(levels, nodes)
    given = {(height, 0): above.column("path")[0].as_py()}
    for (level, k), children in reversed(runs):
        rest = given.pop((level, k))
        for n in range(len(children)):
            own = {"before": "".join(children[:n]), "after": "".join(children[n + 1:])}
            given[level - 1, k * FAN + n] = [own, *rest]
    paths = [given[0, k] for k in range(nodes.num_rows)]
    for name in above.column_names:
        if name not in ("tree", "at"):
            values = paths if name == "path" else above.column(name)[0:1].to_pylist() * nodes.num_rows
            nodes = nodes.append_column(name, pa.array(values, above.schema.field(name).type))
    return nodes
