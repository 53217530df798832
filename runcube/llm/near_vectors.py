"""Groups of embeddings whose cosine reaches a threshold.

Vectors are scaled to length one and turned so that their principal directions
come first, then compared tile by tile. A tile comparison adds up the leading
directions and bounds what the others can still add by the lengths of the
remaining parts; pairs that cannot reach the threshold are dropped, and the
rest get their full cosine in double precision. Tiles whose ranges on the
first direction lie too far apart are never compared.

Every vector is shuffled once and stored once: each comparing task reads the
tiles it needs from where they are stored, however many tiles there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StructField, StructType

from runcube.llm.components import components
from runcube.llm.staging import batch, staged

TILE_SCHEMA = "tile long, low double, high double, ids array<long>, copies array<long>, vectors binary"
LINK_SCHEMA = "id long, links long, root long"
TILES_A_FILE = 8


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = 0.95, tile_rows: int = 2048) -> DataFrame:
    """One row per input row: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    Two vectors link when their cosine is at least ``threshold``. Null, zero,
    non-finite vectors and those with null components link with nothing, nor do
    vectors of different lengths. ``component_id`` is the smallest id reachable
    by links, ``kept`` whether it is the row's own. Equal vectors are compared
    once and counted as often as they occur. Rows without an id have no links.
    """
    single = isinstance(getattr(vectors.schema[vector_col].dataType, "elementType", None), FloatType)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<float>" if single else "array<double>").alias("v"))
    clean = (F.col("id").isNotNull() & F.exists("v", lambda x: x != 0)
             & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)))
    good = rows.where(F.coalesce(clean, F.lit(False)))
    found = [_near_unique(good.where(F.size("v") == n), n, threshold, tile_rows)
             for n in sorted(r[0] for r in good.select(F.size("v")).distinct().collect())]
    pairs = found[0] if found else good.sparkSession.createDataFrame([], LINK_SCHEMA)
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    pairs = staged(pairs, "vector-links")
    labels = components(pairs.select(F.col("id").alias("a"), F.col("root").alias("b")))
    # Equal vectors are matched by two hashes of 64 bits, so that only ids and hashes are shuffled again.
    keyed = good.select("id", *_digest(F.col("v")))
    unique = keyed.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    per_unique = (unique.withColumnRenamed("first_id", "id")
                  .join(pairs.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                  .join(labels.withColumnRenamed("node", "id"), "id", "left")
                  .select("h1", "h2", F.coalesce("component", "id").alias("component"),
                          (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = keyed.join(per_unique, ["h1", "h2"]).select("id", "n_links", "component")
    alone = rows.where(~F.coalesce(clean, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def _digest(v: Column) -> list[Column]:
    return [F.xxhash64(v).alias("h1"), F.xxhash64(F.lit("second"), v).alias("h2")]


def _near_unique(good: DataFrame, size: int, threshold: float, tile_rows: int) -> DataFrame:
    turn = good.sparkSession.sparkContext.broadcast(_principal_directions(good, size))
    kind = good.schema["v"].dataType
    number = np.float32 if kind.elementType == FloatType() else np.float64
    placed_schema = StructType([StructField("first", DoubleType()), StructField("id", LongType()),
                                StructField("copies", LongType()), StructField("v", kind)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield batch(placed_schema, _unit(_matrix(b.column(0), size)) @ turn.value[:, 0], b.column(1), b.column(2),
                        b.column(0))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for b in _sliced(batches, tile_rows):
            first = b.column(0).to_numpy()
            data = _matrix(b.column(3), size).astype(number).tobytes()
            yield batch(TILE_SCHEMA, [tile], [first.min()], [first.max()],
                        [b.column(1).to_pylist()], [b.column(2).to_pylist()], [data])
            tile += 1

    unique = good.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    tiles = staged(unique.mapInArrow(place, placed_schema).sortWithinPartitions("first").mapInArrow(pack, TILE_SCHEMA),
                   "tiles", maxRecordsPerFile=TILES_A_FILE)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    side = lambda name: tiles.select(*(F.col(c).alias(f"{name}_{c}") for c in tiles.columns))
    # Of the two orders of a pair of tiles one counts, by turns, so that all tasks have as much to compare.
    even = (F.col("x_tile") + F.col("y_tile")) % 2 == 0
    near = ((F.col("x_tile") == F.col("y_tile")) | ((F.col("x_tile") < F.col("y_tile")) == even)) & (
        (F.col("x_low") <= F.col("y_high") + reach) & (F.col("y_low") <= F.col("x_high") + reach))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def vectors(data: pa.Scalar) -> np.ndarray:
            x = np.frombuffer(data.as_buffer(), dtype=number).reshape(-1, size)
            return _unit(x.astype(np.float64)) @ turn.value

        last, x = None, None
        for b in batches:
            for i in range(b.num_rows):
                r = {name: b.column(k)[i] for k, name in enumerate(b.schema.names)}
                if last != r["x_tile"].as_py():
                    last, x = r["x_tile"].as_py(), vectors(r["x_vectors"])
                same = last == r["y_tile"].as_py()
                ids, copies = ([r[f"{s}_{c}"].values.to_numpy() for s in "xy"] for c in ("ids", "copies"))
                yield batch(LINK_SCHEMA, *_tile_links(ids, copies, x, x if same else vectors(r["y_vectors"]), same, threshold))

    # Nested loops over stored tiles: joining by tile would shuffle each one once for every tile near it.
    return side("x").hint("shuffle_replicate_nl").join(side("y"), near).mapInArrow(compare, LINK_SCHEMA)


def _sliced(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of ``rows``, the last one smaller."""
    held, count = [], 0
    for b in batches:
        while count + b.num_rows >= rows:
            yield pa.concat_batches([*held, b.slice(0, rows - count)])
            b, held, count = b.slice(rows - count), [], 0
        if b.num_rows:
            held.append(b)
            count += b.num_rows
    if held:
        yield pa.concat_batches(held)


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _principal_directions(vectors: DataFrame, size: int) -> np.ndarray:
    """Columns that turn vectors so that the directions of most weight come first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for b in batches:
            x = _unit(_matrix(b.column(0), size))
            total += x.T @ x
        yield batch("place int, row array<double>", np.arange(size), total.tolist())

    sums = (vectors.select("v").mapInArrow(products, "place int, row array<double>")
            .select("place", F.posexplode("row")).groupBy("place", "pos").agg(F.sum("col").alias("value")).collect())
    moment = np.zeros((size, size))
    for place, pos, value in sums:
        moment[place, pos] = value
    return np.linalg.eigh((moment + moment.T) / 2)[1][:, ::-1]


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of rows of length one with a cosine of at least ``threshold``."""
    lead = max(1, x.shape[1] // 3)

    def bounding(z: np.ndarray) -> np.ndarray:
        return np.column_stack([z[:, :lead], np.sqrt((z[:, lead:] ** 2).sum(axis=1))]).astype(np.float32)

    # Products of these rows are upper bounds, but for single-precision rounding.
    bound, left, right = threshold - (lead + 4) * 1.2e-7, bounding(x), bounding(y).T
    found = [np.empty((2, 0), dtype=np.int64)]
    for lo in range(0, len(x), 256):
        i, j = np.divmod(np.flatnonzero(left[lo:lo + 256] @ right >= np.float32(bound)), len(y))
        i += lo
        for at in range(0, len(i), 1 << 14):
            part = np.stack([i[at:at + (1 << 14)], j[at:at + (1 << 14)]])
            found.append(part[:, np.einsum("ij,ij->i", x[part[0]], y[part[1]]) >= threshold])
    i, j = np.concatenate(found, axis=1)
    return i, j


def _tile_links(ids: list[np.ndarray], copies: list[np.ndarray], x: np.ndarray, y: np.ndarray, same: bool,
                threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector with links: its id, how many it has here, and the smallest id of its group here."""
    i, j = linked_pairs(x, y, threshold)
    if same:
        i, j = i[i != j], j[i != j]
        nodes, weights, at = ids[0], np.bincount(i, copies[0][j], len(ids[0])), j
    else:
        nodes, at = np.concatenate(ids), j + len(ids[0])
        weights = np.concatenate([np.bincount(i, copies[1][j], len(ids[0])), np.bincount(j, copies[0][i], len(ids[1]))])
    root = nodes.copy()
    while len(i):
        before = root.copy()
        smallest = np.minimum(root[i], root[at])
        np.minimum.at(root, i, smallest)
        np.minimum.at(root, at, smallest)
        if np.array_equal(root, before):
            break
    kept = weights > 0
    return nodes[kept], weights[kept].astype(np.int64), root[kept]
