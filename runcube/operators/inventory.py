"""Backup inventory: version reports, storage totals and archive contents."""

from __future__ import annotations

import io
import tarfile
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcube.functions.text import gb_two_decimals

# Run times are stored in UTC, year-first or day-first.
TIME_PATTERNS = ["yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm:ss"]


def _parse_time(t):
    return F.coalesce(*[F.try_to_timestamp(F.concat(t, F.lit(" UTC")), F.lit(f"{p} z")) for p in TIME_PATTERNS])


def version_report(manifest: DataFrame) -> DataFrame:
    """Per tool version, last manifest element first: size in GB (null for 0),
    validity, path and the two latest run times, ascending."""
    rows = manifest.select("tool_name", F.size("versions").alias("_n"), F.posexplode("versions").alias("_p", "v"))
    times = F.array_sort(F.filter(F.transform("v.times_of_execution", _parse_time), lambda t: t.isNotNull()))
    recent = F.slice(times, F.greatest(F.size(times) - 1, F.lit(1)), 2)
    return rows.select(
        "tool_name", (F.col("_n") - F.col("_p")).cast("int").alias("position"), F.col("v.version").alias("version"),
        F.when(F.col("v.docker_size") != 0, gb_two_decimals(F.col("v.docker_size"))).alias("size_gb"),
        F.col("v.valid").alias("valid"), F.col("v.path").alias("path"), recent.alias("recent_runs"))


def storage_totals(paths: DataFrame, prefix: str) -> DataFrame:
    """Bytes and GB per path under ``prefix`` plus one total row (path null).

    ``paths`` is any (path, bytes) table: manifest entries, a file listing or
    the output of :func:`explode_archives`.
    """
    per_path = paths.filter(F.col("path").startswith(prefix)).groupBy("path").agg(
        F.sum("bytes").alias("bytes"))
    rolled = per_path.rollup("path").agg(F.sum("bytes").alias("bytes"))
    return rolled.select("path", F.col("bytes").cast("bigint").alias("bytes"),
                         gb_two_decimals(F.col("bytes")).alias("gb"))


def manifest_paths(manifest: DataFrame) -> DataFrame:
    """(path, bytes) of every manifest version: image plus file size."""
    v = manifest.select(F.explode("versions").alias("v"))
    return v.select(F.col("v.path").alias("path"),
                    (F.coalesce("v.docker_size", F.lit(0)) + F.coalesce("v.file_size", F.lit(0))).alias("bytes"))


ARCHIVE_SCHEMA = "archive string, member string, member_bytes bigint, error string"


def _members(path: str, data: bytes) -> list[tuple]:
    try:
        buf = io.BytesIO(data)
        if zipfile.is_zipfile(buf):
            with zipfile.ZipFile(buf) as z:
                return [(path, i.filename, i.file_size, None) for i in z.infolist() if not i.is_dir()]
        buf.seek(0)
        with tarfile.open(fileobj=buf, mode="r:*") as t:
            return [(path, m.name, m.size, None) for m in t.getmembers() if m.isfile()]
    except (tarfile.TarError, zipfile.BadZipFile, EOFError, OSError) as exc:
        return [(path, None, None, f"{type(exc).__name__}: {exc}")]


def explode_archives(archives: DataFrame) -> DataFrame:
    """One row per file inside each archive of a ``binaryFile`` scan.

    A broken archive yields one row with ``error`` set instead of failing the
    job; member names stay data and are never used as output paths.
    """
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
                rows.extend(_members(path, content or b""))
            cols = list(zip(*rows)) if rows else [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()),
                 pa.array(cols[2], pa.int64()), pa.array(cols[3], pa.string())],
                names=["archive", "member", "member_bytes", "error"])
    return archives.select("path", "content").mapInArrow(unpack, ARCHIVE_SCHEMA)


def read_archives(spark, root: str, glob: str = "**/*.tar") -> DataFrame:
    """Archive files under ``root`` as (path, content); missing files are simply absent."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob.split("/")[-1]).option(
        "recursiveFileLookup", True).load(root).select("path", "content")
