"""Web archives (WARC 1.1) compressed with Zstandard, written and read by tasks.

An archive begins with a skippable frame that holds the compression dictionary,
then has one Zstandard frame per record. Archives lie in a folder that every
executor reaches; a file counts only when the task that wrote it has reported
it, so files of lost or repeated tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runcube.llm.staging import batch, staged

DICTIONARY_FRAME = 0x184D2A5D
ARCHIVE_SCHEMA = "path string, records long"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to_id string, "
                 "payload_digest string, payload_bytes long, payload binary, path string")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "2024-01-01T00:00:00Z"
_SAMPLE_RECORDS = 200


def digest_label(payload_sha1: str) -> str:
    """The digest as archives write it: the algorithm and the base32 form."""
    return "sha1:" + base64.b32encode(bytes.fromhex(payload_sha1)).decode()


def _record(page_id: str, url: str | None, payload: bytes, sha1: str, refers_to: str | None) -> bytes:
    kind, size = ("revisit", 0) if refers_to is not None else ("response", len(payload))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    uri = "".join(c for c in url or "" if c not in "\r\n")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {_DATE}",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: {digest_label(sha1)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + size}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + (b"" if refers_to is not None else payload) + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on a bounded sample; the plain sample where it is too small to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _with_dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_archives(pages: DataFrame, folder: str, dictionary_bytes: int = 32768) -> DataFrame:
    """Write one archive per partition; return ``path`` and ``records`` of each.

    ``pages`` has ``page_id``, ``url``, ``payload`` (binary), ``payload_sha1``
    (hex) and ``refers_to``, the page whose record holds the payload, or null.
    The dictionary is trained on the first records of each archive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (_record("" if r["page_id"] is None else str(r["page_id"]), r["url"], r["payload"], r["payload_sha1"],
                        None if r["refers_to"] is None else str(r["refers_to"]))
                for b in batches for r in _rows(b))
        first = list(islice(rows, _SAMPLE_RECORDS))
        if not first:
            return
        dictionary = _dictionary(first, dictionary_bytes)
        fs, root = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        fs.create_dir(root, recursive=True)
        path, count = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
        packer = zstandard.ZstdCompressor(level=3, dict_data=_with_dictionary(dictionary), write_content_size=True,
                                          write_checksum=True)
        with fs.open_output_stream(path, compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for group in (first, rows):
                for record in group:
                    out.write(packer.compress(record))
                    count += 1
        yield batch(schema, [path], [count])

    schema = StructType.fromDDL(ARCHIVE_SCHEMA)
    return pages.select("page_id", "url", "payload", "payload_sha1", "refers_to").mapInArrow(run, schema)


def _rows(b: pa.RecordBatch) -> Iterator[dict]:
    for lo in range(0, b.num_rows, 256):
        yield from b.slice(lo, 256).to_pylist()


def _frames(source: BinaryIO, dictionary: zstandard.ZstdCompressionDict | None) -> Iterator[bytes]:
    """Each frame's content, read piece by piece."""
    rest = b""
    while rest or (rest := source.read(1 << 20)):
        unpacker = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts = []
        while not unpacker.eof:
            if not rest and not (rest := source.read(1 << 20)):
                raise ValueError("the archive ends inside a frame")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data if unpacker.eof else b""
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """Headers and payload of one record; raises ValueError where a header or length is wrong.

    Only responses and revisits hold an HTTP message; the payload of others is all they hold.
    """
    head, found, body = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise ValueError("not a WARC record")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"header without a colon: {line!r}")
        fields[name.lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"headers missing: {sorted(missing)}")
    if len(body) != int(fields["content-length"]) + 4 or not body.endswith(b"\r\n\r\n"):
        raise ValueError("the record's length differs from its header")
    payload, sha1 = body[:-4], None
    length = len(payload)
    if fields["warc-type"] in ("response", "revisit"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
        if "warc-payload-digest" in fields:
            sha1 = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        if fields["warc-type"] == "response" and (len(payload) != length or sha1 not in (None, hashlib.sha1(payload).hexdigest())):
            raise ValueError("the payload differs from its length or digest")
    name = lambda x: x and x.removeprefix("<urn:page:").removesuffix(">") or None
    return {"record_id": name(fields["warc-record-id"]), "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"), "refers_to_id": name(fields.get("warc-refers-to")),
            "payload_digest": sha1, "payload_bytes": length,
            "payload": None if fields["warc-type"] == "revisit" else payload}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives that ``archives.path`` names (columns of ``RECORD_SCHEMA``).

    Records are decoded one frame at a time. A wrong header, length, digest or
    record count fails the job rather than losing rows.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, expected in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                found, held, size = 0, [], 0
                for record in _archive(path):
                    if not with_payload:
                        record["payload"] = None
                    found, size = found + 1, size + len(record["payload"] or b"")
                    held.append({**record, "path": path})
                    if len(held) >= 1000 or size > 8 << 20:
                        yield batch(schema, *([r[n] for r in held] for n in schema.names))
                        held, size = [], 0
                if found != expected:
                    raise ValueError(f"{path} holds {found} records, not {expected}")
                yield batch(schema, *([r[n] for r in held] for n in schema.names))

    paths = archives.select("path", "records")
    return paths.repartition(max(1, min(10_000, paths.count()))).mapInArrow(run, schema)


def _archive(path: str) -> Iterator[dict]:
    fs, name = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    with fs.open_input_stream(name, compression=None) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} doesn't begin with a dictionary frame")
        dictionary = _with_dictionary(source.read(size))
        yield from map(parse_record, _frames(source, dictionary))


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000) -> DataFrame:
    """Archive every page and return the archives written (``path``, ``records``).

    The payload is the page's ``html`` in UTF-8, empty for null. Of pages with
    equal payloads of at least ``min_revisit_bytes``, the one with the largest
    ``page_id`` keeps the payload and the others become revisits of it; equal
    ids are told apart by nothing and all keep it. Pages without an id keep it too,
    and are read back without a ``record_id``. Other columns are ignored.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"),
                        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("payload_sha1", F.sha1("payload"))
    large = staged(rows.where(F.length("payload") >= min_revisit_bytes)
                   .select("page_id", "payload_sha1", F.length("payload").alias("size")), "page-digests")
    same = ["payload_sha1", "size"]
    latest = large.groupBy(*same).agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("other"))
    revisits = (large.join(latest.where("other < refers_to").drop("other"), same).where("page_id < refers_to")
                .select("page_id", "refers_to").distinct())
    return staged(write_archives(rows.join(revisits, "page_id", "left"), folder), "archives")
