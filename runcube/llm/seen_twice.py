"""Two Bloom filters that tell which hashes at least two documents may hold.

Each batch of documents marks the bits of its hashes as seen once or seen
twice. The marks are merged segment by segment: a bit that two batches saw
once has been seen twice. Only the second filter is kept; it never misses a
repeated hash and lets through a share of the others that grows with its load.
Its size is fixed by ``bits``, which bounds what is sent to the executors;
when it fills up, callers confirm more suspects and results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT_BITS = 22
MARKS_SCHEMA = "segment int, marks binary"


def _positions(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(bits - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


def marks(hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    """Bits set by the hashes of a batch of documents, each hash once per document."""
    seen, times = np.unique(np.concatenate(_positions(hashes, bits)), return_counts=True)
    segments = (seen >> np.uint64(SEGMENT_BITS)).astype(np.int32)
    low = (seen & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.uint32)
    values = low | ((times > 1).astype(np.uint32) << np.uint32(SEGMENT_BITS))
    names, firsts = np.unique(segments, return_index=True)
    parts = [p.tobytes() for p in np.split(values, firsts[1:])] if len(names) else []
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(parts, pa.binary())],
                                      names=["segment", "marks"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def done(segment: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([segment], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())],
            names=["segment", "marks"])

    current, once, twice = None, None, None
    for rows in batches:
        for segment, data in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
            if segment != current:
                if current is not None:
                    yield done(current, once, twice)
                current = segment
                once, twice = (np.zeros(1 << SEGMENT_BITS, dtype=bool) for _ in range(2))
            values = np.frombuffer(data, dtype=np.uint32)
            low = values & np.uint32((1 << SEGMENT_BITS) - 1)
            twice[low] |= once[low] | (values >> np.uint32(SEGMENT_BITS)).astype(bool)
            once[low] = True
    if current is not None:
        yield done(current, once, twice)


def twice_filter(marked: DataFrame, bits: int) -> np.ndarray:
    """Merge the marks of all batches into the twice-seen filter, ``bits`` / 8 bytes."""
    merged = (marked.repartition("segment").sortWithinPartitions("segment")
              .mapInArrow(_merge, MARKS_SCHEMA))
    out = np.zeros(max(bits, 1 << SEGMENT_BITS) // 8, dtype=np.uint8)
    size = (1 << SEGMENT_BITS) // 8
    for row in merged.collect():
        out[row.segment * size:(row.segment + 1) * size] = np.frombuffer(row.marks, dtype=np.uint8)
    return out


def maybe_repeated(hashes: np.ndarray, twice: np.ndarray, bits: int) -> np.ndarray:
    """For each hash, whether two documents may hold it."""
    found = np.ones(len(hashes), dtype=bool)
    for at in _positions(hashes, bits):
        found &= (twice[(at >> np.uint64(3)).astype(np.int64)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))
                  & np.uint8(1)).astype(bool)
    return found
