"""Bit maps of the hashes that a table holds often enough.

Such a map has a fixed size, so every task can get it and leave rows behind that cannot matter, before they are
shuffled.  Hashes that share a bit with a marked one pass as well: an exact step has to follow.

To find the map, hashes are dealt into ranges, and each range is counted in one task.  On their way they are sorted,
so that only the steps between them need to be sent, which take about half of the bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUFFER = 1 << 20  # hashes a task holds before it sends them on
RANGE_BYTES = 16 << 20  # of text behind the hashes that are compared in one task


def ranges_for(n_bytes: int, slot_bits: int, range_bytes: int = RANGE_BYTES) -> int:
    """The ``range_bits`` for the hashes of so many bytes of text."""
    return min(max(5, int(n_bytes // range_bytes).bit_length()), slot_bits - 3)


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set."""
    slots = (hashes >> np.uint64(62 - len(bits).bit_length())).astype(np.int64)
    return bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0


def squeezed(names: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as the steps between them, the bytes of each place together, compressed."""
    return zlib.compress(np.diff(names, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def restored(data: bytes) -> np.ndarray:
    """The numbers that :func:`squeezed` got."""
    steps = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.uint32).ravel(), dtype=np.uint32)


def frequent_hashes(rows: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], least: int,
                    slot_bits: int, range_bits: int, buffer: int = BUFFER) -> np.ndarray:
    """A bit map, ``2 ** slot_bits`` bits long, of the 64-bit hashes that occur ``least`` times in what ``hashes`` makes of the rows.

    Hashes meet in ``2 ** range_bits`` ranges; each gives its own stretch of the map.
    """
    number = np.min_scalar_type(least)

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        names, counts = np.unique(np.concatenate(found) >> np.uint64(32 - range_bits), return_counts=True)
        bounds = np.searchsorted(names, np.arange((1 << range_bits) + 1, dtype=np.uint64) << np.uint64(32))
        some = np.flatnonzero(np.diff(bounds))
        names, counts = names.astype(np.uint32), np.minimum(counts, least).astype(number)
        parts = [slice(bounds[r], bounds[r + 1]) for r in some]
        return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([squeezed(names[p]) for p in parts], pa.binary()),
                                           pa.array([counts[p].tobytes() for p in parts], pa.binary())], ["place", "names", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for found in hashes(batches):
            held.append(found)
            n += len(found)
            if n > buffer:
                yield packed(held)
                held, n = [], 0
        if n:
            yield packed(held)

    def count(rows: pa.Table) -> pa.Table:
        bits, spare = np.zeros(1 << slot_bits - range_bits, bool), np.uint32(32 - slot_bits + range_bits)
        names = np.concatenate([restored(data) for data in rows.column("names").to_pylist()])
        counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), number)
        order = np.argsort(names, kind="stable")
        names, first = np.unique(names[order], return_index=True)
        bits[names[np.add.reduceat(counts[order], first, dtype=np.int64) >= least] >> spare] = True
        data = zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)
        return pa.table({"place": rows.column("place").slice(0, 1), "bits": pa.array([data], pa.binary())})

    found = np.zeros(1 << slot_bits - 3, np.uint8)
    size = len(found) >> range_bits
    sent = rows.mapInArrow(run, "place int, names binary, counts binary")
    for row in sent.groupBy("place").applyInArrow(count, "place int, bits binary").collect():
        found[row.place * size:(row.place + 1) * size] = np.frombuffer(zlib.decompress(row.bits), np.uint8)
    return found
