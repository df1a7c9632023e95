"""Word shingles of many texts at once, as 64-bit hashes in NumPy.

Texts are taken as UTF-8 bytes, joined in blocks of bounded size.  A word is a
run of bytes without ASCII blanks; a shingle is ``width`` words in a row.  A text
with fewer words is one shingle, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 19
BLOCK_TEXTS = 1 << 13  # a text's number in its block fits beside the bits of a shingle
SHINGLE_BITS = 50
WIDTH = 5

_random = np.random.default_rng(20_117)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_FACTORS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(0, n - 1), base % (1 << 64), np.uint64)])


class Powers:
    """Powers of ``STEP`` and of its inverse, kept for the longest block so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = powers(STEP, n), powers(pow(STEP, -1, 1 << 64), n)
        return self.up, self.down


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of blocks of whole texts; null is the empty text.

    A block holds at most ``most`` bytes and ``BLOCK_TEXTS`` texts, or one longer text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, first + BLOCK_TEXTS)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, kept: Powers) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the number of words before it (and the total)."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = (data != 32) & ((data < 9) | (data > 13))
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    before, after = np.r_[False, solid[:-1]], np.r_[solid[1:], False]
    before[inner] = False
    after[inner - 1] = False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    up, down = kept.upto(n)
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * up[:n])]
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle in order, and for each text the number of shingles before it."""
    n, counts = len(words), np.diff(bounds)
    padded = np.r_[words, np.zeros(width, np.uint64)]
    sums = np.zeros(n, np.uint64)
    for j in range(width):
        sums += padded[j:n + j] * PLACE_FACTORS[j]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        begin, size = bounds[short], counts[short]
        sums[begin] = sum((np.where(j < size, padded[begin + j], np.uint64(0)) * PLACE_FACTORS[j]
                           for j in range(width)), np.zeros(len(short), np.uint64))
    whole = np.arange(n) + width <= np.repeat(bounds[1:], counts)
    whole[bounds[short]] = True
    return mixed(sums[whole]), np.r_[0, np.cumsum(np.where(counts > 0, np.maximum(counts - width + 1, 1), 0))]


def least(values: np.ndarray, bounds: np.ndarray, empty) -> np.ndarray:
    """The least value of each text's stretch; ``empty`` where a text has none."""
    found = np.full(len(bounds) - 1, empty, values.dtype)
    some = np.diff(bounds) > 0
    if some.any():
        found[some] = np.minimum.reduceat(values, bounds[:-1][some])
    return found


def distinct_shingles(data: np.ndarray, offsets: np.ndarray,
                      kept: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(keys, counts, bounds)``: each text's distinct shingles, sorted, with how often they occur.

    A key is the text's number in the block above ``SHINGLE_BITS`` bits of the shingle's hash.
    """
    hashes, bounds = shingle_hashes(*word_hashes(data, offsets, kept))
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort(text << np.uint64(SHINGLE_BITS) | hashes >> np.uint64(64 - SHINGLE_BITS))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    counts = np.diff(np.r_[first, len(keys)])
    keys = keys[first]
    starts = np.arange(len(offsets), dtype=np.uint64) << np.uint64(SHINGLE_BITS)
    return keys, counts, np.searchsorted(keys, starts)


def jaccard(left: tuple, right: tuple, kept: Powers) -> np.ndarray:
    """Jaccard similarity, text by text, of two blocks ``(bytes, offsets)`` of as many texts.

    0 where either has no words.
    """
    (a, _, ba), (b, _, bb) = distinct_shingles(*left, kept), distinct_shingles(*right, kept)
    shared = np.intersect1d(a, b, assume_unique=True) >> np.uint64(SHINGLE_BITS)
    n = len(ba) - 1
    same = np.bincount(shared.astype(np.int64), minlength=n)
    whole = np.diff(ba) + np.diff(bb) - same
    return np.divide(same, whole, out=np.zeros(n), where=whole > 0)


def similar_rows(similarity: float):
    """For ``mapInArrow``: the first two columns of rows whose texts (third and fourth) are so similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = Powers()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                (_, *left), = text_blocks(part.column(2), 1 << 62)
                (_, *right), = text_blocks(part.column(3), 1 << 62)
                yield part.select([0, 1]).filter(pa.array(jaccard(left, right, kept) >= similarity))
    return run


def similar_texts(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(id, hub)`` whose texts ``(id, text)`` have at least such Jaccard similarity."""
    both = pairs.join(texts, "id").join(texts.select(F.col("id").alias("hub"), F.col("text").alias("other")), "hub")
    kind = pairs.schema["id"].dataType.simpleString()
    return both.select("id", "hub", "text", "other").mapInArrow(similar_rows(similarity), f"id {kind}, hub {kind}")
