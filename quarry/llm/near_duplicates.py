"""Near-duplicate documents by improved consistent weighted sampling.

A document is its bag of five-word shingles, weighted by how often it holds them
and by how rare they are in the corpus.  Consistent weighted sampling draws, for
each of ``BANDS * ROWS`` random functions, one shingle so that two documents draw
the same one with a chance equal to their weighted Jaccard similarity.  Draws are
grouped in bands; documents that agree on a band are candidates, and a link
stands if the weighted Jaccard similarity of the whole texts is high enough.
Linked documents form a class.

With 16 bands of 4 draws a pair at a similarity of 0.8 meets with a chance of
99.98 %, a pair at 0.3 with 12 %.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import text_or_empty
from quarry.llm.linking import bucket_members, kept, linked_members, links_in_groups, only_ids
from quarry.llm.shingles import SHINGLE_BITS, Powers, distinct_shingles, least, mixed, text_blocks
from quarry.session import cut_lineage

BANDS, ROWS = 16, 4
SIMILARITY = 0.8
SLOT_BITS = 18    # shingles are counted in so many slots, whatever the size of the corpus
COMMON = 0.01     # shingles in a smaller share of the documents than this weigh 1
LEAST_WEIGHT = 0.5
DRAW_BITS = 14    # entries in the tables of random numbers
GRID = 8          # steps per doubling of a weight, for the draws only

_random = np.random.default_rng(7_919)
FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
GAMMA_R = _random.gamma(2, 1, 1 << DRAW_BITS)
LOG_GAMMA_C = np.log(_random.gamma(2, 1, 1 << DRAW_BITS))
BETA = _random.random(1 << DRAW_BITS)
SHINGLE = np.uint64((1 << SHINGLE_BITS) - 1)


def slots(keys: np.ndarray) -> np.ndarray:
    """The slot of each shingle, from its key."""
    return ((keys & SHINGLE) >> np.uint64(SHINGLE_BITS - SLOT_BITS)).astype(np.int64)


def document_counts(documents: DataFrame) -> np.ndarray:
    """For each slot, the number of documents with a shingle in it; the last entry counts documents.

    Every task sums its own documents first and sends one row per slot at most;
    the driver gets ``2 ** SLOT_BITS`` numbers, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, total = Powers(), np.zeros((1 << SLOT_BITS) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                keys, _, _ = distinct_shingles(data, offsets, kept)
                total[:-1] += np.bincount(slots(keys), minlength=1 << SLOT_BITS)
                total[-1] += len(offsets) - 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["slot", "n"])

    rows = documents.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    found, counts = rows.toPandas().to_numpy(np.int64).reshape(-1, 2).T, np.zeros((1 << SLOT_BITS) + 1, np.int64)
    counts[found[0]] = found[1]
    return counts


def rarity_weights(counts: np.ndarray) -> np.ndarray:
    """The weight of the shingles in each slot: 1 if rare, down to ``LEAST_WEIGHT`` if in every document."""
    share = np.maximum(counts[:-1], 1) / max(1, counts[-1])
    return np.clip((1 - np.log(share)) / (1 - np.log(COMMON)), LEAST_WEIGHT, 1)


class WeightedSampler:
    """Weights of shingles, and draws from whole texts."""

    def __init__(self, rarity: np.ndarray):
        self.rarity, self.kept = rarity, Powers()
        self.rows: dict[int, int] = {}
        self.table = np.empty((0, 1 << DRAW_BITS), np.uint64)

    def weighted(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts, bounds = distinct_shingles(data, offsets, self.kept)
        return keys, counts * self.rarity[slots(keys)], bounds

    def draw_table(self, levels: np.ndarray) -> np.ndarray:
        """For each weight, the row that holds its draws: the order to compare by, then the step drawn."""
        for level in np.unique(levels).tolist():
            if level not in self.rows:
                step = np.floor(level / GRID * np.log(2) / GAMMA_R + BETA)
                order = (LOG_GAMMA_C - GAMMA_R * (step - BETA + 1)).astype(np.float32).view(np.int32).astype(np.int64)
                order = np.where(order < 0, -1 - (order & 0x7FFFFFFF), order) + (1 << 31)
                named = mixed(step.astype(np.int64).astype(np.uint64)) >> np.uint64(32)
                self.rows[level] = len(self.table)
                self.table = np.vstack([self.table, order.astype(np.uint64) << np.uint64(32) | named])
        lookup = np.zeros(int(levels.max()) - int(levels.min()) + 1, np.int64)
        for level in self.rows:
            if levels.min() <= level <= levels.max():
                lookup[level - int(levels.min())] = self.rows[level]
        return lookup[levels - levels.min()]

    def sketches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One key per text and band, and a byte of every draw; texts without words get some that the caller must not use."""
        keys, weights, bounds = self.weighted(data, offsets)
        bands = np.zeros((len(offsets) - 1, BANDS), np.uint64)
        draws = np.zeros((len(offsets) - 1, BANDS * ROWS), np.uint8)
        if not len(keys):
            return bands, draws
        shingle = mixed(keys & SHINGLE)
        low = shingle & np.uint64(0xFFFFFFFF)
        base = self.draw_table(np.rint(GRID * np.log2(weights)).astype(np.int64)) << DRAW_BITS
        table = self.table.ravel()
        for k, factor in enumerate(FACTORS):
            place = (shingle * factor >> np.uint64(64 - DRAW_BITS)).view(np.int64)
            place += base
            draw = least(table.take(place) + low, bounds, np.uint64(0))
            bands[:, k // ROWS] = mixed(bands[:, k // ROWS] * np.uint64(3) + draw)
            draws[:, k] = mixed(draw) >> np.uint64(56)
        return bands + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), draws

    def similarity(self, left: tuple, right: tuple) -> np.ndarray:
        """Weighted Jaccard similarity, text by text, of two blocks of as many texts."""
        (a, wa, ba), (b, wb, bb) = self.weighted(*left), self.weighted(*right)
        _, ia, ib = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        n, text = len(ba) - 1, lambda keys: (keys >> np.uint64(SHINGLE_BITS)).astype(np.int64)
        shared = np.bincount(text(a[ia]), np.minimum(wa[ia], wb[ib]), n)
        whole = np.bincount(text(a), wa, n) + np.bincount(text(b), wb, n) - shared
        return np.divide(shared, whole, out=np.zeros(n), where=whole > 0)


def banded_texts(documents: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``(doc_id, digest, keys, draws)`` of every document; texts without words have no keys."""
    shared = documents.sparkSession.sparkContext.broadcast(rarity)  # 2 ** SLOT_BITS numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(shared.value)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(2)):
                keys, draws = sampler.sketches(data, offsets)
                words = word_counts(data, offsets)
                rows = [k if n else [] for k, n in zip(keys.view(np.int64).tolist(), words)]
                part = batch.slice(first, len(rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(rows, pa.list_(pa.int64())),
                     pa.array([d.tobytes() for d in draws], pa.binary())], ["doc_id", "digest", "keys", "draws"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    text = text_or_empty()
    return documents.select("doc_id", F.unhex(F.md5(text.cast("binary"))).alias("digest"), text.alias("text")).mapInArrow(
        run, f"doc_id {kind}, digest binary, keys array<bigint>, draws binary")


def word_counts(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Whether each text has any byte that isn't an ASCII blank, as a count."""
    solid = np.r_[0, np.cumsum((data != 32) & ((data < 9) | (data > 13)))]
    return np.diff(solid[offsets]).tolist()


def similar_pairs(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """The pairs ``(id, hub)`` whose texts ``(id, text)`` are at least so similar."""
    shared = pairs.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                (_, *left), = text_blocks(part.column(2), 1 << 62)
                (_, *right), = text_blocks(part.column(3), 1 << 62)
                near = pa.array(sampler.similarity(left, right) >= similarity)
                yield part.select([0, 1]).filter(near)

    both = (pairs.join(texts, "id").withColumnRenamed("text", "left")
            .join(texts.select(F.col("id").alias("hub"), F.col("text").alias("right")), "hub")
            .select("id", "hub", "left", "right"))
    kind = pairs.schema["id"].dataType.simpleString()
    return both.mapInArrow(run, f"id {kind}, hub {kind}")


def counted_by_rarity(rows: DataFrame, rarity: np.ndarray) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """How often shingles count and what they weigh each time, for tasks on ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(rarity)
    return lambda keys, counts: (counts, shared.value[slots(keys)])


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, kept)`` for every document.

    ``class_id`` is the least ``doc_id`` of the document's class, and only that
    document is kept.  Equal texts always share a class, empty ones (null counts
    as empty) among themselves; texts without words are near to nothing else.
    Equal texts are merged before anything is compared.  A row with a null
    ``doc_id`` is in the class of its text but never kept, unless the text has no
    other row: then ``class_id`` is null and the row is kept.  Repeated rows get
    equal results; other columns are not read; an empty table gives an empty result.
    """
    rarity = rarity_weights(document_counts(documents))
    rows = cut_lineage(banded_texts(documents, rarity))
    texts = cut_lineage(rows.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("draws").alias("draws")))
    members = bucket_members(texts.filter("id is not null").select("id", "keys"))
    involved = kept(members.select("id").distinct())
    bodies = cut_lineage(only_ids(documents.select(F.col("doc_id").alias("id"), "text"), involved, "id")
                         .dropDuplicates(["id"]))
    _, roots = linked_members(members, kept(texts.select("id", "draws").join(involved, "id")),
                              lambda pairs: similar_pairs(pairs, bodies, rarity, similarity),
                              lambda groups: links_in_groups(groups, bodies, similarity, counted_by_rarity(groups, rarity)))
    classes = texts.select("digest", "id").join(roots, "id", "left").select(
        "digest", F.coalesce("root", "id").alias("class_id"))
    return rows.select("doc_id", "digest").join(classes, "digest").select(
        "doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.col("class_id").isNull()).alias("kept"))


def one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those that repeat another of their class; a repeated row stays once."""
    classes = cut_lineage(near_duplicate_classes(documents, similarity).filter("doc_id is not null"))
    gone = cut_lineage(classes.filter("not kept").select(F.col("doc_id").alias("id")).distinct())
    twice = cut_lineage(classes.filter("kept").groupBy(F.col("doc_id").alias("id"))
                        .agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("id"))
    once = only_ids(documents, cut_lineage(gone.union(twice)), "doc_id", keep=False)
    if twice.isEmpty():
        return once
    return once.union(only_ids(documents, twice, "doc_id").dropDuplicates(["doc_id"]).select(documents.columns))
