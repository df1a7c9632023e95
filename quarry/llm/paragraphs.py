"""Paragraphs that occur again elsewhere, by MinHash banding.

Lines of at least ``MIN_WORDS`` words are compared as a whole, and also sentence by
sentence: a passage that was set into the middle of other text is then found as
well.  A shorter sentence is joined to those behind it in its line, or before it at
the line's end, until they have ``MIN_WORDS`` words.  So paragraphs may overlap; those
that overlap the first one of their class are no repeats of it.

Equal paragraphs meet by their hash.  Different ones meet by bands of MinHash
values over five-word shingles: paragraphs that share a band are compared by exact
Jaccard similarity until their class is settled (see :mod:`quarry.llm.linking`).
Links make components, and all but the first paragraph of a component may be removed.

With 5 bands of 3 values a pair at a similarity of 0.8 meets with a chance of
97 %, a pair at 0.9 with 99.9 %; more values to a band would lose such pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.fingerprints import add_fingerprints, short_sketch
from quarry.llm.hash_marks import frequent_hashes, marked, ranges_for
from quarry.llm.linking import linked_members, links_in_groups, only_ids
from quarry.llm.shingles import WIDTH, Powers, mixed, shingle_hashes, similar_texts, text_blocks, word_hashes
from quarry.session import cut_lineage

MIN_WORDS = 10
SIMILARITY = 0.8
BANDS, ROWS = 5, 3
MIN_SLOT_BITS, MAX_SLOT_BITS = 20, 30  # bit maps of hashes grow with the texts, up to 128 MB
SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)

_random = np.random.default_rng(15_485_863)
FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Paragraphs:
    """The paragraphs of one block of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kept: Powers, min_words: int):
        self.data, self.words, self.texts = data, *word_hashes(data, offsets, kept)
        n = len(self.words)
        solid = np.r_[False, (data != 32) & ((data < 9) | (data > 13)), False]
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        begin = np.flatnonzero(solid[1:-1] & (~solid[:-2] | border[:-1]))
        end = np.flatnonzero(solid[1:-1] & (~solid[2:] | border[1:])) + 1
        lines = np.r_[0, np.cumsum(data == 10)]
        line_end = np.r_[lines[begin[1:]] != lines[end[:-1]], True] if n else end > 0
        line_end[self.texts[1:][self.texts[1:] > 0] - 1] = True
        last = line_end | np.isin(data[end - 1], SENTENCE_ENDS)
        first, stop = self.stretches(np.r_[0, np.flatnonzero(last) + 1], np.r_[0, np.flatnonzero(line_end) + 1], min_words)
        self.first, self.stop = first, stop
        up, down = kept.upto(n)
        sums = np.r_[np.uint64(0), np.cumsum(self.words * up[:n])]
        self.names = mixed((sums[stop] - sums[first]) * down[first] + (stop - first).astype(np.uint64)).view(np.int64)
        self.text = np.searchsorted(self.texts, first, "right") - 1
        self.n_words = stop - first
        self.start = begin[first] - offsets[self.text] if n else first
        self.end = end[stop - 1] - offsets[self.text] if n else first

    @staticmethod
    def stretches(sentences: np.ndarray, lines: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every paragraph and the one behind its last, from the bounds of sentences and lines."""
        long = np.flatnonzero(np.diff(lines) >= min_words)
        whole, begin = np.c_[lines[long], lines[long + 1]], sentences[:-1]
        line = np.searchsorted(lines, begin, "right") - 1
        solid = np.isin(line, long)
        begin, line_stop = begin[solid], lines[line[solid] + 1]
        stop = sentences[np.minimum(np.searchsorted(sentences, begin + min_words), len(sentences) - 1)]
        late = begin + min_words > line_stop
        begin = np.where(late, sentences[np.searchsorted(sentences, line_stop - min_words, "right") - 1], begin)
        found = np.unique(np.r_[whole, np.c_[begin, np.where(late, line_stop, stop)]], axis=0)
        return found[:, 0], found[:, 1]

    def band_keys(self) -> np.ndarray:
        keys = np.zeros((len(self.first), BANDS), np.uint64)
        if not len(keys):
            return keys.view(np.int64)
        shingles, _ = shingle_hashes(self.words, np.array([0, len(self.words)]))
        first = np.minimum(self.first, len(shingles) - 1)
        ranges = np.c_[first, np.maximum(self.stop - WIDTH + 1, first + 1)].ravel()
        for k, factor in enumerate(FACTORS):
            values = np.r_[mixed(shingles * factor), np.uint64(0)]  # a range may end behind the last shingle
            keys[:, k // ROWS] = mixed(keys[:, k // ROWS] * np.uint64(3) + np.minimum.reduceat(values, ranges)[::2])
        return (keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def occurrences(documents: DataFrame, min_words: int, bits: np.ndarray) -> DataFrame:
    """``(name, doc_id, start, end, n_words)`` of every paragraph marked in ``bits``; places are bytes of the UTF-8 text."""
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = Powers()
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                found = Paragraphs(data, offsets, kept, min_words)
                near = marked(shared.value, found.names.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.names[near]), batch.column(0).take(pa.array(row + found.text[near])),
                     *[pa.array(c[near], pa.int64()) for c in (found.start, found.end, found.n_words)]],
                    ["name", "doc_id", "start", "end", "n_words"])
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"name bigint, doc_id {kind}, start bigint, end bigint, n_words bigint")


def bands(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per batch of texts: the names of all paragraphs, and ``key, id, start, stop`` for each band of each different one.

    Places are counted in words over all texts.  They are those of the last start and the first stop.
    """
    kept, at = Powers(), TaskContext.get().partitionId() << 40
    for batch in batches:
        found, starts, stops = [], [], []
        for _, data, offsets in text_blocks(batch.column(0)):
            found.append(Paragraphs(data, offsets, kept, min_words))
            starts.append(found[-1].first + at)
            stops.append(found[-1].stop + at)
            at += len(found[-1].words)
        if not found:
            continue
        every = np.concatenate([p.names for p in found])
        names, first = np.unique(every, return_index=True)
        last = len(every) - 1 - np.unique(every[::-1], return_index=True)[1]
        keys = np.concatenate([p.band_keys() for p in found])[first]
        yield every, keys.ravel(), *[np.repeat(c, BANDS) for c in (names, np.concatenate(starts)[last], np.concatenate(stops)[first])]


def repeats(documents: DataFrame, min_words: int, slot_bits: int, range_bits: int) -> np.ndarray:
    """A bit map of the names that occur twice and of the bands that may hold a repeat.

    A band found in a single batch, where all its paragraphs overlap each other, holds none.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for every, keys, _, starts, stops in bands(batches, min_words):
            yield every.view(np.uint64)
            if len(keys):
                order = np.argsort(keys)
                begin = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
                several = np.diff(np.r_[begin, len(keys)]) > 1
                apart = several & (np.maximum.reduceat(starts[order], begin) >= np.minimum.reduceat(stops[order], begin))
                keys = keys[order[begin]].view(np.uint64)
                yield keys
                yield keys[apart]
    return frequent_hashes(documents.select("text"), hashes, 2, slot_bits, range_bits)


def colliding(documents: DataFrame, min_words: int, bits: np.ndarray) -> DataFrame:
    """Distinct rows ``(id, key)``: names of paragraphs by the bands that different ones share.

    Only bands marked in ``bits`` are looked at.  A batch sends each of its paragraphs once, so a band that a paragraph
    found everywhere makes large has one row per batch for it.  A band whose paragraphs all overlap each other holds no repeat.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, *columns in bands(batches, min_words):
            near = marked(shared.value, keys.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(c[near]) for c in (keys, *columns)], ["key", "id", "start", "stop"])
    rows = documents.select("text").mapInArrow(run, "key bigint, id bigint, start bigint, stop bigint")
    band = W.partitionBy("key")
    return (rows.withColumns({"least": F.min("id").over(band), "most": F.max("id").over(band),
                              "last_start": F.max("start").over(band), "first_stop": F.min("stop").over(band)})
            .filter("least != most and last_start >= first_stop").select("id", "key").distinct())


def paragraph_texts(documents: DataFrame, min_words: int, bits: np.ndarray) -> DataFrame:
    """``(id, text)``: the name and the bytes of the paragraphs marked in ``bits``, each once per block of texts."""
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = Powers()
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                found, whole = Paragraphs(data, offsets, kept, min_words), data.tobytes()
                names, one = np.unique(found.names, return_index=True)
                near = marked(shared.value, names.view(np.uint64))
                names, one = names[near], one[near]
                before = offsets[found.text[one]]
                places = zip((before + found.start[one]).tolist(), (before + found.end[one]).tolist())
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([whole[a:b] for a, b in places], pa.binary())], ["id", "text"])
    return documents.select("text").mapInArrow(run, "id bigint, text binary")


def repeated_paragraphs(documents: DataFrame, min_words: int = MIN_WORDS,
                        similarity: float = SIMILARITY) -> DataFrame:
    """Every paragraph that is not alone in its class.

    Returns ``doc_id, start, end, n_words, class_doc_id, class_start, removed``:
    the place in bytes of the UTF-8 text, the first paragraph of the class
    (by ``doc_id``, then place) and whether this one is to go.  Paragraphs may overlap.  Documents without
    such a paragraph have no row.  Repeats within a text count.  Null and empty
    texts have no paragraphs; rows without ``doc_id`` take part and come first;
    repeated rows are copies of each other; other columns are not read.
    """
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slot_bits = min(max(MIN_SLOT_BITS, (n_bytes // 8).bit_length()), MAX_SLOT_BITS)
    range_bits = ranges_for(n_bytes, slot_bits)
    twice = repeats(documents, min_words, slot_bits, range_bits)
    members = cut_lineage(colliding(documents, min_words, twice))
    involved = cut_lineage(members.select("id").distinct())
    wanted = frequent_hashes(involved, lambda batches: (b.column(0).to_numpy().view(np.uint64) for b in batches), 1, slot_bits, range_bits)
    texts = cut_lineage(only_ids(paragraph_texts(documents, min_words, wanted), involved, "id").dropDuplicates(["id"]))
    sketches = cut_lineage(add_fingerprints(texts, {"text": "print"}).select("id", short_sketch("print").alias("draws")))
    _, roots = linked_members(members, sketches, lambda pairs: similar_texts(pairs, texts, similarity),
                              lambda groups: links_in_groups(groups, texts, similarity))
    found = cut_lineage(occurrences(documents, min_words, twice | wanted))
    place = F.struct("doc_id", "start", "end")
    named = (found.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"), F.max(place).alias("last"))
             .join(roots.withColumnRenamed("id", "name"), "name", "left").filter("n > 1 or root is not null")
             .withColumn("root", F.coalesce("root", "name")))
    named = cut_lineage(named)
    classes = named.groupBy("root").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("n").alias("n")).filter(
        "n > 1 or not (last.doc_id <=> first.doc_id and last.start < first.end)").select("root", "first")
    members = cut_lineage(named.select("name", "root").join(classes, "root").select("name", "first"))
    few = members.count() <= 1_000_000
    return (found.join(F.broadcast(members) if few else members, "name")
            .select("doc_id", "start", "end", "n_words", F.col("first.doc_id").alias("class_doc_id"),
                    F.col("first.start").alias("class_start"),
                    (~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("start") < F.col("first.end")))).alias("removed")))
