"""Collocations: phrases whose words stand together more often than apart.

Frequent phrases are found in two passes.  The first counts hashes of phrases, which take
a few bytes each, and the second counts the phrases themselves, but only those whose hash
was frequent.  In the first pass phrases grow word by word: one can only be frequent if
both phrases without its last or first word are.

The hashes found frequent are marked in a bit map of fixed size, which every task gets (see :mod:`quarry.llm.hash_marks`).
Phrases that share a bit with a frequent one are counted as well, and then dropped for their own count.

Texts are lower-cased in ASCII and cut into pieces at punctuation and line ends; words
are separated by blanks and tabs.  Everything is done per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.expressions import text_or_empty
from quarry.llm.hash_marks import frequent_hashes, marked, ranges_for
from quarry.llm.shingles import BYTE_VALUES, PLACE_FACTORS, Powers, mixed, text_blocks
from quarry.session import cut_lineage

SUPPORT = 10
MAX_WORDS = 3
CONTAINED = 50    # per cent of a phrase's occurrences inside a longer one that make it a part of that
FIRST = 2000      # collocations listed per language
SLOT_BITS = 27    # the bit map has 2 ** SLOT_BITS bits, 16 MB
BUFFER = 1 << 20  # phrases a task holds before it sends them on
RANGE_BYTES = 16 << 20  # of text behind the hashes that are compared in one task

LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[[*b".,;:!?\n\x0b\x0c\r"]] = 10
LETTERS[9] = 32


class Words:
    """The words of one block of texts, with the phrases that they make."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, salts: np.ndarray, kept: Powers):
        self.data = data = LETTERS[data]
        solid = np.r_[False, (data != 32) & (data != 10), False]
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        self.begin = np.flatnonzero(solid[1:-1] & (~solid[:-2] | border[:-1]))
        self.end = np.flatnonzero(solid[1:-1] & (~solid[2:] | border[1:])) + 1
        up, down = kept.upto(len(data))
        sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * up[:len(data)])]
        self.hashes = mixed((sums[self.end] - sums[self.begin]) * down[self.begin])
        self.text = np.searchsorted(offsets, self.begin, "right") - 1
        self.salts = salts[self.text]
        breaks = np.cumsum(data == 10)
        piece = breaks[self.begin] + self.text if len(self.begin) else self.begin
        self.joined = piece[1:] == piece[:-1]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every phrase of ``size`` words, and the phrase's hash."""
        n = max(0, len(self.hashes) - size + 1)
        whole, found = np.ones(n, bool), self.salts[:n].copy()
        for j in range(size):
            found += self.hashes[j:j + n] * PLACE_FACTORS[j]
            if j:
                whole &= self.joined[j - 1:j - 1 + n]
        first = np.flatnonzero(whole)
        return first, mixed(found[first])


def blocks_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    """The words of rows ``(lang, text)``, in blocks, with the languages of each block's texts."""
    kept, salts = Powers(), {}
    for batch in batches:
        for lang in batch.column(0).unique().to_pylist():
            salts[lang] = np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()))
        for first, data, offsets in text_blocks(batch.column(1)):
            langs = batch.column(0).slice(first, len(offsets) - 1)
            yield Words(data, offsets, np.array([salts[v] for v in langs.to_pylist()], np.uint64), kept), langs


def frequent_sizes(texts: DataFrame, sizes: list[int], bits: np.ndarray | None, least: int, range_bits: int) -> np.ndarray:
    """A bit map of the phrases of these sizes that occur ``least`` times, with those already marked in ``bits``.

    With ``bits``, only phrases are looked at whose parts, without the first or the last word, are marked there.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for words, _ in blocks_of_words(batches):
            for size in sizes:
                first, found = words.phrases(size)
                if shared.value is not None:
                    part = np.zeros(len(words.hashes) + 1, bool)
                    at, parts = words.phrases(size - 1)
                    part[at] = marked(shared.value, parts)
                    found = found[part[first] & part[first + 1]]
                yield found

    found = frequent_hashes(texts, hashes, least, SLOT_BITS, range_bits, BUFFER)
    shared.unpersist()
    return found if bits is None else found | bits


def count_marked(texts: DataFrame, bits: np.ndarray, max_words: int) -> DataFrame:
    """``(lang, size, phrase, n)``: the exact counts of all marked phrases; size 0 counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)
    names = ["lang", "size", "phrase", "n"]

    def counts(words: Words, langs: pa.Array) -> Iterator[pa.Table]:
        whole = words.data.tobytes()
        per_text = np.bincount(words.text, minlength=len(langs))
        yield pa.table([langs, pa.array(np.zeros(len(langs), np.int32)), pa.array([b""] * len(langs)), pa.array(per_text)], names)
        for size in range(1, max_words + 1):
            first, found = words.phrases(size)
            near = marked(shared.value, found)
            _, one, n = np.unique(found[near], return_index=True, return_counts=True)
            first = first[near][one]
            last = first + size - 1
            begin, end = words.begin[first], words.end[last]
            phrases = [whole[a:b] for a, b in zip(begin.tolist(), end.tolist())]
            lengths = np.r_[0, np.cumsum(words.end - words.begin)]
            for i in np.flatnonzero(end - begin != lengths[last + 1] - lengths[first] + size - 1).tolist():
                phrases[i] = b" ".join(phrases[i].split())
            yield pa.table([langs.take(pa.array(words.text[first])), pa.array(np.full(len(n), size, np.int32)),
                            pa.array(phrases, pa.binary()), pa.array(n)], names)

    def summed(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(names[:3], use_threads=False).aggregate([("n", "sum")]).rename_columns(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, least = [], 0, BUFFER // 6
        for words, langs in blocks_of_words(batches):
            for table in counts(words, langs):
                held.append(table)
                n += len(table)
            if n > 2 * least:
                held = [summed(held)]
                n = len(held[0])
                pa.default_memory_pool().release_unused()
                if n > least:
                    yield from held[0].to_batches(1 << 16)
                    held, n = [], 0
        if held:
            yield from summed(held).to_batches(1 << 16)

    rows = texts.mapInArrow(run, "lang string, size int, phrase binary, n bigint")
    return rows.groupBy("lang", "size", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, support: int = SUPPORT, max_words: int = MAX_WORDS) -> DataFrame:
    """``(lang, size, phrase, n)`` of every phrase of up to ``max_words`` words that occurs ``support`` times; size 0 counts all words."""
    texts = documents.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = ranges_for(n_bytes, SLOT_BITS, RANGE_BYTES)
    bits = None
    for sizes in [[1, 2], *[[size] for size in range(3, max_words + 1)]]:
        bits = frequent_sizes(texts, sizes, bits, support, range_bits)
    return count_marked(texts, bits, max_words).filter((F.col("size") == 0) | (F.col("n") >= support))


def part(first: Column, size: Column) -> Column:
    """So many of the row's words, joined again."""
    return F.array_join(F.slice("words", first, size), " ")


def collocations(documents: DataFrame, support: int = SUPPORT, max_words: int = MAX_WORDS, most: int = FIRST) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the first ``most`` collocations of each language.

    A phrase of 2 to ``max_words`` words with ``a`` occurrences is cut in two where its parts, which occur ``l``
    and ``r`` times, explain it best; its score is a million times ``a * a / (l * r)``, rounded down.  Phrases of which a longer
    frequent one covers ``CONTAINED`` per cent or more are left out.  ``n`` counts the language's words.
    Null texts have no words, a null ``lang`` is ``und``, repeated rows count each time, other columns are not read;
    a language without collocations has no row.
    """
    counts = cut_lineage(frequent_phrases(documents, support, max_words))
    known = counts.filter("size > 0")
    phrases = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(cast(a as decimal(18,0)) * cast(1000000 * a as decimal(19,0)))"
                   " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))

    longer = phrases.filter("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inner"))
    longer = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)).alias("first"))
    covering = (longer.select("lang", part(F.col("first"), F.col("inner")).alias("phrase"), F.col("a").alias("longer"))
                .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    order = W.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    totals = counts.filter("size = 0").select("lang", F.col("n"))
    return (best.join(covering, ["lang", "phrase"], "left").filter(f"longer is null or 100 * longer < {CONTAINED} * a")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
