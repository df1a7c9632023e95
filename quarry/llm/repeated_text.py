"""Removing long byte strings that occur earlier in the corpus.

This is suffix sorting by bucket-pointer refinement, cut down to the question
whether two suffixes agree on their first ``length`` bytes.  Suffixes start in
buckets by their first 4 bytes.  A bucket is refined by the buckets of its
suffixes at a later offset: the buckets by 8 bytes follow from those by 4 at
offsets 0 and 4, and so on; every refinement reuses the last.  A bucket's name
is a hash, so all tasks name equal strings alike without a common table.

Suffixes are sorted across the cluster only where it can matter:

1. Of the suffixes that start inside a string of ``length`` bytes, the one in the
   least 48-byte bucket stands for it, so equal strings choose alike.  Neighbouring
   strings mostly choose the same suffix and form one stretch.
2. These suffixes are sorted by bucket.  A bucket with one member has no repeat.
   If all its members have equal stretches, all but the first are repeats.
3. The few other buckets (where a repeated passage begins or ends) are refined
   to the full ``length``, string by string.

Each batch sorts its own rows first and passes on one per bucket, so a string
that fills a third of the corpus reaches the sort once per batch.

Names have 64 bits; equal stretches agree on a name and 48 bits of another.  In step 3 a string
is mistaken for another with a chance of n/2**64 for n strings at such borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import NOT_BLANK, text_or_empty
from quarry.llm.linking import only_ids
from quarry.llm.shingles import BYTE_VALUES, Powers, mixed, text_blocks
from quarry.session import cut_lineage

LENGTH = 100
FIRST_BYTES = 4
BUCKET_BYTES = 48
LOW = np.uint64(0xFFFFFFFF)
STRETCH_SHIFT = 16  # 48 bits tell the stretches of one bucket apart
SORTED, REFINED, REPEATED = 0, 1, 2
MIXED = np.iinfo(np.int64).min  # stands for a stretch: "this bucket has several"
MAX_BROADCAST_ROWS = 1_000_000


def refined(names: np.ndarray, offset: int) -> np.ndarray:
    """Names by twice or fewer as many bytes, from names at each place and ``offset`` later."""
    return mixed(names[:len(names) - offset] * np.uint64(0x9FB21C651E98DF25) + names[offset:])


def bucket_names(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of every suffix by its first ``size`` bytes, as far as there are so many."""
    if len(data) < size:
        return np.empty(0, np.uint64)
    wide = data.astype(np.uint64)
    names = sum((wide[i:len(wide) - FIRST_BYTES + 1 + i] << np.uint64(8 * i) for i in range(1, FIRST_BYTES)),
                wide[:len(wide) - FIRST_BYTES + 1])
    known = FIRST_BYTES
    while known < size:
        step = min(known, size - known)
        names, known = refined(names, step), known + step
    return names


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, kept: Powers) -> tuple[np.ndarray, ...]:
    """``(text, bucket, stretch, first, last)``: runs of strings that share their chosen suffix.

    ``first`` and ``last`` are the starts of the run's strings in the text.
    """
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    names = bucket_names(data, BUCKET_BYTES)
    chosen = sliding_least((names & ~LOW) | np.arange(len(names), dtype=np.uint64), length - BUCKET_BYTES + 1)
    crossing = np.zeros(len(data) + 1, np.int64)
    np.add.at(crossing, np.maximum(offsets[1:-1] - length + 1, 0), 1)
    np.add.at(crossing, offsets[1:-1], -1)
    place = np.flatnonzero(np.cumsum(crossing[:len(chosen)]) == 0)
    if not len(place):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    suffix = (chosen[place] & LOW).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (suffix[1:] != suffix[:-1]) | (place[1:] != place[:-1] + 1)])
    first, last, suffix = place[new], place[np.r_[new[1:], len(place)] - 1], suffix[new]
    up, down = kept.upto(len(data))
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * up[:len(data)])]
    shape = ((last - first) * 1009 + (suffix - first)).astype(np.uint64)
    stretch = mixed((sums[last + length] - sums[first]) * down[first] + mixed(shape + np.uint64(1)))
    text = np.searchsorted(offsets, first, "right") - 1
    return (text, names[suffix].view(np.int64), (stretch >> np.uint64(STRETCH_SHIFT)).view(np.int64),
            first - offsets[text], last - offsets[text])


def by_group(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of the sorted rows starts a new group of the first key, and of all keys."""
    new = [np.r_[True, k[1:] != k[:-1]] if len(k) else np.empty(0, bool) for k in keys]
    return new[0], np.logical_or.reduce(new)


def several_stretches(bucket: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by both: whether the row's bucket is mixed, and whether it repeats the row before."""
    new_bucket, new = by_group(bucket, stretch)
    group = np.cumsum(new_bucket) - 1
    kinds = np.bincount(group, new | (stretch == MIXED))
    marked = np.bincount(group, stretch == MIXED) > 0
    return (marked | (kinds > 1))[group] if len(group) else new, ~new


#: ``place`` packs the first string's start, how many strings follow it (under 256), and the step.
ROW = "deal bigint, stretch bigint, unit bigint, place bigint"


def _batch(deal, stretch, unit, first, last, step) -> pa.RecordBatch:
    place = (first << 8 | last - first) << 2 | step
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (deal, stretch, unit, place)],
                                      ["deal", "stretch", "unit", "place"])


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    deal, stretch, unit, place = (c.to_numpy() for c in batch.columns)
    first = place >> 10
    return [deal, stretch, unit, first, first + (place >> 2 & 255), place & 3]


def spans_of(rows: DataFrame, step: int) -> DataFrame:
    """``(unit, first, last)`` of the rows that are at a step."""
    return rows.filter(F.col("place").bitwiseAND(3) == step).select(
        "unit", F.expr("int(place >> 10)").alias("first"), F.expr("int((place >> 10) + (place >> 2 & 255))").alias("last"))


def find_stretches(length: int):
    """Rows of each batch of ``(unit, text)``; only the first row of each unmixed bucket is to be sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = Powers()
        for batch in batches:
            units = batch.column(0).to_numpy()
            found = []
            for row, data, offsets in text_blocks(batch.column(1)):
                text, *rest = stretches(data, offsets, length, kept)
                found.append((units[row + text], *rest))
            if not found:
                continue
            unit, bucket, stretch, first, last = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((first, unit, stretch, bucket))
            unit, bucket, stretch, first, last = (c[order] for c in (unit, bucket, stretch, first, last))
            mixed_bucket, again = several_stretches(bucket, stretch)
            step = np.where(again, REPEATED, np.where(mixed_bucket, REFINED, SORTED))
            # What is settled here is dealt out evenly; equal stretches of mixed buckets meet to go on once.
            deal = np.select([step == SORTED, step == REFINED], [bucket, bucket ^ (stretch << STRETCH_SHIFT)], unit * 1_000_003 + first)
            yield _batch(deal, stretch, unit, first, last, step)
            if len(marks := np.unique(bucket[mixed_bucket])):
                zero = np.zeros(len(marks), np.int64)
                yield _batch(marks, zero + MIXED, zero, zero, zero, zero + SORTED)
    return run


def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settles the buckets of a partition that is sorted by ``deal``, ``stretch`` and place."""
    def settled(rows: list[np.ndarray]) -> pa.RecordBatch:
        deal, stretch, unit, first, last, step = rows
        mixed_bucket, again = several_stretches(deal, stretch)
        step = np.where(again, REPEATED, np.where(mixed_bucket, REFINED, SORTED))
        found = (step != SORTED) & (stretch != MIXED)
        return _batch(*(c[found] for c in (deal, stretch, unit, first, last, step)))

    held = None  # the last bucket, which may go on in the next batch
    before = None
    for batch in batches:
        rows = _columns(batch)
        open_ = rows[5] == SORTED
        done = [c[~open_] for c in rows]
        if len(known := np.flatnonzero(done[5] == REFINED)):
            deal, stretch = done[0][known], done[1][known]
            again = np.r_[before == (deal[0], stretch[0]), (deal[1:] == deal[:-1]) & (stretch[1:] == stretch[:-1])]
            before = deal[-1], stretch[-1]
            done[5] = done[5].copy()
            done[5][known[again]] = REPEATED
        yield _batch(*done)
        rows = [c[open_] for c in rows]
        if held:
            rows = [np.concatenate(c) for c in zip(held, rows)]
        if len(rows[0]):
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            yield settled([c[:cut] for c in rows])
            held = [c[cut:] for c in rows]
    if held:
        yield settled(held)


def find_strings(length: int):
    """Names of the strings in the stretches of ``(unit, text, spans)``; batches settle their own repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, spans, found = batch.column(0).to_numpy(), batch.column(2), []
            for row, data, offsets in text_blocks(batch.column(1)):
                names = bucket_names(data, length)
                for i, start in enumerate(offsets[:-1].tolist()):
                    for span in spans[row + i].as_py():
                        place = np.arange(span["first"], span["last"] + 1)
                        found.append((names[start + place], np.full(len(place), units[row + i]), place))
            if found:
                name, unit, place = (np.concatenate(c) for c in zip(*found))
                order = np.lexsort((place, unit, name))
                name, unit, place = name[order].view(np.int64), unit[order], place[order]
                again = ~by_group(name)[0]
                yield _batch(np.where(again, unit * 1_000_003 + place, name), place * 0, unit, place, place,
                             np.where(again, REPEATED, SORTED))
    return run


def sort_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the strings that aren't the first of their name, from a partition sorted like the buckets'."""
    last = None
    for batch in batches:
        rows = _columns(batch)
        open_ = np.flatnonzero(rows[5] == SORTED)
        again = rows[5] != SORTED
        if len(open_):
            name = rows[0][open_]
            again[open_] = np.r_[last is not None and name[0] == last, name[1:] == name[:-1]]
            last = name[-1]
        yield _batch(*(c[again] for c in rows[:5]), np.full(again.sum(), REPEATED))


def sorted_rows(rows: DataFrame) -> DataFrame:
    return rows.repartition("deal").sortWithinPartitions("deal", "stretch", "unit", "place")


def merged(spans: DataFrame) -> DataFrame:
    """``(unit, spans)``: each unit's ``(first, last)`` spans in order, joined where they touch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for packed in batch.column(1):
                first, last = np.divmod(np.sort(packed.values.to_numpy()), 1 << 31)
                reach = np.maximum.accumulate(last)
                new = np.flatnonzero(np.r_[True, first[1:] > reach[:-1] + 1])
                made.append([{"first": a, "last": b} for a, b in zip(
                    first[new].tolist(), reach[np.r_[new[1:], len(first)] - 1].tolist())])
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, kind)], ["unit", "spans"])
    packed = F.col("first").cast("bigint") * (1 << 31) + F.col("last")
    return spans.groupBy("unit").agg(F.collect_list(packed).alias("packed")).mapInArrow(
        run, "unit bigint, spans array<struct<first:int,last:int>>")


def beside(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Texts with their unit's merged spans; few spans travel to the texts, many meet them in a shuffle."""
    few = (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= MAX_BROADCAST_ROWS
    return texts.join(F.broadcast(spans) if few else spans, "unit", how)


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(unit, first, last)``: runs of string starts in ``texts (unit, text)`` whose strings occur earlier.

    Earlier means a smaller unit, or an earlier start in the same one.
    """
    if not BUCKET_BYTES < length <= BUCKET_BYTES + 255:
        raise ValueError(f"length must be over {BUCKET_BYTES} and at most {BUCKET_BYTES + 255} bytes")
    rows = sorted_rows(texts.select("unit", "text").mapInArrow(find_stretches(length), ROW))
    settled = cut_lineage(rows.mapInArrow(sort_buckets, ROW))
    open_ = beside(texts, cut_lineage(merged(spans_of(settled, REFINED))), "inner")
    strings = sorted_rows(open_.select("unit", "text", "spans").mapInArrow(find_strings(length), ROW))
    return spans_of(settled, REPEATED).union(spans_of(strings.mapInArrow(sort_strings, ROW), REPEATED))


def cut(text: bytes, spans: list[tuple[int, int]], length: int) -> tuple[bytes, int, int]:
    """The bytes outside all strings that start in the spans, how many went, and in how many runs."""
    kept, at, runs = [], 0, 0
    end = -1
    for first, last in sorted(spans):
        if first > end:
            kept.append(text[max(end, 0):first])
            runs += 1
        end = max(end, last + length)
    kept.append(text[max(end, 0):])
    rest = b"".join(kept)
    return rest, len(text) - len(rest), runs


def _cut_texts(documents: DataFrame, carried: list[str], length: int, kind: str) -> DataFrame:
    """``(document, n_bytes, n_removed, n_spans, kept)``: the ``carried`` columns, and what is left.

    ``kind`` is ``binary``, or ``string`` to leave out characters that were cut in two.
    """
    body = text_or_empty()
    unit = F.coalesce(F.col("doc_id").cast("bigint"),
                      F.lit(-(1 << 62)) - F.shiftrightunsigned(F.xxhash64(body), 2))
    rows = documents.select(F.struct(*carried).alias("document"), unit.alias("unit"), body.cast("binary").alias("text"))
    digests = cut_lineage(rows.filter(F.octet_length("text") >= length)
                          .select("unit", F.unhex(F.md5("text")).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("unit").alias("original"), F.count(F.lit(1)).alias("n"))
    copies = cut_lineage(digests.join(firsts.filter("n > 1"), "digest").filter("unit > original")
                         .select(F.col("unit").alias("id")).distinct())
    found = repeated_spans(only_ids(rows, copies, "unit", keep=False).dropDuplicates(["unit"])
                           if has_repeats(digests) else only_ids(rows, copies, "unit", keep=False), length)
    whole = copies.select(F.col("id").alias("unit"), F.lit(0).alias("first"),
                          F.lit((1 << 31) - 1 - length).alias("last"))
    spans = cut_lineage(merged(found.union(whole)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                made = []
                for text, places in zip(part.column(1), part.column(2)):
                    whole = text.as_py()
                    made.append((len(whole), *cut(whole, [(s["first"], s["last"]) for s in places.as_py() or []], length)))
                size, kept, removed, runs = zip(*made)
                if kind == "string":
                    kept = [k.decode("utf-8", "ignore") for k in kept]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c, pa.int64()) for c in (size, removed, runs)],
                     pa.array(kept, pa.string() if kind == "string" else pa.binary())],
                    ["document", "n_bytes", "n_removed", "n_spans", "kept"])

    document = rows.schema["document"].dataType.simpleString()
    return beside(rows, spans, "left").select("document", "text", "spans").mapInArrow(
        run, f"document {document}, n_bytes bigint, n_removed bigint, n_spans bigint, kept {kind}")


def has_repeats(units: DataFrame) -> bool:
    """Whether a unit has several rows."""
    return not units.groupBy("unit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty()


def remove_repeated_text(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_bytes)`` for every document.

    Every byte covered by a string of ``length`` bytes that also starts earlier
    (at a smaller ``doc_id``, or earlier in the same text) is removed; strings are
    judged on the texts as given.  ``n_spans`` counts the removed runs.  What is
    left may be cut inside a character, so it is given as bytes.

    Copies of a whole text go without being searched.  Null and empty texts have
    nothing to remove.  Repeated rows count as one document and get equal
    results.  Documents without ``doc_id`` come before all others, in an order
    set by their texts.  Other columns are not read.
    """
    return _cut_texts(documents, ["doc_id"], length, "binary").select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").alias("kept_bytes"))


def clean_documents(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with the same columns, without repeated passages.

    Documents that have no word left are dropped.  ``n_chars``, if there is such
    a column, is the length of the new text.
    """
    cut_ = _cut_texts(documents, [c for c in documents.columns if c != "text"], length, "string")
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("bigint")}
    return cut_.filter(F.col("kept").rlike(NOT_BLANK)).select(
        *[new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in documents.columns])
