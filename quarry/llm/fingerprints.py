"""MinHash fingerprints of documents, and the near-duplicates that they lead to.

``SIZE`` universal hash functions (multiply and add, modulo 2**64) each order the
five-word shingles of a text; the fingerprint holds the first 16 bits of the
least value under each, as hexadecimal text.  Two fingerprints agree in about as
large a share of places as the texts share shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.linking import bucket_members, linked_members, only_ids
from quarry.llm.shingles import Powers, least, shingle_hashes, similar_texts, text_blocks, word_hashes
from quarry.session import cut_lineage

BANDS, ROWS = 25, 5  # a pair at a similarity of 0.8 shares a band with a chance of 99.995 %
SIZE = 128
DIGITS = 4
SIMILARITY = 0.8

_random = np.random.default_rng(104_729)
FACTORS = _random.integers(1, 1 << 63, SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, SIZE, dtype=np.uint64)
NO_SHINGLE = np.uint64((1 << 64) - 1)


def minhashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least value of every text under every hash function; all ones for a text without words."""
    found = np.empty((len(bounds) - 1, SIZE), np.uint64)
    for k in range(SIZE):
        found[:, k] = least(shingles * FACTORS[k] + OFFSETS[k], bounds, NO_SHINGLE)
    return found


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds, for each text column in ``columns``, its fingerprint under the name given.

    The whole text counts.  Null, empty and blank texts all have the fingerprint
    of no shingles; equal texts have equal ones.  Row order within a partition stays.
    """
    places = [rows.columns.index(c) for c in columns]
    fields = [*rows.schema.fields, *[T.StructField(name, T.StringType()) for name in columns.values()]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = Powers()
        for batch in batches:
            made = []
            for place in places:
                prints = []
                for _, data, offsets in text_blocks(batch.column(place)):
                    least_values = minhashes(*shingle_hashes(*word_hashes(data, offsets, kept)))
                    digits = (least_values >> np.uint64(48)).astype(">u2").tobytes().hex()
                    size = SIZE * DIGITS
                    prints += [digits[i:i + size] for i in range(0, len(digits), size)]
                made.append(pa.array(prints, pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [f.name for f in fields])

    return rows.mapInArrow(run, T.StructType(fields))


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of places in which two fingerprints agree."""
    places = lambda prints: np.frombuffer("".join(prints).encode(), f"S{DIGITS}").reshape(-1, SIZE)
    return pd.Series((places(left) == places(right)).mean(axis=1) if len(left) else [], dtype="float64")


def short_sketch(fingerprint: str) -> Column:
    """One byte of every second place of the fingerprint: enough to tell which texts are worth comparing."""
    return F.unhex(F.regexp_replace(fingerprint, "(..).{6}", "$1"))


def band_keys(fingerprint: str) -> Column:
    """The fingerprint cut into bands, each hashed with its number."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col(fingerprint), i * ROWS * DIGITS + 1, F.lit(ROWS * DIGITS))))


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``(id, hub)`` between different texts of at least such Jaccard similarity.

    Fingerprints are banded, colliding documents are paired by hubs
    (see :mod:`quarry.llm.linking`), and each pair's whole texts are compared.
    Of equal texts the one with the least ``doc_id`` takes part.  Rows without
    ``doc_id`` and texts without words have no links.
    """
    prints = add_fingerprints(documents.select("doc_id", "text").filter("doc_id is not null"), {"text": "print"})
    texts = cut_lineage(prints.groupBy(F.md5("text").alias("digest")).agg(
        F.min("doc_id").alias("id"), F.first("print").alias("print")).filter(F.col("print") != "f" * SIZE * DIGITS))
    members = bucket_members(texts.select("id", band_keys("print").alias("keys")))
    involved = cut_lineage(members.select("id").distinct())
    bodies = cut_lineage(only_ids(documents.select(F.col("doc_id").alias("id"), "text"), involved, "id")
                         .dropDuplicates(["id"]))
    sketches = cut_lineage(texts.join(involved, "id").select("id", short_sketch("print").alias("draws")))
    links, _ = linked_members(members, sketches, lambda pairs: similar_texts(pairs, bodies, similarity))
    return links
