"""Metadata lookups: filters that stand in for the store's secondary indexes.

Scalar predicates (years, types, times) are plain comparisons that Parquet
pushes down to the scan; array predicates are evaluated per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import WS_CLASS, normalise_search_type, strip
from quarry.operators.search_log import dedup_searches


def documents_by_status(documents: DataFrame, statuses: list[str]) -> DataFrame:
    """Documents with exactly one of the statuses, with the error their load left."""
    return documents.where(F.col("status").isin(statuses)).select(
        "document_id", "doc_id", "status", "processing_error", "updated_at")


def documents_by_identifier(documents: DataFrame, identifiers: DataFrame) -> DataFrame:
    """One row per distinct ``identifier`` and document whose key or DOI equals it exactly.

    ``matched_on`` says which: ``doc_id``, ``doi`` or ``both``.  Null and empty
    identifiers match nothing.
    """
    wanted = identifiers.where("identifier != ''").select("identifier").distinct()
    both = F.col("doc_id").eqNullSafe(F.col("doi"))
    names = F.when(both, F.array(F.struct(F.col("doc_id").alias("identifier"), F.lit("both").alias("matched_on")))
                   ).otherwise(F.array(F.struct(F.col("doc_id").alias("identifier"), F.lit("doc_id").alias("matched_on")),
                                       F.struct(F.col("doi").alias("identifier"), F.lit("doi").alias("matched_on"))))
    held = documents.select("document_id", "title", "status", F.inline(names))
    return held.join(wanted, "identifier").select("identifier", "document_id", "matched_on", "title", "status")


def documents_by_keyword(documents: DataFrame, word: str = "carbon") -> DataFrame:
    """(document_id, n_matching): keywords equal to the word or holding it as a whole word."""
    w = word.lower()
    pattern = "(^|" + WS_CLASS + r")\Q" + w + r"\E(" + WS_CLASS + r"|\z)"

    def matches(k):
        kn = F.lower(strip(k))
        return (kn == F.lit(w)) | kn.rlike(pattern)

    n = F.size(F.filter(F.coalesce("keywords", F.array().cast("array<string>")), matches))
    return (documents.select("document_id", n.cast("int").alias("n_matching"))
            .where(F.col("n_matching") > 0))


# Reference SQL of the keyword lookup for the word "carbon" (DuckDB dialect):
# a keyword matches when, lower-cased, it holds the word between white space
# or text ends, which also covers keywords that equal it after stripping.
DOCUMENTS_BY_KEYWORD_SQL = r"""
SELECT document_id, n_matching FROM (
  SELECT document_id,
         CAST(len(list_filter(coalesce(keywords, []), lambda k: regexp_matches(lower(k),
           '(^|[\x09-\x0D\x1C-\x20\x85\p{Z}])carbon([\x09-\x0D\x1C-\x20\x85\p{Z}]|$)')))
           AS INTEGER) AS n_matching
  FROM stored_documents)
WHERE n_matching > 0
"""


def chunks_by_type(chunks: DataFrame, types: tuple[str, ...] = ("title", "abstract")) -> DataFrame:
    return (chunks.where(F.col("chunk_type").isin(*types))
            .select("embedding_id", "document_id", "chunk_type", "chunk_index"))


def searches_by_type_and_time(search_log: DataFrame, search_type: str = "hybrid",
                              start: dt.datetime = dt.datetime(2025, 3, 1),
                              end: dt.datetime = dt.datetime(2025, 4, 1)) -> DataFrame:
    """Distinct searches of one normalised type with start <= created_at < end (UTC)."""
    ts = F.col("created_at")
    hits = search_log.where(
        (normalise_search_type("search_type") == search_type)
        & (ts >= F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"))
        & (ts < F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")))
    return dedup_searches(hits)


def authors_by_name(authors: DataFrame, prefix: str = "ka") -> DataFrame:
    key = F.lower(strip("last_name"))
    return (authors.withColumn("name_key", key)
            .where(F.col("name_key").startswith(prefix.lower()))
            .select("author_id", "first_name", "last_name", "name_key", "email"))


def documents_by_year_range(documents: DataFrame, from_year: int = 2015, to_year: int = 2020) -> DataFrame:
    return (documents.where(F.col("pub_year").between(from_year, to_year))
            .select("document_id", "doc_id", "title", "pub_year"))


def documents_by_subject_code(documents: DataFrame, low: int = 1100, high: int = 1299) -> DataFrame:
    codes = F.coalesce(F.col("asjc_codes"), F.array().cast("array<int>"))
    matched = F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.between(low, high))))
    return (documents.select("document_id", matched.cast("array<int>").alias("matched"))
            .where(F.size("matched") > 0))


# Reference SQL of the lookups above (DuckDB dialect, tables as views by name).
CHUNKS_BY_TYPE_SQL = """
SELECT embedding_id, document_id, chunk_type, chunk_index FROM stored_chunks
WHERE chunk_type IN ('title', 'abstract')
"""

DOCUMENTS_BY_YEAR_RANGE_SQL = """
SELECT document_id, doc_id, title, pub_year FROM stored_documents WHERE pub_year BETWEEN 2015 AND 2020
"""

DOCUMENTS_BY_SUBJECT_CODE_SQL = """
SELECT document_id, CAST(list_sort(list_distinct(list_filter(asjc_codes, lambda c: c BETWEEN 1100 AND 1299)))
       AS INTEGER[]) AS matched
FROM stored_documents WHERE len(list_filter(asjc_codes, lambda c: c BETWEEN 1100 AND 1299)) > 0
"""

AUTHORS_BY_NAME_SQL = r"""
SELECT author_id, first_name, last_name,
       lower(regexp_replace(last_name, '^[\x09-\x0D\x1C-\x20\x85\p{Z}]+|[\x09-\x0D\x1C-\x20\x85\p{Z}]+$', '', 'g')) AS name_key,
       email
FROM authors
WHERE starts_with(lower(regexp_replace(last_name, '^[\x09-\x0D\x1C-\x20\x85\p{Z}]+|[\x09-\x0D\x1C-\x20\x85\p{Z}]+$', '', 'g')), 'ka')
"""

SEARCHES_BY_TYPE_AND_TIME_SQL = """
SELECT DISTINCT * FROM search_log
WHERE replace(lower(search_type), '_', '') = 'hybrid'
  AND created_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
"""
