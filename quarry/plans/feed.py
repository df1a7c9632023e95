"""Cleaning, choosing and searching a raw feed before it is loaded.

These jobs answer questions about a delivery itself: which record stands for
each key, and what a batch of queries would find in it, without touching the
store.  Records are keyed by ``ingest_seq``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.encoders import Encoder, embed_column, hashing_encoder
from quarry.operators import loading, search, textindex
from quarry.operators.scoring import score_against_queries
from quarry.session import new_work_dir

CHOSEN_COLUMNS = ("doc_id", "ingest_seq", "title", "abstract", "full_text", "pub_year", "doi", "pmid",
                  "word_count", "status", "keywords", "subject_areas", "asjc_codes")


def chosen_records(raw: DataFrame) -> DataFrame:
    """The record a sequential load would keep for each key, with its cleaned fields and chunks.

    The feed is cleaned and cut into chunks once, into a new folder below the
    shared one, for all steps that read its records.
    """
    path = os.path.join(new_work_dir(raw.sparkSession, "feed"), "records")
    loading.prepared_records(raw).write.parquet(path, compression="zstd")
    return loading.latest_per_key(raw.sparkSession.read.parquet(path))


def feed_chunks(chosen: DataFrame) -> DataFrame:
    """(doc_id, ingest_seq, chunk_index, chunk_type, chunk_text) of the chosen records."""
    return chosen.select("doc_id", "ingest_seq", F.inline("chunks")).select(
        "doc_id", "ingest_seq", "chunk_index", "chunk_type", "chunk_text")


def semantic_search_feed(raw: DataFrame, queries: DataFrame, encoder: Encoder | None = None,
                         limit: int = search.DEFAULT_LIMIT,
                         threshold: float = search.DEFAULT_THRESHOLD) -> DataFrame:
    """Top chunks of the feed's chosen records per query (ties by doc_id, then chunk_index)."""
    encoder = encoder or hashing_encoder()
    chunks = feed_chunks(chosen_records(raw)).withColumn(
        "embedding", embed_column(encoder, F.col("chunk_text")))
    qv = search.query_vectors(queries, encoder)
    scored = score_against_queries(chunks, qv, ["doc_id", "chunk_index", "chunk_type"],
                                   threshold=threshold, keep_top=limit)
    ranked = search.top_k(scored, limit, [F.col("similarity").desc(), F.col("doc_id"),
                                          F.col("chunk_index")])
    return ranked.select("query_id", "rank", "doc_id", "chunk_index", "chunk_type",
                         F.col("similarity").alias("similarity_score"))


def fulltext_match_feed(raw: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, ingest_seq) of chosen records where one field holds every query lexeme."""
    docs = chosen_records(raw).select(F.col("ingest_seq").alias("document_id"), "title", "abstract",
                                      "full_text")
    matches = textindex.match_fulltext(textindex.build_text_index(docs), textindex.analyze_queries(queries))
    return matches.select("query_id", F.col("document_id").alias("ingest_seq"))
