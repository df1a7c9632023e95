"""Jobs over a store folder: each reads the stored tables and returns one result.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``: the raw feed ``articles``; the store ``stored_documents``
and ``stored_chunks``; ``search_log``, ``authors``, ``article_authors`` and
``citations``; and the query batch ``probe_queries``.  Jobs that also write
tables put them under a new folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.encoders import hashing_encoder, onnx_sentence_encoder
from quarry.functions.text import word_count
from quarry.operators import (bibliography, chunking, cleaning, embedding, loading, lookups,
                              maintenance, related, reports, search, search_log, search_usage, textindex, vector_index)
from quarry.operators.scoring import score_against_queries
from quarry.plans.bucketed_load import BucketedStore
from quarry.plans.ingest import run_load
from quarry.plans.linked_load import load_linked_tables
from quarry.session import ensure_utc, new_work_dir, shared_dir
from quarry.sources import corpus


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    if name == "articles":
        return corpus.read_articles(spark, corpus.table_path(folder, name))
    return corpus.read_table(spark, folder, name)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _store(spark, folder):
    return _t(spark, folder, "stored_chunks"), _t(spark, folder, "stored_documents")


def _postings(spark, folder) -> DataFrame:
    return textindex.build_text_index(_t(spark, folder, "stored_documents"))


# Sources -----------------------------------------------------------------

def read_corpus_split(spark, folder, split: str = "train"):
    return corpus.read_corpus_split(_t(spark, folder, "articles"), split)


def union_splits(spark, folder):
    return corpus.union_splits(_t(spark, folder, "articles"))


def limit_corpus(spark, folder, n: int | None = None):
    return corpus.limit_corpus(_t(spark, folder, "articles"), n)


# Cleaning ----------------------------------------------------------------

def clean_articles(spark, folder):
    return cleaning.clean_articles(_t(spark, folder, "articles"))


def resolve_doc_id(spark, folder):
    return cleaning.resolve_doc_id(_t(spark, folder, "articles"))


def clean_text(spark, folder):
    return cleaning.clean_text(_t(spark, folder, "articles"))


def parse_metadata(spark, folder):
    return cleaning.parse_metadata(_t(spark, folder, "articles"))


def clean_arrays(spark, folder):
    return cleaning.clean_arrays(_t(spark, folder, "articles"))


def word_count_status(spark, folder):
    return cleaning.word_count_status(_t(spark, folder, "articles"))


# Chunking ----------------------------------------------------------------

def chunk_fields(spark, folder):
    return chunking.chunk_fields(_t(spark, folder, "articles"))


def chunk_body(spark, folder):
    return chunking.chunk_body(_t(spark, folder, "articles"))


def chunk_body_custom(spark, folder, size: int = 400, overlap: int = 50):
    return chunking.chunk_body(_t(spark, folder, "articles"), size=size, overlap=overlap)


def chunk_documents(spark, folder):
    return chunking.chunk_documents(_t(spark, folder, "articles"))


# Loading -----------------------------------------------------------------

def _prepared(spark, folder):
    return loading.prepared_records(_t(spark, folder, "articles"))


def route_rejects(spark, folder):
    rejects = loading.route_rejects(_prepared(spark, folder))
    return _write(rejects, os.path.join(new_work_dir(spark, "rejects"), "rejects"))


def latest_per_key(spark, folder):
    return loading.latest_per_key(_prepared(spark, folder)).select("ingest_seq", "doc_id", "superseded")


def apply_defaults(spark, folder, run_ts: dt.datetime | None = None):
    winners = loading.latest_per_key(_prepared(spark, folder))
    return loading.apply_defaults(winners, loading.run_time(run_ts))


def load_changed_buckets(spark, folder, split: str = "validation", run_ts: dt.datetime | None = None):
    """Loads one split of the feed into the store kept in buckets: each bucket's rows, and whether the load wrote it."""
    chunks, docs = _store(spark, folder)
    store = BucketedStore(spark, new_work_dir(spark, "bucketed-store"))
    store.documents.create(docs)
    store.chunks.create(chunks)
    written = store.load(corpus.read_corpus_split(_t(spark, folder, "articles"), split), run_ts=run_ts)
    parts = [table.read().groupBy(table.bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "bucket", "n_rows", F.col("bucket").isin(written[name]).alias("written"))
             for name, table in (("documents", store.documents), ("chunks", store.chunks))]
    return parts[0].union(parts[1])


def load_authors_and_references(spark, folder, run_ts: dt.datetime | None = None):
    """The report on loading authors, author links and references into a store that has only documents.

    The store makes its own ``bib_id`` and ``created_at``, whatever the delivery holds there.
    """
    delivered = [_t(spark, folder, name) for name in ("authors", "article_authors", "citations", "stored_documents")]
    return load_linked_tables(*delivered, os.path.join(new_work_dir(spark, "linked-load"), "store"), run_ts=run_ts)["report"]


def _written_records(spark, folder):
    """The feed's prepared records, cleaned and cut into chunks once for all steps that read them."""
    return _write(_prepared(spark, folder), os.path.join(new_work_dir(spark, "prepared"), "records"))


def _upserted(spark, folder, run_ts=None):
    winners = loading.latest_per_key(_written_records(spark, folder))
    stored = _t(spark, folder, "stored_documents")
    return winners, loading.upsert_documents(stored, winners, loading.run_time(run_ts))


def upsert_documents(spark, folder, run_ts: dt.datetime | None = None):
    _, docs = _upserted(spark, folder, run_ts)
    docs = _write(docs, os.path.join(new_work_dir(spark, "upsert"), "documents"))
    return docs.select(*loading_columns())


def loading_columns():
    from quarry.schemas import LOADED_DOCUMENT_COLUMNS
    return LOADED_DOCUMENT_COLUMNS


def replace_chunks(spark, folder, run_ts: dt.datetime | None = None):
    winners, docs = _upserted(spark, folder, run_ts)
    chunks, stored_docs = _store(spark, folder)
    kept, new = loading.replace_chunks(chunks, stored_docs, winners, docs)
    cols = ["embedding_id", "document_id", "chunk_text", "chunk_index", "chunk_type",
            "start_position", "end_position", "word_count"]
    new = new.withColumn("word_count", word_count(F.col("chunk_text")))
    table = kept.select(*cols).unionByName(new.select(*cols))
    return _write(table, os.path.join(new_work_dir(spark, "replace"), "chunks"))


def ingest_articles(spark, folder, run_ts: dt.datetime | None = None):
    chunks, docs = _store(spark, folder)
    result = run_load(_t(spark, folder, "articles"), docs, chunks, new_work_dir(spark, "load"),
                      run_ts=run_ts)
    return result.documents.select(*loading_columns())


def load_summary(spark, folder, run_ts: dt.datetime | None = None):
    raw = _t(spark, folder, "articles")
    prepared = _written_records(spark, folder)
    rejects = loading.route_rejects(prepared)
    winners = loading.latest_per_key(prepared)
    docs = loading.upsert_documents(_t(spark, folder, "stored_documents"), winners,
                                    loading.run_time(run_ts))
    return loading.load_summary(raw, rejects, docs)


# Embedding and vectors ---------------------------------------------------

def embed_chunks(spark, folder):
    return embedding.embed_chunks(_t(spark, folder, "stored_chunks"))


def embed_queries(spark, folder):
    return embedding.embed_queries(_t(spark, folder, "probe_queries"))


def _sentence_encoder(spark, folder):
    """The stored sentence encoder; its two files are one model, whatever the corpus holds."""
    files = {r.file_name: r.content for r in _t(spark, folder, "encoder_files").collect()}
    return onnx_sentence_encoder(spark.sparkContext.broadcast(files))


def embed_chunks_model(spark, folder):
    return embedding.embed_chunks(_t(spark, folder, "stored_chunks"), _sentence_encoder(spark, folder))


def embed_queries_model(spark, folder):
    return embedding.embed_queries(_t(spark, folder, "probe_queries"), _sentence_encoder(spark, folder))


def repair_embeddings(spark, folder):
    """Write the chunk table with its unusable vectors embedded anew."""
    repaired = embedding.repair_embeddings(_t(spark, folder, "stored_chunks"))
    return _write(repaired, os.path.join(new_work_dir(spark, "repair"), "chunks")).select(
        "embedding_id", "document_id", "chunk_index", "embedding", "embedding_model", "repaired")


def cosine_scores(spark, folder):
    qv = search.query_vectors(_t(spark, folder, "probe_queries"), hashing_encoder())
    chunks = _t(spark, folder, "stored_chunks")
    return score_against_queries(chunks, qv, ["embedding_id"], keep_all=True)


def check_embedding_vectors(spark, folder):
    return maintenance.check_embedding_vectors(_t(spark, folder, "stored_chunks"))


def chunk_offsets_check(spark, folder):
    chunks, docs = _store(spark, folder)
    return maintenance.chunk_offsets_check(chunks, docs)


# Searches ----------------------------------------------------------------

def semantic_search(spark, folder):
    chunks, docs = _store(spark, folder)
    return search.semantic_search(chunks, docs, _t(spark, folder, "probe_queries"))


def find_experts(spark, folder):
    chunks, docs = _store(spark, folder)
    return search.find_experts(chunks, docs, _t(spark, folder, "article_authors"), _t(spark, folder, "authors"),
                               _t(spark, folder, "probe_queries"))


def fulltext_search(spark, folder):
    docs = _t(spark, folder, "stored_documents")
    return search.fulltext_search(textindex.build_text_index(docs), docs, _t(spark, folder, "probe_queries"))


def _hybrid(spark, folder, queries=None, **kwargs):
    chunks, docs = _store(spark, folder)
    queries = queries if queries is not None else _t(spark, folder, "probe_queries")
    return search.hybrid_search(chunks, textindex.build_text_index(docs), docs, queries, **kwargs)


def hybrid_search(spark, folder):
    return _hybrid(spark, folder)


def hybrid_search_best_chunk(spark, folder):
    return _hybrid(spark, folder, chunk_score="best")


def hybrid_search_menu_weight(spark, folder):
    return _hybrid(spark, folder, semantic_weight=0.3)


def summarize_results(spark, folder):
    return reports.summarize_results(_hybrid(spark, folder), _t(spark, folder, "stored_documents"))


def top_result_details(spark, folder):
    return reports.top_result_details(_hybrid(spark, folder))


def search_top_logged_queries(spark, folder):
    top = search_log.top_search_queries(_t(spark, folder, "search_log"), 20)
    queries = top.select(F.col("rank").cast("bigint").alias("query_id"),
                         F.col("query_norm").alias("query_text"))
    return _hybrid(spark, folder, queries=queries)


def log_searches(spark, folder, history_path: str | None = None):
    """Run the hybrid batch, write its results, and append one history row per query.

    Rows are added to the table at ``history_path`` (by default
    ``search-history`` in the shared folder); this run's rows are returned.
    """
    encoder = hashing_encoder()
    queries = _t(spark, folder, "probe_queries")
    out, run_id = new_work_dir(spark, "search-run"), uuid.uuid4().hex
    started = time.time()
    results = _write(_hybrid(spark, folder, encoder=encoder), os.path.join(out, "results"))
    elapsed_ms = int(round((time.time() - started) * 1000))
    ts = loading.run_time()
    counts = results.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"))
    history = (queries.join(counts, "query_id", "left")
               .select(loading.uuid_from(F.lit("search"), F.col("query_id").cast("string"),
                                         F.lit(run_id)).alias("search_id"),
                       "query_text", F.lit("hybrid").alias("search_type"),
                       F.lit(10).cast("int").alias("limit_results"),
                       F.lit(0.3).cast("float").alias("similarity_threshold"),
                       F.lit(encoder.name).alias("embedding_model"),
                       F.coalesce("_n", F.lit(0)).cast("int").alias("results_count"),
                       F.lit(elapsed_ms).cast("int").alias("execution_time_ms"),
                       ts.alias("created_at")))
    history = _write(history, os.path.join(out, "history"))
    history.write.mode("append").parquet(history_path or os.path.join(shared_dir(spark), "search-history"))
    return history


# Cells that each vector lies in when the index serves searches.
SEARCH_COPIES = 4


def _index(spark, folder, copies: int = 1):
    chunks = _t(spark, folder, "stored_chunks")
    cells, cents = vector_index.build_vector_index(chunks, copies=copies)
    out = new_work_dir(spark, "vector-index")
    indexed = chunks.join(cells, "embedding_id")
    indexed.write.partitionBy("cell").parquet(os.path.join(out, "chunks"))
    cents.write.parquet(os.path.join(out, "centroids"))
    return (spark.read.parquet(os.path.join(out, "chunks")),
            spark.read.parquet(os.path.join(out, "centroids")))


def build_vector_index(spark, folder):
    indexed, cents = _index(spark, folder)
    return indexed.select("embedding_id", "cell").join(cents, "cell").select("embedding_id", "cell", "centroid")


def ann_search(spark, folder, n_probe: int = 8):
    indexed, cents = _index(spark, folder, SEARCH_COPIES)
    docs = _t(spark, folder, "stored_documents")
    return search.ann_search(indexed, cents, docs, _t(spark, folder, "probe_queries"), n_probe=n_probe,
                             copies=SEARCH_COPIES)


def ann_recall(spark, folder):
    """Recall@10 of the cell index against exact search of the probe queries, per probe count."""
    indexed, cents = _index(spark, folder, SEARCH_COPIES)
    return search.ann_recall(indexed, cents, _t(spark, folder, "stored_documents"),
                             _t(spark, folder, "probe_queries"), copies=SEARCH_COPIES,
                             chunks=_t(spark, folder, "stored_chunks"))


def refresh_vector_index(spark, folder):
    """Index the store, load the feed, then place the load's new chunks in the existing cells."""
    import numpy as np

    indexed, cents = _index(spark, folder)
    chunks, docs = _store(spark, folder)
    load = run_load(_t(spark, folder, "articles"), docs, chunks, new_work_dir(spark, "load"))
    old_cells = indexed.select("embedding_id", "cell")
    kept = old_cells.join(load.chunks.select("embedding_id"), "embedding_id", "left_semi")
    added = vector_index.usable_vectors(load.chunks.join(old_cells, "embedding_id", "left_anti"))
    centroids = np.array([r["centroid"] for r in cents.orderBy("cell").collect()], dtype=np.float64)
    placed = vector_index.nearest_cells(added, centroids).select("embedding_id", "cell")
    refreshed = kept.unionByName(placed)
    out = new_work_dir(spark, "vector-index-refresh")
    (load.chunks.join(refreshed, "embedding_id").write.partitionBy("cell")
     .parquet(os.path.join(out, "chunks")))
    return spark.read.parquet(os.path.join(out, "chunks")).select("embedding_id", "cell")


def knn_shared_embeddings(spark, folder, k: int = 10):
    return search.nearest_neighbours(_t(spark, folder, "embeddings"), k=k)


def related_documents(spark, folder, k: int = 10):
    return related.related_documents(*_store(spark, folder), k=k)


# Full-text analysis ------------------------------------------------------

def tokenize_fields(spark, folder):
    return textindex.tokenize_fields(_t(spark, folder, "stored_documents"))


def build_lexicon(spark, folder):
    return textindex.build_lexicon(textindex.tokenize_fields(_t(spark, folder, "stored_documents")))


def analyze_queries(spark, folder):
    return textindex.analyze_queries(_t(spark, folder, "probe_queries"))


def match_fulltext(spark, folder):
    analyzed = textindex.analyze_queries(_t(spark, folder, "probe_queries"))
    return textindex.match_fulltext(_postings(spark, folder), analyzed)


def _write_postings(postings: DataFrame, out: str) -> DataFrame:
    """The postings written in order.

    They are written as they come first: finding the ranges to sort by reads all rows once more, and would
    index every text again.
    """
    unsorted = _write(postings, os.path.join(out, "unsorted-postings"))
    return _write(textindex.order_postings_for_write(unsorted), os.path.join(out, "postings"))


def build_text_index(spark, folder):
    return _write_postings(_postings(spark, folder), new_work_dir(spark, "text-index"))


def refresh_text_index(spark, folder, run_ts: dt.datetime | None = None):
    old_docs = _t(spark, folder, "stored_documents")
    postings = _postings(spark, folder)
    _, new_docs = _upserted(spark, folder, run_ts)
    out = new_work_dir(spark, "text-index-refresh")
    new_docs = _write(new_docs, os.path.join(out, "documents"))
    refreshed = textindex.refresh_text_index(postings, old_docs, new_docs)
    return _write_postings(refreshed, out)


# Maintenance and reports -------------------------------------------------

def remove_orphan_chunks(spark, folder):
    chunks, docs = _store(spark, folder)
    kept, removed = maintenance.remove_orphan_chunks(chunks, docs)
    out = new_work_dir(spark, "orphans")
    removed.write.parquet(os.path.join(out, "removed"))
    kept = _write(kept, os.path.join(out, "chunks"))
    return kept.select("embedding_id", "document_id", "chunk_index", "chunk_type")


def cascade_delete(spark, folder, year: int = 2010, author_year: int = 2024):
    names = ("stored_documents", "stored_chunks", "article_authors", "citations", "authors")
    tables = {n: _t(spark, folder, n) for n in names}
    d = tables["stored_documents"].where(F.col("pub_year") == year).select("document_id")
    a = tables["authors"].where(F.year("created_at") == author_year).select("author_id")
    after = maintenance.cascade_delete(tables, d, a)
    out = new_work_dir(spark, "cascade")
    written = {n: _write(df, os.path.join(out, n)) for n, df in after.items()}
    return maintenance.delete_counts(tables, written)


def merge_repeated_documents(spark, folder):
    """Write the store's tables with documents that share a doc_id merged; count per kept document."""
    after = maintenance.merge_repeated_documents(*[_t(spark, folder, n) for n in (
        "stored_documents", "stored_chunks", "article_authors", "citations")])
    out = new_work_dir(spark, "merge")
    return maintenance.merge_counts({n: _write(df, os.path.join(out, n)) for n, df in after.items()})


def check_constraints(spark, folder):
    names = ("stored_documents", "stored_chunks", "authors", "article_authors", "citations", "search_log")
    v = maintenance.check_constraints({n: _t(spark, folder, n) for n in names})
    return _write(v, os.path.join(new_work_dir(spark, "constraints"), "violations"))


def documents_without_chunks(spark, folder):
    chunks, docs = _store(spark, folder)
    return maintenance.documents_without_chunks(docs, chunks)


def corpus_stats(spark, folder):
    chunks, docs = _store(spark, folder)
    return reports.corpus_stats(docs, chunks)


# Lookups -----------------------------------------------------------------

def documents_by_status(spark, folder):
    """Stored documents whose load failed or never finished."""
    return lookups.documents_by_status(_t(spark, folder, "stored_documents"), ["pending", "processing", "error"])


def documents_by_identifier(spark, folder):
    """Stored documents that the feed names by DOI or PII."""
    ids = _t(spark, folder, "articles").select(F.explode(F.array("coredata.doi", "coredata.pii")).alias("identifier"))
    return lookups.documents_by_identifier(_t(spark, folder, "stored_documents"), ids)


def documents_by_keyword(spark, folder, word: str = "carbon"):
    return lookups.documents_by_keyword(_t(spark, folder, "stored_documents"), word)


def chunks_by_type(spark, folder):
    return lookups.chunks_by_type(_t(spark, folder, "stored_chunks"))


def searches_by_type_and_time(spark, folder):
    return lookups.searches_by_type_and_time(_t(spark, folder, "search_log"))


def authors_by_name(spark, folder, prefix: str = "ka"):
    return lookups.authors_by_name(_t(spark, folder, "authors"), prefix)


def documents_by_year_range(spark, folder):
    return lookups.documents_by_year_range(_t(spark, folder, "stored_documents"))


def documents_by_subject_code(spark, folder):
    return lookups.documents_by_subject_code(_t(spark, folder, "stored_documents"))


# Search log --------------------------------------------------------------

def search_log_dedup(spark, folder):
    d = search_log.dedup_searches(_t(spark, folder, "search_log"))
    return _write(d, os.path.join(new_work_dir(spark, "search-log"), "dedup"))


def validate_search_log(spark, folder):
    usable, quarantine = search_log.validate_search_log(_t(spark, folder, "search_log"))
    out = new_work_dir(spark, "search-log-checks")
    usable.write.parquet(os.path.join(out, "usable"))
    return _write(quarantine, os.path.join(out, "quarantine"))


def search_counts_daily(spark, folder):
    return search_log.search_counts_daily(_t(spark, folder, "search_log"))


def top_search_queries(spark, folder):
    return search_log.top_search_queries(_t(spark, folder, "search_log"))


def search_trends(spark, folder):
    return search_log.search_trends(_t(spark, folder, "search_log"))


def search_latency_quantiles(spark, folder):
    return search_log.search_latency_quantiles(_t(spark, folder, "search_log"))


def search_latency_quantiles_approx(spark, folder):
    return search_log.search_latency_quantiles_approx(_t(spark, folder, "search_log"))


def search_usage_rolling(spark, folder, days: int = 30):
    """Search usage of the last ``days`` days on every day, read from daily summaries that are written first."""
    daily = search_usage.daily_summaries(_t(spark, folder, "search_log"))
    return search_usage.rolling_usage(_write(daily, os.path.join(new_work_dir(spark, "search-usage"), "daily")), days)


def distinct_search_queries_approx(spark, folder):
    return search_log.distinct_search_queries_approx(_t(spark, folder, "search_log"))


# Bibliography ------------------------------------------------------------

def resolve_citations(spark, folder):
    return bibliography.resolve_citations(_t(spark, folder, "citations"), _t(spark, folder, "stored_documents"))


def citation_counts(spark, folder):
    return bibliography.citation_counts(_t(spark, folder, "citations"), _t(spark, folder, "stored_documents"))


def key_works_by_subject(spark, folder):
    return bibliography.key_works_by_subject(_t(spark, folder, "citations"), _t(spark, folder, "stored_documents"))


def rank_cited_documents(spark, folder):
    return bibliography.rank_cited_documents(_t(spark, folder, "citations"), _t(spark, folder, "stored_documents"))


def collaboration_network(spark, folder):
    return bibliography.collaboration_network(_t(spark, folder, "authors"), _t(spark, folder, "article_authors"),
                                              _t(spark, folder, "stored_documents"))


def author_documents(spark, folder):
    return bibliography.author_documents(_t(spark, folder, "authors"), _t(spark, folder, "article_authors"),
                                         _t(spark, folder, "stored_documents"))


def document_author_list(spark, folder):
    return bibliography.document_author_list(_t(spark, folder, "authors"),
                                             _t(spark, folder, "article_authors"),
                                             _t(spark, folder, "stored_documents"))


# Streaming ---------------------------------------------------------------

def stream_search_counts(spark, folder):
    """Stream the search log through the hourly counter until it is drained."""
    from quarry.streaming.search_counts import read_search_counts, start_search_counts

    out = new_work_dir(spark, "stream-search-counts")
    q = start_search_counts(spark, corpus.table_path(folder, "search_log"), out)
    q.processAllAvailable()
    q.stop()
    return read_search_counts(spark, out)


def stream_semantic_search(spark, folder):
    """Answer the semantic requests of the search log as a stream, until it is drained."""
    from quarry.streaming.semantic_requests import read_semantic_results, start_semantic_requests

    chunks, docs = _store(spark, folder)
    out = new_work_dir(spark, "stream-semantic")
    q = start_semantic_requests(spark, corpus.table_path(folder, "search_log"), chunks, docs, out)
    q.processAllAvailable()
    q.stop()
    return read_semantic_results(spark, out)


def stream_ingest_articles(spark, folder):
    """Load the article feed as a stream of files into versioned store folders."""
    from quarry.streaming.ingest_stream import current_documents, start_stream_ingest

    chunks, docs = _store(spark, folder)
    out = new_work_dir(spark, "stream-ingest")
    q = start_stream_ingest(spark, corpus.table_path(folder, "articles"), docs, chunks, out)
    q.processAllAvailable()
    q.stop()
    return current_documents(spark, out).select(*loading_columns())


def load_history(spark, folder):
    """Stream the article feed into versioned store folders, then audit each committed version."""
    from quarry.streaming.ingest_stream import load_history as history, start_stream_ingest

    chunks, docs = _store(spark, folder)
    out = new_work_dir(spark, "stream-ingest")
    q = start_stream_ingest(spark, corpus.table_path(folder, "articles"), docs, chunks, out)
    q.processAllAvailable()
    q.stop()
    return history(spark, out, docs, chunks)
