"""Store statistics and report rows for search results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import cut_with_ellipsis


def corpus_stats(documents: DataFrame, chunks: DataFrame) -> DataFrame:
    """One row: total_documents, total_embeddings, completed_documents, latest_document."""
    d = documents.agg(F.count(F.lit(1)).cast("bigint").alias("total_documents"),
                      F.count_if(F.col("status") == "completed").cast("bigint").alias("completed_documents"),
                      F.max("created_at").alias("latest_document"))
    n_chunks = chunks.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    return d.select("total_documents", n_chunks.alias("total_embeddings"), "completed_documents",
                    "latest_document")


def format_score(c) -> F.Column:
    """Three decimals, ties to even."""
    return F.format_string("%.3f", F.bround(c, 3))


def summarize_results(results: DataFrame, documents: DataFrame, score_col: str = "combined_score",
                      max_rows: int = 10) -> DataFrame:
    """(query_id, rank, title_short, doi_short, year, score_text) for the first hits of each query."""
    meta = documents.select("document_id", F.col("doi").alias("_doi"), F.col("pub_year").alias("_year"))
    title = F.when(F.col("title").isNull() | (F.col("title") == ""), F.lit("N/A")).otherwise(
        cut_with_ellipsis("title", 35, 32))
    doi = F.coalesce(cut_with_ellipsis("_doi", 18, 15), F.lit("N/A"))
    return (results.where(F.col("rank") <= max_rows).join(meta, "document_id", "left")
            .select("query_id", "rank", title.alias("title_short"), doi.alias("doi_short"),
                    F.coalesce(F.col("_year").cast("string"), F.lit("N/A")).alias("year"),
                    format_score(F.col(score_col)).alias("score_text")))


def _joined_list(c: str):
    arr = F.col(c)
    return F.when(arr.isNull() | (F.size(arr) == 0), F.lit("N/A")).otherwise(
        F.array_join(F.transform(arr, lambda x: x.cast("string")), ", "))


def top_result_details(results: DataFrame) -> DataFrame:
    """Detail row of each query's first hit: cut abstract and joined list fields."""
    return (results.where(F.col("rank") == 1)
            .select("query_id", "document_id",
                    F.coalesce(cut_with_ellipsis("abstract", 500, 497), F.lit("N/A")).alias("abstract_short"),
                    _joined_list("keywords").alias("keywords_text"),
                    _joined_list("subject_areas").alias("subjects_text"),
                    _joined_list("asjc_codes").alias("codes_text")))


# Reference SQL of the store statistics (DuckDB dialect, tables as views by name).
CORPUS_STATS_SQL = """
SELECT (SELECT count(*) FROM stored_documents) AS total_documents,
       (SELECT count(*) FROM stored_chunks) AS total_embeddings,
       (SELECT count(*) FROM stored_documents WHERE status = 'completed') AS completed_documents,
       (SELECT max(created_at) FROM stored_documents) AS latest_document
"""
