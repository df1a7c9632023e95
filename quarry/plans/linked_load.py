"""The load of authors, author links and bibliographies as one repeatable job."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame

from quarry.operators.linked_tables import AUTHORS, BIBLIOGRAPHY, DOCUMENT_AUTHORS, merged_table, sorted_out
from quarry.operators.loading import run_time
from quarry.plans.ingest import COMMIT_MARKER


def load_linked_tables(authors: DataFrame, document_authors: DataFrame, bibliography: DataFrame, documents: DataFrame,
                       folder: str, stored: dict[str, DataFrame] | None = None,
                       run_ts: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Merges three deliveries into the ``stored`` tables and writes the new ones under ``folder``, which must not exist yet.

    Returns the tables ``authors``, ``document_authors`` and ``bibliography``, and ``quarantine`` and ``report``.
    Running the same deliveries again, on the old tables or on the new ones, gives the same rows.
    The marker ``_COMMITTED`` is written last.
    """
    spark, stored, ts = authors.sparkSession, stored or {}, run_time(run_ts)

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    tables, quarantined, reports = {}, [], []
    for table, rows in ((AUTHORS, authors), (DOCUMENT_AUTHORS, document_authors), (BIBLIOGRAPHY, bibliography)):
        owners = {"document_id": documents} if "document_id" in table.key else {}
        if table is DOCUMENT_AUTHORS:
            owners["author_id"] = tables["authors"]
        accepted, quarantine, report = sorted_out(table, rows, owners)
        tables[table.name] = written(merged_table(table, accepted, stored.get(table.name), ts), table.name)
        quarantined.append(quarantine)
        reports.append(report)
    tables["quarantine"] = written(reduce(DataFrame.unionByName, quarantined), "quarantine")
    tables["report"] = written(reduce(DataFrame.unionByName, reports), "report")
    spark.createDataFrame([(folder,)], "folder string").write.mode("errorifexists").json(os.path.join(folder, COMMIT_MARKER))
    return tables


# Reference SQL of the report on a load into a store that has only documents
# (DuckDB dialect, tables as views by name).
LOAD_REPORT_SQL = """
SELECT 'authors' AS table_name, author_id AS row_key, 'loaded' AS outcome, count(*) AS n_rows FROM authors GROUP BY author_id
UNION ALL
SELECT 'document_authors', document_id || '|' || author_id,
       CASE WHEN document_id IN (SELECT document_id FROM stored_documents)
             AND author_id IN (SELECT author_id FROM authors) THEN 'loaded' ELSE 'orphan' END, count(*)
FROM article_authors GROUP BY document_id, author_id
UNION ALL
SELECT 'bibliography', document_id || '|' || bib_ref_id,
       CASE WHEN document_id IN (SELECT document_id FROM stored_documents) THEN 'loaded' ELSE 'orphan' END, count(*)
FROM citations GROUP BY document_id, bib_ref_id
"""
