"""The load into a store kept in buckets: only buckets with a changed document are written."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.encoders import Encoder, hashing_encoder
from quarry.operators.loading import latest_per_key, prepared_records, replace_chunks, run_time, upsert_documents
from quarry.plans.ingest import embed_new_chunks
from quarry.session import cut_lineage
from quarry.sources.buckets import BUCKETS, BucketedTable


class BucketedStore:
    """Documents by ``doc_id`` and chunks by ``document_id``, in buckets below one folder."""

    def __init__(self, spark: SparkSession, folder: str, n: int = BUCKETS):
        self.documents = BucketedTable(spark, os.path.join(folder, "documents"), "doc_id", n)
        self.chunks = BucketedTable(spark, os.path.join(folder, "chunks"), "document_id", n)

    def load(self, raw: DataFrame, encoder: Encoder | None = None, run_ts: dt.datetime | None = None) -> dict[str, list[int]]:
        """Merges feed records as a full load does; returns the buckets written, by table.

        Chunks are replaced after the documents.  If a load stops between the two, running it again completes it,
        as both steps follow from the feed alone.
        """
        encoder, ts = encoder or hashing_encoder(), run_time(run_ts)
        winners = cut_lineage(latest_per_key(prepared_records(raw)))
        keys = winners.select("doc_id")
        written = {"documents": self.documents.change(keys, lambda old: upsert_documents(old, winners, ts))}
        loaded = self.documents.read(written["documents"]).join(keys, "doc_id", "left_semi")

        def replaced(old: DataFrame) -> DataFrame:
            kept, new = replace_chunks(old, loaded, winners, loaded)
            fresh = embed_new_chunks(new, encoder, ts)
            return kept.select(*fresh.columns).unionByName(fresh)
        written["chunks"] = self.chunks.change(loaded.select("document_id"), replaced)
        return written
