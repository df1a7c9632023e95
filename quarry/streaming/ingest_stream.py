"""Loading the article feed as a stream of files, one store version per micro-batch.

Each micro-batch runs the load of :mod:`quarry.plans.ingest` against the
newest committed store version and writes version ``batch_id`` next to it.
A batch replayed after a restart finds its version already committed and
skips it, or, if the earlier attempt stopped part-way, writes a new complete
folder; readers only ever see committed versions.  Documents keep the
ingest_seq that set them, so a record arriving after a newer one for the same
key does not replace it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.encoders import Encoder
from quarry.plans.ingest import COMMIT_MARKER, run_load
from quarry.schemas import RAW_ARTICLE
from quarry.streaming.sources import file_stream


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, store_dir: str) -> list[tuple[int, str]]:
    """(batch_id, folder) of every committed version, oldest first."""
    root, fs = _fs(spark, os.path.join(store_dir, "versions"))
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        folder = status.getPath().toString()
        if name.startswith("v") and fs.exists(_fs(spark, os.path.join(folder, COMMIT_MARKER))[0]):
            out.append((int(name[1:].split("-")[0]), folder))
    return sorted(out)


def start_stream_ingest(spark: SparkSession, articles_path: str, documents: DataFrame,
                        chunks: DataFrame, store_dir: str, encoder: Encoder | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading ``articles_path`` into versions under ``store_dir``, from the given store.

    Every version is a whole store, so by default a micro-batch loads all files
    that wait: a feed of many files costs one version, not one per file.
    """
    stream = file_stream(spark, articles_path, RAW_ARTICLE, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions = committed_versions(spark, store_dir)
        if any(b == batch_id for b, _ in versions):
            return
        earlier = [f for b, f in versions if b < batch_id]
        if earlier:
            docs = spark.read.parquet(os.path.join(earlier[-1], "documents"))
            chs = spark.read.parquet(os.path.join(earlier[-1], "chunks"))
        else:
            docs, chs = documents, chunks
        folder = os.path.join(store_dir, "versions", f"v{batch_id:010d}-{uuid.uuid4().hex[:8]}")
        run_load(batch, docs, chs, folder, encoder=encoder, track_seq=True)

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", os.path.join(store_dir, "_checkpoint"))
            .start())


def current_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    versions = committed_versions(spark, store_dir)
    if not versions:
        raise FileNotFoundError(f"no committed store version under {store_dir}")
    return spark.read.parquet(os.path.join(versions[-1][1], "documents"))


HISTORY_COLUMNS = ("batch_id", "total_records", "successful", "failed", "stored_documents",
                   "stored_chunks", "documents_added", "documents_updated", "documents_removed",
                   "chunks_added", "chunks_removed")


def _count(df: DataFrame):
    return df.agg(F.count(F.lit(1)).cast("bigint")).scalar()


def load_history(spark: SparkSession, store_dir: str, base_documents: DataFrame,
                 base_chunks: DataFrame) -> DataFrame:
    """One row per committed store version: its load summary and what it changed.

    Each version is compared with the one before it (the first with the base
    store the stream started from): documents added or removed by doc_id,
    documents updated (present in both with a new ``updated_at``), and chunks
    added or removed by embedding_id.  Every count is an anti- or inner join
    of whole tables run by Spark; only the list of version folders is read on
    the driver.
    """
    versions = committed_versions(spark, store_dir)
    if not versions:
        schema = ", ".join(f"{c} bigint" for c in HISTORY_COLUMNS)
        return spark.createDataFrame([], schema)
    rows = []
    prev_docs = base_documents.select("doc_id", "updated_at")
    prev_chunks = base_chunks.select("embedding_id")
    for batch_id, folder in versions:
        docs = spark.read.parquet(os.path.join(folder, "documents")).select("doc_id", "updated_at")
        chunks = spark.read.parquet(os.path.join(folder, "chunks")).select("embedding_id")
        summary = spark.read.parquet(os.path.join(folder, "summary"))
        updated = (docs.alias("n").join(prev_docs.alias("o"), "doc_id")
                   .where(~F.col("n.updated_at").eqNullSafe(F.col("o.updated_at"))))
        rows.append(summary.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            "total_records", "successful", "failed",
            _count(docs).alias("stored_documents"),
            _count(chunks).alias("stored_chunks"),
            _count(docs.join(prev_docs, "doc_id", "left_anti")).alias("documents_added"),
            _count(updated).alias("documents_updated"),
            _count(prev_docs.join(docs, "doc_id", "left_anti")).alias("documents_removed"),
            _count(chunks.join(prev_chunks, "embedding_id", "left_anti")).alias("chunks_added"),
            _count(prev_chunks.join(chunks, "embedding_id", "left_anti")).alias("chunks_removed")))
        prev_docs, prev_chunks = docs, chunks
    out = rows[0]
    for extra in rows[1:]:
        out = out.unionByName(extra)
    return out.select(*HISTORY_COLUMNS)
