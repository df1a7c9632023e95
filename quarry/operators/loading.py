"""Keyed loading of cleaned records into the stored tables.

A load is a pure function from the old tables and a feed to the new tables:
Parquet has no in-place MERGE, so the new tables are written to a fresh folder
and readers switch once every write has succeeded (see ``quarry.plans.ingest``).

Shuffles: rejection is per row; last-wins is one aggregation by ``doc_id``
whose partial (map-side) step keeps one record per key and partition, so a hot
key never gathers its records in one task; the upsert is one join by
``doc_id``; the chunk replacement one anti-join by ``document_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.chunking import body_pieces, field_pieces
from quarry.operators.cleaning import cleaned_records

DEFAULT_DOCUMENT_TYPE = "article"
DEFAULT_LANGUAGE = "en"


def uuid_from(*parts: Column) -> Column:
    """A UUID-shaped key from the MD5 of the given values (stable across runs)."""
    h = F.md5(F.concat_ws("|", *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def run_time(ts: dt.datetime | None = None) -> Column:
    """One timestamp literal for a whole run."""
    ts = ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return F.lit(ts).cast("timestamp")


def with_chunk_array(cleaned: DataFrame) -> DataFrame:
    """Add ``chunks``: the record's title, abstract and body chunks (empty for a null body)."""
    pieces = F.concat(field_pieces(), body_pieces("full_text"))
    empty = F.array().cast(CHUNK_ARRAY_TYPE)
    return cleaned.withColumn(
        "chunks", F.when(F.col("full_text").isNotNull(), pieces).otherwise(empty))


CHUNK_ARRAY_TYPE = ("array<struct<chunk_index:int,chunk_type:string,chunk_text:string,"
                    "start_position:int,end_position:int>>")


def reject_reason() -> Column:
    """First failing rule of a cleaned record with its chunk array, or null if accepted."""
    return (F.when(F.col("null_body"), "null_body")
            .when(F.col("overflow"), "overflow")
            .when(F.size("chunks") == 0, "no_chunks"))


def prepared_records(raw: DataFrame) -> DataFrame:
    """Cleaned records with their chunk arrays and reject reason."""
    return with_chunk_array(cleaned_records(raw)).withColumn("reject_reason", reject_reason())


def route_rejects(prepared: DataFrame) -> DataFrame:
    return (prepared.where(F.col("reject_reason").isNotNull())
            .select("ingest_seq", "doc_id", "reject_reason"))


def latest_per_key(prepared: DataFrame) -> DataFrame:
    """For each doc_id, the accepted record with the highest ingest_seq, and how many it superseded.

    Only (doc_id, ingest_seq) pairs are aggregated, with a partial (map-side)
    step, so a key held by very many records never gathers them in one task.
    The winning sequence numbers then join back to the records, which stay
    partitioned by ingest_seq from deduplication: full records are not
    shuffled again.
    """
    accepted = prepared.where(F.col("reject_reason").isNull())
    keys = (accepted.groupBy("doc_id")
            .agg(F.max("ingest_seq").alias("ingest_seq"), (F.count(F.lit(1)) - 1).alias("superseded"))
            .select("ingest_seq", "superseded"))
    winners = accepted.join(keys, "ingest_seq")
    return winners.select("doc_id", *[c for c in accepted.columns if c != "doc_id"], "superseded")


def new_document_id(doc_id: Column) -> Column:
    return uuid_from(F.lit("document"), doc_id)


def apply_defaults(winners: DataFrame, ts: Column) -> DataFrame:
    """Winning records conformed to the documents schema, with the load's defaults."""
    return winners.select(
        "ingest_seq",
        new_document_id(F.col("doc_id")).alias("document_id"),
        "doc_id", "title", "abstract", "full_text", "pub_year", "doi", "pmid",
        F.lit(None).cast("string").alias("issn"),
        F.lit(None).cast("string").alias("volume"),
        F.lit(None).cast("string").alias("first_page"),
        F.lit(None).cast("string").alias("last_page"),
        F.lit(DEFAULT_DOCUMENT_TYPE).alias("document_type"),
        F.lit(DEFAULT_LANGUAGE).alias("language"),
        "word_count", "status",
        F.lit(None).cast("string").alias("processing_error"),
        ts.alias("created_at"), ts.alias("updated_at"), ts.alias("processed_at"),
    )


# Columns a reload replaces; every other stored column is kept.
PAYLOAD_COLUMNS = ("title", "abstract", "full_text", "pub_year", "doi", "pmid", "asjc_codes",
                   "subject_areas", "keywords", "author_highlights", "word_count", "status")


def newer_than_stored(winners: DataFrame, stored: DataFrame) -> DataFrame:
    """Winners whose ingest_seq is above the one that set the stored row (``source_seq``).

    Stored rows without a recorded sequence (loaded before sequences were
    kept) are always replaced.
    """
    seen = stored.groupBy("doc_id").agg(F.max("source_seq").alias("_seen"))
    return (winners.join(seen, "doc_id", "left")
            .where(F.col("_seen").isNull() | (F.col("ingest_seq") > F.col("_seen"))).drop("_seen"))


def upsert_documents(stored: DataFrame, winners: DataFrame, ts: Column,
                     track_seq: bool = False) -> DataFrame:
    """The documents table after merging the winners by doc_id (all 24 stored columns).

    Stored rows whose key a winner has take its payload, even new nulls, and
    keep their identity and creation time; other winners become new rows.
    With ``track_seq`` the table also keeps ``source_seq``, the ingest_seq of
    the record that last set each row.
    """
    if track_seq and "source_seq" not in stored.columns:
        stored = stored.withColumn("source_seq", F.lit(None).cast("bigint"))
    extra = [F.col("ingest_seq").alias("_new_source_seq")] if track_seq else []
    batch = winners.select(
        "doc_id", *[F.col(c).alias(f"_new_{c}") for c in PAYLOAD_COLUMNS], *extra,
        F.lit(True).alias("_in_batch"))
    batch = batch.withColumn("_new_asjc_codes", F.col("_new_asjc_codes").cast("array<int>"))
    old = stored.withColumn("_stored", F.lit(True))
    merged = old.join(batch, "doc_id", "full")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    out = []
    for field in stored.schema.fields:
        name = field.name
        if name in PAYLOAD_COLUMNS or (track_seq and name == "source_seq"):
            c = F.when(in_batch, F.col(f"_new_{name}")).otherwise(F.col(name))
        elif name == "document_id":
            c = F.when(is_stored, F.col(name)).otherwise(new_document_id(F.col("doc_id")))
        elif name in ("updated_at", "processed_at"):
            c = F.when(in_batch, ts).otherwise(F.col(name))
        elif name == "created_at":
            c = F.when(is_stored, F.col(name)).otherwise(ts)
        elif name == "document_type":
            c = F.when(is_stored, F.col(name)).otherwise(F.lit(DEFAULT_DOCUMENT_TYPE))
        elif name == "language":
            c = F.when(is_stored, F.col(name)).otherwise(F.lit(DEFAULT_LANGUAGE))
        else:
            c = F.col(name)
        out.append(c.cast(field.dataType).alias(name))
    return merged.select(*out)


def new_chunks(winners: DataFrame, documents: DataFrame) -> DataFrame:
    """The winners' chunks under the document_id of every documents row with their key.

    A chunk's id follows from its place and its text, so changed text gets a
    new id and a rerun gets the same one.
    """
    ids = documents.select("document_id", "doc_id")
    return (winners.select("doc_id", F.inline("chunks"))
            .join(ids, "doc_id")
            .select(uuid_from(F.lit("chunk"), F.col("document_id"), F.col("chunk_index").cast("string"),
                              F.col("chunk_type"), F.col("chunk_text")).alias("embedding_id"),
                    "document_id", "chunk_text", "chunk_index", "chunk_type",
                    "start_position", "end_position"))


def replace_chunks(stored_chunks: DataFrame, stored_documents: DataFrame, winners: DataFrame,
                   loaded_documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept old chunks, new chunks): every reloaded document's chunks are replaced.

    ``loaded_documents`` is the documents table after the upsert; the new
    chunks take its document_id.  Old chunks of reloaded documents go by an
    anti-join on document_id; orphans and other chunks stay.
    """
    reloaded = (stored_documents.select("document_id", "doc_id")
                .join(winners.select("doc_id"), "doc_id", "left_semi")
                .select("document_id"))
    kept = stored_chunks.join(reloaded, "document_id", "left_anti")
    return kept, new_chunks(winners, loaded_documents)


def load_summary(raw: DataFrame, rejects: DataFrame, documents: DataFrame) -> DataFrame:
    """Records read, loaded and failed (each repeat counted), with percentages."""
    from quarry.sources.corpus import in_known_split

    rows = in_known_split(raw).select("ingest_seq")
    flagged = rows.join(rejects.select("ingest_seq", F.lit(1).alias("_rej")), "ingest_seq", "left")
    counts = flagged.agg(F.count(F.lit(1)).alias("total_records"),
                         F.count_if(F.col("_rej").isNull()).alias("successful"))
    total = F.col("total_records")

    def pct(c: Column) -> Column:
        return F.when(total > 0, F.round(F.lit(100.0) * c / total, 1)).cast("double")

    stored = documents.agg(F.count(F.lit(1))).scalar()
    return (counts
            .select(total.cast("bigint").alias("total_records"),
                    F.col("successful").cast("bigint").alias("successful"),
                    (total - F.col("successful")).cast("bigint").alias("failed"),
                    pct(F.col("successful")).alias("success_pct"),
                    pct(total - F.col("successful")).alias("failure_pct"),
                    stored.cast("bigint").alias("stored_documents")))
