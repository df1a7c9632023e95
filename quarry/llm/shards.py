"""Contiguous shards of equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import text_or_empty
from quarry.llm.ordering import running_totals

N_SHARDS = 40
BYTES_PER_ROW = 16


def contiguous_shards(documents: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Cuts the documents, in order of ``doc_id``, into shards of near-equal bytes.

    A document's size is its text's UTF-8 length plus ``BYTES_PER_ROW``.  It
    goes to the shard that holds the middle of its bytes in the running total
    over all documents, so a shard's size is off the equal share by less than
    one document.  Returns ``doc_id, size, text_crc32, shard, slot``; slots
    count from 0 without gaps in each shard.

    A null text has no bytes; rows with a null ``doc_id`` come first; repeated
    rows each get a slot, in any order among themselves; other columns are not
    read; an empty table gives an empty result.
    """
    raw = text_or_empty().cast("binary")
    sized = documents.select("doc_id", (F.octet_length(raw) + BYTES_PER_ROW).cast("bigint").alias("size"),
                             F.crc32(raw).alias("text_crc32"))
    placed = running_totals(sized, ["doc_id"], {"_bytes": F.col("size"), "_rows": F.lit(1)})
    dealt = placed.withColumn("shard", F.expr(
        f"int((2 * _bytes_before + size) * {n_shards} div (2 * _bytes_total))"))
    starts = dealt.groupBy("shard").agg(F.min("_rows_before").alias("_first"))
    return dealt.join(F.broadcast(starts), "shard").select(  # n_shards rows
        "doc_id", "size", "text_crc32", "shard",
        (F.col("_rows_before") - F.col("_first")).cast("bigint").alias("slot"))
