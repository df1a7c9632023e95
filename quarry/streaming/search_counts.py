"""Hourly search counts per type, kept current while the search log streams in.

The stream drops repeated deliveries with Spark's stateful deduplication on
(search_id, created_at) under a watermark: copies share their time, so a copy
that comes after its key's state has been dropped is older than the watermark
and is dropped too, and the state stays bounded.  Each micro-batch's counts
are written under its batch id (a replayed batch overwrites its own folder),
and the table's final counts are the sums over batches, so a restart neither
loses nor double-counts a row and late rows count in their own hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import normalise_search_type
from quarry.schemas import SEARCH_HISTORY
from quarry.streaming.sources import file_stream

# Rows up to three days behind the latest time seen still count; the margin
# keeps rows exactly three days late inside the watermark.
LATENESS = "3 days 1 hour"


def hourly_counts(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.window("created_at", "1 hour").start.alias("window_start"),
                         normalise_search_type("search_type").alias("search_type"))
            .agg(F.count(F.lit(1)).alias("n_searches"),
                 F.count_if(F.col("results_count") == 0).alias("n_zero_results")))


def start_search_counts(spark: SparkSession, log_path: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; progress is kept in ``out_dir/_checkpoint``."""
    stream = (file_stream(spark, log_path, SEARCH_HISTORY, max_files_per_trigger)
              .where(F.col("created_at").isNotNull())
              .withWatermark("created_at", LATENESS)
              .dropDuplicates(["search_id", "created_at"]))
    counts_dir = os.path.join(out_dir, "batches")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (hourly_counts(batch).write.mode("overwrite")
         .parquet(os.path.join(counts_dir, f"batch_id={batch_id}")))

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
            .start())


def read_search_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts table: per-batch counts summed per (window_start, search_type)."""
    batches = spark.read.parquet(os.path.join(out_dir, "batches"))
    return (batches.groupBy("window_start", "search_type")
            .agg(F.sum("n_searches").cast("bigint").alias("n_searches"),
                 F.sum("n_zero_results").cast("bigint").alias("n_zero_results")))
