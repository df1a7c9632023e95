"""Reading the raw article feed and the stored tables.

Raw records are read with their declared schema (no inference).  The feed's
order is explicit: ``split`` (train, then test, then validation) and then
``ingest_seq``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.schemas import RAW_ARTICLE, RAW_COLUMNS, SPLIT_ORDER


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the store, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """The raw article feed at ``path`` with its declared schema."""
    return spark.read.schema(RAW_ARTICLE).parquet(path)


def read_corpus_split(raw: DataFrame, split: str = "train") -> DataFrame:
    """Rows of one split (exact, case-sensitive), unchanged and with repeats."""
    return raw.where(F.col("split") == F.lit(split)).select(*RAW_COLUMNS)


def split_rank() -> F.Column:
    order = F.col("split")
    return (F.when(order == SPLIT_ORDER[0], 0)
            .when(order == SPLIT_ORDER[1], 1)
            .when(order == SPLIT_ORDER[2], 2))


def in_known_split(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("split").isin(*SPLIT_ORDER))


# Width of the ingest_seq ranges that number the feed.  Sequence numbers are
# unique per record, so one range holds at most this many distinct records.
FEED_BUCKET_WIDTH = 1 << 20


def union_splits(raw: DataFrame) -> DataFrame:
    """Train, test and validation rows with ``feed_order``, their 1-based place in the feed.

    The feed is cut into fixed ranges of ``ingest_seq`` per split.  A small
    table of range sizes gives each range its starting offset (a running sum
    over ranges, not over records), and rows are numbered inside their range.
    No task ever holds more than one range, whatever the feed's size.
    """
    rows = (in_known_split(raw)
            .withColumn("_split_rank", split_rank())
            .withColumn("_bucket", F.floor(F.col("ingest_seq") / F.lit(FEED_BUCKET_WIDTH))))
    sizes = rows.groupBy("_split_rank", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_split_rank", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_split_rank", "_bucket",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_split_rank", "_bucket").orderBy("ingest_seq")
    out = (rows.join(offsets, ["_split_rank", "_bucket"])
           .withColumn("feed_order", (F.col("_offset") + F.row_number().over(within)).cast("bigint")))
    return out.select(*RAW_COLUMNS, "feed_order")


# Up to this many records a trial load takes a top-n; beyond it, it filters on
# the feed position so that no single task gathers the kept rows.
TOP_N_LIMIT = 100_000


def limit_corpus(raw: DataFrame, n: int | None = None) -> DataFrame:
    """The first ``n`` records of the feed in feed order (None or 0: all of them)."""
    rows = in_known_split(raw).select(*RAW_COLUMNS)
    if not n:
        return rows
    if n <= TOP_N_LIMIT:
        return (rows.withColumn("_split_rank", split_rank())
                .orderBy("_split_rank", "ingest_seq").limit(int(n)).drop("_split_rank"))
    return union_splits(raw).where(F.col("feed_order") <= n).drop("feed_order")


# Reference SQL of the feed reads (DuckDB dialect, tables as views by name).
READ_CORPUS_SPLIT_SQL = "SELECT * FROM articles WHERE split = 'train'"

LIMIT_CORPUS_SQL = "SELECT * FROM articles WHERE split IN ('train', 'test', 'validation')"

UNION_SPLITS_SQL = """
SELECT *, row_number() OVER (ORDER BY CASE split WHEN 'train' THEN 0 WHEN 'test' THEN 1 ELSE 2 END,
                             ingest_seq) AS feed_order
FROM articles WHERE split IN ('train', 'test', 'validation')
"""
