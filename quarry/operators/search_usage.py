"""Search usage over any period, from one stored summary per day.

A day's summary holds exact counts and two mergeable sketches: a HyperLogLog sketch
of its normalised texts and a KLL sketch of its latencies.  Sketches of several days merge
into that of the whole period, so a month's figures are read from thirty small
rows instead of its searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import normalise_query_text
from quarry.operators.search_log import dedup_searches

TEXT_BITS = 14        # 2 ** 14 registers: a standard error of 0.8 % in the number of texts
LATENCY_SIZE = 1024   # ranks of latencies are off by about 0.3 %
DAYS = 30


def daily_summaries(log: DataFrame) -> DataFrame:
    """``(day, n_searches, n_timed, texts, latencies)`` for each UTC day with a search.

    Repeated deliveries count once, searches without a time are left out, and so are empty texts among the texts.
    """
    text = normalise_query_text("query_text")
    searches = dedup_searches(log).filter("created_at is not null").select(
        F.to_date("created_at").alias("day"), F.when(text != "", text).alias("text"), F.col("execution_time_ms").cast("bigint").alias("ms"))
    return searches.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_searches"), F.count("ms").alias("n_timed"),
        F.hll_sketch_agg("text", TEXT_BITS).alias("texts"), F.kll_sketch_agg_bigint("ms", LATENCY_SIZE).alias("latencies"))


def rolling_usage(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """``(day, n_searches, distinct_queries, p95_ms)`` over the ``days`` days that end with each day.

    Every day from the first summary to the last has a row.
    """
    calendar = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    counted = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    periods = counted.groupBy("day").agg(
        F.sum("n_searches").alias("n_searches"), F.sum("n_timed").alias("n_timed"),
        F.hll_union_agg("texts").alias("texts"), F.kll_merge_agg_bigint("latencies").alias("latencies"))
    late = F.when(F.col("n_timed") > 0, F.kll_sketch_get_quantile_bigint("latencies", F.lit(0.95)))
    return calendar.join(periods, "day", "left").select(
        "day", F.coalesce("n_searches", F.lit(0)).alias("n_searches"),
        F.coalesce(F.hll_sketch_estimate("texts"), F.lit(0)).alias("distinct_queries"), late.cast("int").alias("p95_ms"))
