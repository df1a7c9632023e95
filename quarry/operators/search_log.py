"""Search-history analytics: deduplication, validation, volumes, latency, popular texts.

Repeated deliveries share a ``search_id`` and are equal, so deduplication is a
``dropDuplicates`` on it.  Every aggregate is keyed by day, type or text and
runs with partial (map-side) aggregation, so the common texts (one may be a
tenth of the log) are pre-counted per partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import normalise_query_text, normalise_search_type, strip
from quarry.schemas import SEARCH_TYPES

LOG_COLUMNS = ("search_id", "query_text", "search_type", "limit_results", "similarity_threshold",
               "embedding_model", "results_count", "execution_time_ms", "created_at")


def dedup_searches(log: DataFrame) -> DataFrame:
    """One row per search_id, values unchanged."""
    return log.dropDuplicates(["search_id"]).select(*LOG_COLUMNS)


def search_problems(log: DataFrame) -> DataFrame:
    """Deduplicated searches with ``problems``, the sorted names of the rules each breaks."""
    t = normalise_search_type("search_type")
    rules = F.array(
        F.when(~F.coalesce(t.isin(*SEARCH_TYPES), F.lit(False)), F.lit("bad_type")),
        F.when(F.coalesce(strip("query_text"), F.lit("")) == "", F.lit("empty_query")),
        F.when(F.col("limit_results").isNull() | (F.col("limit_results") < 1), F.lit("bad_limit")),
        F.when(F.col("created_at").isNull(), F.lit("no_time")),
        F.when(F.coalesce(F.col("results_count") > F.col("limit_results"), F.lit(False)), F.lit("bad_count")),
    )
    return dedup_searches(log).withColumn(
        "problems", F.array_sort(F.filter(rules, lambda x: x.isNotNull())))


def validate_search_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable searches, quarantine (search_id, problems))."""
    checked = search_problems(log)
    usable = checked.where(F.size("problems") == 0).select(*LOG_COLUMNS)
    quarantine = checked.where(F.size("problems") > 0).select("search_id", "problems")
    return usable, quarantine


def search_counts_daily(log: DataFrame) -> DataFrame:
    """(day, search_type, n_searches, mean_ms, zero_results) per UTC day and normalised type."""
    d = dedup_searches(log).where(F.col("created_at").isNotNull())
    return (d.groupBy(F.to_date("created_at").alias("day"),
                      normalise_search_type("search_type").alias("search_type"))
            .agg(F.count(F.lit(1)).alias("n_searches"),
                 F.avg("execution_time_ms").cast("double").alias("mean_ms"),
                 F.count_if(F.col("results_count") == 0).alias("zero_results")))


def top_search_queries(log: DataFrame, k: int = 20) -> DataFrame:
    """(rank, query_norm, n_searches, share) for the k most frequent normalised texts."""
    norm = (dedup_searches(log).select(normalise_query_text("query_text").alias("query_norm"))
            .where(F.col("query_norm").isNotNull() & (F.col("query_norm") != "")))
    counts = norm.groupBy("query_norm").agg(F.count(F.lit(1)).alias("n_searches"))
    total = counts.agg(F.sum("n_searches")).scalar()
    top = counts.orderBy(F.col("n_searches").desc(), F.col("query_norm")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_searches").desc(), F.col("query_norm"))).cast("int"))
    return ranked.select("rank", "query_norm", F.col("n_searches").cast("bigint").alias("n_searches"),
                         (F.col("n_searches") / total).cast("double").alias("share"))


def search_trends(log: DataFrame) -> DataFrame:
    """(month, query_norm, n_searches, previous_searches, share) per text and UTC month.

    A month's count is also carried into the next month as its previous one,
    so texts that fall to none show once with 0 and no window is needed.
    """
    month = F.trunc("created_at", "month")
    counts = (dedup_searches(log).where(F.col("created_at").isNotNull())
              .select(month.alias("month"), normalise_query_text("query_text").alias("query_norm"))
              .where(F.col("query_norm") != "")
              .groupBy("month", "query_norm").agg(F.count(F.lit(1)).alias("_n")))
    both = F.array(F.struct(F.col("month"), F.col("_n").alias("now"), F.lit(0).cast("bigint").alias("before")),
                   F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("bigint").alias("now"),
                            F.col("_n").alias("before")))
    trend = (counts.select("query_norm", F.inline(both)).groupBy("month", "query_norm")
             .agg(F.sum("now").alias("n_searches"), F.sum("before").alias("previous_searches")))
    totals = counts.groupBy("month").agg(F.sum("_n").alias("_total"))
    last = totals.agg(F.max("month")).scalar()
    return (trend.where(F.col("month") <= last).join(totals, "month", "left")
            .select("month", "query_norm", "n_searches", "previous_searches",
                    (F.col("n_searches") / F.col("_total")).alias("share")))


def _latency(log: DataFrame) -> DataFrame:
    return (dedup_searches(log).where(F.col("execution_time_ms").isNotNull())
            .select(normalise_search_type("search_type").alias("search_type"), "execution_time_ms"))


def search_latency_quantiles(log: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 and the maximum per normalised type.

    ``percentile_disc`` keeps a count per distinct latency value, merged
    across partitions, so no group's values are gathered as a list.
    """
    def disc(q: float):
        return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY execution_time_ms)").cast("int")

    return (_latency(log).groupBy("search_type")
            .agg(F.count(F.lit(1)).alias("n"), disc(0.5).alias("p50"), disc(0.95).alias("p95"),
                 disc(0.99).alias("p99"), F.max("execution_time_ms").cast("int").alias("max_ms")))


def search_latency_quantiles_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 per type (rank error at most n / accuracy)."""
    qs = F.percentile_approx("execution_time_ms", [0.5, 0.95, 0.99], accuracy)
    return (_latency(log).groupBy("search_type")
            .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select("search_type", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p95"), F.col("_q")[2].cast("int").alias("p99")))


def distinct_search_queries_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct searches and an HyperLogLog++ estimate of distinct normalised texts per type."""
    d = dedup_searches(log).select(normalise_search_type("search_type").alias("search_type"),
                                   F.coalesce(normalise_query_text("query_text"), F.lit("")).alias("q"))
    return (d.groupBy("search_type")
            .agg(F.count(F.lit(1)).alias("n_searches"),
                 F.approx_count_distinct("q", rsd).alias("approx_distinct")))


# Reference SQL of the results above (DuckDB dialect, tables as views by name).
_WS = r"[\x09-\x0D\x1C-\x20\x85\p{Z}]"
_NORM_TYPE = "replace(lower(search_type), '_', '')"
_NORM_TEXT = (f"regexp_replace(regexp_replace(lower(query_text), '^{_WS}+|{_WS}+$', '', 'g'), "
              f"'{_WS}+', ' ', 'g')")

SEARCH_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM search_log"

SEARCH_COUNTS_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM search_log)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, {_NORM_TYPE} AS search_type,
       count(*) AS n_searches, avg(execution_time_ms)::DOUBLE AS mean_ms,
       count(*) FILTER (WHERE results_count = 0) AS zero_results
FROM d WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

TOP_SEARCH_QUERIES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM search_log),
n AS (SELECT {_NORM_TEXT} AS query_norm FROM d),
c AS (SELECT query_norm, count(*) AS n_searches FROM n WHERE query_norm <> '' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n_searches DESC, query_norm) AS rank,
             n_searches::DOUBLE / sum(n_searches) OVER () AS share FROM c)
SELECT CAST(rank AS INTEGER) AS rank, query_norm, n_searches, share FROM r WHERE rank <= 20
"""

SEARCH_LATENCY_QUANTILES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM search_log),
v AS (SELECT {_NORM_TYPE} AS search_type, execution_time_ms AS ms FROM d
      WHERE execution_time_ms IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY search_type ORDER BY ms) AS rn,
             count(*) OVER (PARTITION BY search_type) AS n FROM v)
SELECT search_type, max(n) AS n,
       min(ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50,
       min(ms) FILTER (WHERE rn * 100 >= 95 * n) AS p95,
       min(ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99,
       max(ms) AS max_ms
FROM r GROUP BY 1
"""

VALIDATE_SEARCH_LOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM search_log),
p AS (SELECT search_id, list_sort(list_filter([
        CASE WHEN {_NORM_TYPE} NOT IN ('semantic', 'fulltext', 'hybrid') THEN 'bad_type' END,
        CASE WHEN coalesce(regexp_replace(query_text, '^{_WS}+|{_WS}+$', '', 'g'), '') = ''
             THEN 'empty_query' END,
        CASE WHEN limit_results IS NULL OR limit_results < 1 THEN 'bad_limit' END,
        CASE WHEN created_at IS NULL THEN 'no_time' END,
        CASE WHEN results_count > limit_results THEN 'bad_count' END], lambda x: x IS NOT NULL)) AS problems
      FROM d)
SELECT search_id, problems FROM p WHERE len(problems) > 0
"""
