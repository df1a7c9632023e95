"""Rolling search usage against exact figures from the log itself."""

import datetime as dt
import os

import pandas as pd
import pytest

from quarry.functions.text import normalise_query_text
from quarry.operators import search_usage
from quarry.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_usage_against_the_log(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = {r.day: r for r in jobs.search_usage_rolling(spark, folder).collect()}
    log = spark.read.parquet(os.path.join(folder, "search_log.parquet")).dropDuplicates(["search_id"])
    log = log.withColumn("text", normalise_query_text("query_text")).select("created_at", "text", "execution_time_ms").toPandas()
    log = log[log.created_at.notna()]
    log["day"] = log.created_at.dt.date
    days = [d.date() for d in pd.date_range(log.day.min(), log.day.max())]
    assert sorted(found) == days
    for day in days:
        part = log[(log.day <= day) & (log.day > day - dt.timedelta(days=30))]
        row, texts, times = found[day], part.text[part.text != ""].nunique(), part.execution_time_ms.dropna()
        assert row.n_searches == len(part) and abs(row.distinct_queries - texts) <= max(1, 0.05 * texts)
        if not len(times):
            assert row.p95_ms is None
            continue
        low, high = (times < row.p95_ms).sum() + 1, (times <= row.p95_ms).sum()
        aim, room = 0.95 * len(times), 0.01 * len(times) + 1
        assert high >= low and low - room <= aim <= high + room


def test_days_without_searches_and_an_empty_log(spark):
    # Made-up searches.
    rows = [("s1", "A  b", 5, "2024-01-01 23:59:59"), ("s1", "A  b", 5, "2024-01-01 23:59:59"), ("s2", "a b", None, "2024-03-01 00:00:00"),
            ("s3", " ", None, None)]
    log = spark.createDataFrame(rows, "search_id string, query_text string, execution_time_ms int, created_at string").selectExpr(
        "*", "'semantic' as search_type", "1 as limit_results", "0f as similarity_threshold", "'' as embedding_model", "1 as results_count"
    ).selectExpr("* except (created_at)", "cast(created_at as timestamp) as created_at")
    found = sorted(search_usage.rolling_usage(search_usage.daily_summaries(log)).collect())
    assert len(found) == 61
    assert tuple(found[29])[1:] == (1, 1, 5) and tuple(found[30])[1:] == (0, 0, None) and tuple(found[60])[1:] == (1, 1, None)
    assert search_usage.rolling_usage(search_usage.daily_summaries(log.limit(0))).count() == 0
