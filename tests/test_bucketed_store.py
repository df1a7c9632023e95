"""A store in buckets holds what a full load gives, and writes only what changes."""

import datetime as dt
import os

import pytest
from quarry.sources.buckets import BucketedTable
from quarry.sources.corpus import read_articles, read_table, table_path


def rows(df, leave=()):
    return sorted(repr([r[c] for c in sorted(df.columns) if c not in leave]) for r in df.collect())


def test_a_write_that_stops_changes_nothing(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "table"), "k", 4)
    table.create(spark.range(20).selectExpr("id as k", "'old' as v"))
    keys = spark.createDataFrame([(3,)], "k bigint")
    with pytest.raises(Exception, match="stopped"):
        table.change(keys, lambda old: old.selectExpr("k", "cast(raise_error('stopped') as string) as v"))
    assert {r.v for r in table.read().collect()} == {"old"} and table.places()[0] == 0
    touched = table.change(keys, lambda old: old.selectExpr("k", "if(k = 3, 'new', v) as v"))
    assert len(touched) == 1 and {r.k: r.v for r in table.read().collect()} == {i: "new" if i == 3 else "old" for i in range(20)}
