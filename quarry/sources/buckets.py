"""Tables kept in buckets of their key, so that a change rewrites only the buckets it touches.

A table's folder holds ``data``, with one folder per write, and ``versions``, with one list
per version that names the folder of every bucket.  The list is written last: a write that stops half-way leaves
the table as it was, and running it again gives the same table.
Two writers can't make the same version; the second one fails.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


class BucketedTable:
    """One table below ``folder``, in ``n`` buckets of the column ``key``; rows with a null key share a bucket."""

    def __init__(self, spark: SparkSession, folder: str, key: str, n: int = BUCKETS):
        self.spark, self.folder, self.key, self.n = spark, folder, key, n

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.n)).cast("int")

    def create(self, rows: DataFrame) -> None:
        """The first version; fails if there is one."""
        self._commit(0, self._written(rows, range(self.n)))

    def places(self) -> tuple[int, dict[int, str]]:
        """The newest version and, for each bucket, the folder that holds it."""
        lists = self.spark.read.schema("version int, bucket int, path string").json(os.path.join(self.folder, "versions", "*"))
        newest = lists.agg(F.max("version")).first()[0]
        return newest, {r.bucket: r.path for r in lists.filter(F.col("version") == newest).collect()}  # n rows

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of those given."""
        _, places = self.places()
        return self._rows({b: p for b, p in places.items() if buckets is None or b in buckets}, next(iter(places.values())))

    def _rows(self, places: dict[int, str], any_path: str) -> DataFrame:
        schema = self.spark.read.parquet(any_path).drop("bucket").schema
        found = self.spark.createDataFrame([], schema)
        for path in sorted(set(places.values())):
            held = [b for b, p in places.items() if p == path]
            found = found.union(self.spark.read.parquet(path).filter(F.col("bucket").isin(held)).drop("bucket"))
        return found

    def change(self, keys: DataFrame, changed: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Replaces the buckets of ``keys`` by ``changed(their current rows)``; returns these buckets.

        All rows that ``changed`` returns must belong to these buckets.
        """
        touched = [r[0] for r in keys.select(self.bucket()).distinct().collect()]  # n numbers at most
        if touched:
            version, places = self.places()
            old = self._rows({b: places[b] for b in touched}, places[touched[0]])
            self._commit(version + 1, places | self._written(changed(old), touched))
        return sorted(touched)

    def _written(self, rows: DataFrame, buckets) -> dict[int, str]:
        path = os.path.join(self.folder, "data", uuid.uuid4().hex)
        (rows.withColumn("bucket", self.bucket()).repartition("bucket").write.partitionBy("bucket").parquet(path))
        return {b: path for b in buckets}

    def _commit(self, version: int, places: dict[int, str]) -> None:
        rows = [(version, b, p) for b, p in sorted(places.items())]
        (self.spark.createDataFrame(rows, "version int, bucket int, path string").coalesce(1)
         .write.mode("errorifexists").json(os.path.join(self.folder, "versions", f"{version:09d}")))
