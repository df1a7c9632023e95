"""Running totals over a whole table, from per-partition totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.expressions import free_name
from quarry.session import cut_lineage


def in_ranges(rows: DataFrame, order: list[str]) -> tuple[DataFrame, str, str]:
    """The rows with a tie breaker and the number of their range, and these columns' names.

    Equal rows are told apart by a row number, so a key that fills a third of
    the table still spreads over many ranges.  The result is kept in the
    checkpoint folder: bounds are sampled, and a second run of the same plan
    could draw others.
    """
    tie, part = free_name(rows.columns, "_tie"), free_name(rows.columns, "_part")
    ranged = (rows.withColumn(tie, F.monotonically_increasing_id())
              .repartitionByRange(*order, tie).withColumn(part, F.spark_partition_id()))
    return cut_lineage(ranged), tie, part


def running_totals(rows: DataFrame, order: list[str], amounts: dict[str, Column],
                   group: str | None = None) -> DataFrame:
    """Adds, for each amount, ``<name>_before`` and ``<name>_total``.

    ``<name>_before`` is the sum over all rows that come earlier in ``order``
    (within ``group``, if given), ``<name>_total`` the sum over all rows.

    Rows are dealt into ranges of the order, each range is summed on its own,
    and what stands before a range is added to its rows.  The only window over
    the whole table sees one row per range.
    """
    by = [group] if group else []
    ranged, tie, part = in_ranges(rows.withColumns(dict(amounts)), [*by, *order])
    before = W.partitionBy(*by).orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    ranges = ranged.groupBy(part, *by).agg(*[F.sum(a).alias(a) for a in amounts]).select(
        F.col(part).alias("_range"), *[F.col(b).alias("_group") for b in by],
        *[F.coalesce(F.sum(a).over(before), F.lit(0)).alias(f"_carry_{a}") for a in amounts],
        *[F.sum(a).over(W.partitionBy(*by)).alias(f"{a}_total") for a in amounts])
    same = ranged[part] == ranges["_range"]
    if group:
        same &= ranged[group].eqNullSafe(ranges["_group"])
    inside = W.partitionBy(part, *by).orderBy(*order, tie).rowsBetween(W.unboundedPreceding, -1)
    return (ranged.join(ranges, same)
            .withColumns({f"{a}_before": F.col(f"_carry_{a}") + F.coalesce(F.sum(a).over(inside), F.lit(0))
                          for a in amounts})
            .drop(tie, part, "_range", "_group", *[f"_carry_{a}" for a in amounts]))


def latest_before(rows: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the last non-null ``value`` on earlier rows of the group, in ``order``.

    A group that fills many ranges is filled range by range; each range also
    gets the last value of the ranges before it.
    """
    ranged, tie, part = in_ranges(rows, [group, *order])
    place = F.struct(*order, tie)
    lasts = (ranged.filter(F.col(value).isNotNull()).groupBy(group, part)
             .agg(F.max_by(value, place).alias("_last")))
    spans = ranged.select(group, part).distinct().join(lasts, [group, part], "left")
    before = W.partitionBy(group).orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    carried = spans.select(group, part, F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    inside = W.partitionBy(group, part).orderBy(*order, tie).rowsBetween(W.unboundedPreceding, -1)
    return (ranged.join(carried, [group, part])
            .withColumn(name, F.coalesce(F.last(value, ignorenulls=True).over(inside), "_carry"))
            .drop(tie, part, "_carry"))
