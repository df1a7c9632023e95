"""Loading the tables linked to documents: authors, who wrote what, and bibliographies.

A load merges deliveries into the stored tables by key.  Each key is stored once: the row
that comes first in column order wins, so a rerun picks the same one, and keys made up for the
store follow from the delivered key.  Rows that name an unknown document or author, and surplus rows of a
key, go to a quarantine with the reason.

Rows are first counted per distinct content, with a partial step before they move, so
repeated deliveries of one key never gather in a task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.loading import uuid_from


@dataclass(frozen=True)
class LinkedTable:
    """A stored table: its key, the columns a delivery brings, and those that the store fills in."""

    name: str
    key: tuple[str, ...]
    delivered: tuple[str, ...]
    filled: tuple[str, ...] = ()


AUTHORS = LinkedTable("authors", ("author_id",), ("author_id", "first_name", "last_name", "email", "affiliation"), ("created_at",))
DOCUMENT_AUTHORS = LinkedTable("document_authors", ("document_id", "author_id"), ("document_id", "author_id", "author_order"))
BIBLIOGRAPHY = LinkedTable(
    "bibliography", ("document_id", "bib_ref_id"),
    ("document_id", "bib_ref_id", "title", "authors_text", "journal", "pub_year", "doi", "pmid"), ("bib_id", "created_at"))


def row_key(table: LinkedTable) -> Column:
    return F.concat_ws("|", *table.key)


def sorted_out(table: LinkedTable, rows: DataFrame, owners: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(accepted, quarantine, report)`` of one delivery.

    ``owners`` gives, for key columns that refer to another table, the ids that exist there.
    The quarantine has ``table_name, row_key, reason, n_rows, row`` (the row as JSON) with the reason ``no_key``,
    ``orphan`` or ``surplus``; the report has ``table_name, row_key, outcome, n_rows``, one row per complete key.
    """
    content = F.struct(*table.delivered)
    copies = rows.groupBy(*table.delivered).agg(F.count(F.lit(1)).alias("copies"))
    complete = F.lit(True)
    for column in table.key:
        complete = complete & F.col(column).isNotNull()
    keys = copies.filter(complete).groupBy(*table.key).agg(F.min(content).alias("first"), F.sum("copies").alias("n_rows"))
    known = F.lit(True)
    for column, ids in owners.items():
        found = f"found_{column}"
        keys = keys.join(ids.select(F.col(column), F.lit(True).alias(found)).distinct(), column, "left")
        known = known & F.col(found).isNotNull()
    keys = keys.select(*table.key, "first", "n_rows", F.when(known, "loaded").otherwise("orphan").alias("outcome"))

    surplus = F.col("copies") - F.when((F.col("outcome") == "loaded") & content.eqNullSafe(F.col("first")), 1).otherwise(0)
    reason = F.when(F.col("outcome").isNull(), "no_key").when(F.col("outcome") == "orphan", "orphan").otherwise("surplus")
    quarantine = copies.join(keys, list(table.key), "left").select(
        F.lit(table.name).alias("table_name"), row_key(table).alias("row_key"), reason.alias("reason"),
        F.coalesce(surplus, F.col("copies")).alias("n_rows"), F.to_json(content).alias("row")).filter("n_rows > 0")
    report = keys.select(F.lit(table.name).alias("table_name"), row_key(table).alias("row_key"), "outcome", "n_rows")
    return keys.filter("outcome = 'loaded'").select("first.*"), quarantine, report


def merged_table(table: LinkedTable, accepted: DataFrame, stored: DataFrame | None, ts: Column) -> DataFrame:
    """The stored table after the accepted rows came in; known keys keep what the store filled in for them."""
    made = {"created_at": ts, "bib_id": uuid_from(F.lit(table.name), F.length(table.key[0]).cast("string"), *table.key)}
    columns = [*table.delivered, *table.filled]
    if stored is None:
        return accepted.withColumns({c: made[c] for c in table.filled}).select(columns)
    new = accepted.select(*table.key, F.struct(*table.delivered).alias("new"))
    both = stored.join(new, list(table.key), "full")
    taken = {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in table.delivered if c not in table.key}
    return both.select(*[taken[c].alias(c) if c in taken else F.coalesce(c, made[c]).alias(c) if c in table.filled else c
                         for c in columns])
