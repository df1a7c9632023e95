"""Resolving not-modified revisits of a web archive.

A revisit record says that a page was fetched again and had not changed; it has
headers but no body.  Its content is that of the latest earlier full response
for the same canonical URL, if the validators agree.  This is an as-of join,
done as a running "last response" over the captures in order of URL and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.ordering import latest_before

# Headers that a not-modified answer may renew; all others stay as first stored.
RENEWED_HEADERS = ["age", "cache-control", "content-location", "date", "etag", "expires",
                   "last-modified", "set-cookie", "vary"]


def canonical_url(url: Column) -> Column:
    """The URL without scheme, user, ``www.``, default port, fragment and last slash.

    The host is in lower case; path and query stay as they are.  Null stays null.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, "^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), "(:80|:443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*(.*)$", 1), r"/(?=\?|$)", "")
    return F.concat(F.regexp_replace(host, r"^www\.", ""), rest)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit in ``captures``, with the response that it stands for.

    ``captures`` has ``record_id, url, captured_at, kind`` (``response`` or
    ``revisit``), ``status`` and ``headers`` (a map with names in lower case).
    Bodies are not needed and don't move.  Returns ``record_id, url_key,
    captured_at, response_id, outcome, headers``:

    * ``resolved``: both have an ETag and these are equal (weak marks aside), or
      one has none and the last-modified dates are equal,
    * ``changed``: the latest response has other validators,
    * ``unverified``: there is no validator on both sides to compare,
    * ``missing``: there is no earlier full response (status 200).

    ``response_id`` and merged headers are given only for resolved revisits;
    others keep their own headers.  At equal times responses come first, then
    the smaller ``record_id``.  Captures without URL or time are ``missing``;
    repeated rows are resolved alike; more columns are ignored.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    headers = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    rows = captures.filter(full | (F.col("kind") == "revisit")).select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at",
        (F.col("kind") == "revisit").alias("is_revisit"), headers.alias("headers"))
    known = F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    dated = rows.filter(known).withColumn(
        "stored", F.when(~F.col("is_revisit"), F.struct("record_id", "headers")))
    found = latest_before(dated, "url_key", ["captured_at", "is_revisit", "record_id"], "stored", "response")
    lost = rows.filter(~known).withColumn("response", F.lit(None).cast(found.schema["response"].dataType))
    revisits = found.select(lost.columns).union(lost).filter("is_revisit")

    def pair(name: str) -> tuple[Column, Column]:
        plain = lambda c: F.regexp_replace(F.element_at(c, name), "^W/", "")
        return plain(F.col("headers")), plain(F.col("response.headers"))

    (tag, old_tag), (date, old_date) = pair("etag"), pair("last-modified")
    same = F.coalesce(tag == old_tag, date == old_date)
    outcome = (F.when(F.col("response").isNull(), "missing").when(same, "resolved")
               .when(~same, "changed").otherwise("unverified"))
    renewed = F.map_filter("headers", lambda k, _: k.isin(RENEWED_HEADERS))
    kept = F.map_filter("response.headers", lambda k, _: ~F.map_contains_key(renewed, k))
    resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", F.when(resolved, F.col("response.record_id")).alias("response_id"),
        "outcome", F.when(resolved, F.map_concat(kept, renewed)).otherwise(F.col("headers")).alias("headers"))
