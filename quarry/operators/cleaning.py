"""Cleaning raw article records into document fields.

Each function adds or selects cleaned columns with built-in expressions, so
the whole cleaning step is one narrow projection.  ``distinct_records`` drops
repeated deliveries (rows equal in ``ingest_seq``) first; it is the only
shuffle of the step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import (empty_to_null, exceeds_int32, is_ascii_digits, strip,
                                   word_count)

MAX_BODY_CHARS = 50_000
HASH_KEY_PREFIX = "sha256:"

_CONTENT_FIELDS = ("title", "abstract", "body_text", "keywords", "subjareas", "asjc",
                   "author_highlights", "coredata")


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per ``ingest_seq``; copies of a delivery are equal, so any may stand."""
    return raw.dropDuplicates(["ingest_seq"])


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def doc_id_expr() -> Column:
    """DOI, else PII, else a hash of the record's content (everything but seq and split).

    The hash key carries a prefix that no DOI or PII has, and equal records
    get equal keys, so reloading an id-less record replaces it.
    """
    doi = F.col("coredata.doi")
    pii = F.col("coredata.pii")
    content = F.to_json(F.struct(*[F.col(c) for c in _CONTENT_FIELDS]))
    hashed = F.concat(F.lit(HASH_KEY_PREFIX), F.sha2(content, 256))
    return F.when(_present(doi), doi).when(_present(pii), pii).otherwise(hashed)


def id_source_expr() -> Column:
    return (F.when(_present(F.col("coredata.doi")), "doi")
            .when(_present(F.col("coredata.pii")), "pii").otherwise("hash"))


def resolve_doc_id(raw: DataFrame) -> DataFrame:
    """Natural key of each record and where it came from ('doi', 'pii' or 'hash')."""
    return distinct_records(raw).select(
        "ingest_seq", doc_id_expr().alias("doc_id"), id_source_expr().alias("id_source"))


def joined_body_expr() -> Column:
    """Body parts stripped, empty and null ones dropped, joined by one blank."""
    parts = F.filter(F.transform(F.col("body_text"), lambda x: strip(x)),
                     lambda x: x.isNotNull() & (x != ""))
    return F.array_join(parts, " ")


def clean_text_columns(max_chars: int = MAX_BODY_CHARS) -> dict[str, Column]:
    joined = joined_body_expr()
    return {
        "title": F.coalesce(strip(F.col("title")), F.lit("")),
        "abstract": F.coalesce(strip(F.col("abstract")), F.lit("")),
        "_joined_body": joined,
        "full_text": F.substring(joined, 1, max_chars),
    }


def clean_text(raw: DataFrame, max_chars: int = MAX_BODY_CHARS) -> DataFrame:
    """Stripped title and abstract, and the joined body cut to ``max_chars`` code points."""
    cols = clean_text_columns(max_chars)
    return (distinct_records(raw)
            .select("ingest_seq", cols["title"].alias("title"), cols["abstract"].alias("abstract"),
                    cols["_joined_body"].alias("_joined"))
            .select("ingest_seq", "title", "abstract",
                    F.substring("_joined", 1, max_chars).alias("full_text"),
                    F.length("_joined").cast("int").alias("body_chars")))


def year_text() -> Column:
    return F.col("coredata").getField("prism:publicationDate").getField("year")


def year_columns() -> tuple[Column, Column]:
    """(pub_year, year_overflow): all-ASCII-digit years become integers."""
    text = year_text()
    digits = F.coalesce(is_ascii_digits(text), F.lit(False))
    overflow = digits & exceeds_int32(text)
    year = F.when(digits & ~overflow, text.cast("int"))
    return year, overflow


def parse_metadata(raw: DataFrame) -> DataFrame:
    """Publication year, DOI and PMID; empty strings become null, nothing is stripped."""
    year, overflow = year_columns()
    return distinct_records(raw).select(
        "ingest_seq", year.alias("pub_year"),
        empty_to_null(F.col("coredata.doi")).alias("doi"),
        empty_to_null(F.col("coredata.pmid")).alias("pmid"),
        overflow.alias("year_overflow"))


def _clean_string_list(c: Column) -> Column:
    return F.transform(F.coalesce(c, F.array().cast("array<string>")),
                       lambda x: F.coalesce(strip(x), F.lit("")))


def _kept_codes(c: Column) -> Column:
    return F.filter(F.coalesce(c, F.array().cast("array<string>")),
                    lambda x: F.coalesce(is_ascii_digits(x), F.lit(False)))


def array_columns() -> dict[str, Column]:
    kept = _kept_codes(F.col("asjc"))
    return {
        "keywords": _clean_string_list(F.col("keywords")),
        "subject_areas": _clean_string_list(F.col("subjareas")),
        "author_highlights": _clean_string_list(F.col("author_highlights")),
        "asjc_codes": F.transform(kept, lambda x: x.try_cast("bigint")),
        "code_overflow": F.exists(kept, lambda x: exceeds_int32(x)),
    }


def clean_arrays(raw: DataFrame) -> DataFrame:
    """List fields with null lists as [], elements stripped, numeric subject codes kept."""
    cols = array_columns()
    return distinct_records(raw).select(
        "ingest_seq", *[cols[k].alias(k) for k in
                        ("keywords", "subject_areas", "author_highlights", "asjc_codes",
                         "code_overflow")])


def word_count_status_columns(title: Column, abstract: Column, joined_body: Column) -> tuple[Column, Column]:
    body = F.coalesce(joined_body, F.lit(""))
    count = (word_count(title) + word_count(abstract) + word_count(body)).cast("int")
    status = F.when((title != "") | (abstract != "") | (body != ""), "completed").otherwise("error")
    return count, status


def word_count_status(raw: DataFrame) -> DataFrame:
    """Words of title, abstract and the whole joined body (before the cut), and the status."""
    cols = clean_text_columns()
    count, status = word_count_status_columns(F.col("title"), F.col("abstract"), F.col("_joined_body"))
    return (distinct_records(raw)
            .select("ingest_seq", cols["title"].alias("title"), cols["abstract"].alias("abstract"),
                    cols["_joined_body"].alias("_joined_body"))
            .select("ingest_seq", count.alias("word_count"), status.alias("status")))


def cleaned_records(raw: DataFrame, max_chars: int = MAX_BODY_CHARS) -> DataFrame:
    """Every cleaned field of each distinct record, plus the overflow flag used for rejection."""
    text = clean_text_columns(max_chars)
    arrays = array_columns()
    year, year_overflow = year_columns()
    base = distinct_records(raw).select(
        "ingest_seq",
        doc_id_expr().alias("doc_id"),
        text["title"].alias("title"),
        text["abstract"].alias("abstract"),
        text["_joined_body"].alias("_joined_body"),
        year.alias("pub_year"),
        empty_to_null(F.col("coredata.doi")).alias("doi"),
        empty_to_null(F.col("coredata.pmid")).alias("pmid"),
        arrays["asjc_codes"].alias("asjc_codes"),
        arrays["keywords"].alias("keywords"),
        arrays["subject_areas"].alias("subject_areas"),
        arrays["author_highlights"].alias("author_highlights"),
        (year_overflow | F.coalesce(arrays["code_overflow"], F.lit(False))).alias("overflow"),
        F.col("body_text").isNull().alias("null_body"),
    )
    count, status = word_count_status_columns(F.col("title"), F.col("abstract"), F.col("_joined_body"))
    return (base
            .withColumn("full_text", F.substring("_joined_body", 1, max_chars))
            .withColumn("word_count", count)
            .withColumn("status", status)
            .drop("_joined_body"))


CLEAN_COLUMNS = ("ingest_seq", "doc_id", "title", "abstract", "full_text", "pub_year", "doi",
                 "pmid", "word_count", "status", "asjc_codes", "keywords", "subject_areas",
                 "author_highlights")


def clean_articles(raw: DataFrame) -> DataFrame:
    """Cleaned document fields of each distinct record, before rejection and deduplication."""
    return cleaned_records(raw).select(*CLEAN_COLUMNS)


# Reference SQL of the cleaning results (DuckDB dialect, tables as views by name).
_WS = r"[\x09-\x0D\x1C-\x20\x85\p{Z}]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _words_sql(x: str) -> str:
    return f"len(regexp_extract_all({x}, '[^\\x09-\\x0D\\x1C-\\x20\\x85\\p{{Z}}]+'))"


def _over_sql(x: str) -> str:
    t = f"ltrim({x}, '0')"
    return f"(length({t}) > 10 OR (length({t}) = 10 AND {t} > '2147483647'))"


_DISTINCT_SQL = "SELECT DISTINCT * FROM articles"
_JOINED_SQL = ("array_to_string(list_filter(list_transform(body_text, lambda x: " + _strip_sql("x")
               + "), lambda x: x IS NOT NULL AND x <> ''), ' ')")

CLEAN_TEXT_SQL = f"""
WITH d AS ({_DISTINCT_SQL}), j AS (SELECT *, {_JOINED_SQL} AS joined FROM d)
SELECT ingest_seq, coalesce({_strip_sql('title')}, '') AS title,
       coalesce({_strip_sql('abstract')}, '') AS abstract,
       substring(joined, 1, 50000) AS full_text, CAST(length(joined) AS INTEGER) AS body_chars
FROM j
"""

_YEAR = "coredata['prism:publicationDate']['year']"
PARSE_METADATA_SQL = f"""
WITH d AS ({_DISTINCT_SQL}),
y AS (SELECT *, coalesce(regexp_full_match({_YEAR}, '[0-9]+'), false) AS digits FROM d)
SELECT ingest_seq,
       CASE WHEN digits AND NOT {_over_sql(_YEAR)} THEN TRY_CAST({_YEAR} AS INTEGER) END AS pub_year,
       nullif(coredata['doi'], '') AS doi, nullif(coredata['pmid'], '') AS pmid,
       coalesce(digits AND {_over_sql(_YEAR)}, false) AS year_overflow
FROM y
"""


def _list_sql(c: str) -> str:
    return f"list_transform(coalesce({c}, []::VARCHAR[]), lambda x: coalesce({_strip_sql('x')}, ''))"


_KEPT = "list_filter(coalesce(asjc, []::VARCHAR[]), lambda x: coalesce(regexp_full_match(x, '[0-9]+'), false))"
CLEAN_ARRAYS_SQL = f"""
WITH d AS ({_DISTINCT_SQL})
SELECT ingest_seq, {_list_sql('keywords')} AS keywords, {_list_sql('subjareas')} AS subject_areas,
       {_list_sql('author_highlights')} AS author_highlights,
       list_transform({_KEPT}, lambda x: TRY_CAST(x AS BIGINT)) AS asjc_codes,
       len(list_filter({_KEPT}, lambda x: {_over_sql('x')})) > 0 AS code_overflow
FROM d
"""

WORD_COUNT_STATUS_SQL = f"""
WITH d AS ({_DISTINCT_SQL}),
c AS (SELECT ingest_seq, coalesce({_strip_sql('title')}, '') AS t, coalesce({_strip_sql('abstract')}, '') AS a,
             coalesce({_JOINED_SQL}, '') AS b FROM d)
SELECT ingest_seq, CAST({_words_sql('t')} + {_words_sql('a')} + {_words_sql('b')} AS INTEGER) AS word_count,
       CASE WHEN t <> '' OR a <> '' OR b <> '' THEN 'completed' ELSE 'error' END AS status
FROM c
"""
