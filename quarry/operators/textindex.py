"""Full-text analysis, the positional postings index and cover-density ranking.

Analysis of a field: tokens are maximal runs of ASCII letters, digits and
non-ASCII characters, ASCII letters lower-cased, numbered 1, 2, ... in the
field; stop words then drop but keep their positions; tokens without a digit
are stemmed (Porter2).  Positions above 16383 become 16383 and a lexeme keeps
its first 255 positions per field.

Index build: documents are hash-partitioned by ``document_id`` once; every
later step (token explosion, stemming, grouping into postings, per-document
field offsets) keeps that partitioning, so the build has no further shuffle
until the postings are range-partitioned by lexeme for writing.

Search: the query lexemes are a small broadcast table; postings join them
map-side (no skew from common lexemes), and one shuffle by (query, document)
gathers a document's hits, whose size is bounded by the document.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.stemmer import stem_series
from quarry.functions.stopwords import ENGLISH_STOP_WORDS
from quarry.functions.text import tokens
from quarry.session import cut_lineage

MAX_POSITION = 16383
MAX_POSITIONS_PER_FIELD = 255
FIELDS = ("title", "abstract", "body")
_FIELD_SOURCE = {"title": "title", "abstract": "abstract", "body": "full_text"}
_FIELD_ORDER = {"title": 0, "abstract": 1, "body": 2}


@F.pandas_udf(T.StringType())
def lexeme_udf(tokens_: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Stem a column of tokens (tokens with a digit stay as they are)."""
    for batch in tokens_:
        yield stem_series(batch)


def is_stop(token: Column) -> Column:
    return token.isin(*ENGLISH_STOP_WORDS)


def tokenize_fields(documents: DataFrame, partition: bool = True) -> DataFrame:
    """One row per token occurrence: document_id, field, position, token, is_stop."""
    docs = documents.select("document_id", "title", "abstract", "full_text")
    if partition:
        docs = docs.repartition("document_id")
    fields = F.array(*[
        F.struct(F.lit(f).alias("field"),
                 tokens(F.coalesce(F.col(_FIELD_SOURCE[f]), F.lit(""))).alias("toks"))
        for f in FIELDS])
    per_field = docs.select("document_id", F.inline(fields))
    return (per_field.select("document_id", "field", F.posexplode("toks").alias("pos0", "token"))
            .select("document_id", "field", (F.col("pos0") + 1).cast("int").alias("position"),
                    "token", is_stop(F.col("token")).alias("is_stop")))


def build_lexicon(tokens_df: DataFrame) -> DataFrame:
    """(token, lexeme, n_occurrences) for every distinct non-stop token.

    Occurrences are counted with a partial (map-side) aggregation before the
    shuffle, and each distinct token is stemmed once.
    """
    counts = (tokens_df.where(~F.col("is_stop")).groupBy("token")
              .agg(F.count(F.lit(1)).alias("n_occurrences")))
    return counts.select("token", lexeme_udf(F.col("token")).alias("lexeme"), "n_occurrences")


# Up to this many distinct tokens the lexicon is broadcast to the token scan;
# beyond it, tokens and lexicon meet in a shuffle join.
MAX_BROADCAST_LEXICON = 2_000_000


def lexicon_of(tokens_df: DataFrame) -> DataFrame:
    """(token, lexeme) for every distinct non-stop token, each stemmed once."""
    distinct = tokens_df.where(~F.col("is_stop")).select("token").distinct()
    return distinct.select("token", lexeme_udf(F.col("token")).alias("lexeme"))


def postings_from_tokens(tokens_df: DataFrame) -> DataFrame:
    """Postings (lexeme, document_id, field, positions, field_offset) of tokenised documents.

    Distinct tokens are stemmed once into a lexicon, which is written to the
    shared checkpoint folder: its size is then known without tokenising the
    corpus again, and the join below reads it instead of recomputing it.  It
    joins the token rows map-side when that size allows; the token rows then
    stay partitioned by document_id (as ``tokenize_fields`` leaves them), so
    grouping by (document_id, field, lexeme) and the per-document offset
    windows need no further shuffle.
    """
    lexicon = cut_lineage(lexicon_of(tokens_df))
    n_tokens = lexicon.count()
    if n_tokens <= MAX_BROADCAST_LEXICON:
        lexicon = F.broadcast(lexicon)
    kept = (tokens_df.where(~F.col("is_stop")).join(lexicon, "token")
            .withColumn("position", F.least(F.col("position"), F.lit(MAX_POSITION))))
    grouped = (kept.groupBy("document_id", "field", "lexeme")
               .agg(F.slice(F.array_distinct(F.array_sort(F.collect_list("position"))), 1,
                            MAX_POSITIONS_PER_FIELD).alias("positions")))
    field_max = Window.partitionBy("document_id", "field")
    per_doc = Window.partitionBy("document_id")
    with_max = grouped.withColumn("_fmax", F.max(F.element_at("positions", -1)).over(field_max))
    title_max = F.coalesce(F.max(F.when(F.col("field") == "title", F.col("_fmax"))).over(per_doc), F.lit(0))
    abstract_max = F.coalesce(F.max(F.when(F.col("field") == "abstract", F.col("_fmax"))).over(per_doc), F.lit(0))
    offset = (F.when(F.col("field") == "title", F.lit(0))
              .when(F.col("field") == "abstract", title_max)
              .otherwise(title_max + abstract_max))
    return with_max.select("lexeme", "document_id", "field", "positions",
                           offset.cast("int").alias("field_offset"))


def build_text_index(documents: DataFrame) -> DataFrame:
    """The positional postings table of the documents."""
    return postings_from_tokens(tokenize_fields(documents))


def order_postings_for_write(postings: DataFrame) -> DataFrame:
    """Range-partition by (lexeme, document_id) and sort, so lexeme lookups skip row groups.

    Adding document_id to the range key splits a very common lexeme over
    several files instead of one.
    """
    return postings.repartitionByRange("lexeme", "document_id").sortWithinPartitions("lexeme", "document_id")


def refresh_text_index(postings: DataFrame, old_documents: DataFrame,
                       new_documents: DataFrame) -> DataFrame:
    """Postings after a load: changed and deleted documents re-indexed, the rest kept.

    A document changed when its indexed text (title, abstract, full_text)
    differs from the stored one; only those and new documents are tokenised.
    """
    def text_key(df: DataFrame) -> DataFrame:
        return df.select("document_id", F.xxhash64(F.coalesce("title", F.lit("")), F.lit("\x00"),
                                                   F.coalesce("abstract", F.lit("")), F.lit("\x00"),
                                                   F.coalesce("full_text", F.lit(""))).alias("_h"))
    old_k = text_key(old_documents).withColumnRenamed("_h", "_old")
    new_k = text_key(new_documents).withColumnRenamed("_h", "_new")
    both = old_k.join(new_k, "document_id", "full")
    unchanged = both.where(F.col("_old") == F.col("_new")).select("document_id")
    kept = postings.join(unchanged, "document_id", "left_semi")
    changed = new_documents.join(unchanged, "document_id", "left_anti")
    cols = ["lexeme", "document_id", "field", "positions", "field_offset"]
    return kept.select(*cols).unionByName(build_text_index(changed).select(*cols))


def analyze_queries(queries: DataFrame) -> DataFrame:
    """(query_id, lexemes sorted and distinct, n_terms) for every query text."""
    toks = queries.select(F.col("query_id").cast("bigint").alias("query_id"),
                          F.posexplode_outer(tokens(F.coalesce("query_text", F.lit("")))).alias("p", "token"))
    kept = toks.where(F.col("token").isNotNull() & ~is_stop(F.col("token")))
    lex = kept.select("query_id", lexeme_udf(F.col("token")).alias("lexeme"))
    agg = lex.groupBy("query_id").agg(F.array_sort(F.collect_set("lexeme")).alias("lexemes"))
    all_q = queries.select(F.col("query_id").cast("bigint").alias("query_id")).distinct()
    out = all_q.join(agg, "query_id", "left").select(
        "query_id", F.coalesce("lexemes", F.array().cast("array<string>")).alias("lexemes"))
    return out.withColumn("n_terms", F.size("lexemes").cast("int"))


def query_terms(analyzed: DataFrame) -> DataFrame:
    """(query_id, lexeme, term, n_terms): one row per query lexeme, numbered from 0."""
    return (analyzed.where(F.col("n_terms") > 0)
            .select("query_id", "n_terms", F.posexplode("lexemes").alias("term", "lexeme")))


# Up to this many (query, lexeme) rows the query terms are broadcast to the
# postings scan; a larger batch meets the postings in a shuffle join.
MAX_BROADCAST_TERMS = 200_000


def _hits_per_document(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per (query_id, document_id) with all its posting rows for the query's lexemes."""
    n_terms = terms.count()
    joined = postings.join(F.broadcast(terms) if n_terms <= MAX_BROADCAST_TERMS else terms, "lexeme")
    return (joined.groupBy("query_id", "document_id")
            .agg(F.first("n_terms").alias("n_terms"),
                 F.collect_list(F.struct("field", "term", "positions", "field_offset")).alias("hits")))


def _matched_fields(hits: Column, n_terms: Column) -> Column:
    """Sorted fields whose postings alone hold every query lexeme."""
    per_field = F.transform(
        F.array(*[F.lit(f) for f in FIELDS]),
        lambda f: F.struct(f.alias("field"),
                           F.size(F.array_distinct(F.transform(F.filter(hits, lambda h: h["field"] == f),
                                                               lambda h: h["term"]))).alias("n")))
    return F.array_sort(F.transform(F.filter(per_field, lambda x: x["n"] == n_terms), lambda x: x["field"]))


def fields_to_compare(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """(query_id, lexemes, document_id, field, held): fields that hold a query's lead lexeme.

    The lead is the lexeme that the fewest queries share, the longest of those;
    ``held`` are the field's lexemes that any query has.  They are gathered
    where the document's postings lie, and no row is made for a document that
    merely shares common lexemes with a query.
    """
    terms = cut_lineage(terms)
    few = terms.count() <= MAX_BROADCAST_TERMS
    shared = terms.groupBy("lexeme").agg(F.count(F.lit(1)).alias("n"))
    by_rarity = F.array_sort(F.collect_list(F.struct("n", (-F.length("lexeme")).alias("short"), "lexeme")))
    wanted = (terms.join(shared, "lexeme").groupBy("query_id").agg(by_rarity["lexeme"].alias("lexemes"))
              .withColumn("lexeme", F.get("lexemes", 0)))
    known = shared.select("lexeme")
    held = (postings.join(F.broadcast(known) if few else known, "lexeme", "left_semi")
            .groupBy("document_id", "field").agg(F.collect_set("lexeme").alias("held")))
    return (held.select("*", F.explode("held").alias("lexeme"))
            .join(F.broadcast(wanted) if few else wanted, "lexeme").drop("lexeme"))


def match_fulltext(postings: DataFrame, analyzed: DataFrame) -> DataFrame:
    """(query_id, document_id, matched_fields) where one field holds every query lexeme."""
    found = fields_to_compare(postings, query_terms(analyzed)).where(
        F.forall("lexemes", lambda lexeme: F.array_contains("held", lexeme)))
    return (found.groupBy("query_id", "document_id")
            .agg(F.array_sort(F.collect_set("field")).alias("matched_fields")))


# Cover-density rank as a fold over a document's hits in position order.  The
# state keeps, per term, the position and hit number of its latest hit.  Once
# every term has been seen, the smallest of those positions is the start p of
# the shortest span ending at the current hit q; the first q reached for each
# new p closes a minimal cover, which adds 0.1 / (1 + noise) with
# noise = (q - p) - (hits inside - 1).
_COVER_DENSITY_SQL = """
aggregate(
  array_sort(flatten(transform(hits, h -> transform(h.positions,
      p -> named_struct('pos', p + h.field_offset, 'term', h.term))))),
  named_struct('i', 0, 'last', array_repeat(CAST(NULL AS STRUCT<pos: INT, i: INT>), n_terms),
               'prev_p', -1, 'score', CAST(0 AS DOUBLE)),
  (acc, x) -> element_at(transform(array(transform(acc.last,
        (v, j) -> IF(j = x.term, named_struct('pos', x.pos, 'i', acc.i), v))), l ->
     IF(exists(l, v -> v IS NULL) OR array_min(l).pos = acc.prev_p,
        named_struct('i', acc.i + 1, 'last', l, 'prev_p', acc.prev_p, 'score', acc.score),
        named_struct('i', acc.i + 1, 'last', l, 'prev_p', array_min(l).pos,
          'score', acc.score + 0.1D / (1 + IF(
              (x.pos - array_min(l).pos) - (acc.i - array_min(l).i) < 0,
              CAST((acc.i - array_min(l).i) DIV 2 AS INT),
              (x.pos - array_min(l).pos) - (acc.i - array_min(l).i)))))), 1),
  acc -> acc.score)
"""


def cover_density_rank() -> Column:
    """Rank of a (query, document) row with ``hits`` and ``n_terms`` (see module docs)."""
    return F.expr(_COVER_DENSITY_SQL)


def fulltext_scores(postings: DataFrame, analyzed: DataFrame) -> DataFrame:
    """(query_id, document_id, rank_score) for every matching document."""
    grouped = _hits_per_document(postings, query_terms(analyzed))
    matched = grouped.where(F.size(_matched_fields(F.col("hits"), F.col("n_terms"))) > 0)
    return matched.select("query_id", "document_id", cover_density_rank().alias("rank_score"))
