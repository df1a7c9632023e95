"""Citation links and authorship.

Citations link to stored documents by normalised DOI (one equi-join on the
DOI).  Authorship counts run on deduplicated links with partial aggregation,
so a prolific author's many links are pre-counted per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import ascii_lower, strip
from quarry.session import cut_lineage


def normalise_doi(c: Column | str) -> Column:
    """DOIs ignore case and padding; empty ones become null and never match."""
    d = ascii_lower(strip(F.col(c) if isinstance(c, str) else c))
    return F.when(d != "", d)


def _cited_documents(documents: DataFrame) -> DataFrame:
    """(cited_document_id, _doi) once per stored document and DOI; the small side of the links."""
    return (documents.select(F.col("document_id").alias("cited_document_id"),
                             normalise_doi("doi").alias("_doi"))
            .where(F.col("_doi").isNotNull()).distinct())


def resolve_citations(citations: DataFrame, documents: DataFrame) -> DataFrame:
    """(bib_id, citing_document_id, cited_document_id) for entries whose DOI a document has.

    ``bib_id`` names one entry, so each entry meets each distinct cited
    document once and the result needs no deduplication.  A DOI cited by a
    large share of the entries makes one skewed join partition, which
    adaptive execution splits.
    """
    cites = (citations.select("bib_id", F.col("document_id").alias("citing_document_id"),
                              normalise_doi("doi").alias("_doi"))
             .where(F.col("_doi").isNotNull()))
    return (cites.join(_cited_documents(documents), "_doi")
            .select("bib_id", "citing_document_id", "cited_document_id"))


def citation_counts(citations: DataFrame, documents: DataFrame) -> DataFrame:
    """(document_id, n_citing_documents, n_entries) for every stored document, self-citations out.

    Entries are first counted per (DOI, citing document) with map-side
    partial aggregation, so a much-cited DOI reaches the join as one row per
    citing document rather than one per entry.
    """
    per_doi = (citations.select(normalise_doi("doi").alias("_doi"),
                                F.col("document_id").alias("citing_document_id"))
               .where(F.col("_doi").isNotNull())
               .groupBy("_doi", "citing_document_id").agg(F.count(F.lit(1)).alias("_n")))
    links = (per_doi.join(_cited_documents(documents), "_doi")
             .where(F.col("citing_document_id") != F.col("cited_document_id")))
    per_cited = (links.groupBy("cited_document_id")
                 .agg(F.count_distinct("citing_document_id").alias("n_citing_documents"),
                      F.sum("_n").alias("n_entries"))
                 .withColumnRenamed("cited_document_id", "document_id"))
    ids = documents.select("document_id").distinct()
    return (ids.join(per_cited, "document_id", "left")
            .select("document_id",
                    F.coalesce("n_citing_documents", F.lit(0)).cast("bigint").alias("n_citing_documents"),
                    F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries")))


def live_links(article_authors: DataFrame, documents: DataFrame) -> DataFrame:
    """Author links whose document exists, each repeated link once."""
    return (article_authors.dropDuplicates(["document_id", "author_id"])
            .join(documents.select("document_id"), "document_id", "left_semi"))


def author_documents(authors: DataFrame, article_authors: DataFrame, documents: DataFrame) -> DataFrame:
    """(author_id, n_documents, n_first) for every author."""
    links = live_links(article_authors, documents)
    per_author = (links.groupBy("author_id")
                  .agg(F.count_distinct("document_id").alias("n_documents"),
                       F.count_distinct(F.when(F.col("author_order") == 1, F.col("document_id"))).alias("n_first")))
    return (authors.select("author_id").join(per_author, "author_id", "left")
            .select("author_id", F.coalesce("n_documents", F.lit(0)).cast("bigint").alias("n_documents"),
                    F.coalesce("n_first", F.lit(0)).cast("bigint").alias("n_first")))


def author_name(first: Column, last: Column) -> Column:
    return F.when(first.isNull(), strip(last)).otherwise(F.concat(strip(first), F.lit(" "), strip(last)))


def document_author_list(authors: DataFrame, article_authors: DataFrame, documents: DataFrame) -> DataFrame:
    """(document_id, names, n_authors): author names in author order (null last), ties by id."""
    links = live_links(article_authors, documents)
    named = links.join(authors.select("author_id", "first_name", "last_name"), "author_id")
    entry = F.struct(F.col("author_order").isNull().alias("_null_order"),
                     F.col("author_order").alias("_order"), F.col("author_id").alias("_id"),
                     author_name(F.col("first_name"), F.col("last_name")).alias("name"))
    grouped = named.groupBy("document_id").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return grouped.select("document_id", F.transform("_e", lambda x: x["name"]).alias("names"),
                          F.size("_e").cast("int").alias("n_authors"))


def collaboration_network(authors: DataFrame, article_authors: DataFrame,
                          documents: DataFrame) -> DataFrame:
    """(author_a, author_b, n_documents, first_year, last_year) per pair with a common document."""
    links = (article_authors.select("document_id", "author_id").distinct()
             .join(authors.select("author_id"), "author_id", "left_semi")
             .join(documents.select("document_id", "pub_year"), "document_id"))
    a = links.withColumnRenamed("author_id", "author_a")
    b = links.select("document_id", F.col("author_id").alias("author_b"))
    return (a.join(b, "document_id").where(F.col("author_a") < F.col("author_b"))
            .groupBy("author_a", "author_b")
            .agg(F.count(F.lit(1)).alias("n_documents"), F.min("pub_year").alias("first_year"),
                 F.max("pub_year").alias("last_year")))


def key_works_by_subject(citations: DataFrame, documents: DataFrame, k: int = 10) -> DataFrame:
    """(subject_area, rank, cited_doi, n_citing_documents, is_stored): each area's most cited works.

    Works are known by their DOI, so those outside the store count too; a
    document's entries for its own DOI don't.
    """
    citing = documents.select("document_id", normalise_doi("doi").alias("_own"), F.array_distinct(
        F.transform("subject_areas", lambda x: strip(x))).alias("_areas"))
    cited = (citations.select("document_id", normalise_doi("doi").alias("cited_doi"))
             .where(F.col("cited_doi").isNotNull()).distinct())
    counts = (cited.join(citing, "document_id").where(~F.col("cited_doi").eqNullSafe(F.col("_own")))
              .select("cited_doi", F.explode("_areas").alias("subject_area"))
              .where(F.col("subject_area") != "")
              .groupBy("subject_area", "cited_doi").agg(F.count(F.lit(1)).alias("n_citing_documents")))
    best = Window.partitionBy("subject_area").orderBy(F.col("n_citing_documents").desc(), "cited_doi")
    top = counts.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    stored = citing.select(F.col("_own").alias("cited_doi"), F.lit(True).alias("_stored")).distinct()
    return (top.join(stored, "cited_doi", "left")
            .select("subject_area", "rank", "cited_doi", "n_citing_documents",
                    F.coalesce("_stored", F.lit(False)).alias("is_stored")))


def rank_cited_documents(citations: DataFrame, documents: DataFrame, damping: float = 0.85,
                         tolerance: float = 1e-4) -> DataFrame:
    """(document_id, score, n_cited_by): importance in the citation graph (PageRank).

    Each pass joins the scores to the links, sums what every document
    receives and checkpoints the result, until no score is further than
    ``tolerance`` (relative) from its limit.  One row of totals returns per pass.
    """
    ids = documents.select("document_id").distinct()
    links = (resolve_citations(citations, documents)
             .select(F.col("citing_document_id").alias("document_id"), "cited_document_id").distinct()
             .where(F.col("document_id") != F.col("cited_document_id"))
             .join(ids, "document_id", "left_semi"))
    links = cut_lineage(links)
    cites = links.groupBy("document_id").agg(F.count(F.lit(1)).alias("n_cites"))
    cited = links.groupBy(F.col("cited_document_id").alias("document_id")).agg(F.count(F.lit(1)).alias("n_cited_by"))
    n = ids.count()
    scores = cut_lineage(ids.join(cites, "document_id", "left").join(cited, "document_id", "left")
                         .select("document_id", "n_cites", F.coalesce("n_cited_by", F.lit(0)).alias("n_cited_by"),
                                 F.lit(1.0 / max(n, 1)).alias("score")))
    change = 1.0 if n else 0.0
    while change * damping / (1 - damping) > tolerance:
        idle = scores.agg(F.coalesce(F.sum(F.when(F.col("n_cites").isNull(), F.col("score"))), F.lit(0.0))).first()[0]
        received = (links.join(scores.select("document_id", (F.col("score") / F.col("n_cites")).alias("_share")),
                               "document_id")
                    .groupBy(F.col("cited_document_id").alias("document_id")).agg(F.sum("_share").alias("_received")))
        new = F.lit((1 - damping + damping * idle) / n) + damping * F.coalesce("_received", F.lit(0.0))
        both = cut_lineage(scores.join(received, "document_id", "left")
                           .select("document_id", "n_cites", "n_cited_by", F.col("score").alias("_old"),
                                   new.alias("score")))
        change = both.agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score"))).first()[0]
        scores = both.drop("_old")
    return scores.select("document_id", "score", "n_cited_by")


# Reference SQL of the results above (DuckDB dialect, tables as views by name).
_DOI = (r"nullif(lower(regexp_replace({c}, '^[\x09-\x0D\x1C-\x20\x85\p{{Z}}]+|"
        r"[\x09-\x0D\x1C-\x20\x85\p{{Z}}]+$', '', 'g')), '')")

RESOLVE_CITATIONS_SQL = f"""
SELECT DISTINCT c.bib_id, c.document_id AS citing_document_id, d.document_id AS cited_document_id
FROM citations c JOIN stored_documents d ON {_DOI.format(c='c.doi')} = {_DOI.format(c='d.doi')}
"""

CITATION_COUNTS_SQL = f"""
WITH l AS ({RESOLVE_CITATIONS_SQL}),
x AS (SELECT * FROM l WHERE citing_document_id <> cited_document_id)
SELECT d.document_id, count(DISTINCT x.citing_document_id) AS n_citing_documents,
       count(x.bib_id) AS n_entries
FROM (SELECT DISTINCT document_id FROM stored_documents) d
LEFT JOIN x ON x.cited_document_id = d.document_id GROUP BY d.document_id
"""

AUTHOR_DOCUMENTS_SQL = """
WITH l AS (SELECT DISTINCT a.* FROM article_authors a
           WHERE a.document_id IN (SELECT document_id FROM stored_documents))
SELECT au.author_id, count(DISTINCT l.document_id) AS n_documents,
       count(DISTINCT CASE WHEN l.author_order = 1 THEN l.document_id END) AS n_first
FROM authors au LEFT JOIN l ON l.author_id = au.author_id GROUP BY au.author_id
"""

DOCUMENT_AUTHOR_LIST_SQL = r"""
WITH l AS (SELECT DISTINCT a.* FROM article_authors a
           WHERE a.document_id IN (SELECT document_id FROM stored_documents)),
n AS (SELECT l.document_id, l.author_id, l.author_order,
             CASE WHEN au.first_name IS NULL
                  THEN regexp_replace(au.last_name, '^[\x09-\x0D\x1C-\x20\x85\p{Z}]+|[\x09-\x0D\x1C-\x20\x85\p{Z}]+$', '', 'g')
                  ELSE regexp_replace(au.first_name, '^[\x09-\x0D\x1C-\x20\x85\p{Z}]+|[\x09-\x0D\x1C-\x20\x85\p{Z}]+$', '', 'g')
                       || ' ' ||
                       regexp_replace(au.last_name, '^[\x09-\x0D\x1C-\x20\x85\p{Z}]+|[\x09-\x0D\x1C-\x20\x85\p{Z}]+$', '', 'g')
             END AS name
      FROM l JOIN authors au ON au.author_id = l.author_id)
SELECT document_id, list(name ORDER BY author_order ASC NULLS LAST, author_id) AS names,
       CAST(count(*) AS INTEGER) AS n_authors
FROM n GROUP BY document_id
"""

COLLABORATION_NETWORK_SQL = """
WITH l AS (SELECT DISTINCT document_id, author_id FROM article_authors
           WHERE author_id IN (SELECT author_id FROM authors))
SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS n_documents,
       min(d.pub_year) AS first_year, max(d.pub_year) AS last_year
FROM l a JOIN l b ON a.document_id = b.document_id AND a.author_id < b.author_id
JOIN stored_documents d ON d.document_id = a.document_id
GROUP BY a.author_id, b.author_id
"""

KEY_WORKS_BY_SUBJECT_SQL = f"""
WITH c AS (SELECT DISTINCT document_id, {_DOI.format(c='doi')} AS cited_doi FROM citations),
d AS (SELECT document_id, {_DOI.format(c='doi')} AS own, unnest(subject_areas) AS area FROM stored_documents),
n AS (SELECT trim(area) AS subject_area, cited_doi, count(DISTINCT document_id) AS n_citing_documents
      FROM c JOIN d USING (document_id)
      WHERE cited_doi IS NOT NULL AND cited_doi IS DISTINCT FROM own AND trim(area) <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY subject_area
                                   ORDER BY n_citing_documents DESC, cited_doi) AS rank FROM n)
SELECT subject_area, rank, cited_doi, n_citing_documents,
       EXISTS (SELECT 1 FROM stored_documents WHERE {_DOI.format(c='doi')} = cited_doi) AS is_stored
FROM r WHERE rank <= 10
"""
