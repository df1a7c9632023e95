"""Semantic, full-text and hybrid search over whole tables of queries.

A query table has ``query_id`` and ``query_text``; one query is the one-row
case.  Every search keeps the best k rows per query with ``row_number`` over
``query_id``, which Spark plans with a partial group limit before the shuffle,
so at most k rows per query and partition move.  Document columns are joined
once, after the last cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.encoders import Encoder, hashing_encoder
from quarry.operators.embedding import embed_queries
from quarry.operators.related import nearest_others
from quarry.operators.scoring import score_against_queries

DEFAULT_LIMIT = 10
DEFAULT_THRESHOLD = 0.3
DEFAULT_SEMANTIC_WEIGHT = 0.7
PREVIEW_CHARS = 200

# Hits are at most limit rows per query, so their size is known before any
# search runs; up to this many rows they are broadcast to the chunk and
# document scans that decorate them, which then need no shuffle.
MAX_BROADCAST_HITS = 1_000_000

DOCUMENT_RESULT_COLUMNS = ("document_id", "doc_id", "title", "abstract", "full_text_preview",
                           "keywords", "subject_areas", "asjc_codes")


def top_k(df: DataFrame, k: int, order: list[Column], partition: str = "query_id",
          rank_col: str = "rank") -> DataFrame:
    """The first k rows of each partition in ``order``, numbered 1..k."""
    if k <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    w = Window.partitionBy(partition).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def bounded_hits(hits: DataFrame, n_queries: int, limit: int) -> DataFrame:
    """``hits`` marked for broadcast when ``n_queries * limit`` rows fit the bound."""
    return F.broadcast(hits) if n_queries * max(limit, 0) <= MAX_BROADCAST_HITS else hits


def document_columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        "document_id", "doc_id", "title", "abstract",
        F.substring("full_text", 1, PREVIEW_CHARS).alias("full_text_preview"),
        "keywords", "subject_areas", F.col("asjc_codes").cast("array<int>").alias("asjc_codes"))


def attach_documents(hits: DataFrame, documents: DataFrame) -> DataFrame:
    """Inner join of hits with the document columns of the result schema."""
    return hits.join(document_columns(documents), "document_id", "inner")


def query_vectors(queries: DataFrame, encoder: Encoder | None) -> DataFrame:
    return embed_queries(queries, encoder or hashing_encoder()).select("query_id", "embedding")


def semantic_hits(chunks: DataFrame, documents: DataFrame, qvecs: DataFrame, limit: int,
                  threshold: float) -> DataFrame:
    """Top ``limit`` chunk hits per query (query_id, rank, chunk ids, similarity_score).

    Chunks whose document does not exist are dropped before scoring (a
    semi-join on document_id), so the cut never spends a place on them.
    """
    live = chunks.join(documents.select("document_id"), "document_id", "left_semi")
    scored = score_against_queries(live, qvecs, ["embedding_id", "document_id", "chunk_index"],
                                   threshold=threshold, keep_top=limit)
    ranked = top_k(scored, limit, [F.col("similarity").desc(), F.col("document_id"),
                                   F.col("chunk_index"), F.col("embedding_id")])
    return ranked.withColumnRenamed("similarity", "similarity_score")


def semantic_search(chunks: DataFrame, documents: DataFrame, queries: DataFrame,
                    encoder: Encoder | None = None, limit: int = DEFAULT_LIMIT,
                    similarity_threshold: float = DEFAULT_THRESHOLD,
                    qvecs: DataFrame | None = None) -> DataFrame:
    """For each query, the top chunks by cosine similarity at or above the threshold."""
    qvecs = qvecs if qvecs is not None else query_vectors(queries, encoder)
    hits = semantic_hits(chunks, documents, qvecs, limit, similarity_threshold)
    n_queries = queries.count()
    texts = chunks.select("embedding_id", "chunk_text", "chunk_type")
    with_text = bounded_hits(hits, n_queries, limit).join(texts, "embedding_id")
    out = attach_documents(bounded_hits(with_text, n_queries, limit), documents)
    return out.select("query_id", "rank", *DOCUMENT_RESULT_COLUMNS, "chunk_text", "chunk_type",
                      "similarity_score")


def fulltext_hits(postings: DataFrame, queries: DataFrame, limit: int,
                  analyzed: DataFrame | None = None) -> DataFrame:
    """Top ``limit`` matching documents per query: (query_id, rank, document_id, rank_score)."""
    from quarry.operators.textindex import analyze_queries, fulltext_scores

    analyzed = analyzed if analyzed is not None else analyze_queries(queries)
    scores = fulltext_scores(postings, analyzed)
    return top_k(scores, limit, [F.col("rank_score").desc(), F.col("document_id")])


def fulltext_search(postings: DataFrame, documents: DataFrame, queries: DataFrame,
                    limit: int = DEFAULT_LIMIT, analyzed: DataFrame | None = None) -> DataFrame:
    """For each query, the top documents holding all query lexemes in one field."""
    hits = bounded_hits(fulltext_hits(postings, queries, limit, analyzed), queries.count(), limit)
    return attach_documents(hits, documents).select("query_id", "rank", *DOCUMENT_RESULT_COLUMNS,
                                                    "rank_score")


HYBRID_COLUMNS = ("query_id", "rank", *DOCUMENT_RESULT_COLUMNS, "chunk_text", "chunk_type",
                  "similarity_score", "rank_score", "combined_score", "semantic_score",
                  "fulltext_score")


def collapse_chunks(hits: DataFrame, chunk_score: str = "last") -> DataFrame:
    """One row per (query, document): its last (least similar) or best retrieved chunk.

    Also keeps the document's first semantic rank, used to break ties, and
    the chosen chunk's text and type when the hits carry them.
    """
    if chunk_score not in ("last", "best"):
        raise ValueError("chunk_score must be 'last' or 'best'")
    pick = F.max_by if chunk_score == "last" else F.min_by
    carried = ["embedding_id", "similarity_score"] + [c for c in ("chunk_text", "chunk_type")
                                                      if c in hits.columns]
    return (hits.groupBy("query_id", "document_id")
            .agg(pick(F.struct(*carried), F.col("rank")).alias("_c"), F.min("rank").alias("semantic_rank"))
            .select("query_id", "document_id", "semantic_rank",
                    *[F.col(f"_c.{c}").alias(c) for c in carried]))


def fuse_scores(semantic: DataFrame, text: DataFrame, semantic_weight: float = DEFAULT_SEMANTIC_WEIGHT,
                limit: int = DEFAULT_LIMIT, chunk_score: str = "last") -> DataFrame:
    """Merge ranked semantic chunk hits and full-text document hits into the top documents.

    ``semantic`` has (query_id, rank, document_id, embedding_id,
    similarity_score); ``text`` has (query_id, rank, document_id, rank_score).
    A missing side scores 0; ties go to the first semantic rank (documents
    without one last), then to the text rank.
    """
    w = float(semantic_weight)
    sem = collapse_chunks(semantic, chunk_score)
    txt = text.select("query_id", "document_id", F.col("rank").alias("text_rank"), "rank_score")
    both = sem.join(txt, ["query_id", "document_id"], "full")
    semantic_score = F.coalesce(F.col("similarity_score"), F.lit(0.0))
    fulltext_score = F.coalesce(F.col("rank_score"), F.lit(0.0))
    scored = (both.withColumn("semantic_score", semantic_score.cast("double"))
              .withColumn("fulltext_score", fulltext_score.cast("double"))
              .withColumn("combined_score", F.lit(w) * F.col("semantic_score")
                          + F.lit(1.0 - w) * F.col("fulltext_score"))
              .withColumn("rank_score", F.when(F.col("semantic_rank").isNull(), F.col("rank_score"))))
    return top_k(scored, limit, [F.col("combined_score").desc(), F.col("semantic_rank").asc_nulls_last(),
                                 F.col("text_rank").asc_nulls_last(), F.col("document_id")])


def hybrid_search(chunks: DataFrame, postings: DataFrame, documents: DataFrame, queries: DataFrame,
                  encoder: Encoder | None = None, semantic_weight: float = DEFAULT_SEMANTIC_WEIGHT,
                  limit: int = DEFAULT_LIMIT, chunk_score: str = "last",
                  qvecs: DataFrame | None = None) -> DataFrame:
    """Top documents by ``w * semantic + (1 - w) * full-text`` score (scores not normalised).

    Each side fetches ``2 * limit`` rows; the semantic side counts chunks and
    always uses the default threshold.  A missing side scores 0.
    """
    qvecs = qvecs if qvecs is not None else query_vectors(queries, encoder)
    n_queries = queries.count()
    sem = semantic_hits(chunks, documents, qvecs, 2 * limit, DEFAULT_THRESHOLD)
    texts = chunks.select("embedding_id", "chunk_text", "chunk_type")
    sem = bounded_hits(sem, n_queries, 2 * limit).join(texts, "embedding_id")
    txt = fulltext_hits(postings, queries, 2 * limit)
    ranked = fuse_scores(sem, txt, semantic_weight, limit, chunk_score)
    return attach_documents(bounded_hits(ranked, n_queries, limit), documents).select(*HYBRID_COLUMNS)


def find_experts(chunks: DataFrame, documents: DataFrame, article_authors: DataFrame, authors: DataFrame,
                 queries: DataFrame, encoder: Encoder | None = None, limit: int = DEFAULT_LIMIT,
                 similarity_threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """For each query, the authors with the highest summed scores of their relevant documents.

    A document scores its best chunk's similarity and counts from the
    threshold on.  Chunks are reduced to documents before authors are joined.
    """
    scored = score_against_queries(chunks, query_vectors(queries, encoder), ["document_id"],
                                   threshold=similarity_threshold)
    best = (scored.groupBy("query_id", "document_id").agg(F.max("similarity").alias("_score"))
            .join(documents.select("document_id"), "document_id", "left_semi"))
    links = article_authors.select("document_id", "author_id").distinct()
    sums = (best.join(links, "document_id").groupBy("query_id", "author_id")
            .agg(F.round(F.sum("_score"), 9).alias("expertise_score"), F.count(F.lit(1)).alias("n_documents"))
            .join(authors.select("author_id", "last_name"), "author_id"))
    return top_k(sums, limit, [F.col("expertise_score").desc(), F.col("author_id")]).select(
        "query_id", "rank", "author_id", "last_name", "expertise_score", "n_documents")


def ann_hits(indexed_chunks: DataFrame, centroids: DataFrame, documents: DataFrame,
             qvecs: DataFrame, n_probe: int = 8, limit: int = DEFAULT_LIMIT,
             similarity_threshold: float = DEFAULT_THRESHOLD, copies: int = 1) -> DataFrame:
    """Top ``limit`` hits per query among chunks in its ``n_probe`` nearest cells.

    Columns: query_id, rank, embedding_id, document_id, chunk_index, similarity.
    ``indexed_chunks`` is the cell-partitioned chunk table (with ``cell``);
    the filter on the probed cells prunes its partitions at the scan.  Rows
    returned are exact; only chunks in unprobed cells can be missed.  ``copies``
    is the number of cells that each chunk lies in; a chunk found in several
    of them counts once.
    """
    from quarry.operators.vector_index import probe_cells

    probes = probe_cells(qvecs, centroids, n_probe)
    cells = sorted({r["cell"] for r in probes.select("cell").distinct().collect()})
    live = (indexed_chunks.where(F.col("cell").isin(cells))
            .join(documents.select("document_id"), "document_id", "left_semi"))
    scored = score_against_queries(live, qvecs, ["embedding_id", "document_id", "chunk_index"],
                                   threshold=similarity_threshold, cell_col="cell", probes=probes,
                                   keep_top=limit * copies)
    if copies > 1:
        scored = scored.dropDuplicates(["query_id", "embedding_id"])
    return top_k(scored, limit, [F.col("similarity").desc(), F.col("document_id"),
                                 F.col("chunk_index"), F.col("embedding_id")])


def ann_search(indexed_chunks: DataFrame, centroids: DataFrame, documents: DataFrame,
               queries: DataFrame, encoder: Encoder | None = None, n_probe: int = 8,
               limit: int = DEFAULT_LIMIT, similarity_threshold: float = DEFAULT_THRESHOLD,
               qvecs: DataFrame | None = None, copies: int = 1) -> DataFrame:
    """Semantic search that scores only chunks in the ``n_probe`` cells nearest each query."""
    qvecs = qvecs if qvecs is not None else query_vectors(queries, encoder)
    hits = ann_hits(indexed_chunks, centroids, documents, qvecs, n_probe, limit, similarity_threshold, copies)
    n_queries = queries.count()
    texts = indexed_chunks.select("embedding_id", "chunk_text")
    with_text = bounded_hits(hits, n_queries, limit).join(texts, "embedding_id")
    if copies > 1:
        with_text = with_text.dropDuplicates(["query_id", "rank"])
    out = (bounded_hits(with_text, n_queries, limit)
           .join(documents.select("document_id"), "document_id"))
    return out.select("query_id", "rank", "document_id", "chunk_text",
                      F.col("similarity").alias("similarity_score"))


ANN_RECALL_COLUMNS = ("n_probe", "n_queries", "mean_recall", "min_recall", "full_recall_queries",
                      "mean_scored_share")


def ann_recall(indexed_chunks: DataFrame, centroids: DataFrame, documents: DataFrame,
               queries: DataFrame, probe_counts: tuple[int, ...] = (1, 2, 4, 8, 16),
               encoder: Encoder | None = None, limit: int = DEFAULT_LIMIT,
               similarity_threshold: float = DEFAULT_THRESHOLD, copies: int = 1,
               chunks: DataFrame | None = None) -> DataFrame:
    """How well the cell index finds the exact top hits, one row per probe count.

    For every query with at least one exact hit, recall is the share of its
    exact top ``limit`` chunks that the probed search also returns.  Per probe
    count the report gives the number of such queries, their mean and lowest
    recall, how many were found whole, and the mean share of indexed vectors
    that lie in the probed cells (the work a search does relative to a full
    scan).  Both sides are bounded by ``limit`` rows per query, so the
    comparison joins are small; the vectors are only scanned.  An index with
    ``copies`` above 1 needs ``chunks``, the table it was built from.
    """
    from quarry.operators.vector_index import probe_cells

    qvecs = query_vectors(queries, encoder)
    exact = semantic_hits(chunks or indexed_chunks.drop("cell"), documents, qvecs, limit, similarity_threshold)
    exact_ids = exact.select("query_id", "embedding_id")
    n_exact = exact_ids.groupBy("query_id").agg(F.count(F.lit(1)).alias("_exact"))
    cell_sizes = indexed_chunks.groupBy("cell").agg(F.count(F.lit(1)).alias("_size"))
    n_indexed = indexed_chunks.agg(F.count(F.lit(1)) / copies).scalar()
    per_probe = []
    for p in sorted(set(probe_counts)):
        found = (ann_hits(indexed_chunks, centroids, documents, qvecs, p, limit, similarity_threshold, copies)
                 .select("query_id", "embedding_id")
                 .join(exact_ids, ["query_id", "embedding_id"])
                 .groupBy("query_id").agg(F.count(F.lit(1)).alias("_found")))
        scanned = (probe_cells(qvecs, centroids, p).join(cell_sizes, "cell", "left")
                   .groupBy("query_id").agg(F.sum(F.coalesce("_size", F.lit(0))).alias("_scanned")))
        per_probe.append(n_exact.join(found, "query_id", "left").join(scanned, "query_id", "left")
                         .select(F.lit(p).alias("n_probe"), "query_id",
                                 (F.coalesce("_found", F.lit(0)) / F.col("_exact")).alias("_recall"),
                                 F.coalesce("_scanned", F.lit(0)).alias("_scanned")))
    rows = per_probe[0]
    for extra in per_probe[1:]:
        rows = rows.unionByName(extra)
    return rows.groupBy("n_probe").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.avg("_recall").alias("mean_recall"),
        F.min("_recall").alias("min_recall"),
        F.count(F.when(F.col("_recall") >= 1.0, True)).alias("full_recall_queries"),
        F.avg(F.col("_scanned") / n_indexed).alias("mean_scored_share"),
    ).select(*ANN_RECALL_COLUMNS)


# Reference SQL of the ten nearest other vectors of every shared vector
# (DuckDB dialect, tables as views by name).
NEAREST_NEIGHBOURS_SQL = """
WITH v AS (
  SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
), pairs AS (
  SELECT a.vec_id, b.vec_id AS neighbour_id,
         list_dot_product(a.e, b.e) / sqrt(list_dot_product(a.e, a.e) * list_dot_product(b.e, b.e))
           AS similarity,
         a.label = b.label AS same_label
  FROM v a JOIN v b ON a.vec_id <> b.vec_id AND len(a.e) = len(b.e)
  WHERE list_dot_product(a.e, a.e) > 0 AND list_dot_product(b.e, b.e) > 0
)
SELECT vec_id, neighbour_rank, neighbour_id, similarity, same_label FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY similarity DESC, neighbour_id)
    AS neighbour_rank
  FROM pairs)
WHERE neighbour_rank <= 10
"""


def nearest_neighbours(vectors: DataFrame, k: int = 10, id_col: str = "vec_id",
                       label_col: str | None = "label") -> DataFrame:
    """For every vector, its k most similar other vectors of the same length (ties by the other id)."""
    near = nearest_others(vectors.select(F.col(id_col).alias("id"), F.col("embedding").alias("vector")), k)
    out = near.select(F.col("id").alias(id_col), F.col("rank").alias("neighbour_rank"),
                      F.col("other_id").alias("neighbour_id"), "similarity")
    if label_col is None:
        return out
    labels = vectors.select(id_col, label_col)
    mine = labels.withColumnRenamed(label_col, "_mine")
    theirs = labels.select(F.col(id_col).alias("neighbour_id"), F.col(label_col).alias("_theirs"))
    return (out.join(mine, id_col, "left").join(theirs, "neighbour_id", "left")
            .select(id_col, "neighbour_rank", "neighbour_id", "similarity",
                    (F.col("_mine") == F.col("_theirs")).alias("same_label")))
