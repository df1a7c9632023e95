"""Rankings, trends and repairs checked against plain Python over the same rows."""

import datetime as dt

import numpy as np
import pytest

from quarry.functions.encoders import hashing_encoder
from quarry.operators import bibliography, search_log
from quarry.plans import jobs


def test_citation_scores_solve_their_equation(spark, sf001):
    scores = {r.document_id: r for r in jobs.rank_cited_documents(spark, sf001).collect()}
    ids = {d: i for i, d in enumerate(scores)}
    links = {(ids[r.citing_document_id], ids[r.cited_document_id])
             for r in jobs.resolve_citations(spark, sf001).collect()
             if r.citing_document_id in ids and r.citing_document_id != r.cited_document_id}
    n = len(ids)
    moves = np.zeros((n, n))
    for citing, cited in links:
        moves[cited, citing] = 1
    out = moves.sum(axis=0)
    cited_by = moves.sum(axis=1)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    assert [r.score for r in scores.values()] == pytest.approx(exact, rel=1e-3)
    assert [r.n_cited_by for r in scores.values()] == list(cited_by)


def test_citation_scores_of_no_documents(spark, sf001):
    citations, documents = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("citations", "stored_documents"))
    assert bibliography.rank_cited_documents(citations, documents.limit(0)).count() == 0


def test_search_trends_show_a_fall_to_none_once(spark):
    # Made-up searches.
    log = spark.createDataFrame(
        [("1", "Red  fox", dt.datetime(2024, 1, 5)), ("1", "Red  fox", dt.datetime(2024, 1, 5)),
         ("2", "red fox", dt.datetime(2024, 1, 9)), ("3", "owl", dt.datetime(2024, 4, 1)),
         ("4", " ", dt.datetime(2024, 4, 2)), ("5", "owl", None)],
        "search_id string, query_text string, created_at timestamp")
    for name in ("search_type string", "limit_results int", "similarity_threshold float", "embedding_model string",
                 "results_count int", "execution_time_ms int"):
        log = log.selectExpr("*", f"cast(null as {name.split()[1]}) as {name.split()[0]}")
    got = {(str(r.month), r.query_norm): tuple(r)[2:] for r in search_log.search_trends(log).collect()}
    assert got == {("2024-01-01", "red fox"): (2, 0, 1.0), ("2024-02-01", "red fox"): (0, 2, None),
                   ("2024-04-01", "owl"): (1, 0, 1.0)}


def test_repair_embeds_only_unusable_vectors(spark, sf001):
    before = {r.embedding_id: r for r in spark.read.parquet(f"{sf001}/stored_chunks.parquet").collect()}
    encode = hashing_encoder().factory()
    after = jobs.repair_embeddings(spark, sf001).collect()
    assert len(after) == len(before)
    for r in after:
        old = before[r.embedding_id]
        sound = (old.embedding is not None and len(old.embedding) == 384 and np.isfinite(old.embedding).all()
                 and np.any(old.embedding) and old.embedding_model == "all-MiniLM-L6-v2")
        assert r.repaired == (not sound)
        assert r.embedding == (old.embedding if sound else encode([old.chunk_text])[0].tolist())


def test_experts_sum_their_documents_best_scores(spark, sf001):
    table = lambda t: spark.read.parquet(f"{sf001}/{t}.parquet").collect()
    document_of = {r.embedding_id: r.document_id for r in table("stored_chunks")}
    stored, names = {r.document_id for r in table("stored_documents")}, {r.author_id: r.last_name for r in table("authors")}
    writers = {}
    for r in table("article_authors"):
        if r.author_id in names and r.document_id in stored:
            writers.setdefault(r.document_id, set()).add(r.author_id)
    best = {}
    for r in jobs.cosine_scores(spark, sf001).where("similarity >= 0.3").collect():
        key = r.query_id, document_of[r.embedding_id]
        best[key] = max(best.get(key, 0), r.similarity)
    sums = {}
    for (query, document), score in best.items():
        for author in writers.get(document, ()):
            sums.setdefault(query, {}).setdefault(author, []).append(score)
    expected = {}
    for query, authors in sums.items():
        ranked = sorted((-round(sum(s), 9), a, len(s)) for a, s in authors.items())[:10]
        expected |= {(query, i + 1): (a, names[a], pytest.approx(-s), n) for i, (s, a, n) in enumerate(ranked)}
    assert {(r.query_id, r.rank): tuple(r)[2:] for r in jobs.find_experts(spark, sf001).collect()} == expected


def test_stored_sentence_encoder_gives_unit_vectors(spark, sf001):
    rows = jobs.embed_queries_model(spark, sf001).where("n_tokens > 0").collect()
    assert rows and all(np.linalg.norm(r.embedding) == pytest.approx(1, abs=1e-4) for r in rows)
