"""Searches agree with straightforward NumPy / pandas computations over the same tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from quarry.functions.encoders import hashing_encoder
from quarry.operators import search
from quarry.plans import jobs


def _pd(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _brute_semantic(folder, limit=10, threshold=0.3):
    chunks = _pd(folder, "stored_chunks")
    docs = _pd(folder, "stored_documents")
    queries = _pd(folder, "probe_queries")
    encode = hashing_encoder().factory()
    qv = encode(list(queries.query_text)).astype(np.float64)
    rows = []
    live = chunks[chunks.document_id.isin(set(docs.document_id))]
    for qi, qid in enumerate(queries.query_id):
        q = qv[qi]
        qn = float(q @ q)
        for r in live.itertuples():
            if r.embedding is None or len(r.embedding) != len(q) or qn == 0:
                continue
            c = np.asarray(r.embedding, dtype=np.float64)
            cn = float(c @ c)
            if cn == 0:
                continue
            s = float(c @ q) / np.sqrt(cn * qn)
            if s >= threshold:
                rows.append((int(qid), r.document_id, int(r.chunk_index), r.embedding_id, s))
    df = pd.DataFrame(rows, columns=["query_id", "document_id", "chunk_index", "embedding_id", "sim"])
    df = df.sort_values(["query_id", "sim", "document_id", "chunk_index", "embedding_id"],
                        ascending=[True, False, True, True, True])
    df["rank"] = df.groupby("query_id").cumcount() + 1
    return df[df["rank"] <= limit]


def test_semantic_search_equals_brute_force(spark, sf001):
    expected = _brute_semantic(sf001)
    got = jobs.semantic_search(spark, sf001).select("query_id", "rank", "document_id", "similarity_score").collect()
    exp = {(r.query_id, r.rank): (r.document_id, round(r.sim, 9)) for r in expected.itertuples()}
    act = {(r.query_id, r.rank): (r.document_id, round(r.similarity_score, 9)) for r in got}
    assert act == exp


def test_knn_equals_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    emb = _pd(folder, "embeddings")
    got = {(r.vec_id, r.neighbour_rank): (r.neighbour_id, round(r.similarity, 9))
           for r in jobs.knn_shared_embeddings(spark, folder).collect()}
    ids = emb.vec_id.to_numpy()
    m = np.stack([np.asarray(v, dtype=np.float64) for v in emb.embedding])
    n = np.linalg.norm(m, axis=1)
    sims = (m @ m.T) / np.outer(n, n)
    expected = {}
    for i, vid in enumerate(ids):
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-sims[i, j], ids[j]))[:10]
        for rank, j in enumerate(order, 1):
            expected[(int(vid), rank)] = (int(ids[j]), round(float(sims[i, j]), 9))
    assert got == expected


@pytest.mark.parametrize("chunk_score", ["last", "best"])
def test_hybrid_rows_are_consistent(spark, sf001, chunk_score):
    fn = jobs.hybrid_search if chunk_score == "last" else jobs.hybrid_search_best_chunk
    rows = fn(spark, sf001).collect()
    by_query = {}
    for r in rows:
        assert abs(r.combined_score - (0.7 * r.semantic_score + 0.3 * r.fulltext_score)) < 1e-12
        if r.chunk_text is None:
            assert r.semantic_score == 0 and r.rank_score == r.fulltext_score
        else:
            assert r.similarity_score == r.semantic_score and r.rank_score is None
        by_query.setdefault(r.query_id, []).append(r)
    for hits in by_query.values():
        hits.sort(key=lambda r: r.rank)
        assert [h.rank for h in hits] == list(range(1, len(hits) + 1)) and len(hits) <= 10
        scores = [h.combined_score for h in hits]
        assert scores == sorted(scores, reverse=True)


def test_per_batch_cut_keeps_ties_and_matches_uncut_ranking(spark):
    from pyspark.sql import functions as F
    from quarry.operators.scoring import score_against_queries

    # Many vectors share a direction, so similarities tie across batches;
    # one vector is null, one is zero and one has the wrong length.
    rows = [(f"v{i:02d}", [1.0, float(i % 3), 0.0]) for i in range(30)]
    rows += [("null", None), ("zero", [0.0, 0.0, 0.0]), ("short", [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vid string, embedding array<double>").repartition(3)
    queries = spark.createDataFrame([(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0, 1.0, 0.0])],
                                    "query_id long, embedding array<double>")
    order = [F.col("similarity").desc(), F.col("vid")]
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        for k in (1, 2, 5, 40):
            uncut = search.top_k(score_against_queries(vectors, queries, ["vid"], threshold=0.0), k, order)
            cut = search.top_k(score_against_queries(vectors, queries, ["vid"], threshold=0.0,
                                                     keep_top=k), k, order)
            assert sorted(cut.collect()) == sorted(uncut.collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_probed_search_finds_nine_tenths_of_the_exact_hits(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    key = lambda df: {(r.query_id, r.document_id, r.chunk_text) for r in df.collect()}
    exact, found = key(jobs.semantic_search(spark, folder)), key(jobs.ann_search(spark, folder))
    per_query = {}
    for hit in exact:
        per_query.setdefault(hit[0], []).append(hit in found)
    assert np.mean([np.mean(hits) for hits in per_query.values()]) >= 0.9


def test_scores_are_held_tile_by_tile(monkeypatch):
    import pyarrow as pa
    from quarry.operators import scoring

    monkeypatch.setattr(scoring, "MAX_VECTORS_AT_ONCE", 7)
    batches = [pa.RecordBatch.from_pydict({"v": list(range(20))}), pa.RecordBatch.from_pydict({"v": pa.array([], pa.int64())})]
    assert [b.num_rows for b in scoring._slices(iter(batches))] == [7, 7, 6]


def test_small_tiles_give_the_same_scores(spark, monkeypatch):
    from quarry.operators import scoring

    random = np.random.default_rng(3)
    table = lambda n, name: spark.createDataFrame(
        [(i, [float(x) for x in random.integers(-3, 4, 8)]) for i in range(n)], f"{name} bigint, embedding array<float>")
    vectors, queries = table(60, "vec_id").coalesce(1).cache(), table(9, "query_id").cache()

    def scores(**kwargs):
        rows = scoring.score_against_queries(vectors, queries, ["vec_id"], **kwargs).collect()
        return sorted((r.query_id, r.vec_id, -2 if r.similarity is None else round(r.similarity, 9)) for r in rows)

    everything, apart = scores(keep_all=True), scores(threshold=0.2, exclude_self="vec_id")
    best = [sorted((s for q, _, s in everything if q == i), reverse=True)[:5] for i in range(9)]
    monkeypatch.setattr(scoring, "MAX_VECTORS_AT_ONCE", 11)
    monkeypatch.setattr(scoring, "MAX_SCORES_AT_ONCE", 25)
    assert len(everything) == 540 and scores(keep_all=True) == everything
    assert scores(threshold=0.2, exclude_self="vec_id") == apart
    top = scores(keep_top=5)
    assert [sorted((s for q, _, s in top if q == i), reverse=True)[:5] for i in range(9)] == best
