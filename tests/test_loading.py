"""Reloads, rejects, cascades and the streaming jobs' restarts, on rows built for the test."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from quarry.schemas import CHUNKS, DOCUMENTS, RAW_ARTICLE

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _raw(spark, rows):
    out = []
    for r in rows:
        base = dict(ingest_seq=1, split="train", title="Title", abstract="", body_text=[],
                    keywords=None, subjareas=None, asjc=None, author_highlights=None,
                    coredata={"doi": "10.1/a", "pii": None, "pmid": None,
                              "prism:publicationDate": {"year": None}})
        base.update(r)
        out.append(tuple(base[f.name] for f in RAW_ARTICLE.fields))
    return spark.createDataFrame(out, RAW_ARTICLE)


def _stored(spark):
    doc = {f.name: None for f in DOCUMENTS.fields}
    doc.update(document_id="doc-1", doc_id="10.1/a", title="Old", pub_year=2001, issn="1234-5678",
               status="completed", created_at=T0, updated_at=T0, document_type="review",
               language="en", asjc_codes=[], subject_areas=[], keywords=[], author_highlights=[])
    docs = spark.createDataFrame([tuple(doc[f.name] for f in DOCUMENTS.fields)], DOCUMENTS)
    chunk_rows = []
    for i in range(5):
        c = {f.name: None for f in CHUNKS.fields}
        c.update(embedding_id=f"e{i}", document_id="doc-1", chunk_text=f"old chunk {i}", chunk_index=i,
                 chunk_type="content", embedding=[1.0] * 384)
        chunk_rows.append(tuple(c[f.name] for f in CHUNKS.fields))
    chunks = spark.createDataFrame(chunk_rows, CHUNKS)
    return docs, chunks


@pytest.fixture()
def log_folder(spark):
    """A made-up search log in four files, with late rows and one search delivered twice.

    Files arrive in time order and late rows stay within three days of the
    latest time seen; the second delivery of s7 comes two files after the first.
    """
    from quarry.schemas import SEARCH_HISTORY
    folder = tempfile.mkdtemp(prefix="quarry-log-")
    base = dt.datetime(2025, 1, 10, 12, 0, tzinfo=dt.timezone.utc)
    parts = {p: [] for p in range(4)}
    for i in range(60):
        ts = base + dt.timedelta(minutes=37 * i)
        if i % 10 == 3:
            ts -= dt.timedelta(days=2, hours=5)
        parts[i // 15].append((f"s{i}", "q", "Semantic" if i % 2 else "full_text", 10, 0.3, "m", i % 3, 5, ts))
    parts[2].append(("s7", "q", "Semantic", 10, 0.3, "m", 7 % 3, 5, base + dt.timedelta(minutes=37 * 7)))
    parts[3].append(("sx", "q", "hybrid", 10, 0.3, "m", 0, 5, None))
    for p, rows in parts.items():
        spark.createDataFrame(rows, SEARCH_HISTORY).write.parquet(os.path.join(folder, f"part{p}"))
    every = [r for rows in parts.values() for r in rows]
    return folder, spark.createDataFrame(every, SEARCH_HISTORY)


def test_stream_counts_survive_restart(spark, log_folder):
    from quarry.operators.search_log import dedup_searches
    from quarry.streaming.search_counts import hourly_counts, read_search_counts, start_search_counts

    folder, df = log_folder
    out = tempfile.mkdtemp(prefix="quarry-stream-")
    source = os.path.join(folder, "part*")
    q = start_search_counts(spark, source, out, max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    # Restart from the same progress folder: nothing is read twice.
    q = start_search_counts(spark, source, out, max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in read_search_counts(spark, out).collect())
    expected = sorted(tuple(r) for r in hourly_counts(dedup_searches(df).where(F.col("created_at").isNotNull()))
                      .select("window_start", "search_type", F.col("n_searches").cast("bigint"),
                              F.col("n_zero_results").cast("bigint")).collect())
    assert got == expected


def test_load_history_counts_each_version_change(spark):
    from quarry.streaming.ingest_stream import committed_versions, load_history, start_stream_ingest

    def rec(seq, doi, title):
        return dict(ingest_seq=seq, title=title,
                    coredata={"doi": doi, "pii": None, "pmid": None, "prism:publicationDate": {"year": None}})

    feed = tempfile.mkdtemp(prefix="quarry-feed-")
    batches = [
        [rec(2, "10.1/b", "First of b"), rec(3, "10.1/a", "New a")],
        # An older record of b arrives after the newer one and must not replace it.
        [rec(4, "10.1/c", "First of c"), rec(1, "10.1/b", "Old b")],
        [rec(6, "10.1/c", "Second of c")],
    ]
    for i, rows in enumerate(batches):
        _raw(spark, rows).coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
    docs, chunks = _stored(spark)
    store = tempfile.mkdtemp(prefix="quarry-store-")
    q = start_stream_ingest(spark, os.path.join(feed, "part*"), docs, chunks, store, max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()

    got = {r.batch_id: r for r in load_history(spark, store, docs, chunks).collect()}
    assert sorted(got) == [0, 1, 2]
    assert [(got[b].documents_added, got[b].documents_updated, got[b].documents_removed) for b in (0, 1, 2)] \
        == [(1, 1, 0), (1, 0, 0), (0, 1, 0)]
    assert [got[b].stored_documents for b in (0, 1, 2)] == [2, 3, 3]
    assert [got[b].total_records for b in (0, 1, 2)] == [2, 2, 1]

    before = {r.embedding_id for r in chunks.collect()}
    for b, folder in committed_versions(spark, store):
        now = {r.embedding_id for r in spark.read.parquet(os.path.join(folder, "chunks")).collect()}
        assert (got[b].chunks_added, got[b].chunks_removed, got[b].stored_chunks) \
            == (len(now - before), len(before - now), len(now))
        before = now


def test_waiting_feed_files_make_one_version(spark):
    from quarry.streaming.ingest_stream import committed_versions, current_documents, load_history, start_stream_ingest

    feed, store = tempfile.mkdtemp(prefix="quarry-feed-"), tempfile.mkdtemp(prefix="quarry-store-")
    for i in range(3):
        record = dict(ingest_seq=i, title=f"Title {i}", coredata={
            "doi": f"10.1/n{i}", "pii": None, "pmid": None, "prism:publicationDate": {"year": None}})
        _raw(spark, [record]).coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
    docs, chunks = _stored(spark)
    q = start_stream_ingest(spark, os.path.join(feed, "part*"), docs, chunks, store)
    q.processAllAvailable()
    q.stop()
    assert len(committed_versions(spark, store)) == 1
    assert {f"10.1/n{i}" for i in range(3)} < {r.doc_id for r in current_documents(spark, store).collect()}
    assert [r.total_records for r in load_history(spark, store, docs, chunks).collect()] == [3]


def test_changed_chunk_text_gets_a_new_id(spark):
    from quarry.operators.loading import new_chunks

    documents = spark.createDataFrame([("d1", "k1")], "document_id string, doc_id string")
    kind = ("doc_id string, chunks array<struct<chunk_index:int,chunk_type:string,chunk_text:string,"
            "start_position:int,end_position:int>>")
    ids = [new_chunks(spark.createDataFrame([("k1", [(0, "title", text, 0, 3)])], kind), documents).first().embedding_id
           for text in ("old", "new", "new")]
    assert ids[0] != ids[1] == ids[2]


def test_lookups_by_status_and_identifier(spark):
    from quarry.operators import lookups

    documents = spark.createDataFrame(
        [("a", "10.1/x", "10.1/x", "error"), ("b", "S1", "10.1/x", "completed"), ("c", "S2", None, "Error"), ("d", "", "", None)],
        "document_id string, doc_id string, doi string, status string").selectExpr(
        "*", "'t' title", "'why' processing_error", "current_timestamp() updated_at")
    assert [r.document_id for r in lookups.documents_by_status(documents, ["error"]).collect()] == ["a"]
    names = spark.createDataFrame([("10.1/x",), ("10.1/x",), ("S2",), ("",), (None,), ("none",)], "identifier string")
    found = lookups.documents_by_identifier(documents, names).collect()
    assert sorted((r.identifier, r.document_id, r.matched_on) for r in found) == [
        ("10.1/x", "a", "both"), ("10.1/x", "b", "doi"), ("S2", "c", "doc_id")]


def test_load_jobs_clean_the_feed_once(spark, sf001, monkeypatch):
    from quarry.operators import loading
    from quarry.plans import jobs

    cleaned, prepare = spark.sparkContext.accumulator(0), loading.prepared_records

    def counted(batches):
        for batch in batches:
            cleaned.add(batch.num_rows)
            yield batch

    def prepared(raw):
        rows = prepare(raw)
        return rows.mapInArrow(counted, rows.schema)

    monkeypatch.setattr(loading, "prepared_records", prepared)
    records = prepare(jobs.corpus.read_articles(spark, os.path.join(sf001, "articles.parquet"))).count()
    for job in (jobs.load_summary, jobs.replace_chunks):
        before = cleaned.value
        job(spark, sf001).collect()
        assert cleaned.value - before == records > 0


def test_texts_are_indexed_once_before_their_postings_are_sorted(spark, sf001, monkeypatch):
    from quarry.plans import jobs

    indexed, build = spark.sparkContext.accumulator(0), jobs.textindex.build_text_index

    def counted(batches):
        for batch in batches:
            indexed.add(batch.num_rows)
            yield batch

    def built(documents):
        rows = build(documents)
        return rows.mapInArrow(counted, rows.schema)

    monkeypatch.setattr(jobs.textindex, "build_text_index", built)
    assert jobs.build_text_index(spark, sf001).count() == indexed.value > 0
