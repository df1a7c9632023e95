"""Hand-worked cases of cleaning, chunking, scoring, ranking and fusion."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions import text
from quarry.functions.stemmer import stem
from quarry.operators import chunking, cleaning, loading, search, textindex
from quarry.operators.scoring import score_against_queries
from quarry.plans import feed
from quarry.schemas import RAW_ARTICLE


def raw_rows(spark, rows):
    """Raw feed records built for the test; unspecified fields are null."""
    full = []
    for i, r in enumerate(rows):
        base = dict(ingest_seq=i + 1, split="train", title="t", abstract="", body_text=["b" * 60],
                    keywords=None, subjareas=None, asjc=None, author_highlights=None,
                    coredata={"doi": f"10.1/{i}", "pii": None, "pmid": None,
                              "prism:publicationDate": {"year": "2020"}})
        base.update(r)
        full.append(tuple(base[f.name] for f in RAW_ARTICLE.fields))
    return spark.createDataFrame(full, RAW_ARTICLE)


def test_doc_id_and_metadata(spark):
    raw = raw_rows(spark, [
        {"coredata": {"doi": "10.1/a", "pii": "S1", "pmid": "", "prism:publicationDate": {"year": "2020"}}},
        {"coredata": {"doi": "", "pii": "S1", "pmid": "7", "prism:publicationDate": {"year": "20x0"}}},
        {"coredata": None},
        {"coredata": {"doi": None, "pii": None, "pmid": None, "prism:publicationDate": {"year": " 2020"}}},
        {"coredata": {"doi": " 10.1/x", "pii": None, "pmid": None, "prism:publicationDate": {"year": "0"}}},
        {"coredata": {"doi": None, "pii": None, "pmid": None, "prism:publicationDate": {"year": "99999999999"}}},
    ])
    got = {r.ingest_seq: r for r in cleaning.cleaned_records(raw).collect()}
    meta = {r.ingest_seq: r for r in cleaning.parse_metadata(raw).collect()}
    assert got[1].doc_id == "10.1/a" and got[1].pub_year == 2020 and got[1].pmid is None
    assert got[2].doc_id == "S1" and got[2].doi is None and got[2].pub_year is None
    assert got[3].doc_id.startswith(cleaning.HASH_KEY_PREFIX) and got[3].pub_year is None
    assert got[4].pub_year is None
    assert got[5].doc_id == " 10.1/x" and got[5].pub_year == 0
    assert meta[6].pub_year is None and meta[6].year_overflow is True
    assert got[6].overflow is True


def test_hash_keys_follow_content(spark):
    same = {"coredata": None, "title": "x"}
    raw = raw_rows(spark, [same, same, {"coredata": None, "title": "y"}])
    keys = {r.ingest_seq: r.doc_id for r in cleaning.resolve_doc_id(raw).collect()}
    assert keys[1] == keys[2] != keys[3]


def test_text_and_arrays(spark):
    raw = raw_rows(spark, [
        {"title": "\t Title \n", "body_text": [" a ", "", "\t", "b c", None],
         "keywords": [" a ", "", "a", None], "asjc": ["1100", "x", "-5", "007", " 12", "99999999999"]},
        {"title": None, "keywords": None, "asjc": None},
    ])
    text = {r.ingest_seq: r for r in cleaning.clean_text(raw).collect()}
    arrays = {r.ingest_seq: r for r in cleaning.clean_arrays(raw).collect()}
    assert text[1].title == "Title" and text[1].full_text == "a b c" and text[1].body_chars == 5
    assert text[2].title == ""
    assert arrays[1].keywords == ["a", "", "a", ""]
    assert arrays[1].asjc_codes == [1100, 7, 99999999999] and arrays[1].code_overflow is True
    assert arrays[2].keywords == [] and arrays[2].asjc_codes == []


def test_word_count_before_cut(spark):
    raw = raw_rows(spark, [{"title": "", "body_text": ["word"] * 20000}])
    r = cleaning.cleaned_records(raw).first()
    assert len(r.full_text) == 50000 and r.word_count == 20000 and r.status == "completed"


def test_rejects(spark):
    raw = raw_rows(spark, [
        {"body_text": None},
        {"title": "", "abstract": "", "body_text": []},
        {"title": "", "abstract": "", "body_text": ["x" * 50]},
        {"asjc": ["4294967296"]},
        {},
    ])
    prepared = loading.prepared_records(raw)
    reasons = {r.ingest_seq: r.reject_reason for r in loading.route_rejects(prepared).collect()}
    assert reasons == {1: "null_body", 2: "no_chunks", 3: "no_chunks", 4: "overflow"}
    status = {r.ingest_seq: r.status for r in cleaning.cleaned_records(raw).collect()}
    assert status[2] == "error" and status[3] == "completed"


def _dotted(n, dots=(), ch="a"):
    s = [ch] * n
    for d in dots:
        s[d] = "."
    return "".join(s)


@pytest.mark.parametrize("length,dots,overlap,expected", [
    (50, (), 200, []),
    (1000, (), 200, [(0, 1000)]),
    (1001, (1000,), 200, [(0, 1001)]),
    (1050, (), 200, [(0, 1000)]),
    (1051, (), 200, [(0, 1000), (1000, 1051)]),
    (2500, (), 200, [(0, 1000), (1000, 2000), (2000, 2500)]),
    (2000, (1000,), 200, [(0, 1001), (1001, 2000)]),
    (2000, (901,), 200, [(0, 902), (902, 1902), (1902, 2000)]),
    (2000, (900,), 200, [(0, 1000), (1000, 2000)]),
    (2000, (920, 980), 200, [(0, 981), (981, 1981)]),
    (2000, (901,), 0, [(0, 902), (1000, 2000)]),
])
def test_body_chunk_boundaries(spark, length, dots, overlap, expected):
    df = spark.createDataFrame([(_dotted(length, dots),)], "full_text string")
    got = df.select(chunking.body_pieces("full_text", 1000, overlap).alias("p")).first().p
    assert [(p.start_position, p.end_position) for p in got] == expected
    assert [p.chunk_index for p in got] == list(range(2, 2 + len(expected)))


def test_offsets_are_code_points(spark):
    df = spark.createDataFrame([("\U0001F600" * 1100,)], "full_text string")
    got = df.select(chunking.body_pieces("full_text").alias("p")).first().p
    assert [(p.start_position, p.end_position) for p in got] == [(0, 1000), (1000, 1100)]


def assert_pieces_obey_the_rule(body, pieces, size, overlap):
    """Each piece starts where the last one says and ends at the best place its window offers."""
    start = 0
    for found, end in pieces:
        assert found == start and len(body[start:end].strip()) > 50
        window = body[start + size - 99:start + size + 1]
        if len(body) - start <= size:
            assert end == len(body)
        elif set(window) & set(".!?"):
            assert body[end - 1] in ".!?" and not set(body[end:start + size + 1]) & set(".!?")
        else:
            assert end == start + size
        start = max(end, start + size - overlap)
    assert len(body[start:].strip()) <= 50


@pytest.mark.parametrize("size,overlap", [(1000, 200), (400, 50), (150, 10), (120, 120)])
def test_chunks_obey_the_rule(spark, size, overlap):
    import random
    rng = random.Random(size + overlap)
    words = ["alpha", "beta.", "gamma!", "delta?", "eps", "\tzeta", "é", "\U0001F600"]
    bodies = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 900))) for _ in range(25)]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, full_text string")
    got = {r.id: [(p.start_position, p.end_position) for p in r.p]
           for r in df.select("id", chunking.body_pieces("full_text", size, overlap).alias("p")).collect()}
    for i, b in enumerate(bodies):
        assert_pieces_obey_the_rule(b, got[i], size, overlap)


def test_cosine_threshold_and_nulls(spark):
    chunks = spark.createDataFrame(
        [("a", [2.0, 0.0]), ("b", [3.0, 4.0]), ("c", [0.0, 1.0]), ("d", [-1.0, 0.0]),
         ("e", None), ("f", [0.0, 0.0]), ("g", [1.0, 0.0, 0.0])],
        "embedding_id string, embedding array<float>")
    q = spark.createDataFrame([(1, [1.0, 0.0])], "query_id bigint, embedding array<float>")
    every = {r.embedding_id: r.similarity for r in
             score_against_queries(chunks, q, ["embedding_id"], keep_all=True).collect()}
    assert every["a"] == 1.0 and abs(every["b"] - 0.6) < 1e-12
    assert every["c"] == 0.0 and every["d"] == -1.0
    assert every["e"] is None and every["f"] is None and every["g"] is None
    kept = {r.embedding_id for r in score_against_queries(chunks, q, ["embedding_id"], threshold=0.3).collect()}
    assert kept == {"a", "b"}


FULLTEXT_CASES = [
    ("carbon capture", "carbon capture", "", 0.1),
    ("carbon capture", "capture of carbon", "", 0.05),
    ("carbon capture", "carbon capture carbon", "", 0.2),
    ("carbon capture", "carbon carbon capture", "", 0.1),
    ("carbon capture", "carbon", "capture", None),
    ("carbon capture", "carbon capture", "carbon storage", 0.2),
    ("carbon capture", "carbon of the", "capture carbon", 0.2),
    ("networks", "network", "networking networks", 0.3),
    ("the of", "the end of it", "", None),
]


def test_fulltext_match_and_rank(spark):
    docs = spark.createDataFrame([(f"d{i}", t, a, "") for i, (_, t, a, _) in enumerate(FULLTEXT_CASES)],
                                 "document_id string, title string, abstract string, full_text string")
    queries = spark.createDataFrame([(i, q) for i, (q, _, _, _) in enumerate(FULLTEXT_CASES)],
                                    "query_id bigint, query_text string")
    postings = textindex.build_text_index(docs)
    scores = {(r.query_id, r.document_id): r.rank_score
              for r in textindex.fulltext_scores(postings, textindex.analyze_queries(queries)).collect()}
    for i, (_, _, _, expected) in enumerate(FULLTEXT_CASES):
        got = scores.get((i, f"d{i}"))
        if expected is None:
            assert got is None, i
        else:
            assert got is not None and abs(got - expected) < 1e-12, (i, got)


def _brute_force_rank(hits, n_terms):
    """Sum over minimal covers found by checking every span of hit positions."""
    hits = sorted(hits)
    total = 0.0
    for a in range(len(hits)):
        for b in range(a, len(hits)):
            inside = hits[a:b + 1]
            if len({t for _, t in inside}) < n_terms:
                continue
            shorter = (len({t for _, t in hits[a + 1:b + 1]}) == n_terms
                       or len({t for _, t in hits[a:b]}) == n_terms)
            if not shorter:
                p, q = hits[a][0], hits[b][0]
                total += 0.1 / (1 + (q - p) - (len(inside) - 1))
    return total


def test_cover_density_equals_brute_force(spark):
    import random
    rng = random.Random(3)
    vocab = ["alpha", "beta", "gamma", "delta", "omega"]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(1, 40))) for _ in range(30)]
    docs = spark.createDataFrame([(f"d{i}", t, "", "") for i, t in enumerate(texts)],
                                 "document_id string, title string, abstract string, full_text string")
    queries = spark.createDataFrame([(1, "alpha beta"), (2, "alpha beta gamma"), (3, "delta")],
                                    "query_id bigint, query_text string")
    postings = textindex.build_text_index(docs)
    got = {(r.query_id, r.document_id): r.rank_score
           for r in textindex.fulltext_scores(postings, textindex.analyze_queries(queries)).collect()}
    terms = {1: ["alpha", "beta"], 2: ["alpha", "beta", "gamma"], 3: ["delta"]}
    for qid, ts in terms.items():
        for i, t in enumerate(texts):
            words = t.split()
            hits = [(pos + 1, ts.index(w)) for pos, w in enumerate(words) if w in ts]
            if len({h[1] for h in hits}) < len(ts):
                assert (qid, f"d{i}") not in got
                continue
            assert math.isclose(got[(qid, f"d{i}")], _brute_force_rank(hits, len(ts)), rel_tol=1e-12)


def test_fulltext_shuffle_joins_equal_broadcast_joins(spark, monkeypatch):
    docs = spark.createDataFrame([(f"d{i}", t, a, "") for i, (_, t, a, _) in enumerate(FULLTEXT_CASES)],
                                 "document_id string, title string, abstract string, full_text string")
    queries = spark.createDataFrame([(i, q) for i, (q, _, _, _) in enumerate(FULLTEXT_CASES)],
                                    "query_id bigint, query_text string")

    def scores():
        postings = textindex.build_text_index(docs)
        return sorted(textindex.fulltext_scores(postings, textindex.analyze_queries(queries)).collect())

    broadcast = scores()
    monkeypatch.setattr(textindex, "MAX_BROADCAST_TERMS", 0)
    monkeypatch.setattr(textindex, "MAX_BROADCAST_LEXICON", 0)
    assert scores() == broadcast and broadcast


@pytest.mark.parametrize("mode,expected", [
    ("last", [("C", 0.60), ("B", 0.59), ("A", 0.28)]),
    ("best", [("A", 0.63), ("C", 0.60), ("B", 0.59)]),
])
def test_hybrid_fusion(spark, mode, expected):
    sem = spark.createDataFrame([(1, 1, "A", "a1", 0.9), (1, 2, "B", "b1", 0.8), (1, 3, "A", "a2", 0.4)],
                                "query_id bigint, rank int, document_id string, embedding_id string, "
                                "similarity_score double")
    txt = spark.createDataFrame([(1, 1, "C", 2.0), (1, 2, "B", 0.1)],
                                "query_id bigint, rank int, document_id string, rank_score double")
    got = search.fuse_scores(sem, txt, 0.7, 10, mode).orderBy("rank").collect()
    assert [(r.document_id, round(r.combined_score, 2)) for r in got] == expected
    by_doc = {r.document_id: r for r in got}
    assert by_doc["C"].rank_score == 2.0 and by_doc["B"].rank_score is None


def test_stemmer_pairs():
    pairs = {"networks": "network", "networking": "network", "capture": "captur", "learning": "learn",
             "generously": "generous", "running": "run", "skies": "sky", "news": "news", "ties": "tie",
             "cries": "cri", "hopefulness": "hope", "relational": "relat", "agreed": "agre"}
    assert {w: stem(w) for w in pairs} == pairs


def test_lexemes_keep_digit_tokens(spark):
    q = spark.createDataFrame([(1, "CO2 Emissions of the 2020s"), (2, "   "), (3, "the of")],
                              "query_id bigint, query_text string")
    got = {r.query_id: (r.lexemes, r.n_terms) for r in textindex.analyze_queries(q).collect()}
    assert got[1] == (["2020s", "co2", "emiss"], 3)
    assert got[2] == ([], 0) and got[3] == ([], 0)


def test_word_count_expression(spark):
    df = spark.createDataFrame([("",), ("  a\tb c  ",), (None,)], "t string")
    assert [r.n for r in df.select(chunking.word_count(F.col("t")).alias("n")).collect()] == [0, 3, None]


def test_common_lexemes_alone_make_no_match_candidates(spark):
    postings = spark.createDataFrame(
        [("cell", d, "body") for d in range(50)] + [("wall", d, "body") for d in range(0, 50, 2)]
        + [("xylem", 4, "body"), ("xylem", 5, "title"), ("xylem", 6, "title"), ("cell", 6, "title"), ("wall", 6, "title")],
        "lexeme string, document_id int, field string")
    analyzed = spark.createDataFrame([(1, ["cell", "wall", "xylem"], 3), (2, ["cell", "wall", "absent"], 3), (3, [], 0)],
                                     "query_id bigint, lexemes array<string>, n_terms int")
    compared = textindex.fields_to_compare(postings, textindex.query_terms(analyzed))
    assert sorted((r.query_id, r.document_id) for r in compared.collect()) == [(1, 4), (1, 5), (1, 6)]
    assert sorted(map(tuple, textindex.match_fulltext(postings, analyzed).collect())) == [(1, 4, ["body"]), (1, 6, ["title"])]


def test_feed_records_are_read_from_one_cleaned_copy(spark):
    chosen = feed.chosen_records(raw_rows(spark, [{"title": " a "}, {"title": "b"}]))
    assert chosen.inputFiles()
    assert sorted(r.title for r in chosen.collect()) == ["a", "b"]


def test_strip_removes_what_python_calls_white_space(spark):
    blanks = "".join(c for c in map(chr, range(0x3100)) if c.isspace())
    texts = [blanks + "a" + blanks + "b" + blanks, blanks, "", "\u200bx\u180e", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text.strip("t")).collect()
    assert [r[0] for r in rows] == [t and t.strip() for t in texts]
    assert text.WS_CHARS == blanks
