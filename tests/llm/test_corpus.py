"""Operators that compare or place documents across the corpus."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import fingerprints, linking, mixing, near_duplicates, paragraphs, repeated_text, revisits, shards
from quarry.llm.shingles import text_blocks
from tests.llm.rows import corpus, sentence, text


def edited(rng, value, n):
    words = value.split(" ")
    for i in rng.sample(range(len(words)), n):
        words[i] = "changed"
    return " ".join(words)


def copies_corpus(rng):
    base, other = text(rng, 8), text(rng, 8)
    texts = {i: text(rng) for i in range(10, 40)}
    texts |= {1: base, 2: base, 3: edited(rng, base, 2), 4: edited(rng, base, 3), 5: other, 6: edited(rng, other, 1),
              7: None, 8: "", 9: "short", 40: edited(rng, base, 120), 41: text(rng, 300)}
    return texts


def shingles(value):
    words = (value or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_classes(spark):
    rng = random.Random(4)
    texts = copies_corpus(rng)
    found = near_duplicates.near_duplicate_classes(corpus(spark, texts, 3)).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == len(texts) + 1
    assert [classes[i] for i in range(1, 10)] == [1, 1, 1, 1, 5, 5, 7, 7, 9]
    assert all(classes[i] == i for i in texts if i > 9)
    left = near_duplicates.one_of_each(corpus(spark, texts, 5)).collect()
    assert sorted(r.doc_id for r in left) == sorted({*texts} - {2, 3, 4, 6, 8})
    assert near_duplicates.near_duplicate_classes(corpus(spark, texts).limit(0)).count() == 0


def test_links_and_fingerprints_follow_the_jaccard_similarity(spark):
    rng = random.Random(5)
    texts = copies_corpus(rng)
    documents = corpus(spark, texts)
    links = {frozenset(r) for r in fingerprints.similar_documents(documents).collect()}
    assert frozenset((5, 6)) in links and {3, 4} <= {i for link in links for i in link}
    for a, b in links:
        assert len(shingles(texts[a]) & shingles(texts[b])) >= 0.8 * len(shingles(texts[a]) | shingles(texts[b]))
    prints = fingerprints.add_fingerprints(documents, {"text": "print"}).select("doc_id", "print")
    one = prints.filter("doc_id = 5").select(F.col("print").alias("other"))
    near = {r[0]: r[1] for r in prints.join(one).select("doc_id", fingerprints.likeness("print", "other")).collect()}
    for i in (5, 6, 7, 10):
        a, b = shingles(texts[5]), shingles(texts[i])
        assert abs(near[i] - len(a & b) / len(a | b)) < 0.15


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 30)] + [(50, 50), (60, 61), (61, 60)]
    found = {r.id: r.root for r in linking.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = {i: 100 for i in range(100, 141)} | {i: 1 for i in range(1, 30)} | {60: 60, 61: 60}
    assert found == expected


def test_repeated_text_against_every_string(spark):
    rng = random.Random(6)
    shared, late = text(rng, 2), "é" * 120 + sentence(rng, 30)
    texts = {i: text(rng, 2) for i in range(5, 15)}
    texts |= {0: None, 1: "", 2: "x" * 99, 3: "x" * 350, 4: shared, 15: "a" + shared + "b" + shared, 16: texts[5],
              17: texts[6][:150] + late, 18: late[1:] + texts[7][40:], 19: text(rng, 300)}
    found = {r.doc_id: r for r in repeated_text.remove_repeated_text(corpus(spark, texts, 15)).collect()}
    seen = set()
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = set()
        for at in range(len(raw) - 99):
            piece = raw[at:at + 100]
            gone |= set(range(at, at + 100)) if piece in seen else set()
            seen.add(piece)
        kept = bytes(b for at, b in enumerate(raw) if at not in gone)
        runs = sum(at - 1 not in gone for at in gone)
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) == (len(raw), len(gone), runs, kept)
    cleaned = {r.doc_id: r.text for r in repeated_text.clean_documents(corpus(spark, texts)).collect()}
    assert {0, 1, 16}.isdisjoint(cleaned) and cleaned[4] == shared


def test_repeated_paragraphs(spark):
    rng = random.Random(7)
    passage = " ".join(sentence(rng, 18) for _ in range(3))
    long_one = sentence(rng, 80)
    texts = {i: text(rng) for i in range(10)} | {10: None, 11: "", 12: "short.\nshort."}
    texts |= {13: "Before it " + passage + " after it", 14: passage, 15: long_one, 16: edited(rng, long_one, 1)}
    found = paragraphs.repeated_paragraphs(corpus(spark, texts)).collect()
    assert {r.doc_id for r in found} == {13, 14, 15, 16}
    assert {(r.class_doc_id, r.removed) for r in found if r.doc_id in (14, 16)} == {(13, True), (15, True)}
    for r in found:
        assert len((texts[r.doc_id].encode()[r.start:r.end]).split()) == r.n_words


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(8)
    texts = {i * 3: "é" * rng.randint(0, 300) for i in range(500)} | {1: None, 2: "", 1501: "x" * 5000}
    rows = sorted(shards.contiguous_shards(corpus(spark, texts, 2), 7).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in rows] == sorted([*texts, 2])
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 16
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) < 2 * 5016
    assert shards.contiguous_shards(corpus(spark, texts).limit(0)).count() == 0


def test_sources_stay_within_a_block_of_their_share(spark):
    weights = {"a": 5, "b": 3, "c": 1}
    turns = mixing.fair_cycle(weights)
    for t in range(10):
        for name, weight in weights.items():
            assert abs(sum(x < t for x in turns[name]) - t * weight / 9) < 1
    texts = {i: "x" * 99 for i in range(300)} | {300: None, 301: ""}
    documents = corpus(spark, texts, 7)
    rows = mixing.schedule(documents.withColumn("bytes", mixing.document_bytes()), "source", "bytes", ["doc_id"],
                           {"s0": 2, "s1": 1}, block_bytes=500).collect()
    assert len(rows) == len(texts) + 1 and all(r.release <= r.turn < r.deadline for r in rows)
    by_turn = defaultdict(set)
    for r in rows:
        by_turn[r.turn].add((r.stream, r.block))
    assert all(len(blocks) == 1 for blocks in by_turn.values())
    mixed = mixing.mix_documents(documents).collect()
    assert Counter(r.doc_id for r in mixed) == Counter([*texts, 7])


def test_small_sources_stay_within_a_block_of_their_share(spark):
    equal = {f"e{i}": 3 for i in range(1000)}
    long_tail = {f"t{i}": max(1, 400 // (i + 1)) for i in range(600)}
    for blocks in (equal, long_tail):
        # One row fills two blocks, the others half a block each.
        sizes = [(name, i, 50) for name, n in blocks.items() for i in range(2 * n)]
        rows = mixing.schedule(spark.createDataFrame([("two", 0, 200), *sizes], "source string, at int, size int"),
                               "source", "size", ["at"], block_bytes=100).collect()
        assert len(rows) == len(sizes) + 1 and all(r.release <= r.turn < r.deadline for r in rows)
        total = sum(blocks.values()) + 2
        turns = {r.turn: r for r in rows}
        assert len(turns) == total - 1 and max(turns) < total
        streams = defaultdict(dict)
        for r in rows:
            streams[r.stream][r.source] = blocks.get(r.source, 2)
        weights = mixing.tempered_weights({s: (sum(m.values()), len(m)) for s, m in streams.items()})
        first_out = min(max(r.turn for r in rows if r.source == name) for m in streams.values() for name in m)
        checked = 0
        for turn in range(first_out + 1):
            if r := turns.get(turn):
                share = weights[r.stream] / len(streams[r.stream]) / sum(weights.values())
                assert abs(r.block - share * turn) < 1 and abs(r.block + 1 - share * (turn + 1)) < 1
                checked += 1
        assert checked


def test_revisits_take_the_latest_earlier_response(spark):
    # Made-up captures.
    page, other = "http://www.Example.com:80/a/#top", "https://example.com/a"
    at = lambda n: f"2024-01-01 00:00:{n:02d}"
    rows = [(1, page, at(1), "response", 200, {"etag": '"1"', "content-type": "text/html", "date": "1"}),
            (2, other, at(2), "revisit", 304, {"etag": 'W/"1"', "content-type": "x", "date": "2"}),
            (3, other, at(3), "response", 200, {"etag": '"2"'}), (4, page, at(4), "revisit", 304, {"etag": '"1"'}),
            (5, other, at(5), "revisit", 304, None), (6, "http://example.com/b", at(6), "revisit", 304, {}),
            (7, None, at(7), "revisit", 304, {}), (8, other, None, "revisit", 304, {}),
            (9, other, at(0), "revisit", 304, {"etag": '"1"'}), (10, page, at(8), "response", 503, {"etag": '"9"'}),
            (11, page, at(9), "revisit", 304, {"etag": '"2"'}), (11, page, at(9), "revisit", 304, {"etag": '"2"'})]
    captures = spark.createDataFrame(rows, "record_id bigint, url string, captured_at string, kind string,"
                                           "status int, headers map<string,string>")
    found = revisits.resolve_revisits(captures.withColumn("captured_at", F.to_timestamp("captured_at"))).collect()
    assert sorted((r.record_id, r.response_id or 0, r.outcome) for r in found) == [
        (2, 1, "resolved"), (4, 0, "changed"), (5, 0, "unverified"), (6, 0, "missing"), (7, 0, "missing"),
        (8, 0, "missing"), (9, 0, "missing"), (11, 3, "resolved"), (11, 3, "resolved")]
    assert next(r for r in found if r.record_id == 2).headers == {
        "etag": 'W/"1"', "content-type": "text/html", "date": "2"}


def classes_by_all_pairs(texts, least):
    """The root of each text when every pair of so similar ones is linked."""
    sets, roots = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and roots[a] != roots[b] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                low, high = sorted((roots[a], roots[b]))
                roots = {i: low if r == high else r for i, r in roots.items()}
    return roots


def test_edited_copies_of_a_paragraph_stay_one_class(spark):
    # Made-up copies; most are near the original only.
    rng = random.Random(10)
    original = sentence(rng, 60)
    texts = {0: original} | {i: edited(rng, original, 1).replace("changed", f"w{i}") for i in range(1, 400)}
    assert set(classes_by_all_pairs(texts, 0.8).values()) == {0}
    found = paragraphs.repeated_paragraphs(corpus(spark, texts)).collect()
    assert sum(r.class_doc_id == 0 for r in found) >= 0.99 * len(texts)


def test_edited_copies_without_their_original_against_all_pairs(spark):
    # Made-up copies of a text that isn't in the table.
    rng = random.Random(11)
    original = sentence(rng, 300)
    texts = {i: edited(rng, original, 3 + i % 2).replace("changed", f"w{i}") for i in range(100)}
    found = near_duplicates.near_duplicate_classes(corpus(spark, texts)).collect()
    weights = near_duplicates.rarity_weights(near_duplicates.document_counts(corpus(spark, texts)))
    sampler = near_duplicates.WeightedSampler(weights)
    block = lambda ids: next(text_blocks(pa.array([texts[i] for i in ids]), 1 << 62))[1:]
    pairs = [(a, b) for a in texts for b in texts if a < b]
    near = sampler.similarity(block([a for a, _ in pairs]), block([b for _, b in pairs])) >= 0.8
    links = spark.createDataFrame([p for p, n in zip(pairs, near) if n], "a bigint, b bigint")
    expected = {i: i for i in texts} | {r.id: r.root for r in linking.components(links).collect()}
    assert len({r.class_id for r in found}) == len(set(expected.values()))
    assert {r.doc_id: r.class_id for r in found} == expected


def test_repeated_passages_of_short_sentences(spark):
    rng = random.Random(12)
    short = " ".join(sentence(rng, 4) for _ in range(12))
    texts = {i: text(rng) for i in range(5)} | {5: short, 6: sentence(rng, 30) + " " + short + " " + sentence(rng, 30)}
    texts |= {7: "Yes. " + sentence(rng, 50) + " No.", 8: sentence(rng, 3) + " " + sentence(rng, 3)}
    found = paragraphs.repeated_paragraphs(corpus(spark, texts)).collect()
    assert {r.doc_id for r in found} == {5, 6} and not any(r.removed for r in found if r.doc_id == 5)
    gone = {at for r in found if r.removed for at in range(r.start, r.end)}
    begin = texts[6].index(short)
    assert set(range(begin, begin + len(short))) <= gone


def test_no_link_of_a_large_bucket_is_left_out(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK", 64, raising=False)
    members = spark.range(200).selectExpr("id", "7L as key")
    sketches = members.selectExpr("id", "unhex(repeat('0a', 64)) as draws")
    links, roots = linking.linked_members(members, sketches, lambda pairs: pairs.filter("id + hub = 199"))
    assert {(r.hub, r.id) for r in links.collect()} == {(i, 199 - i) for i in range(100)}
    assert {r.id: r.root for r in roots.collect()} == {i: min(i, 199 - i) for i in range(200)}


def test_texts_just_below_the_limit_are_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up copies; nearly all pairs look alike, few are similar enough.
    rng = random.Random(13)
    original = sentence(rng, 300)
    texts = {i: edited(rng, original, 3).replace("changed", f"w{i}") for i in range(120)}
    similar, counts = near_duplicates.similar_pairs, []

    def counted(pairs, *rest):
        counts.append(pairs.count())
        return similar(pairs, *rest)
    monkeypatch.setattr(near_duplicates, "similar_pairs", counted)
    assert near_duplicates.near_duplicate_classes(corpus(spark, texts)).count() == len(texts)
    assert 0 < sum(counts) < 16 * len(texts)
