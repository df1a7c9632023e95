"""Operators on single texts: line quality, byte-level BPE, toxicity."""

import random
import re
from collections import Counter

import pytest
import tiktoken

from quarry.llm import byte_bpe, line_quality, toxicity
from tests.llm.rows import corpus, text

ODD = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "a b c a b c\na b c a b c", 5: "été 日本語 🙂 a b"}


def expected_counts(value):
    words = re.findall(r"[^\x20\x09-\x0D]+", value or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in (value or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value or "")),
            len(lines) - len(set(lines)), len(inside))


def test_line_counts_and_verdicts(spark):
    rng = random.Random(1)
    prose = text(rng)
    texts = ODD | {
        6: prose, 7: prose + "\nAll rights reserved by no one.",
        8: "\n".join(f"Home{i} | Page{i} | Help{i}" for i in range(40)),
        9: " ".join(f"w{i}###" for i in range(99)), 10: "again and again " * 60, 11: text(rng, 400)}
    found = {r.doc_id: r for r in line_quality.judge_lines(corpus(spark, texts, 6)).collect()}
    for i, value in texts.items():
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected_counts(value)
    assert {i for i, r in found.items() if r.kept} == {6, 7, 11}
    assert not found[8].base_failed and found[10].base_failed
    assert found[7].clean_text == prose
    cleaned = line_quality.clean_documents(corpus(spark, texts, 6))
    assert cleaned.columns == corpus(spark, texts).columns
    assert sorted((r.doc_id, r.text == texts[r.doc_id], r.n_chars == len(r.text)) for r in cleaned.collect()) == [
        (6, True, True), (6, True, True), (7, False, True), (11, True, True)]
    assert line_quality.judge_lines(corpus(spark, {3: "x"}).limit(0)).count() == 0


def test_tokens_equal_the_merges_and_decode_to_the_text(spark):
    codec = byte_bpe.BytePairCodec(byte_bpe.read_ranks())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(2)
    texts = dict(ODD)
    for i in range(6, 400):
        signs = rng.choice(["ab", "the quick", " \n\t\x1f a", "éöñ日本語", "0123½Ⅷ", "!?#*' s", "a"])
        texts[i] = "".join(rng.choice(signs) for _ in range(rng.randint(1, 80)))
    texts[400] = "ab" * 20_000 + "z" * 20_000
    rows = byte_bpe.encode_documents(corpus(spark, texts, 3), byte_bpe.read_ranks())
    rows = byte_bpe.decode_documents(rows, byte_bpe.read_ranks()).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert memoryview(bytes(r.ids)).cast("I").tolist() == own.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    with pytest.raises(ValueError):
        byte_bpe.encode_documents(corpus(spark, {1: "x"}).withColumnRenamed("lang", "IDS"), b"")


def test_toxicity_on_held_out_documents(spark):
    # Made-up texts; "grumbleton" stands for an insult.
    rng = random.Random(3)
    texts, marks = {}, []
    for i in range(600):
        bad = i % 5 == 0
        texts[i] = text(rng, rng.choice([1, 3])) + (" You grumbleton!" if bad else "")
        marks.append((i, int(bad)))
    texts |= {600: None, 601: "", 602: text(rng, 500) + " grumbleton"}
    labels = spark.createDataFrame([*marks[:400], (None, 1), (5, None)], "doc_id bigint, toxic int")
    documents = corpus(spark, texts, 600)
    model = toxicity.fit_toxicity(documents, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(bad) for i, bad in marks[400:])
    assert right >= 0.98 * len(marks[400:])
    assert scores[600] == scores[601] < 0.5 <= scores[602]
    none = toxicity.fit_toxicity(documents, labels.filter("toxic = 0"))
    assert none.score("anything") < 0.5


def test_toxicity_learns_from_a_sample_far_below_the_labels(spark):
    # Made-up texts; "grumbleton" and "snivelard" stand for insults.
    rng = random.Random(9)
    insults = ("grumbleton", "snivelard")
    texts = {i: text(rng, 1) + (f" You {insults[i // 2 % 2]}!" if i % 2 == 0 else "") for i in range(2400)}
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in texts], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(corpus(spark, texts), labels, max_documents=50)
    assert set(insults) <= set(model.weights)
    assert all((model.score(t) >= 0.5) == (i % 2 == 0) for i, t in texts.items())
