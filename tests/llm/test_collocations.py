"""Collocations against plain counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, Phrase string"


def expected(rows, support, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if a >= support and len(p) > 1}
        scored = []
        for p, a in able.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in able.items()):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(found)


def made_up(seed):
    """Made-up texts of few words, so that many phrases are frequent."""
    rng = random.Random(seed)
    names = ["New", "york", "été", "a", "b\x01c", "state", "of", "the", "art", "x" * 70]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ", ", "\r\n", "   "]
    rows = [(i, "".join(rng.choice(names) + rng.choice(gaps) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None]), "x")
            for i in range(120)]
    rows += [(200, None, "en", None), (201, "", None, None), (None, "state of the art " * 40, "en", None), (203, " .. ", "fr", None)]
    return rows + rows[:5]


@pytest.mark.parametrize("support, most", [(10, 2000), (3, 15), (25, 7)])
def test_collocations_against_all_counts(spark, support, most):
    rows = made_up(support)
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(7), support, most=most)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, support, most)


def test_phrases_in_several_buffers_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BUFFER", 64)
    monkeypatch.setattr(collocations, "RANGE_BYTES", 50)
    rows = made_up(1)
    assert sorted(tuple(r) for r in collocations.collocations(spark.createDataFrame(rows, SCHEMA)).collect()) == expected(rows, 10, 2000)
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_frequent_phrases_are_counted_in_full(spark):
    texts = spark.createDataFrame([("en", "seldom seen " * 9), ("en", "often seen " * 6), ("en", "often seen " * 6)],
                                  "lang string, text string").coalesce(1)
    bits = collocations.frequent_sizes(texts, [1, 2], None, 10, 5)
    counted = collocations.count_marked(texts, bits, 2).filter("size > 0").collect()
    assert {(r.phrase, r.n) for r in counted} == {("often", 12), ("seen", 21), ("often seen", 12), ("seen often", 10)}


def test_a_support_of_several_hundred(spark):
    rows = [(1, "state of the art " * 700, "en", None), (2, "of the state " * 500, "en", None)]
    assert sorted(tuple(r) for r in collocations.collocations(spark.createDataFrame(rows, SCHEMA), 600).collect()) == expected(rows, 600, 2000)
