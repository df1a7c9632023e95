"""Benchmark passages in documents, against a plain search for every window."""

import random
import re

from quarry.llm import decontamination
from tests.llm.rows import corpus, text


def plain(value):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))


def expected(texts, items):
    found = {}
    for i, value in texts.items():
        words, hit, held = plain(value), set(), set()
        for item, item_text in items:
            asked = plain(item_text)
            size = min(10, len(asked))
            windows = {tuple(asked[k:k + size]) for k in range(len(asked) - size + 1)} if asked else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    held |= {str(item)} if item is not None else set()
        found[i] = (len(words), len(hit), sorted(held), bool(hit))
    return found


def made_up(spark):
    """Made-up documents and items; one item is in all others, some are short, empty or twice there."""
    rng = random.Random(21)
    common = " ".join(text(rng, 1).split()[:12])
    items = [(i, f"{common} {text(rng, 1)}") for i in range(3)] + [(10, common), (11, "Élan, VITAL 7"), (12, "..."), (13, None),
                                                                  (10, common), (None, text(rng, 1))]
    texts = {i: text(rng) for i in range(20, 40)}
    texts |= {0: None, 1: "", 2: common.upper().replace(" ", "--"), 3: text(rng, 2) + "\n" + items[0][1] + "\n" + text(rng, 2),
              4: "so Élan vital\n7 élan", 5: "élan vital 7élan", 6: " ".join([items[1][1]] * 3), 7: items[-1][1] + items[2][1],
              8: " ".join(common.split()[:9]), 9: text(rng, 400) + items[2][1][:90]}
    return texts, items, spark.createDataFrame(items, "item_id bigint, text string")


def test_hits_against_every_window(spark):
    texts, items, benchmark = made_up(spark)
    rows = decontamination.find_benchmark_text(corpus(spark, texts, 3), benchmark).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == expected(texts, items)
    assert all(r.n_items == len(r["items"]) for r in rows)
    clean = decontamination.find_benchmark_text(corpus(spark, texts), benchmark.limit(0)).collect()
    assert len(clean) == len(texts) and not any(r.contaminated for r in clean)
    assert decontamination.find_benchmark_text(corpus(spark, texts).limit(0), benchmark).count() == 0


def test_windows_sent_in_several_blocks_give_the_same(spark, monkeypatch):
    texts, items, benchmark = made_up(spark)
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 20)
    rows = decontamination.find_benchmark_text(corpus(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == expected(texts, items)


def test_found_passages_are_cut_out(spark):
    texts, items, benchmark = made_up(spark)
    rows = decontamination.remove_benchmark_text(corpus(spark, texts, 3), benchmark)
    assert rows.columns == corpus(spark, texts).columns
    left = [(r.doc_id, r.text) for r in rows.collect()]
    hits = expected(texts, items)
    whole = {i for i, (n, hit, _, _) in hits.items() if hit > 0.5 * n}
    assert sorted(i for i, _ in left) == sorted([3, *(texts.keys() - whole)])
    for i, value in left:
        assert value == texts[i] if not hits[i][3] else len(plain(value)) == hits[i][0] - hits[i][1]
    assert dict(left)[3].startswith(texts[3].split("\n")[0])
