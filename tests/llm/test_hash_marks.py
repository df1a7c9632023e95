"""Bit maps of hashes, and the paragraphs that they leave behind."""

import numpy as np

from quarry.llm import hash_marks, paragraphs


def test_sorted_numbers_come_back():
    for names in ([], [0], [7, 8, 2 ** 32 - 1]):
        assert hash_marks.restored(hash_marks.squeezed(np.array(names, np.uint32))).tolist() == names


def test_only_wanted_paragraphs_are_sent(spark):
    alone = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(200)]
    twice = " ".join(f"again{j}" for j in range(12))
    texts = spark.createDataFrame([(i, t) for i, t in enumerate([*alone, twice, twice])], "doc_id bigint, text string").repartition(3)
    bits = paragraphs.repeats(texts, 10, 27, 5)
    assert [bytes(t) for t in {r.text for r in paragraphs.paragraph_texts(texts, 10, bits).collect()}] == [twice.encode()]
    assert sorted(r.doc_id for r in paragraphs.occurrences(texts, 10, bits).collect()) == [200, 201]
    assert paragraphs.colliding(texts, 10, bits).count() == 0
