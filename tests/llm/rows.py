"""Small corpora made up for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, Doc_Size string"


def sentence(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def text(rng: random.Random, lines: int = 4) -> str:
    return "\n".join(sentence(rng, 25) for _ in range(lines))


def corpus(spark, texts: dict, repeated: int | None = None):
    """The texts with their ids, nulls elsewhere, and a column whose name clashes with a library's own."""
    rows = [(i, t, None, f"s{(i or 0) % 3}" if i != 0 else None, len(t or ""), "x") for i, t in texts.items()]
    rows += [r for r in rows if repeated is not None and r[0] == repeated]
    return spark.createDataFrame(rows, SCHEMA)
