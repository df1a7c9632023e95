"""Line-first cleaning: judge lines, drop the failing ones, then judge the document.

Each line is tested on its own.  It fails as

* navigation: a short line with two or more separators (``|``, a guillemet
  arrow or a bullet) between its items,
* boilerplate: a short line that speaks of licences, cookies, scripts or
  reserved rights,
* punctuation: it has no sentence mark at all, or more than one stray symbol,
  separator or doubled exclamation mark for every 20 characters.

Failing lines are removed; a document that loses more than ``max_lost`` of its
characters is rejected, as is one that fails the basic counts (fewer than
``min_words`` words, or more than half of its words inside repeated three-word
windows).  Everything is a column expression over one row: no shuffle and no
Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import NOT_BLANK, bound, text_or_empty, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST = 0.3

SHORT_LINE = 200
CHARACTERS_PER_STRAY_MARK = 20

SENTENCE_MARK = r"[.!?…:。！？]"
STRAY_MARK = r"[#*$%&<>]+|!!|[|›»•·]"
SEPARATOR = r"[|›»•·]"
BOILERPLATE = (r"(?i)\b(licen[cs]ed under|all rights reserved|copyright|cookies?|javascript"
               r"|privacy policy|terms of (use|service)|subscribe to our|sign in|log ?in)\b")


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more.

    Most texts have no such window, which a set of the windows' hashes tells.
    For the others the hashes are sorted with their places, so that repeats
    become neighbours, and the covered words are counted along the places.
    """
    def window_hashes(w: Column) -> Column:
        return F.when(F.size(w) < 4, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                        lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))

    def repeats(s: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        return F.filter(s, lambda x, k: same(F.get(s, k - 1), x) | same(F.get(s, k + 1), x))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(
            F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        places = bound(F.sort_array(placed),
                       lambda s: F.sort_array(F.transform(repeats(s), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes),
                      F.lit(0).cast("bigint")).otherwise(bound(places, covered))

    return bound(bound(tokens, window_hashes), count)


def failing_rule(line: Column) -> Column:
    """The rule a line fails (``navigation``, ``boilerplate``, ``punctuation``), else null.

    Lines without a word pass: they carry no text to lose.
    """
    short = F.length(line) <= SHORT_LINE
    stray = F.regexp_count(line, F.lit(STRAY_MARK)) * CHARACTERS_PER_STRAY_MARK > F.length(line)
    return (F.when(~line.rlike(NOT_BLANK), None)
            .when(short & (F.regexp_count(line, F.lit(SEPARATOR)) >= 2), "navigation")
            .when(short & line.rlike(BOILERPLATE), "boilerplate")
            .when(~line.rlike(SENTENCE_MARK) | stray, "punctuation"))


def _judged(documents: DataFrame, carried: list[str], min_words: int, max_repeated_percent: int,
            max_lost: float) -> DataFrame:
    """The verdict on every row, with the ``carried`` columns in a struct ``document``."""
    text = text_or_empty()
    length = lambda c: F.length(c).cast("bigint")
    read = documents.select(
        F.struct(*carried).alias("document"), length(text).alias("n_read"), words(text).alias("tokens"),
        F.split(text, "\n").alias("lines"),
        length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"))
    counted = read.select(
        "document", "n_read", F.size("tokens").cast("bigint").alias("n_words"),
        length(F.array_join("tokens", "")).alias("word_chars"), "n_symbols",
        bound(F.filter("lines", lambda x: x.rlike(NOT_BLANK)),
              lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("tokens")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.filter("lines", lambda x: failing_rule(x).isNull()).alias("good"))
    cleaned = counted.withColumns({
        "n_failed_lines": (F.col("n_lines") - F.size("good")).cast("bigint"),
        "clean_text": F.array_join("good", "\n")})
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    lost = F.when(F.col("n_read") == 0, 0.0).otherwise(1 - length(F.col("clean_text")) / F.col("n_read"))
    return (cleaned.withColumns({"base_failed": failed, "lost_share": lost})
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost)))


def judge_lines(documents: DataFrame, min_words: int = MIN_WORDS,
                max_repeated_percent: int = MAX_REPEATED_PERCENT,
                max_lost: float = MAX_LOST) -> DataFrame:
    """One row per document with its counts, its cleaned text and the verdict.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, n_failed_lines, lost_share, clean_text``.
    A null text counts as empty and is rejected; repeated rows are judged alike,
    each on its own; a null ``doc_id`` stays null; other columns are not read.
    An empty table gives an empty result.
    """
    return _judged(documents, ["doc_id"], min_words, max_repeated_percent, max_lost).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_failed_lines", "lost_share", "clean_text")


def clean_documents(documents: DataFrame, min_words: int = MIN_WORDS,
                    max_repeated_percent: int = MAX_REPEATED_PERCENT,
                    max_lost: float = MAX_LOST) -> DataFrame:
    """The kept documents with the same columns, without their failing lines.

    ``n_chars``, if there is such a column, is the length of the new text.
    """
    judged = _judged(documents, [c for c in documents.columns if c != "text"], min_words,
                     max_repeated_percent, max_lost)
    # A filter moves below a projection and repeats its work there, but stays above a generator.
    kept = judged.select(F.inline_outer(F.array(F.struct("document", "clean_text", "kept")))).filter("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("bigint")}
    return kept.select(*[new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in documents.columns])
