"""Finding and removing passages of benchmark items in a corpus.

Texts are compared by their words: ASCII letters in lower case, digits and everything
beyond ASCII.  Each ``WINDOW`` words in a row of an item are a window, and so is a
whole item with fewer words.  The hashes of all windows are sent to every task, which
tests each place of its documents against them; where a hash agrees, the words
themselves are compared.  Words inside a window that occurs are hits.

Only column expressions are used.  Texts stay where they are; what moves is one narrow
row per document and one per occurring window.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import bound, text_or_empty
from quarry.session import cut_lineage

WINDOW = 10
MAX_SHARE = 0.5  # a document with a larger share of hit words goes as a whole
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BLOCK_WINDOWS = 500_000  # windows sent to the tasks at once, about 100 MB; more take further scans


def plain_words(text: Column) -> Column:
    """The words of a text, with ASCII letters in lower case."""
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), SEPARATOR + "+"), "")


def item_windows(benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Distinct windows ``(window_id, length, hash, words)``, and ``(window_id, item_id)`` of the items that hold them."""
    items = benchmark.select("item_id", plain_words(text_or_empty()).alias("item")).withColumn("n", F.size("item")).filter("n > 0")
    places = items.select("item_id", "item", F.least("n", F.lit(window)).alias("length"),
                          F.explode(F.sequence(F.lit(1), F.greatest(F.col("n") - window + 1, F.lit(1)))).alias("place"))
    held = cut_lineage(places.select("item_id", F.slice("item", F.col("place"), F.col("length")).alias("words")).distinct())
    windows = cut_lineage(held.select("words").distinct().select(
        F.monotonically_increasing_id().alias("window_id"), F.size("words").alias("length"),
        F.xxhash64("words").alias("hash"), "words"))
    return windows, held.join(windows, "words").select("window_id", "item_id")


def occurrences(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``(doc_id, digest, n_words, window_id, start, stop)`` of every window in every document.

    ``start`` and ``stop`` count words.  Each row of ``documents`` also has one row
    without a window, so that documents without a hit are not lost.
    """
    lengths = F.array(*[F.lit(r.length) for r in windows.select("length").distinct().collect()])  # WINDOW at most
    none = windows.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias("window_id"), F.lit(0).alias("length"), F.lit(0).cast("bigint").alias("hash"),
        F.array().cast("array<string>").alias("words"))
    n_blocks = -(-windows.count() // BLOCK_WINDOWS)
    texts = documents.select("doc_id", F.md5(text_or_empty()).alias("digest"), plain_words(text_or_empty()).alias("text"))
    places = (texts.withColumn("n_words", F.size("text"))
              .select("*", F.explode(F.sequence(F.lit(0), "n_words")).alias("start"))
              .select("*", F.explode(F.when(F.col("start") == 0, F.array(F.lit(0))).otherwise(lengths)).alias("length"))
              .filter(F.col("start") + F.col("length") <= F.col("n_words") + 1)
              .withColumn("piece", F.slice("text", F.greatest("start", F.lit(1)), F.col("length")))
              .withColumn("hash", F.when(F.col("length") == 0, F.lit(0)).otherwise(F.xxhash64("piece"))))
    found = None
    for block in range(max(1, n_blocks)):
        part = windows.filter(F.pmod("hash", F.lit(max(1, n_blocks))) == block)
        part = F.broadcast((part if block else part.union(none)).withColumnRenamed("length", "size"))
        hits = places.join(part, "hash").filter(F.col("piece") == F.col("words")).select(
            "doc_id", "digest", F.col("n_words").cast("bigint"), "window_id",
            (F.col("start") - 1).alias("start"), (F.col("start") - 1 + F.col("length")).alias("stop"))
        found = found.union(hits) if found else hits
    return found


def merged(spans: Column) -> Column:
    """Sorted spans ``(start, stop)`` with those that touch or overlap made one."""
    def add(runs: Column, span: Column) -> Column:
        last = F.element_at(runs, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return F.when((F.size(runs) > 0) & (F.get(runs, F.size(runs) - 1)["stop"] >= span["start"]),
                      F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), F.array(longer))
                      ).otherwise(F.concat(runs, F.array(span)))
    return F.aggregate(spans, F.array().cast("array<struct<start:int,stop:int>>"), add)


def hit_documents(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``(doc_id, digest, copies, n_words, runs, windows)``, one row for all equal rows of ``documents``."""
    hit = F.col("window_id").isNotNull()
    return occurrences(documents, windows).groupBy("doc_id", "digest", "n_words").agg(
        F.count_if(~hit).alias("copies"),
        merged(F.sort_array(F.collect_set(F.when(hit, F.struct("start", "stop"))))).alias("runs"),
        F.sort_array(F.collect_set("window_id")).alias("windows"))


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items, contaminated)`` for every document.

    ``n_hit`` counts the words inside any occurring window, ``items`` lists the distinct
    ``item_id`` with such windows as strings, sorted.  Null and empty texts have no words; an item without words is
    found nowhere, and one without ``item_id`` counts as hit but isn't listed.  Repeated rows get equal results,
    a null ``doc_id`` is kept, other columns are not read, empty tables give empty or clean results.
    Documents with the same windows have their items looked up once.
    """
    windows, holders = item_windows(benchmark, window)
    found = cut_lineage(hit_documents(documents, windows).withColumn(
        "held", F.when(F.size("windows") > 0, F.md5(F.concat_ws(",", F.col("windows").cast("array<string>"))))))
    held = found.filter("held is not null").groupBy("held").agg(F.any_value("windows").alias("windows"))
    items = (held.select("held", F.explode("windows").alias("window_id")).join(holders, "window_id")
             .select("held", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("held").agg(F.sort_array(F.collect_list("item")).alias("items")))
    none = F.array().cast("array<string>")
    return (found.join(items, "held", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "n_words", n_hit("runs").alias("n_hit"),
                    F.size(F.coalesce("items", none)).cast("bigint").alias("n_items"), F.coalesce("items", none).alias("items"),
                    (F.size("runs") > 0).alias("contaminated")))


def n_hit(runs: str) -> Column:
    return F.aggregate(runs, F.lit(0).cast("bigint"), lambda n, r: n + r["stop"] - r["start"])


def remove_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                          max_share: float = MAX_SHARE) -> DataFrame:
    """The documents without the words that :func:`find_benchmark_text` finds, and what stands before each.

    Documents with more than ``max_share`` of their words hit are dropped as a whole;
    those without a hit stay as they are, also null and empty ones.  All columns are returned.
    """
    windows, _ = item_windows(benchmark, window)
    digest, runs = "_digest_of_text", "_runs_of_words"
    hits = cut_lineage(hit_documents(documents, windows).filter(F.size("runs") > 0).select(
        F.col("doc_id").alias("_hit_id"), F.col("digest").alias("_hit_digest"), F.col("runs").alias(runs),
        (n_hit("runs") > F.col("n_words") * max_share).alias("_lost")))
    rows = documents.withColumn(digest, F.md5(text_or_empty()))
    joined = rows.join(hits, rows["doc_id"].eqNullSafe(hits["_hit_id"]) & (rows[digest] == hits["_hit_digest"]), "left")
    pieces = F.regexp_extract_all("text", F.lit(f"{SEPARATOR}*{WORD}+"), F.lit(0))
    left = bound(F.col(runs), lambda spans: F.array_join(F.filter(pieces, lambda _, i: ~F.exists(
        spans, lambda s: (i >= s["start"]) & (i < s["stop"]))), ""))
    cut = F.concat(left, F.regexp_extract("text", f"{SEPARATOR}*$", 0))
    return joined.filter("_lost is null or not _lost").withColumn(
        "text", F.when(F.col(runs).isNotNull(), cut).otherwise(F.col("text"))).select(documents.columns)
