"""Each corpus operator applied to the tables of a folder.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns one result over all their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, collocations, decontamination, line_quality, mixing, near_duplicates, paragraphs
from quarry.llm import repeated_text, shards, toxicity, whitening
from quarry.sources.corpus import read_table

IN_HELD_OUT_FIFTH = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that occur again, in the same or another document."""
    return paragraphs.repeated_paragraphs(read_table(spark, folder, "documents"))


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    return line_quality.judge_lines(read_table(spark, folder, "documents")).drop("clean_text")


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with shards of near-equal bytes."""
    return shards.contiguous_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the other four fifths of documents and toxic labels."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    learned = [table.filter(f"not ({IN_HELD_OUT_FIFTH})") for table in (documents, labels)]
    scores = toxicity.score_toxicity(documents, toxicity.fit_toxicity(*learned))
    return scores.select("doc_id", F.expr(IN_HELD_OUT_FIFTH).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """The turn of every document when sources are mixed by tempered weights."""
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", mixing.document_bytes().alias("size"))
    return mixing.schedule(rows, "source", "size", ["doc_id"])


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 100-byte strings takes from and leaves of every document."""
    return repeated_text.remove_repeated_text(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode_documents(encoded.select("doc_id", "ids"), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and whether it is the one kept."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and a digest of the items found."""
    found = decontamination.find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings along their first principal components, in standard deviations."""
    return whitening.whiten(read_table(spark, folder, "embeddings")).withColumn(
        "deviation", F.expr("try_cast(deviation as bigint)"))
