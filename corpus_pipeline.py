"""From raw documents to packed token ids, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import byte_bpe, line_quality, mixing, near_duplicates, repeated_text
from quarry.session import new_work_dir
from quarry.sources.corpus import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops failing lines, and documents that lose too much text."""
    return line_quality.clean_documents(docs)


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def repeated_text_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages that occur earlier in the corpus; documents left without words go."""
    return repeated_text.clean_documents(docs)


def sources_mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sorts the documents so that sources take turns by their weights."""
    return mixing.mix_documents(docs)


def tokens_encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's packed token ids."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicates_removed),
    ("repeated text removal", repeated_text_removed),
    ("source mixing", sources_mixed),
    ("token encoding", tokens_encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``; results stay in the shared work folder."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
