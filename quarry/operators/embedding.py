"""Embedding chunks and queries with an encoder.

Embedding is a map-only step: the encoder runs in Arrow batches on the
executors and no row moves between partitions.  Callers that read the vectors
more than once should write them (inference is the costly part of a load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.encoders import Encoder, embed_column, hashing_encoder
from quarry.functions.text import tokens


def embed_chunks(chunks: DataFrame, encoder: Encoder | None = None,
                 text_col: str = "chunk_text") -> DataFrame:
    """(embedding_id, embedding, embedding_model) for every chunk."""
    encoder = encoder or hashing_encoder()
    return chunks.select(
        "embedding_id",
        embed_column(encoder, F.col(text_col)).alias("embedding"),
        F.lit(encoder.name).alias("embedding_model"))


def embed_queries(queries: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """(query_id, embedding, n_tokens) for every query text."""
    encoder = encoder or hashing_encoder()
    return queries.select(
        F.col("query_id").cast("bigint").alias("query_id"),
        embed_column(encoder, F.col("query_text")).alias("embedding"),
        F.size(tokens(F.col("query_text"))).cast("int").alias("n_tokens"))


def repair_embeddings(chunks: DataFrame, encoder: Encoder | None = None, dim: int = 384,
                      model: str = "all-MiniLM-L6-v2") -> DataFrame:
    """The chunk table with unusable vectors embedded anew, plus ``repaired``.

    A vector is unusable if it is null, zero, of another length or model, or
    holds a null, NaN or infinite value.  Only those chunks' texts are encoded.
    """
    e = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = finite & (F.size(e) == dim) & F.exists(e, lambda x: x != 0) & (F.col("embedding_model") == model)
    marked = chunks.withColumn("repaired", ~F.coalesce(sound, F.lit(False)))
    new = embed_column(encoder or hashing_encoder(dim), F.when(F.col("repaired"), F.col("chunk_text")))
    return (marked.withColumn("_new", new)
            .withColumn("embedding", F.when(F.col("repaired"), F.col("_new")).otherwise(e))
            .withColumn("embedding_model", F.when(F.col("repaired"), F.lit(model)).otherwise(F.col("embedding_model")))
            .drop("_new"))
