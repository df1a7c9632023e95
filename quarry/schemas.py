"""Declared schemas of the raw feed and the stored tables."""

from pyspark.sql import types as T

RAW_ARTICLE = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("body_text", T.ArrayType(T.StringType())),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("subjareas", T.ArrayType(T.StringType())),
    T.StructField("asjc", T.ArrayType(T.StringType())),
    T.StructField("author_highlights", T.ArrayType(T.StringType())),
    T.StructField("coredata", T.StructType([
        T.StructField("doi", T.StringType()),
        T.StructField("pii", T.StringType()),
        T.StructField("pmid", T.StringType()),
        T.StructField("prism:publicationDate", T.StructType([
            T.StructField("year", T.StringType()),
        ])),
    ])),
])

DOCUMENTS = T.StructType([
    T.StructField("document_id", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("pub_year", T.IntegerType()),
    T.StructField("doi", T.StringType()),
    T.StructField("pmid", T.StringType()),
    T.StructField("issn", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("first_page", T.StringType()),
    T.StructField("last_page", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("word_count", T.IntegerType()),
    T.StructField("asjc_codes", T.ArrayType(T.IntegerType())),
    T.StructField("subject_areas", T.ArrayType(T.StringType())),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("author_highlights", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
    T.StructField("processing_error", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
])

CHUNKS = T.StructType([
    T.StructField("embedding_id", T.StringType()),
    T.StructField("document_id", T.StringType()),
    T.StructField("chunk_text", T.StringType()),
    T.StructField("chunk_index", T.IntegerType()),
    T.StructField("chunk_type", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("embedding_model", T.StringType()),
    T.StructField("start_position", T.IntegerType()),
    T.StructField("end_position", T.IntegerType()),
    T.StructField("word_count", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

SEARCH_HISTORY = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("search_type", T.StringType()),
    T.StructField("limit_results", T.IntegerType()),
    T.StructField("similarity_threshold", T.FloatType()),
    T.StructField("embedding_model", T.StringType()),
    T.StructField("results_count", T.IntegerType()),
    T.StructField("execution_time_ms", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

# Allowed values of the store's enumerated columns.
DOCUMENT_STATUSES = ("pending", "processing", "completed", "error")
DOCUMENT_TYPES = ("article", "paper", "report", "thesis", "book_chapter", "review", "other")
CHUNK_TYPES = ("title", "abstract", "content")
SEARCH_TYPES = ("semantic", "fulltext", "hybrid")

# Column order of the documents table as a load writes it.
LOADED_DOCUMENT_COLUMNS = (
    "document_id", "doc_id", "title", "abstract", "full_text", "pub_year", "doi", "pmid",
    "issn", "word_count", "asjc_codes", "subject_areas", "keywords", "author_highlights",
    "status", "created_at", "updated_at",
)

RAW_COLUMNS = tuple(f.name for f in RAW_ARTICLE.fields)
SPLIT_ORDER = ("train", "test", "validation")
