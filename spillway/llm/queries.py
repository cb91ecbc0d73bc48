"""Predefined queries over a directory containing the `documents` and `embeddings` tables.

Each query applies one operator to a full table and reports texts and token ids as digests.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from spillway.llm.bpe import encode_documents
from spillway.llm.corpus import read_corpus_table
from spillway.llm.licenses import scan_licenses
from spillway.llm.line_dedup import dedupe_lines
from spillway.llm.near_dedup import NearCopies, near_duplicate_groups
from spillway.llm.packing import split_into_windows, pack_best_fit, shard_count
from spillway.llm.quality import score_quality
from spillway.llm.span_dedup import dedupe_spans
from spillway.llm.token_counts import count_tokens
from spillway.llm.tokenizer import tokenizer_file
from spillway.llm.vector_search import quantize, top_inner_products

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family and the paragraphs that declare it."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top `k` other vectors by inner product for each vector whose id is divisible by `query_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1_024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte count, byte-level token count and whether it exceeds `limit` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "n_chunks",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    return score_quality(read_corpus_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicates of earlier passages, along with the removed ranges."""
    return dedupe_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigram similarity and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), NearCopies(shingle_words=2)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    cleaned = dedupe_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = split_into_windows(
        docs, tokenizer_file(WORD_VOCABULARY, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    digests = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_best_fit(digests, shard_count(docs))


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(
        docs, tokenizer_file(WORD_VOCABULARY, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def duckdb_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB SQL for a query with its default parameters, or None if it has no SQL equivalent."""
    sql_file = resources.files(__package__).joinpath(f"{query.__name__}.sql")
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
