"""Pipeline that cleans, deduplicates and packs raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the schema of `docs`. The line and substring deduplication stages keep every row, even if its text becomes empty.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from spillway.llm.corpus import checkpointed, read_corpus_table
from spillway.llm.line_dedup import dedupe_lines
from spillway.llm.near_dedup import drop_near_duplicates
from spillway.llm.packing import pack_documents
from spillway.llm.quality import filter_quality
from spillway.llm.queries import END_OF_DOCUMENT_ID, WORD_VOCABULARY
from spillway.llm.span_dedup import dedupe_spans
from spillway.llm.tokenizer import tokenizer_file
from spillway.scratch import clear_scratch, run_steps
from spillway.session import build_session


def reject_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return filter_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in five or more documents, keeping each in only one document."""
    return _apply_cleaned_text(dedupe_lines(_wrap_rows(docs)))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated sentence spans, keeping the first occurrence."""
    return _apply_cleaned_text(dedupe_spans(_wrap_rows(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a sequence."""
    chunks = pack_documents(docs, tokenizer_file(WORD_VOCABULARY), END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", reject_outliers),
    ("line_dedup", remove_common_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed as Parquet in the shared directory and deleted once the next stage completes.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_steps(read_corpus_table(spark, sf_dir, "documents"), steps, checkpointed)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator's input columns and nest the original row in a struct to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("document")
    )


def _apply_cleaned_text(cleaned: DataFrame) -> DataFrame:
    docs = cleaned.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run(spark, options.data_dir).write.parquet(options.output)
    clear_scratch(spark)


if __name__ == "__main__":
    main()
