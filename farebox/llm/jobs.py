"""The corpus operators over a folder of Parquet tables: documents, embeddings and pages.

Each job takes a Spark session and the folder, and works on the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    sharding,
    similar_vectors,
    warc,
)
from farebox.session import new_run_folder
from farebox.sources.landing import read_table


def passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents, and where each stays."""
    return repeated_passages.repeated_passages(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, source_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return similar_vectors.vector_groups(read_table(spark, source_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that repeat or nearly repeat an earlier line."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a hidden Markov model trained on the corpus."""
    return language_model.score_documents(read_table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition counts, distance from the language's usual distribution and verdict for every document."""
    return quality.quality_report(read_table(spark, source_dir, "documents"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report each record as read back."""
    return warc.archive_pages(read_table(spark, source_dir, "pages"), new_run_folder(spark, "warc"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    return mixing.mix_report(read_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and place, and its shard once one more is added."""
    return sharding.shard_documents(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language_id.identify_languages(read_table(spark, source_dir, "documents"), held_out)
