"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the documents that the stage before it
kept, and the folder of the source tables.  All but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import WORD, stored
from farebox.llm.line_dedup import without_repeated_lines
from farebox.llm.mixing import mix_documents
from farebox.llm.near_duplicates import without_near_duplicates
from farebox.llm.packing import pack_documents
from farebox.llm.quality import judge_documents
from farebox.sources.landing import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and blank texts among them."""
    return judge_documents(docs).where("kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; a document goes if no word is left of it."""
    cleaned = without_repeated_lines(docs).where(F.col("text").rlike(WORD))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents into token pieces and place them in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, storing what each one keeps."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
