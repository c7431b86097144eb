"""Turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a frame that is written
and read again before the next stage. All but the last return the columns of
``docs``, with ``n_chars`` brought up to date where the text changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.line_dedup import drop_repeated_lines
from cohortflow.llm.near_duplicates import near_duplicates
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.personal_data import redact_personal_data
from cohortflow.llm.quality_rules import drop_failed
from cohortflow.llm.tables import corpus_table, stored

SHARED_PLACES = 6   # that a line must stand in to go; near copies of a document stay whole for the next stage
NEAR_PERCENT = 80   # similarity from which documents are near copies


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that are no prose, and documents that fail or lose most of their text."""
    return _with_text(drop_failed(docs), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes repeats of lines that many places share, and documents of which nothing is left."""
    left = drop_repeated_lines(docs, min_copies=SHARED_PLACES).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _with_text(left, docs.columns)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    gone = near_duplicates(docs, percent=NEAR_PERCENT).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _with_text(redact_personal_data(docs), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's tokens and their place in training sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicate_documents),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
