"""From raw documents to encoded training data.

Each stage takes (spark, docs, tables_dir) and returns what it kept; the
result is written before the next stage reads it, so a stage that fails can
be run again on its own. ``tables_dir`` holds the tables documents and labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import factorisation, line_windows, minhash, mixing, pieces
from visitlens.llm.tables import documents, saved, table

QUALITY_THRESHOLD = 0.3
SIMILARITY = 0.8
# Token shares after the poor documents are gone; toxic text that has less than its share stays as it is.
TARGETS = {"clean": 0.98, "toxic": 0.02}


def _columns(docs: DataFrame) -> list[Column]:
    """All columns, whatever characters their names hold."""
    return [F.col(f"`{c}`") for c in docs.columns]


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return factorisation.accepted(docs, factorisation.quality_model(spark, tables_dir), QUALITY_THRESHOLD)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of three or more lines that an earlier document has; drop documents with no text left by that."""
    cut = line_windows.without_repeated_lines(docs)
    kept = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x09-\x0D\x20]"))
    length = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length.cast("bigint")).select(_columns(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = minhash.near_duplicates(docs, SIMILARITY).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def target_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that clean and toxic text meet their target shares; toxic text is never repeated."""
    labels = mixing.label_domains(table(spark, tables_dir, "labels"))
    copies = mixing.mixed(docs, labels, TARGETS, at_most=["toxic"]).where("copies > 0").select("doc_id", "copies")
    # Each row is packed, as docs may have columns of any name.
    rows = docs.select("doc_id", F.struct(_columns(docs)).alias("row"))
    return rows.join(copies, "doc_id").select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document that is left: the training data."""
    return pieces.encoded(docs, pieces.default_model())


STAGES = [
    ("quality classifier", good_documents),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("mixing to target weights", target_mixture),
    ("piece encoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
