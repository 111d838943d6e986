"""Reading input tables, keeping intermediate ones, and raw text bytes for Arrow functions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.session import fresh_work_path, workers_find_package
from visitlens.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table. Python workers started from now on find this package where the driver found it."""
    workers_find_package(spark)
    return read_table(spark, tables_dir, name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return table(spark, tables_dir, "documents")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read again.

    This cuts the lineage: a lost executor costs at most the tasks since this
    table, and the table's size is known when later joins are planned.
    """
    path = fresh_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, null texts as empty ones, under the names doc_id and text."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def training_rows(prepared: DataFrame, max_features: int) -> pa.Table:
    """Rows of ``doc_id, slots, ...`` for fitting a model, in order of doc_id.

    Documents join in order of a hash of their id as long as all their
    features together are at most ``max_features``; the others are left out
    before anything reaches the driver. ``slots`` packs four bytes a feature.
    """
    prepared = saved(prepared, "training-documents")
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.octet_length("slots") / 4).over(order)
    # One number for each of a bounded count of documents.
    chosen = prepared.select("doc_id", total.alias("_total")).where(F.col("_total") <= max_features)
    return prepared.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").toArrow().sort_by("doc_id")


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column without nulls."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()
