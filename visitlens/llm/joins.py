"""Joins that stay even under hot keys, and a filter that keeps rows out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more than one in so many rows is hot; so there can't be more hot keys than this.
HOT_SHARE = 20_000
# Words of 64 bits in an id filter: at most some 30 MB, good for about ten million ids.
FILTER_WORDS = 1 << 20


def join_with_hot_keys(rows: DataFrame, keys: DataFrame, on: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which holds each key once, with its number of rows as ``n``.

    ``total`` is the number of ``rows``. Keys that hold more than one row in
    HOT_SHARE are broadcast, so their rows stay where they are; all others
    are joined by Spark's choice, none of them large enough to fill a task.
    """
    hot = F.col("n") * HOT_SHARE > total
    marked = rows.join(F.broadcast(keys.where(hot)), on, "left")
    value = [c for c in keys.columns if c not in on]
    found = marked.where(F.col("n").isNotNull())
    rest = marked.where(F.col("n").isNull()).drop(*value)
    return found.unionByName(rest.join(keys.where(~hot), on))


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("id filter"), key), F.lit(FILTER_WORDS * 64))


def id_filter(ids: DataFrame, key: str) -> DataFrame:
    """A bitmap of the hashes of ``key``, as ``_word, _bits``: never more than FILTER_WORDS rows."""
    slot = _slot(F.col(key))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int"))
    return ids.groupBy(F.floor(slot / 64).alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def may_hold(rows: DataFrame, bitmap: DataFrame, key: str, wanted: bool) -> DataFrame:
    """The rows whose ``key`` may be among the filter's ids or, with ``wanted`` false, those whose key is surely not."""
    slot = _slot(rows[f"`{key}`"])
    bits = F.broadcast(bitmap)
    found = (bits["_word"] == F.floor(slot / 64)) & (F.getbit(bits["_bits"], (slot % 64).cast("int")) == 1)
    return rows.join(bits, found, "left_semi" if wanted else "left_anti")
