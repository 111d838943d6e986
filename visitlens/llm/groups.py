"""Bounded groups: split large groups into block pairs, and walk sorted batches group by group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.tables import saved

# About so many members of a large group are compared with all others first.
PIVOTS = 20


def in_block_pairs(members: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deal each group's members to ``blocks`` blocks and repeat them once for each pair of blocks they take part in.

    A group with one block stays as it is. In a larger one every two members
    meet in exactly one part, so no task holds more than two blocks, and the
    number of rows grows with members times blocks, not with member pairs.
    Adds ``part`` (the key to group by) and ``block``; ``inner`` marks parts
    that compare a block with itself.
    """
    dealt = members.withColumn("_n", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64(member), F.col("_n")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    paired = dealt.withColumn("_other", other)
    low, high = F.least("block", "_other"), F.greatest("block", "_other")
    return paired.withColumn("part", F.xxhash64(group, low, high)).withColumn("inner", low == high).drop("_n", "_other")


def by_part(df: DataFrame, key: str = "part") -> DataFrame:
    """Rows of one part side by side in one task."""
    return df.repartition(F.col(key)).sortWithinPartitions(key)


def runs(batches: Iterator[pa.RecordBatch], key: str = "part") -> Iterator[pa.Table]:
    """The tables of equal ``key`` in batches sorted by it; only one of them is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def component_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest position reachable from each position."""
    n = len(linked)
    roots = np.full(n, -1)
    for start in range(n):
        if roots[start] >= 0:
            continue
        roots[start] = start
        front = np.array([start])
        while len(front):
            reached = linked[front].any(axis=0) & (roots < 0)
            front = np.flatnonzero(reached)
            roots[front] = start
    return roots


def forest(ids: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from each member to the first of its component, instead of all pairs."""
    moved = np.flatnonzero(roots != np.arange(len(ids)))
    return ids[moved], ids[roots[moved]]


def links_within_groups(
    members: DataFrame, values: DataFrame, alike: Callable[[pa.ChunkedArray], np.ndarray]
) -> DataFrame:
    """Links ``a, b`` that connect the members of each group exactly as all its alike pairs would.

    ``members`` has ``grp, doc_id``, ``weight`` (the share of a block that the
    member fills) and, the same for all of a group, ``n`` (its members) and
    ``blocks`` (its weight rounded up). ``values`` has ``doc_id, value``;
    ``alike`` turns some values into the symmetric matrix of alike pairs.

    A group of one block is compared as a whole. In a larger one each block
    is first compared with itself and with a few members that all blocks
    share, the pivots. Members connected to the first pivot are connected to
    each other, so only pairs with someone who isn't are left: those members
    then meet every block. The values of a group of near copies are so sent
    a few times, however large it is; no task holds more than two blocks.
    """
    rows = members.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    every_block = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    chance = F.least(F.lit(PIVOTS) / F.col("n"), 1 / F.col("blocks"))
    drawn = F.pmod(F.xxhash64(F.lit("pivot"), "doc_id"), F.lit(1 << 30)) < chance * (1 << 30)
    pivot = (F.col("blocks") > 1) & drawn
    first = rows.select(
        "grp", "doc_id", pivot.alias("pivot"), (F.col("blocks") > 1).alias("split"),
        F.explode(F.when(pivot, every_block).otherwise(F.array("own"))).alias("block"),
    ).withColumn("part", F.xxhash64("grp", "block"))

    def within_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches):
            ids = part.column("doc_id").to_numpy()
            roots = component_roots(alike(part.column("value")))
            a, b = forest(ids, roots)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], ["a", "b", "grp"])
            if part.column("split")[0].as_py():
                pivots = np.flatnonzero(part.column("pivot").to_numpy())
                settled = roots[pivots[ids[pivots].argmin()]] if len(pivots) else -1
                left = np.flatnonzero(roots != settled)
                groups = part.column("grp").combine_chunks().take(pa.array(left))
                yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[left]), groups], ["a", "b", "grp"])

    sent = by_part(values.join(first.drop("block"), "doc_id"))
    found = saved(sent.mapInArrow(within_blocks, "a bigint, b bigint, grp bigint"), "links-within-blocks")
    links = found.where("grp is null").select("a", "b")
    left = found.where("grp is not null").select("grp", F.col("a").alias("doc_id")).distinct()
    if left.isEmpty():
        return links.distinct()

    open_members = rows.where("blocks > 1").join(left.withColumn("open", F.lit(True)), ["grp", "doc_id"], "left")
    sizes = open_members.where("open").groupBy("grp").agg(F.ceil(F.sum("weight")).alias("open_blocks"))
    every_open = F.sequence(F.lit(0).cast("bigint"), F.col("open_blocks") - 1)
    own_open = F.pmod(F.xxhash64(F.lit("open"), "doc_id"), F.col("open_blocks"))
    meets = F.transform(every_open, lambda other: F.xxhash64("grp", "own", other))
    visits = F.transform(every_block, lambda other: F.xxhash64("grp", other, own_open))
    parts = F.when(F.col("open"), F.array_distinct(F.concat(meets, visits))).otherwise(meets)
    second = open_members.join(sizes, "grp").select("doc_id", F.explode(parts).alias("part"))

    def across_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches):
            a, b = forest(part.column("doc_id").to_numpy(), component_roots(alike(part.column("value"))))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    across = by_part(values.join(second, "doc_id")).mapInArrow(across_blocks, "a bigint, b bigint")
    return links.union(across).distinct()
