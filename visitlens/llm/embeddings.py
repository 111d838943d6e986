"""Near-duplicate vectors by randomised-rotation binary codes.

Each unit vector is rotated at random and reduced to the signs of its
coordinates. With the stored factor (the inner product of a vector and its
code) a code gives an unbiased estimate of any inner product and a bound on
the error. Slices of the codes place vectors in buckets; inside a bucket the
bound decides which pairs are computed exactly, in double precision. Equal
vectors take part once, with their number as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.components import connected_components
from visitlens.llm.groups import by_part, component_roots, in_block_pairs, runs
from visitlens.llm.tables import saved, table

# 32 tables of 16 bits find a pair at a cosine of 0.98 with a probability above 0.99999.
TABLES = 32
TABLE_BITS = 16
BLOCK_VECTORS = 1500
# Width of the confidence bound in standard errors of the estimate.
BOUND_ERRORS = 5.0


@lru_cache(maxsize=4)
def _rotations(dimensions: int) -> np.ndarray:
    """Random orthogonal matrices, stacked until there are bits for all tables."""
    draw = np.random.default_rng(dimensions)
    count = -(-TABLES * TABLE_BITS // dimensions)
    return np.concatenate([np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0] for _ in range(count)])


def binary_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of every rotation, and the correction factor of the first one, for rows of unit vectors."""
    dimensions = unit.shape[1]
    rotated = unit @ _rotations(dimensions).T
    factor = np.abs(rotated[:, :dimensions]).sum(axis=1) / np.sqrt(dimensions)
    return np.packbits(rotated > 0, axis=1), factor


def estimated_cosines(unit: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased estimates of all inner products from the codes of one side, and one error bound for each code."""
    dimensions = unit.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    rotated = (unit @ _rotations(dimensions)[:dimensions].T).astype(np.float32)
    estimates = (signs @ rotated.T) / (np.sqrt(dimensions) * factors[:, None])
    spread = np.sqrt(np.maximum(1 - factors**2, 0)) / factors / np.sqrt(max(dimensions - 1, 1))
    return estimates, BOUND_ERRORS * spread


def _unit_rows(vectors: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors as ``vec_id, label, dims, vector, copy_hash, code, factor``.

    Vectors with equal components and label have the same ``copy_hash``.

    Left out: rows without a label, and vectors that are null, empty, zero, or
    hold a null or non-finite component.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(
        F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    ).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [np.asarray(v, np.float64).tobytes() for v in batch.column("embedding").to_pylist()]
            sizes = np.array([len(v) // 8 for v in raw])
            labels = batch.column("label").cast(pa.int64())
            copies = [xxhash.xxh3_128_digest(v + b"%d" % label) for v, label in zip(raw, labels.to_pylist())]
            codes, factors = [b""] * len(raw), np.zeros(len(raw))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                packed, factors[rows] = binary_codes(_unit_rows([raw[i] for i in rows]))
                for i, code in zip(rows, packed):
                    codes[i] = code.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").cast(pa.int64()),
                    labels,
                    pa.array(sizes, pa.int32()),
                    pa.array(raw, pa.binary()),
                    pa.array(copies, pa.binary()),
                    pa.array(codes, pa.binary()),
                    pa.array(factors, pa.float64()),
                ],
                ["vec_id", "label", "dims", "vector", "copy_hash", "code", "factor"],
            )

    return usable.mapInArrow(
        encode, "vec_id bigint, label bigint, dims int, vector binary, copy_hash binary, code binary, factor double"
    )


def _compare_buckets(threshold: float):
    """For each bucket part: the links counted for each vector, and the first vector of its linked group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches):
            ids = part.column("vec_id").to_numpy()
            if len(ids) < 2:
                continue
            unit = _unit_rows(part.column("vector").to_pylist())
            codes = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
            # A pair counts in the first table in which it shares a bucket.
            table = part.column("table")[0].as_py()
            slices = np.ascontiguousarray(codes[:, : TABLES * TABLE_BITS // 8]).view(np.uint16)
            fresh = np.ones((len(ids), len(ids)), bool)
            np.fill_diagonal(fresh, False)
            if not part.column("inner")[0].as_py():
                block = part.column("block").to_numpy()
                fresh &= block[:, None] != block[None, :]
            for earlier in range(table):
                fresh &= slices[:, earlier][:, None] != slices[:, earlier][None, :]
            if not fresh.any():
                continue
            estimates, bounds = estimated_cosines(unit, codes, part.column("factor").to_numpy())
            left, right = np.nonzero(np.triu(fresh & (np.maximum(estimates + bounds[:, None], (estimates + bounds[:, None]).T) >= threshold)))
            linked = np.zeros_like(fresh)
            for start in range(0, len(left), 100_000):
                a, b = left[start : start + 100_000], right[start : start + 100_000]
                exact = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                linked[a[exact], b[exact]] = linked[b[exact], a[exact]] = True
            counts = linked @ part.column("copies").to_numpy()
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found]), pa.array(counts[found], pa.int64()), pa.array(ids[component_roots(linked)[found]])],
                ["vec_id", "n_links", "root"],
            )

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id`` (unique, not null), ``embedding`` and ``label``;
    other columns are ignored. Returns one row for each vector: ``vec_id,
    n_links, component_id, kept``. Vectors without a label or a direction
    (null, zero, or with null or non-finite components) link with nothing, and
    vectors of different length are never compared.
    """
    coded = saved(coded_vectors(vectors), "coded-vectors")
    # Equal vectors first: one stands for any number of copies.
    first = coded.groupBy("copy_hash").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = saved(
        coded.select("vec_id", "copy_hash").join(first, "copy_hash").select("vec_id", "first_id", "copies"), "equal-vectors"
    )
    distinct = classes.where("vec_id = first_id").select("vec_id", "copies")
    width = TABLE_BITS // 8
    place = lambda t: F.struct(
        F.lit(t).alias("table"),
        F.xxhash64("label", "dims", F.lit(t), F.substring("code", t * width + 1, width)).alias("bucket"),
    )
    placed = coded.join(distinct, "vec_id").select(
        "vec_id", "copies", F.explode(F.array(*[place(t) for t in range(TABLES)])).alias("at")
    )
    placed = placed.select("vec_id", "copies", "at.*")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = in_block_pairs(placed.join(shared, "bucket"), "bucket", "vec_id", F.ceil(F.col("n") / BLOCK_VECTORS))
    full = parts.select("vec_id", "copies", "table", "part", "block", "inner").join(
        coded.select("vec_id", "vector", "code", "factor"), "vec_id"
    )
    found = saved(
        by_part(full).mapInArrow(_compare_buckets(threshold), "vec_id bigint, n_links bigint, root bigint"), "vector-links"
    )
    counts = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n_links").alias("other_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("component", "first_id", "vec_id")
    return (
        vectors.select("vec_id")
        .join(classes, "vec_id", "left")
        .join(counts, "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "vec_id",
            (F.coalesce("other_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("bigint").alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )


def run_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies over the whole embeddings table, at a cosine of 0.98."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))
