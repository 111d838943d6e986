"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation gives two signature values, its smallest and its largest
hash, so a signature takes half the hash evaluations of plain MinHash. One
byte of each value is kept; some bytes make a band, the fewer the lower the
similarity asked for. Documents that share a band are compared by their
signatures, and whoever may reach the similarity then on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.components import connected_components
from visitlens.llm.groups import links_within_groups
from visitlens.llm.joins import join_with_hot_keys
from visitlens.llm.tables import as_bytes, documents, id_and_text, saved

SHINGLE_WORDS = 5
PERMUTATIONS = 128
# Chance, at most, that a pair exactly at the similarity shares no band.
MISSED_PAIRS = 5e-5
# Signatures estimate the similarity with a standard error of at most 0.025 near
# the usual thresholds; pairs are compared on full sets from this far below.
ESTIMATE_MARGIN = 0.1
# Members and shingles of a block: bounds the memory of a task that compares two blocks.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 1_000_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_hashes(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a text.

    A-Z count as lower case; a text with fewer words is one shingle, one
    without words has none.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(ids))
    rolled = np.zeros(len(ids) - width + 1, np.uint64)
    for k in range(width):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * _MULTIPLIER + ids[k : k + len(rolled)]
    rolled.sort()
    return rolled[np.r_[True, rolled[1:] != rolled[:-1]]]


@lru_cache(maxsize=4)
def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20_240_229)
    return (
        draw.integers(0, 2**32, (count, 1), dtype=np.uint32) | np.uint32(1),
        draw.integers(0, 2**32, (count, 1), dtype=np.uint32),
    )


def min_max_signature(shingles: np.ndarray, permutations: int = PERMUTATIONS) -> bytes:
    """Two bytes for each permutation: one of its smallest, one of its largest shingle hash."""
    a, b = _permutations(permutations)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = None, None
    for start in range(0, len(folded), 4096):
        hashed = folded[None, start : start + 4096] * a + b
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        lowest, highest = hashed.min(axis=1), hashed.max(axis=1)
        low = lowest if low is None else np.minimum(low, lowest)
        high = highest if high is None else np.maximum(high, highest)
    both = np.stack([low, high], axis=1).ravel()
    return ((both ^ (both >> np.uint32(8)) ^ (both >> np.uint32(16))) & np.uint32(255)).astype(np.uint8).tobytes()


def signatures(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, set_hash, signature`` of every document; hash and signature are null without words."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(text, width) for text in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([min_max_signature(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_hash", "signature"],
            )

    return id_and_text(docs).mapInArrow(
        of_batches, "doc_id bigint, n_shingles bigint, set_hash binary, signature binary"
    )


def near_duplicates(docs: DataFrame, similarity: float = 0.85, width: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets overlap by ``similarity`` (Jaccard) or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs``: the smallest doc_id reachable over links, and whether that is
    the document itself. Null, empty and blank texts have no shingles and are
    linked with nothing; documents with equal sets are always linked. Extra
    columns are ignored; doc_id must be unique and not null.
    """
    marked = saved(signatures(docs, width), "signatures")
    # Equal sets first: one representative stands for any number of copies.
    worded = marked.where("signature is not null").select("doc_id", "set_hash")
    first = worded.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    placed = join_with_hot_keys(worded, saved(first, "first-of-equal"), ["set_hash"], worded.count())
    classes = saved(placed.select("doc_id", "first_id"), "equal-sets")
    distinct = marked.join(classes.where("doc_id = first_id").select("doc_id"), "doc_id").select(
        "doc_id", "n_shingles", "signature"
    )
    distinct = saved(distinct, "distinct-sets")
    clusters = connected_components(_candidate_links(distinct, similarity))
    links = _confirmed_links(docs, distinct, clusters, similarity, width)
    groups = connected_components(links).select(F.col("node").alias("first_id"), F.col("component"))
    component = F.coalesce("component", "first_id", "doc_id")
    return (
        marked.select("doc_id", "n_shingles")
        .join(classes, "doc_id", "left")
        .join(groups, "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def band_bytes(similarity: float) -> int:
    """The widest band with which a pair at ``similarity`` is missed no more often than MISSED_PAIRS."""
    missed = lambda width: (1 - similarity**width) ** (2 * PERMUTATIONS // width)
    return max((w for w in range(1, 2 * PERMUTATIONS + 1) if missed(w) <= MISSED_PAIRS), default=1)


def _candidate_links(distinct: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join all documents which share a band and may reach the similarity."""
    width = band_bytes(similarity)
    bands = 2 * PERMUTATIONS // width
    band = lambda i: F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width))
    placed = distinct.select("doc_id", F.explode(F.array(*[band(i) for i in range(bands)])).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = placed.join(shared, "bucket").select(
        F.col("bucket").alias("grp"),
        "doc_id",
        F.lit(1 / BLOCK_DOCUMENTS).alias("weight"),
        "n",
        F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks"),
    )
    least = similarity - ESTIMATE_MARGIN

    def alike(found: pa.ChunkedArray) -> np.ndarray:
        values = np.frombuffer(b"".join(found.to_pylist()), np.uint8).reshape(len(found), -1)
        return np.stack([(values == one).mean(axis=1) for one in values]) >= least + (1 - least) / 256

    values = distinct.select("doc_id", F.col("signature").alias("value"))
    return links_within_groups(saved(members, "band-members"), values, alike)


def _confirmed_links(
    docs: DataFrame, distinct: DataFrame, clusters: DataFrame, similarity: float, width: int
) -> DataFrame:
    """Links that hold on full shingle sets, among the documents of each candidate cluster."""
    weight = F.greatest(F.lit(1 / BLOCK_DOCUMENTS), F.col("n_shingles") / BLOCK_SHINGLES)
    placed = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("grp"))
    placed = placed.join(distinct.select("doc_id", weight.alias("weight")), "doc_id")
    sizes = placed.groupBy("grp").agg(F.count("*").alias("n"), F.ceil(F.sum("weight")).alias("blocks"))
    members = placed.join(sizes.withColumn("blocks", F.least("blocks", "n")), "grp")

    def alike(texts: pa.ChunkedArray) -> np.ndarray:
        return similar_sets([shingle_hashes(text, width) for text in as_bytes(texts.combine_chunks())], similarity)

    values = id_and_text(docs).withColumnRenamed("text", "value")
    return links_within_groups(saved(members, "cluster-members"), values, alike)


def similar_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of which sorted hash sets have a Jaccard similarity of at least ``similarity``, exactly."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), np.float64)
    shared = counts[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    ranks = np.cumsum(np.r_[True, column[1:] != column[:-1]]) - 1 if len(column) else column
    width = 4096
    for start in range(0, int(ranks[-1]) + 1 if len(ranks) else 0, width):
        low, high = np.searchsorted(ranks, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[low:high], ranks[low:high] - start] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    least = Fraction(str(similarity))
    return least.denominator * common >= least.numerator * union


def run_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies over the whole documents table, at a similarity of 0.85."""
    return near_duplicates(documents(spark, tables_dir))
