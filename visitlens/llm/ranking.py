"""Ranked search for whole texts as queries, with posting lists in blocks of similar documents.

The documents that hold a term are grouped by what else they hold. For each
block the largest weight of every term is kept, so a query's sum over these
maxima is a bound that no document of the block exceeds. Only blocks whose
bound reaches the scores found so far are looked into; the ranking is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.llm.tables import as_bytes, documents, id_and_text, saved, table

BEST = 20
# Terms of the queries that are searched in one pass over the documents.
QUERY_TERMS = 16_384
# Weights (documents times terms) of the documents that a task indexes together.
_INDEXED = 8_000_000
_BLOCK_DOCUMENTS = 24
_DIRECTIONS = 16
# Weights are whole numbers: this, times the term's rarity, is what a term that fills a document approaches.
_FULL = 1_000_000_000

# Terms are runs of letters and digits of ASCII and of all other characters; A-Z count as lower case.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in order."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class Queries:
    """Some queries as counts of numbered terms; ``partners`` has, for each term, all terms of the queries that hold it."""

    ids: list[int]
    number_of: dict[bytes, int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]
    partners: list[np.ndarray]

    @classmethod
    def of(cls, items: list[tuple[int, list[bytes]]]) -> Queries:
        number_of = {term: i for i, term in enumerate(dict.fromkeys(term for _, terms in items for term in terms))}
        counted = [Counter(number_of[term] for term in terms) for _, terms in items]
        partners: list[set[int]] = [set() for _ in number_of]
        for counts in counted:
            for term in counts:
                partners[term].update(counts)
        return cls(
            [item for item, _ in items],
            number_of,
            [np.array(list(counts), np.int64) for counts in counted],
            [np.array(list(counts.values()), np.int64) for counts in counted],
            [np.array(sorted(terms), np.int64) for terms in partners],
        )


def in_passes(queries: DataFrame, id_col: str, limit: int = QUERY_TERMS) -> Iterator[Queries]:
    """All queries, in groups of at most ``limit`` terms (a longer query makes a group of its own).

    Only one group is held at a time. Rows that share an id are one query,
    with the terms of all its different texts.
    """
    rows = queries.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.where(F.col("id").isNotNull()).distinct().orderBy("id").toLocalIterator()
    held, size = [], 0
    for item, texts in groupby(rows, key=lambda row: row["id"]):
        terms = [term for row in texts for term in terms_of(row["text"].encode())]
        if held and size + len(terms) > limit:
            yield Queries.of(held)
            held, size = [], 0
        held.append((item, terms))
        size += len(terms)
    if held:
        yield Queries.of(held)


def postings(docs: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: length of every whole text, and how often it holds the queries' terms."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.number_of)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = shared.value
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in as_bytes(batch.column("text")):
                found = terms_of(text)
                held = Counter(map(number_of.get, found))
                held.pop(None, None)
                lengths.append(len(found))
                terms.append(list(held))
                counts.append(list(held.values()))
            numbers = [pa.array(column, pa.list_(pa.int32())) for column in (terms, counts)]
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()), *numbers]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    return id_and_text(docs).mapInArrow(count, "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>")


@dataclass
class BlockedIndex:
    """Posting lists over a bounded number of documents, each list built when a query first needs it."""

    doc_ids: np.ndarray
    weights: np.ndarray
    partners: list[np.ndarray]
    _lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Documents are alike if they point the same way; a few random directions keep that.
        directions = np.random.default_rng(3).normal(size=(self.weights.shape[1], _DIRECTIONS)).astype(np.float32)
        self._places = self.weights.astype(np.float32) @ directions
        self._places /= np.maximum(np.linalg.norm(self._places, axis=1, keepdims=True), 1e-9)
        self.largest = self.weights.max(axis=0, initial=0)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Members of the term's list side by side in blocks, the size of each block, and its largest weights of the partners."""
        if term not in self._lists:
            members = np.flatnonzero(self.weights[:, term])
            places = self._places[members]
            # Members spread over the list stand for the blocks; each document joins the one most like it.
            chosen = places[:: max(_BLOCK_DOCUMENTS, int(len(members) ** 0.5))]
            nearest = (places @ chosen.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            _, starts, sizes = np.unique(nearest[order], return_index=True, return_counts=True)
            members = members[order]
            largest = np.maximum.reduceat(self.weights[members[:, None], self.partners[term]], starts)
            self._lists[term] = members, sizes, largest
        return self._lists[term]


class Best:
    """The best documents of one query so far."""

    def __init__(self, size: int):
        self.size = size
        self.scores = self.doc_ids = np.empty(0, np.int64)

    @property
    def needed(self) -> int:
        """Documents with a lower score can't be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.needed
        if not good.any():
            return
        scores = np.concatenate([self.scores, scores[good]])
        doc_ids = np.concatenate([self.doc_ids, doc_ids[good]])
        order = np.lexsort((doc_ids, -scores))[: self.size]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def search(index: BlockedIndex, terms: np.ndarray, counts: np.ndarray, best: Best) -> None:
    """Add to ``best`` the documents of the index that belong there."""
    bounds = index.largest[terms] * counts
    order = np.argsort(-bounds, kind="stable")
    # What the lists from each one on can give a document that stands in none of the lists before.
    rest = np.cumsum(bounds[order][::-1])[::-1]
    seen = np.zeros(len(index.doc_ids), bool)
    for left, at in zip(rest, order):
        if left < best.needed:
            break
        term = int(terms[at])
        members, sizes, largest = index.blocks(term)
        reached = largest[:, np.searchsorted(index.partners[term], terms)] @ counts >= best.needed
        found = members[np.repeat(reached, sizes)]
        found = found[~seen[found]]
        seen[found] = True
        best.add(index.doc_ids[found], index.weights[found[:, None], terms] @ counts)


def _indexes(
    batches: Iterator[pa.RecordBatch], queries: Queries, rarity: np.ndarray, documents: int, all_terms: int
) -> Iterator[BlockedIndex]:
    """Indexes over the documents of a task, one at a time."""
    size = max(_INDEXED // max(len(rarity), 1), 1)
    for whole in batches:
        for start in range(0, whole.num_rows, size):
            batch = whole.slice(start, size)
            terms, counts = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            lengths = batch.column("n_terms").to_pylist()
            longer = np.array([75 + 25 * n * documents // all_terms for n in lengths], np.int64)
            row = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
            weights = np.zeros((batch.num_rows, len(rarity)), np.int64)
            weights[row, terms] = rarity[terms] * (_FULL * counts // (1000 * counts + 12 * longer[row]))
            yield BlockedIndex(batch.column("doc_id").to_numpy(), weights, queries.partners)


def _ranked_pass(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    held = saved(postings(docs, queries), "postings")
    count, all_terms = held.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = held.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    rarity = np.zeros(len(queries.number_of), np.int64)
    for term, n in holding:
        rarity[term] = floor(1000 * log((2 * count + 2) / (2 * n + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((queries, rarity))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rarity = shared.value
        tops = [Best(best) for _ in queries.ids]
        for index in _indexes(batches, queries, rarity, count, all_terms):
            for terms, counts, top in zip(queries.terms, queries.counts, tops):
                search(index, terms, counts, top)
        for item, top in zip(queries.ids, tops):
            columns = [np.full(len(top.scores), item), top.doc_ids, top.scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "doc_id", "score"])

    found = held.where(F.size("terms") > 0).mapInArrow(rank, "id bigint, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= best)


def ranked(docs: DataFrame, queries: DataFrame, id_col: str = "item_id", best: int = BEST) -> DataFrame:
    """``id_col, rank, doc_id, score``: the ``best`` documents for the text of each query, ties by smaller doc_id.

    A document's score adds, for each term of the query with its repeats, the
    term's rarity times how much of the document it makes up. Documents that
    share no term with a query are not listed for it, so queries without terms
    (null, empty) have no rows, nor have any where ``docs`` is empty. Queries
    with a null id are left out. Rows of ``docs`` that share a doc_id are
    ranked each on its own; doc_id must not be null.

    Each pass reads the documents once and searches for a bounded number of
    terms, so the number of passes grows with the queries alone.
    """
    columns = [F.col("id").alias(id_col), F.col("rank").cast("int").alias("rank"), "doc_id", "score"]
    result = docs.sparkSession.createDataFrame([], f"{id_col} bigint, rank int, doc_id bigint, score bigint")
    for part in in_passes(queries, id_col):
        if part.number_of:
            result = result.union(_ranked_pass(docs, part, best).select(*columns))
    return result


def run_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each benchmark item, over the whole documents table."""
    return ranked(documents(spark, tables_dir), table(spark, tables_dir, "benchmark"))
