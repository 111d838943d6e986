"""Readable quality rules learned from labelled text statistics.

Sequential covering: each rule is a conjunction of thresholds, grown on one
part of the labelled documents, pruned on the rest, and kept only if it is
precise there; the documents it covers leave the pool before the next rule is
grown. The result is an ordered list that becomes one Spark CASE expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import as_bytes, documents, id_and_text, table

WINDOW_WORDS = 8
# Rules are learned from at most so many labelled documents.
MAX_TRAINING_DOCUMENTS = 50_000
MIN_PRECISION = 0.95
MIN_COVERED = 3

_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbol_share", "upper_share", "digit_share", "mark_share", "distinct_word_share", "repeat_share", "mean_word"]


def text_statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The COUNTS and SHARES of one text. Words end at ASCII white space only."""
    words = text.split()
    n = len(words)
    lines, seen, repeated_lines = text.split(b"\n"), set(), 0
    for line in lines:
        if line.strip(_SPACE):
            repeated_lines += line in seen
            seen.add(line)
    inside = text.translate(None, _SPACE)
    chars = len(inside.decode("utf-8", "replace"))
    size = max(len(inside), 1)
    share = lambda kind: (len(inside) - len(inside.translate(None, kind))) / size
    symbols = len(inside) - len(inside.translate(None, _SYMBOLS))
    repeats = _repeated_words(words)
    counts = [n, chars, symbols, repeated_lines, repeats]
    shares = [
        symbols / size,
        share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        share(b"0123456789"),
        share(b"!?.,;:"),
        len(set(words)) / max(n, 1),
        repeats / max(n, 1),
        chars / max(n, 1),
    ]
    return counts, shares


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in an 8-word window found at least twice in the text."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW_WORDS):
        windows = (windows ^ (windows >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + ids[k : k + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + WINDOW_WORDS] -= 1
    return int((np.cumsum(change) > 0).sum())


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the COUNTS and SHARES of every whole text; null texts count as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(text) for text in as_bytes(batch.column("text"))]
            counts = np.array([c for c, _ in found], np.int64).reshape(len(found), len(COUNTS))
            shares = np.array([s for _, s in found], np.float64).reshape(len(found), len(SHARES))
            columns = [batch.column("doc_id").cast(pa.int64()), *map(pa.array, counts.T.copy()), *map(pa.array, shares.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, *SHARES])

    kinds = [f"{c} bigint" for c in COUNTS] + [f"{s} double" for s in SHARES]
    return id_and_text(docs).mapInArrow(measure, ", ".join(["doc_id bigint", *kinds]))


@dataclass(frozen=True)
class Condition:
    """``column <= limit``, or ``column > limit`` if ``above``."""

    column: str
    above: bool
    limit: float

    def expression(self) -> Column:
        return F.col(self.column) > self.limit if self.above else F.col(self.column) <= self.limit

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values > self.limit if self.above else values <= self.limit


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a document that meets all conditions of one is rejected, one that meets none is kept."""

    rules: list[list[Condition]]

    def keeps(self) -> Column:
        """The rules as one conditional expression over the statistics columns."""
        result = None
        for rule in self.rules:
            met = F.lit(True)
            for condition in rule:
                met = met & condition.expression()
            result = F.when(met, F.lit(False)) if result is None else result.when(met, F.lit(False))
        return F.lit(True) if result is None else result.otherwise(F.lit(True))

    def __str__(self) -> str:
        tell = lambda c: f"{c.column} {'>' if c.above else '<='} {c.limit:.4g}"
        return "\n".join("reject if " + " and ".join(map(tell, rule)) for rule in self.rules) or "keep all"


def learn(values: dict[str, np.ndarray], rejected: np.ndarray, max_rules: int = 12) -> DecisionList:
    """Learn rules for the rows marked ``rejected`` from named statistics; ties go to the earlier column."""
    grow = np.arange(len(rejected)) % 3 != 0
    open_rows, rules = np.ones(len(rejected), bool), []
    while len(rules) < max_rules and (open_rows & grow & rejected).sum() >= MIN_COVERED:
        rule = _pruned(_grown(values, rejected, open_rows & grow), values, rejected, open_rows & ~grow)
        covered = _covered(rule, values, open_rows)
        if not rule or covered.sum() < MIN_COVERED or rejected[covered].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        open_rows &= ~covered
    return DecisionList(rules)


def _covered(rule: list[Condition], values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    covered = rows.copy()
    for condition in rule:
        covered &= condition.holds(values[condition.column])
    return covered


def _grown(values: dict[str, np.ndarray], rejected: np.ndarray, rows: np.ndarray) -> list[Condition]:
    """Add the condition with the largest information gain until only rejected rows are covered."""
    rule: list[Condition] = []
    while len(rule) < 4 and (~rejected[rows]).any():
        best, best_gain = None, 1e-9
        hits = rejected[rows].sum()
        before = np.log2(hits / rows.sum())
        for column, all_values in values.items():
            order = np.argsort(all_values[rows], kind="stable")
            sorted_values, marks = all_values[rows][order], rejected[rows][order]
            cuts = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
            low_hits, low_rows = np.cumsum(marks)[cuts], cuts + 1
            for above, good, size in ((False, low_hits, low_rows), (True, hits - low_hits, len(marks) - low_rows)):
                gains = np.where(good > 0, good * (np.log2(np.maximum(good, 1) / np.maximum(size, 1)) - before), 0)
                if len(gains) and gains.max() > best_gain:
                    at = cuts[gains.argmax()]
                    best_gain = gains.max()
                    best = Condition(column, above, float((sorted_values[at] + sorted_values[at + 1]) / 2))
        if best is None:
            break
        rule.append(best)
        rows = rows & best.holds(values[best.column])
    return rule


def _pruned(
    rule: list[Condition], values: dict[str, np.ndarray], rejected: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    """The beginning of the rule that does best on rows it was not grown on."""

    def worth(length: int) -> float:
        covered = _covered(rule[:length], values, rows)
        good = rejected[covered].sum()
        return (2 * good - covered.sum()) / max(covered.sum(), 1)

    return rule[: max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))] if rule else rule


def learned_rules(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> DecisionList:
    """Rules for documents that ``labels`` (doc_id, quality) marks 0, from a bounded choice by hash of their id."""
    chosen = labels.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    chosen = F.broadcast(chosen.select("doc_id", "quality"))
    measured = statistics(docs.join(chosen.select("doc_id"), "doc_id")).join(chosen, "doc_id")
    got = measured.select(*COUNTS, *SHARES, "quality", "doc_id").toArrow().sort_by("doc_id")
    columns = {name: got.column(name).to_numpy().astype(float) for name in [*SHARES, *COUNTS]}
    return learn(columns, got.column("quality").to_numpy() == 0)


def judged(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """All statistics, whether the fixed floor fails (under 20 words, or over 30 % repeated words), and the verdict."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return statistics(docs).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & rules.keeps()).alias("kept"), *SHARES
    )


def run_document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from labels.quality."""
    docs = documents(spark, tables_dir)
    return judged(docs, learned_rules(docs, table(spark, tables_dir, "labels").select("doc_id", "quality")))
