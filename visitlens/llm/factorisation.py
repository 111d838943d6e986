"""Quality scores of documents by a factorisation machine.

Features are hashed words, statistics of the text's structure, and its length
class. Every two features interact through the inner product of their short
factor vectors; the sum-of-squares identity gives all interactions of a
document in time linear in its features.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import as_bytes, documents, id_and_text, table, training_rows

WORD_SLOTS = 1 << 16
LENGTH_CLASSES = 24
RANK = 4
# By default, the model is fitted on at most so many labelled documents with at most so many features in all.
MAX_TRAINING_DOCUMENTS = 6000
MAX_TRAINING_FEATURES = 4_000_000

_SPACE = b" \t\n\r\x0b\x0c"
_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b".,;:!?'\"()-",
    b"#*$%&|<>{}[]\\/=_@^~+`",
    _SPACE,
]
STATISTICS = len(_CLASSES) + 7
SLOTS = WORD_SLOTS + LENGTH_CLASSES + STATISTICS


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's features; texts without words keep only their statistics."""
    words = text.split()
    counts = Counter(words)
    size, total = max(len(text), 1), max(len(words), 1)
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    statistics = [(len(text) - len(text.translate(None, kind))) / size for kind in _CLASSES]
    statistics += [
        1.0,
        min(size / total / 16, 2.0),
        len(counts) / total,
        max(counts.values(), default=0) / total,
        1 - len(set(lines)) / max(len(lines), 1),
        min(np.log1p(total / max(len(lines), 1)) / 5, 2.0),
        min(np.log1p(len(words)) / 8, 2.0),
    ]
    slots = np.fromiter((zlib.crc32(w) % WORD_SLOTS for w in counts), np.int32, len(counts))
    values = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
    values /= max(np.sqrt((values * values).sum()), 1e-6)
    length_class = WORD_SLOTS + min(int(np.log2(size)), LENGTH_CLASSES - 1)
    return (
        np.concatenate([slots, [length_class], np.arange(SLOTS - STATISTICS, SLOTS)]).astype(np.int32),
        np.concatenate([values, [0.5], statistics]).astype(np.float32),
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """Weights of single features and factor vectors of their interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1."""
        scaled = self.factors[slots] * values[:, None]
        sums = scaled.sum(axis=0)
        margin = self.bias + self.weights[slots] @ values + 0.5 * float(sums @ sums - (scaled * scaled).sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 12) -> FactorisationMachine:
    """Fit by AdaGrad on the log loss, both labels weighing the same in total.

    With rows of one label only, every document scores close to that label;
    without any row, 0.5.
    """
    draw = np.random.default_rng(7)
    weights, factors, bias = np.zeros(SLOTS), draw.normal(0, 0.02, (SLOTS, RANK)), 0.0
    share = labels.mean() if len(labels) else 0.5
    if not len(labels) or share in (0, 1):
        bias = 30 * (share - 0.5)
        return FactorisationMachine(float(bias), weights, np.zeros((SLOTS, RANK)))
    weight_of = {1: 0.5 / share, 0: 0.5 / (1 - share)}
    seen_w, seen_v, seen_b, rate, shrink = np.full(SLOTS, 1e-2), np.full((SLOTS, RANK), 1e-2), 1e-2, 0.1, 1e-4
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            slots, values = rows[i]
            own = factors[slots]
            scaled = own * values[:, None]
            sums = scaled.sum(axis=0)
            margin = bias + weights[slots] @ values + 0.5 * (sums @ sums - (scaled * scaled).sum())
            error = weight_of[int(labels[i])] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i])
            step_w = error * values + shrink * weights[slots]
            step_v = error * (values[:, None] * (sums - scaled)) + shrink * own
            seen_b += error * error
            seen_w[slots] += step_w * step_w
            seen_v[slots] += step_v * step_v
            bias -= rate * error / np.sqrt(seen_b)
            weights[slots] -= rate * step_w / np.sqrt(seen_w[slots])
            factors[slots] -= rate * step_v / np.sqrt(seen_v[slots])
    return FactorisationMachine(float(bias), weights.astype(np.float32), factors.astype(np.float32))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_features: int = MAX_TRAINING_FEATURES,
) -> FactorisationMachine:
    """Fit on the documents that ``labels`` (doc_id, label) marks 0 or 1; other labels are left out.

    At most ``max_documents`` take part, and no more than have
    ``max_features`` different words and statistics in all; both are chosen by
    a hash of their id. Labels and documents that share an id are paired each
    with each.
    """
    chosen = labels.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = id_and_text(docs).join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text) for text in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    batch.column("label").cast(pa.int32()),
                    pa.array([s.tobytes() for s, _ in found], pa.binary()),
                    pa.array([v.tobytes() for _, v in found], pa.binary()),
                ],
                ["doc_id", "label", "slots", "feature_values"],
            )

    schema = "doc_id bigint, label int, slots binary, feature_values binary"
    got = texts.select("doc_id", "text", "label").mapInArrow(prepare, schema)
    got = training_rows(got, max_features)
    rows = [
        (np.frombuffer(s, np.int32), np.frombuffer(v, np.float32))
        for s, v in zip(got.column("slots").to_pylist(), got.column("feature_values").to_pylist())
    ]
    return fit(rows, got.column("label").to_numpy().astype(float))


def scored(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id, score`` of every document; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(*features(text)) for text in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"]
            )

    return id_and_text(docs).mapInArrow(score, "doc_id bigint, score double")


def accepted(docs: DataFrame, model: FactorisationMachine, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(text).fill_null(""))
            good = [shared.value.score(*features(text)) >= threshold for text in texts]
            yield batch.filter(pa.array(good, pa.bool_()))

    # Arrow functions don't take columns of every name.
    numbered = docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])
    return numbered.mapInArrow(select, numbered.schema).toDF(*docs.columns)


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that never takes part in fitting."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, tables_dir: str) -> FactorisationMachine:
    """The model of labels.quality, fitted on documents that are not held out."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return train(documents(spark, tables_dir), labels.where(~held_out()))


def run_document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, and whether it reaches ``threshold``.

    Columns: doc_id, held_out, score, predicted.
    """
    result = scored(documents(spark, tables_dir), quality_model(spark, tables_dir))
    predicted = (F.col("score") >= threshold).cast("int")
    return result.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
