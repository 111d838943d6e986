"""Document rates that bring a collection to target weights of its domains.

A classifier fitted on a labelled table gives every document a probability for
each domain. Its tokens count toward all domains in that proportion. Rates of
zero or more, one for each document, are then fitted by projected gradient
descent so that the expected tokens of the domains meet the targets.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import as_bytes, documents, id_and_text, saved, table, training_rows

WORD_SLOTS = 1 << 16
# By default, the classifier is fitted on at most so many labelled documents with at most so many features in all.
MAX_TRAINING_DOCUMENTS = 6000
MAX_TRAINING_FEATURES = 4_000_000
MAX_STEPS = 60
TOLERANCE = 1e-3
# Share of all tokens that each domain should have.
TARGETS = {"clean": 0.94, "toxic": 0.02, "poor": 0.04}

log = logging.getLogger(__name__)

_MARKS = [b"#*$%&|<>", b"!?", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n", b"0123456789"]
SLOTS = WORD_SLOTS + len(_MARKS) + 2


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Slots and values of the distinct words and a few character shares; and the number of words."""
    words = text.split()
    different = set(words)
    slots = np.fromiter((zlib.crc32(w) & (WORD_SLOTS - 1) for w in different), np.int64, len(different))
    size = max(len(text), 1)
    shares = [(len(text) - len(text.translate(None, kind))) / size * 10 for kind in _MARKS]
    values = np.full(len(different) + len(_MARKS) + 2, 0.2, np.float32)
    values[len(different) :] = [*shares, len(different) / max(len(words), 1), 1.0]
    return np.concatenate([slots, np.arange(WORD_SLOTS, SLOTS)]), values, len(words)


def _posterior(weights: np.ndarray, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    margins = values @ weights[slots]
    odds = np.exp(margins - margins.max())
    return odds / odds.sum()


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: list[str],
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_features: int = MAX_TRAINING_FEATURES,
) -> np.ndarray:
    """Weights (slot by domain) of a softmax classifier for the ``domain`` column of ``labels`` (doc_id, domain).

    Labels outside ``domains`` are left out. Every labelled document weighs the
    same, so that probabilities add up to the domains' true sizes; without
    labelled documents all domains are equally likely. At most
    ``max_documents`` with ``max_features`` different words in all take part,
    chosen by a hash of their id.
    """
    chosen = labels.where(F.col("domain").isin(domains)).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = F.broadcast(chosen.limit(max_documents).select("doc_id", "domain"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_features(text) for text in as_bytes(batch.column("text"))]
            slots = pa.array([s.astype(np.int32).tobytes() for s, _, _ in found], pa.binary())
            values = pa.array([v.tobytes() for _, v, _ in found], pa.binary())
            columns = [batch.column("doc_id").cast(pa.int64()), batch.column("domain"), slots, values]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "domain", "slots", "feature_values"])

    schema = "doc_id bigint, domain string, slots binary, feature_values binary"
    got = training_rows(id_and_text(docs).join(chosen, "doc_id").mapInArrow(prepare, schema), max_features)
    truth = np.array([domains.index(d) for d in got.column("domain").to_pylist()], int)
    rows = [
        (np.frombuffer(s, np.int32), np.frombuffer(v, np.float32))
        for s, v in zip(got.column("slots").to_pylist(), got.column("feature_values").to_pylist())
    ]
    weights, seen = np.zeros((SLOTS, len(domains)), np.float32), np.full((SLOTS, len(domains)), 1e-2, np.float32)
    draw = np.random.default_rng(11)
    for _ in range(12):
        for i in draw.permutation(len(rows)):
            slots, values = rows[i]
            error = _posterior(weights, slots, values)
            error[truth[i]] -= 1
            step = np.outer(values, error) + 1e-4 * weights[slots]
            seen[slots] += step * step
            weights[slots] -= 0.1 * step / np.sqrt(seen[slots])
    return weights


def with_posteriors(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, tokens, posterior``: words of each whole text and its probability for each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, posteriors = [], []
            for text in as_bytes(batch.column("text")):
                slots, values, words = _features(text)
                tokens.append(words)
                posteriors.append(_posterior(shared.value, slots, values).astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(tokens, pa.int64()), pa.array(posteriors, pa.list_(pa.float64()))],
                ["doc_id", "tokens", "posterior"],
            )

    return id_and_text(docs).mapInArrow(classify, "doc_id bigint, tokens bigint, posterior array<double>")


def _rate(steps: list[list[float]]) -> Column:
    """The rate after the given steps; each moves a document along its posterior, never below zero."""
    if not steps:
        return F.lit(1.0)
    history = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    along = lambda step: F.aggregate(F.zip_with("posterior", step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(history, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - along(step)))


def fitted_rates(
    classified: DataFrame, targets: list[float], at_most: list[bool] | None = None, max_steps: int = MAX_STEPS
) -> Column:
    """Rates for which the expected tokens of each domain make up its share in ``targets``, the total unchanged.

    Least squares over the relative misses of the domains. Each step needs
    one sum for each domain over all documents. A domain without tokens cannot
    be met and does not move any rate. Where ``at_most`` is true, a domain that
    has less than its share keeps what it has, and the others fill the rest.
    Targets that are still missed by more than TOLERANCE of all tokens after
    ``max_steps`` are logged as a warning; ``expected_shares`` tells what the
    rates reach.
    """
    sums = lambda rate: [
        F.coalesce(F.sum(F.col("tokens") * rate * F.col("posterior")[k]), F.lit(0.0)) for k in range(len(targets))
    ]
    present = np.array(classified.agg(*sums(F.lit(1.0))).first(), float)
    shares = np.array(targets) / sum(targets)
    wanted = present.sum() * shares
    scarce = np.array(at_most or [False] * len(targets)) & (present < wanted)
    if scarce.any() and not scarce.all():
        wanted = np.where(scarce, present, (present.sum() - present[scarce].sum()) * shares / shares[~scarce].sum())
    steps: list[list[float]] = []
    reached = present
    while True:
        miss = np.where(present > 0, (reached - wanted) / np.maximum(present, 1e-9), 0.0)
        most = np.abs(reached - wanted)[present > 0].max(initial=0)
        if most <= TOLERANCE * present.sum():
            break
        if len(steps) >= max_steps:
            log.warning("after %s steps a domain still misses its target by %.2f %% of all tokens", max_steps, 100 * most / present.sum())
            break
        steps.append(miss.tolist())
        reached = np.array(classified.agg(*sums(_rate(steps))).first(), float)
    return _rate(steps)


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float], at_most: Collection[str] = ()) -> DataFrame:
    """Rate of every document for the domains and target weights in ``targets``.

    ``labels`` has ``doc_id, domain``. Returns ``doc_id, tokens, posterior``
    (in the order of ``targets``), ``rate``, and ``copies``: how often to take
    the document, which is the rate rounded up or down by a hash of doc_id so
    that expected totals hold. Texts without words have no tokens and keep
    whatever rate their posterior gives. For the domains in ``at_most`` the
    target is an upper bound: they are never repeated to reach it.
    """
    weights = fit_domains(docs, labels, list(targets))
    classified = saved(with_posteriors(docs, weights), "domain-posteriors")
    rated = classified.withColumn("rate", fitted_rates(classified, list(targets.values()), [d in at_most for d in targets]))
    part = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + part))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from the marks quality and toxic: clean, toxic, or poor."""
    domain = F.when(F.col("quality") == 0, "poor").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def run_document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of every document for the TARGETS of clean, toxic and poor text."""
    return mixed(documents(spark, tables_dir), label_domains(table(spark, tables_dir, "labels")), TARGETS)


def expected_shares(rated: DataFrame, domains: list[str]) -> dict[str, float]:
    """Share of expected tokens of each domain under the fitted rates."""
    sums = rated.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[k]) for k in range(len(domains))]).first()
    return dict(zip(domains, (np.array(sums, float) / max(sum(sums), 1e-9)).tolist()))

