"""Personal identifiers in text, and those that only their surroundings give away.

Known shapes (email, ip, card, phone) are the seeds. The two words before a
seed are a pattern; patterns and the identifier-like strings they precede
form a graph whose scores are passed back and forth: a pattern is as good as
the share of its occurrences that precede trusted identifiers, an identifier
as good as its patterns. Identifiers found so lead to further patterns, until
no pattern is added. What trusted patterns precede is then reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import as_bytes, documents, id_and_text, saved

KINDS = ["email", "ip", "card", "phone"]
# The search ends after so many rounds in a row that add no pattern; scores still rise in them.
ROUNDS = 3
# A pattern needs so many different identifiers, and so large a share of trusted ones among all words it precedes.
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.6
# Slots of the filter that picks possible patterns out of all word pairs; its size does not depend on the input.
FILTER_SLOTS = 1 << 22

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Strings that could be identifiers of a shape not known: at least five characters with three digits, or with an @.
_LIKE = re.compile(
    r"(?<![^\s\"'(<\[:=,;])(?=\S{0,62}?(?:@|[0-9][^\s0-9]{0,62}+[0-9][^\s0-9]{0,62}+[0-9]))"
    r"[A-Za-z0-9@][A-Za-z0-9@._/+-]{3,62}[A-Za-z0-9](?![^\s\"')>\].,;:!?])"
)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MIX = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in reversed(digits)]
    return (sum(doubled[::2]) + sum(sum(divmod(2 * d, 10)) for d in doubled[1::2])) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind number, start, end) of the known shapes, leftmost and without overlap inside a kind."""
    spans, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            spans.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((3, m.start(), m.end()))
    return spans


def _pattern(text: str, start: int) -> int | None:
    """Hash of the two words before the word at ``start``; none at the beginning or after very long words."""
    before = text[max(0, start - 130) : start]
    words = before.encode().translate(_LOWER).split()
    if before and before[-1] not in " \t\n\r\x0b\x0c":
        words = words[:-1]
    if len(words) < 2 or len(words) == 2 and start > 130:
        return None
    first, second = (xxhash.xxh3_64_intdigest(w) for w in words[-2:])
    return _signed((first * _MIX + second) & _MASK)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _found(text: str) -> list[dict]:
    """Known spans and identifier-like strings of a text; kind -1 for the latter."""
    spans = known_spans(text)
    taken = sorted((start, end) for _, start, end in spans)
    result = [(kind, start, end) for kind, start, end in spans]
    at = 0
    for m in _LIKE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if not any(start < m.end() and end > m.start() for start, end in taken[at : at + 4]):
            result.append((-1, m.start(), m.end()))
    return [
        {"kind": k, "start": s, "end": e, "pattern": _pattern(text, s), "value": _signed(xxhash.xxh3_64_intdigest(text[s:e].lower()))}
        for k, s, e in result
    ]


_FOUND = pa.list_(
    pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.int64()), ("value", pa.int64())])
)


def _scan(docs: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_found(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(found, _FOUND)], ["doc_id", "found"]
            )

    kind = "array<struct<kind:int,start:bigint,end:bigint,pattern:bigint,value:bigint>>"
    return id_and_text(docs).mapInArrow(scan, f"doc_id bigint, found {kind}")


def _occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each pattern precedes any word: ``pattern, occurrences``."""
    slots = patterns.select(F.pmod("pattern", F.lit(FILTER_SLOTS)).alias("slot")).distinct().toArrow()
    wanted = np.zeros(FILTER_SLOTS, bool)
    wanted[slots.column("slot").to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_slots = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            seen = []
            for text in as_bytes(batch.column("text")):
                words = text.translate(_LOWER).split()
                if len(words) > 2:
                    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words[:-1]), np.uint64, len(words) - 1)
                    pairs = ids[:-1] * np.uint64(_MIX) + ids[1:]
                    seen.append(pairs[open_slots[pairs & np.uint64(FILTER_SLOTS - 1)]])
            pairs, counts = np.unique(np.concatenate(seen or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pattern", "n"])

    found = id_and_text(docs).mapInArrow(count, "pattern bigint, n bigint")
    return found.groupBy("pattern").agg(F.sum("n").alias("occurrences")).join(patterns.select("pattern").distinct(), "pattern")


def trusted_patterns(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Patterns that pass the scoring: ``pattern, found_kind``.

    ``spans`` has one row for each seed (kind 0 or more) and each
    identifier-like string (kind -1), with its pattern and value.
    """
    edges = spans.where("pattern is not null").groupBy("pattern", "value", "kind").agg(F.count("*").alias("n"))
    edges = saved(edges, "pattern-graph")
    known = edges.where("kind >= 0").select("value", F.col("kind").alias("of_kind"), F.lit(1.0).alias("trust")).distinct()
    trust, usual, trusted, settled = known, None, 0, 0
    while settled < ROUNDS:
        weight = F.sum(F.col("n") * F.col("trust")).alias("weight")
        kept = edges.join(trust, "value").groupBy("pattern", "of_kind").agg(weight, F.count("*").alias("values"))
        kept = saved(kept, "pattern-weights")
        new = kept.where(F.col("values") >= MIN_SEEDS).select("pattern").distinct()
        new = saved(new if usual is None else new.join(usual, "pattern", "left_anti"), "patterns")
        if usual is None or not new.isEmpty():
            counts = saved(_occurrences(docs, new), "pattern-counts")
            usual = counts if usual is None else usual.union(counts)
        confidence = F.col("weight") / (F.col("occurrences") + 1)
        patterns = kept.join(usual, "pattern").select("pattern", "of_kind", confidence.alias("confidence"))
        patterns = saved(patterns.where(F.col("confidence") >= MIN_CONFIDENCE), "pattern-scores")
        before, trusted = trusted, patterns.count()
        if not trusted:
            break
        settled = 0 if trusted > before else settled + 1
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-6)))))
        reached = edges.where("kind < 0").select("pattern", "value").distinct().join(patterns, "pattern")
        trust = known.union(reached.groupBy("value", "of_kind").agg((1 - doubt).alias("trust")))
        trust = trust.groupBy("value", "of_kind").agg(F.max("trust").alias("trust"))
    best = F.max(F.struct("confidence", -F.col("of_kind"))).alias("best")
    return patterns.groupBy("pattern").agg(best).select("pattern", (-F.col("best.col2")).cast("int").alias("found_kind"))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of spans in order of kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    tell = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), tell), ",")


def personal_identifiers(docs: DataFrame) -> DataFrame:
    """Find identifiers in every whole text.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone`` (known shapes only),
    ``base_sha256`` (hash of the known spans written as ``kind:start:end``),
    ``spans`` (the same text with the spans that patterns add) and
    ``n_found`` (how many those are). Null texts count as empty, which gives
    zeros and empty spans; offsets are code points, ends exclusive.
    """
    scanned = saved(_scan(docs), "identifier-spans")
    spans = scanned.select("doc_id", F.inline("found"))
    more = spans.where("kind < 0").join(trusted_patterns(docs, spans), "pattern")
    more = more.groupBy("doc_id").agg(
        F.collect_list(F.struct(F.col("found_kind").alias("kind"), "start", "end")).alias("more")
    )
    known = F.transform(F.filter("found", lambda s: s["kind"] >= 0), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    result = scanned.select("doc_id", known.cast("array<struct<kind:int,start:bigint,end:bigint>>").alias("known"))
    result = result.join(more, "doc_id", "left").withColumn("more", F.coalesce("more", none))
    count = lambda k: F.size(F.filter("known", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{KINDS[k]}")
    return result.select(
        "doc_id",
        *map(count, range(len(KINDS))),
        F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
        _joined(F.concat("known", "more")).alias("spans"),
        F.size("more").cast("bigint").alias("n_found"),
    )


def run_personal_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal identifiers in every document."""
    return personal_identifiers(documents(spark, tables_dir))
