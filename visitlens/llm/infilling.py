"""Fill-in-the-middle training texts: prefix, suffix and middle of a document in a new order.

A text is cut between words. Its words are counted over chunks whose borders
a rolling hash of the content sets, so passages that texts share fall into
equal chunks. What a chunk adds to the count and how it begins and ends is
kept under its content; sums over these summaries tell in which chunk a cut
lies, and only that chunk is searched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import as_bytes, documents, id_and_text

MARKERS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
# Percent of the texts that are reordered, and percent of those with the suffix first.
REORDERED = 50
SUFFIX_FIRST = 80
SEED = 42

# A chunk ends where the hash of the last 16 bytes starts with so many zero bits: after 256 bytes on average.
_BORDER_BITS = 8
_HASH_BYTES = 16
_SLICE = 1 << 20
# Bytes of chunks that a worker remembers.
_REMEMBERED = 32 << 20
_SPACE = b"\\x20\\x09-\\x0D"
_INNER_BYTES = bytes(range(0x80, 0xC0))
_HASH_OF = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)


class Summary(NamedTuple):
    """Characters and words of a chunk, and whether it begins and ends inside a word."""

    characters: int
    words: int
    opens: bool
    closes: bool


def chunk_borders(text: bytes) -> list[int]:
    """Ends of the text's chunks; the last one is its length."""
    borders: list[int] = []
    for start in range(0, len(text), _SLICE):
        first = max(start - _HASH_BYTES, 0)
        values = _HASH_OF[np.frombuffer(text, np.uint8, min(start + _SLICE, len(text)) - first, first)]
        power, width = 0x9E3779B1, 1
        while width < _HASH_BYTES:
            values = values[width:] + values[:-width] * np.uint32(power)
            power, width = power * power & 0xFFFFFFFF, width * 2
        ends = values >> np.uint32(32 - _BORDER_BITS) == 0
        # In a run of equal bytes every place would be a border; only its first one is.
        borders += (np.flatnonzero(ends[1:] & ~ends[:-1]) + first + _HASH_BYTES + 1).tolist()
    if not borders or borders[-1] != len(text):
        borders.append(len(text))
    return borders


class WordPlaces:
    """Counts words and finds their ends, with chunk summaries remembered from text to text."""

    def __init__(self) -> None:
        self._known: dict[bytes, Summary] = {}
        self._size = 0

    def _summary(self, chunk: bytes) -> Summary:
        found = self._known.get(chunk)
        if found is None:
            inside = [bool(end.split()) for end in (chunk[:1], chunk[-1:])]
            found = Summary(len(chunk.translate(None, _INNER_BYTES)), len(chunk.split()), *inside)
            if self._size > _REMEMBERED:
                self._known.clear()
                self._size = 0
            self._known[chunk] = found
            self._size += len(chunk)
        return found

    def chunks(self, text: bytes) -> list[tuple[int, Summary]]:
        """Start and summary of every chunk."""
        start, result = 0, []
        for end in chunk_borders(text) if text else []:
            result.append((start, self._summary(text[start:end])))
            start = end
        return result

    @staticmethod
    def units(chunks: list[tuple[int, Summary]]) -> int:
        """Words with the white space before them, and one more for white space at the end."""
        words, inside = 0, False
        for _, chunk in chunks:
            words += chunk.words - (inside and chunk.opens)
            inside = chunk.closes
        return words + bool(chunks and not inside)

    @staticmethod
    def end_of(text: bytes, chunks: list[tuple[int, Summary]], unit: int) -> tuple[int, int]:
        """Bytes and characters up to the end of the ``unit``-th one (from 1)."""
        if not unit:
            return 0, 0
        words, characters, inside = 0, 0, False
        for start, chunk in chunks:
            joined = inside and chunk.opens
            if words + chunk.words - joined >= unit:
                end = _words(unit - words + joined).match(text, start).end()
                return end, characters + len(text[start:end].translate(None, _INNER_BYTES))
            words, characters, inside = words + chunk.words - joined, characters + chunk.characters, chunk.closes
        return len(text), characters


@lru_cache(maxsize=4096)
def _words(count: int) -> re.Pattern[bytes]:
    return re.compile(b"(?:[" + _SPACE + b"]*+[^" + _SPACE + b"]++){%d}" % count)


@lru_cache(maxsize=1)
def _places() -> WordPlaces:
    return WordPlaces()


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four whole numbers that follow from the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def infilling_texts(
    docs: DataFrame, reordered: int = REORDERED, suffix_first: int = SUFFIX_FIRST, seed: int = SEED
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every whole text.

    Form ``psm`` gives prefix, suffix, middle, ``spm`` suffix, prefix, middle,
    each after its marker; ``plain`` leaves the text as it is, with null
    lengths. Empty and null texts, and those that hold a marker already, are
    plain. ``n`` counts the units between which a text may be cut. Everything
    follows from the seed and doc_id; rows that share an id are cut at the
    same draws.
    """
    prefix_mark, suffix_mark, middle_mark = (MARKERS[k].encode() for k in ("prefix", "suffix", "middle"))

    def one(doc_id: int | None, text: bytes) -> tuple:
        places = _places()
        chunks = places.chunks(text)
        n = places.units(chunks)
        first, second, chance, order = _draws(doc_id, seed)
        if not text or chance % 100 >= reordered or any(mark in text for mark in (prefix_mark, suffix_mark, middle_mark)):
            return n, "plain", None, None, text
        low, high = sorted((first % (n + 1), second % (n + 1)))
        (start, before), (end, until) = places.end_of(text, chunks, low), places.end_of(text, chunks, high)
        prefix, middle, suffix = prefix_mark + text[:start], middle_mark + text[start:end], suffix_mark + text[end:]
        if order % 100 < suffix_first:
            return n, "spm", before, until - before, suffix + prefix + middle
        return n, "psm", before, until - before, prefix + suffix + middle

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = batch.column("doc_id").cast(pa.int64())
                made = [one(*row) for row in zip(ids.to_pylist(), as_bytes(batch.column("text")))]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*made), types)]
                yield pa.RecordBatch.from_arrays([ids, *columns[:-1], columns[-1].cast(pa.string())], names)

    schema = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return id_and_text(docs).mapInArrow(transform, schema)


def restored(form: Column, output: Column) -> Column:
    """The original text, put together again from a training text and its form."""
    parts = F.split(output, "|".join(MARKERS.values()), -1)
    part = lambda i: F.get(parts, i)
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


def run_infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as an infilling text, told by hashes of the new text and of the one restored from it."""
    texts = infilling_texts(documents(spark, tables_dir))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
