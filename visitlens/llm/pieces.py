"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over the vocabulary reports every piece that ends
at a position; a single pass keeps the best way to reach each position. For
merge-based (BPE) vocabularies a piece may only follow one that the merges
would leave apart from it, which makes the ids those of the merge rules; for
unigram vocabularies the pieces' log probabilities decide.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import documents, id_and_text

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_CACHED_CHUNKS = 400_000
# Text that shows whether a model changes more than spaces before it looks for pieces.
_SAMPLE = "  a  b ﬁ Ａ\xa0c\t é é\u200b\r\n "
# Length and id of a character that no piece covers.
_ALONE = (1, -1)
_UNKNOWN_COST = 1e6


class PieceCodec:
    """Encodes and decodes with the pieces of one SentencePiece model file."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        # The model's own rules: Unicode forms, white space, and whether a space is put in front.
        self._normalised = source.normalize
        self._plain = source.normalize(_SAMPLE) == SPACE + _SAMPLE.replace(" ", SPACE)
        self._prefix = len(source.normalize("a")) - 1
        plain = [i for i in ids if not (source.is_control(i) or source.is_byte(i) or source.is_unknown(i) or source.is_unused(i))]
        self.unknown = source.unk_id()
        self.text_of = {i: source.id_to_piece(i) for i in plain}
        self.id_of = {text: i for i, text in self.text_of.items()}
        self.score = {i: source.get_score(i) for i in plain}
        self.byte_ids = {int(source.id_to_piece(i)[3:5], 16): i for i in ids if source.is_byte(i)}
        self.bytes_of = {i: text.replace(SPACE, " ").encode() for i, text in self.text_of.items()}
        self.bytes_of |= {i: bytes((b,)) for b, i in self.byte_ids.items()}
        # Merge-based models store the order of the merges, which are whole numbers, in place of log probabilities.
        self.merges = all(score == int(score) for score in self.score.values())
        self._apart: dict[int, bool] = {}
        # The pieces that stood at a piece's left and right edge while it was merged, each with the merge that ended it.
        self._left_edges: dict[str, list[tuple[str, float]]] = {}
        self._right_edges: dict[str, list[tuple[str, float]]] = {}
        self.automaton = ahocorasick.Automaton()
        for text, i in sorted(self.id_of.items(), key=lambda item: len(item[0])):
            if not self.merges or self._add_edges(text):
                self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        crossing = any(SPACE in text.lstrip(SPACE) for text in self.id_of)
        self.chunks = None if crossing else re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self._known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        """Ids of a text. An empty text has none."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE) if self._plain else self._normalised(text)
        if self.chunks is None:
            return self._best(marked)
        result, known = [], self._known
        for chunk in self.chunks.findall(marked):
            ids = known.get(chunk)
            if ids is None:
                if len(known) >= _CACHED_CHUNKS:
                    known.clear()
                ids = self._best(chunk)
                if len(chunk) < 64:
                    known[chunk] = ids
            result += ids
        return result

    def decode(self, ids: list[int]) -> str:
        """The text of ids, with bytes put together to characters; as the model's rules left it."""
        bytes_of = self.bytes_of
        return b"".join([bytes_of.get(i, b"\xef\xbf\xbd") for i in ids]).decode("utf-8", "replace")[self._prefix :]

    def _best(self, chunk: str) -> list[int]:
        """Single pass over the chunk: at each position, the last piece of the best way there."""
        last = self._last_by_merges(chunk) if self.merges else self._last_by_score(chunk)
        result, at = [], len(chunk)
        while at > 0:
            length, piece = last[at]
            if piece >= 0:
                result.append(piece)
            elif self.byte_ids:
                result += [self.byte_ids[b] for b in reversed(chunk[at - 1].encode())]
            else:
                result.append(self.unknown)
            at -= length
        return result[::-1]

    def _last_by_merges(self, chunk: str) -> list[tuple[int, int]]:
        """Merges leave exactly one way to reach a position; characters outside the vocabulary stand alone."""
        last = [_ALONE] * (len(chunk) + 1)
        known, stay_apart = self._apart, self._stay_apart
        for end, found in self.automaton.iter(chunk):
            end += 1
            if last[end] is _ALONE:
                length, piece = found
                left = last[end - length][1]
                if left >= 0:
                    apart = known.get(left << 32 | piece)
                    if not (stay_apart(left, piece) if apart is None else apart):
                        continue
                last[end] = found
        return last

    def _last_by_score(self, chunk: str) -> list[tuple[int, int]]:
        """Relax the best total log probability; a character outside the vocabulary costs more than any piece."""
        last, best, settled = [_ALONE] * (len(chunk) + 1), [0.0] + [float("-inf")] * len(chunk), 0
        score = self.score
        for end, found in self.automaton.iter(chunk):
            for at in range(settled + 1, end + 1):
                if last[at] is _ALONE:
                    best[at] = best[at - 1] - _UNKNOWN_COST
            settled = max(settled, end)
            total = best[end + 1 - found[0]] + score[found[1]]
            if total > best[end + 1]:
                best[end + 1], last[end + 1] = total, found
        return last

    def _add_edges(self, text: str) -> bool:
        """Record how the merges make ``text``; false if they never do."""
        if len(text) == 1:
            self._left_edges[text] = self._right_edges[text] = [(text, float("inf"))]
            return True
        symbols = list(text)
        while len(symbols) > 2:
            ranks = [self._rank("".join(pair)) for pair in zip(symbols, symbols[1:])]
            k = ranks.index(min(ranks))
            if ranks[k] == float("inf"):
                return False
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
        left, right = symbols
        if left not in self._left_edges or right not in self._right_edges:
            return False
        rank, whole = self._rank(text), (text, float("inf"))
        self._left_edges[text] = [*self._left_edges[left][:-1], (left, rank), whole]
        self._right_edges[text] = [*self._right_edges[right][:-1], (right, rank), whole]
        return True

    def _rank(self, text: str) -> float:
        """Position of the merge that makes ``text``; infinite if there is none."""
        i = self.id_of.get(text)
        return float("inf") if i is None else -self.score[i]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge reaches across the border when ``right`` follows ``left``.

        Merges happen in order of rank, leftmost first. Follow the two pieces
        at the border as they grow: they stay apart if one of them always
        grows before the two could be merged.
        """
        if len(self._apart) > 1_000_000:
            self._apart.clear()
        ends, starts = self._right_edges[self.text_of[left]], self._left_edges[self.text_of[right]]
        i = j = 0
        while True:
            (a, a_grows), (b, b_grows) = ends[i], starts[j]
            across = self._rank(a + b)
            if across < a_grows and across <= b_grows and across < float("inf"):
                known = False
                break
            if a_grows == b_grows == float("inf"):
                known = True
                break
            if a_grows <= b_grows:
                i += 1
            else:
                j += 1
        self._apart[left << 32 | right] = known
        return known


@lru_cache(maxsize=2)
def _codec(name: str) -> PieceCodec:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceCodec(file.read())


def _shipped(spark: SparkSession, model_path: str) -> str:
    """Send the model file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, lossless``: the ids of every whole text, and whether they decode to it again.

    Null and empty texts have no ids and are lossless.
    """
    name = _shipped(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start in range(0, len(texts), 500):
                part = texts[start : start + 500]
                ids = [codec.encode(text) for text in part]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, 500).cast(pa.int64()),
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([codec.decode(i) == text for i, text in zip(ids, part)], pa.bool_()),
                    ],
                    ["doc_id", "piece_ids", "n_pieces", "lossless"],
                )

    return id_and_text(docs).mapInArrow(
        encode, "doc_id bigint, piece_ids array<int>, n_pieces bigint, lossless boolean"
    )


def decoded(encodings: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, piece_ids``; null ids give an empty text."""
    name = _shipped(encodings.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            texts = [codec.decode(ids or []) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"]
            )

    return encodings.select("doc_id", F.col("piece_ids")).mapInArrow(decode, "doc_id bigint, text string")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def run_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return encoded(documents(spark, tables_dir), default_model())
