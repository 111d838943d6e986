"""Byte-level BPE encoding and decoding of whole texts, from a file of ranked tokens.

The words of many documents are encoded together, each different one once. An
inverted index knows for each merge the places in all these words where it
applies; merges are replayed in order of rank, and each one looks only at the
neighbours of the places it changes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import documents, id_and_text

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Merges never cross the borders between matches of this pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The characters with the Unicode property White_Space.
_SPACE = r"\t-\r\x20\x85\xa0  -     　"
# Runs between white space; the split pattern never matches across their borders.
_RUNS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_RUN_END = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")
_WORDS = regex.compile(SPLIT_PATTERN)

# Characters of text that are encoded together, and of words and runs a worker remembers.
_BLOCK = 1 << 20
_REMEMBERED = 12_000_000
_REMEMBERED_PAIRS = 2_000_000

# Two ids side by side in one number, and the rank of pairs that never merge.
_ID_BITS = 31
_ID_MASK = (1 << _ID_BITS) - 1
_NONE = _ID_MASK


class _Pairs(dict[int, int]):
    """The token that two neighbouring ones make, by both ids in one number; _NONE if there is none."""

    def __init__(self, rank_of: dict[bytes, int], bytes_of: dict[int, bytes]):
        self._rank_of, self._bytes_of = rank_of, bytes_of

    def __missing__(self, pair: int) -> int:
        if len(self) >= _REMEMBERED_PAIRS:
            self.clear()
        token = self._bytes_of[pair >> _ID_BITS] + self._bytes_of[pair & _ID_MASK]
        found = self[pair] = self._rank_of.get(token, _NONE)
        return found


class _Places(dict[int, list[int]]):
    """Where each merge may apply, and a heap of the ranks of these merges."""

    def __init__(self, places: dict[int, list[int]]):
        super().__init__(places)
        self.waiting = list(places)
        heapify(self.waiting)

    def __missing__(self, rank: int) -> list[int]:
        heappush(self.waiting, rank)
        self[rank] = found = []
        return found


class Merges:
    """Merge replay over a list of words."""

    def __init__(self, rank_of: dict[bytes, int]):
        self.rank_of = rank_of
        self.bytes_of = {rank: token for token, rank in rank_of.items()}
        self._pairs = _Pairs(rank_of, self.bytes_of)
        self._alone = np.array([rank_of[bytes((b,))] for b in range(256)])
        self._first = np.array([rank_of.get(bytes((a, b)), _NONE) for a in range(256) for b in range(256)])

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of every word. A word that is a token itself stays whole."""
        whole = [self.rank_of.get(word) for word in words]
        made = iter(self._replayed([word for word, token in zip(words, whole) if token is None]))
        return [next(made) if token is None else token.to_bytes(4, "little") for token in whole]

    def _replayed(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(word) for word in words])
        starts = np.r_[0, ends[:-1]]
        tokens = self._alone[text].tolist()
        # The places before and after each one in its word; -1 beyond its ends and at places merged into others.
        before, after = np.arange(-1, len(text) - 1), np.arange(1, len(text) + 1)
        before[starts] = after[ends - 1] = -1
        before, after = before.tolist(), after.tolist()
        places, pairs = _Places(self._first_places(text, ends)), self._pairs
        word_of = lambda place: int(np.searchsorted(ends, place, "right"))
        while places.waiting:
            rank = heappop(places.waiting)
            found = places.pop(rank)
            found.sort()
            # Words in which this merge made way for one of lower rank, which comes first there.
            overtaken: set[int] = set()
            for i in found:
                k = after[i]
                if k < 0 or pairs[tokens[i] << _ID_BITS | tokens[k]] != rank:
                    continue
                if overtaken and word_of(i) in overtaken:
                    places[rank].append(i)
                    continue
                beyond, previous, lowest = after[k], before[i], rank
                tokens[i], after[i], tokens[k], after[k] = rank, beyond, -1, -1
                if beyond >= 0:
                    before[beyond] = i
                    new = pairs[rank << _ID_BITS | tokens[beyond]]
                    if new != _NONE:
                        places[new].append(i)
                        lowest = new
                if previous >= 0:
                    new = pairs[tokens[previous] << _ID_BITS | rank]
                    if new != _NONE:
                        places[new].append(previous)
                        lowest = min(lowest, new)
                if lowest < rank:
                    overtaken.add(word_of(i))
        left = np.array(tokens)
        stays = left >= 0
        packed = left[stays].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(stays)[ends - 1]).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def _first_places(self, text: np.ndarray, ends: np.ndarray) -> dict[int, list[int]]:
        """Where each merge of two bytes applies."""
        ranks = self._first[text[:-1].astype(np.int64) * 256 + text[1:]]
        ranks[ends[:-1] - 1] = _NONE
        order = np.argsort(ranks, kind="stable")
        different, cuts = np.unique(ranks[order], return_index=True)
        order, cuts = order.tolist(), [*cuts.tolist(), len(order)]
        found = zip(different.tolist(), cuts, cuts[1:])
        return {rank: order[a:b] for rank, a, b in found if rank != _NONE}


class BytePairCodec:
    """Encodes and decodes texts with the tokens of one rank file."""

    def __init__(self, lines: Iterable[bytes]):
        pairs = (line.split() for line in lines if line.strip())
        self._merges = Merges({base64.b64decode(token): int(rank) for token, rank in pairs})
        self._bytes_of = self._merges.bytes_of
        self._known: dict[str, bytes] = {}
        self._size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned integers of 32 bits."""
        parts = [(i, part) for i, text in enumerate(texts) for part in _parts(text)]
        result: list[list[bytes]] = [[] for _ in texts]
        start = size = 0
        for end, (_, part) in enumerate(parts, 1):
            size += len(part)
            if size >= _BLOCK or end == len(parts):
                ids = self._encode_block([text for _, text in parts[start:end]])
                for (i, _), packed in zip(parts[start:end], ids):
                    result[i].append(packed)
                start, size = end, 0
        return [b"".join(packed) for packed in result]

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        if self._size > _REMEMBERED:
            self._known.clear()
            self._size = 0
        known = self._known
        runs = [_RUNS.findall(text) for text in texts]
        new = set(chain.from_iterable(runs)).difference(known)
        words_of = {run: _WORDS.findall(run) for run in new}
        words = list(set(chain.from_iterable(words_of.values())).difference(known))
        known.update(zip(words, self._merges.encode([word.encode() for word in words])))
        for run, inside in words_of.items():
            if len(inside) > 1:
                known[run] = b"".join([known[word] for word in inside])
        self._size += sum(map(len, new)) + sum(map(len, words))
        return [b"".join([known[run] for run in found]) for found in runs]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        bytes_of = self._bytes_of
        return b"".join([bytes_of[i] for i in np.frombuffer(ids, "<u4").tolist()])


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that end where a run does."""
    start = 0
    while len(text) - start > _BLOCK:
        border = _RUN_END.search(text, start + _BLOCK - 1)
        if border is None:
            break
        yield text[start : border.end()]
        start = border.end()
    yield text[start:] if start else text


@lru_cache(maxsize=2)
def _codec(name: str) -> BytePairCodec:
    with open(SparkFiles.get(name), "rb") as file:
        return BytePairCodec(file)


def _shipped(spark: SparkSession, rank_file: str) -> str:
    """Send the file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(rank_file)
    return os.path.basename(rank_file)


def byte_pair_ids(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of every whole text.

    ``token_ids`` packs the ids as little-endian unsigned integers of 32 bits,
    the form in which training data is stored. Null and empty texts have no
    ids. Text that looks like a special token is ordinary text. Rows stay
    apart even if they share a doc_id.
    """
    name = _shipped(docs.sparkSession, rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = codec.encode(part.column("text").to_pylist())
                counts = pa.array([len(packed) // 4 for packed in ids], pa.int64())
                columns = [part.column("doc_id").cast(pa.int64()), counts, pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "token_ids"])

    return id_and_text(docs).mapInArrow(encode, "doc_id bigint, n_tokens bigint, token_ids binary")


def with_decoded(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``text_bytes``, what its ``token_ids`` stand for, in place of the ids; null ids give no bytes."""
    name = _shipped(encoded.sparkSession, rank_file)
    kept = [c for c in encoded.columns if c not in ("token_ids", "text_bytes")]
    schema = encoded.select(*[F.col(f"`{c}`") for c in kept], F.lit(b"").alias("text_bytes")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [codec.decode(ids or b"") for ids in part.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(texts, pa.binary())], [*kept, "text_bytes"])

    return encoded.mapInArrow(decode, schema)


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def run_byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, told by hashes of its ids and of the decoded bytes."""
    encoded = byte_pair_ids(documents(spark, tables_dir), default_ranks())
    hashed = encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    decoded = F.sha2("text_bytes", 256).alias("decoded_sha256")
    return with_decoded(hashed, default_ranks()).select("doc_id", "n_tokens", "ids_sha256", decoded)
