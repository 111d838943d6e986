"""Exact round trips: piece ids against the tokenizer library, archives against their pages."""

import base64
import hashlib
import itertools
import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from visitlens.llm import archives, pieces

TEXTS = ["", " ", "  two  spaces ", "Über 42 cafés\n\tдом 日本語 😀😀", "a" * 500, "def f(x):\n        return x", "\x00 q", "x " * 30_000]


@pytest.fixture(scope="module")
def codec():
    with open(pieces.default_model(), "rb") as file:
        return pieces.PieceCodec(file.read())


def test_ids_equal_the_library(codec, spark, sf001):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(200).collect()]
    assert [codec.encode(t) for t in texts] == library.encode(texts)
    assert [codec.decode(codec.encode(t)) for t in texts] == texts


@pytest.mark.parametrize("options", [{"remove_extra_whitespaces": True}, {"add_dummy_prefix": False}])
def test_a_models_own_rules_for_white_space_are_kept(options):
    with open(pieces.default_model(), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    for option, value in options.items():
        setattr(model.normalizer_spec, option, value)
    changed = model.SerializeToString()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=changed), pieces.PieceCodec(changed)
    assert [codec.encode(t) for t in TEXTS] == library.encode(TEXTS)
    assert [codec.decode(codec.encode(t)) for t in TEXTS] == library.decode(library.encode(TEXTS))


def test_best_path_of_log_probabilities_equals_brute_force(codec):
    other = pieces.PieceCodec.__new__(pieces.PieceCodec)
    other.__dict__ |= codec.__dict__ | {"merges": False, "_known": {}}
    other.score = {i: -((i * 7919) % 97 + 1) / 7 for i in codec.score}
    for text in ["the cat", "aaaa", "banana"]:
        chunk = pieces.SPACE + text.replace(" ", pieces.SPACE)
        best = float("-inf")
        for cuts in itertools.product([0, 1], repeat=len(chunk) - 1):
            places = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], len(chunk)]
            parts = [codec.id_of.get(chunk[a:b]) for a, b in zip(places, places[1:])]
            if None not in parts:
                best = max(best, sum(other.score[p] for p in parts))
        assert sum(other.score[i] for i in other._best(chunk)) == pytest.approx(best)


def test_documents_round_trip(docs):
    encoded = pieces.encoded(docs(TEXTS + [None]), pieces.default_model())
    rows = sorted(encoded.collect())
    assert all(r.lossless and r.n_pieces == len(r.piece_ids) for r in rows) and rows[-1].piece_ids == []
    decoded = sorted(pieces.decoded(encoded, pieces.default_model()).collect())
    assert [r.text for r in decoded] == TEXTS + [""]
    assert pieces.encoded(docs([]), pieces.default_model()).collect() == []


def _write_and_read(spark, tmp_path, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    path = str(tmp_path / "archive")
    archives.write_archives(pages, path)
    index = archives.index_archives(spark, path)
    return index, pages, {r.page_id: tuple(r)[1:] for r in archives.read_captures(index, pages).collect()}


def test_archives_return_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_CAPTURES", 7)
    html = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", "", None, "same", "same", "same", "x" * 2_000_000]
    rows = [(i, f"https://a{i % 3}.example.com/p?q={i % 4}#f", html[i % 7] if i < 14 else f"page {i}", "x") for i in range(40)]
    rows += [(50, None, "no url", "x"), (51, "http://[broken", "odd url", "x"), (52, "with space\nand line", "odd", "x")]
    rows += [(60 + i, url, f"space {i}", "x") for i, c in enumerate("\u00a0\u3000\u0085\u2028") for url in [f"{c}https://a.test/{c}"]]
    rows += [(70 + i, f"https://a.test/p{c}", f"end {i}", "x") for i, c in enumerate("\u00a0\u3000\u0085\u2028 \t")] + [(80, "", "no name", "x")]
    index, pages, got = _write_and_read(spark, tmp_path, rows)
    assert len(index.block_ids) > 3
    payloads = {r[0]: (r[2] or "").encode() for r in rows}
    largest = {p: max(i for i, q in payloads.items() if q == p) for p in payloads.values()}
    digest = lambda p: base64.b32encode(hashlib.sha1(p).digest()).decode()
    assert got == {
        i: (len(p), digest(p), "response", None) if largest[p] == i else (len(p), digest(p), "revisit", largest[p])
        for i, p in payloads.items()
    }
    unknown = spark.createDataFrame([(999, "https://zzz.example.org/")], "page_id bigint, url string")
    assert archives.read_captures(index, unknown).collect() == []


def test_no_pages_make_an_empty_archive(spark, tmp_path):
    assert _write_and_read(spark, tmp_path, [])[2] == {}


def test_capture_keys_reverse_the_host():
    assert archives.capture_key("https://www.Example.com:8080/a/b?c=d#e") == "com,example,www:8080)/a/b?c=d"
    assert archives.capture_key("mailto:x") == "mailto:x"
    assert os.path.basename(pieces.default_model()).endswith(".model")
