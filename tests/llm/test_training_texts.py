"""Infilling texts, byte-level BPE and ranked search against plain Python and the tokenizer library. All texts are made up."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from visitlens.llm import byte_pairs, infilling, ranking

SPACE = "\x20\x09-\x0d"


def _infilling(doc_id, text):
    units = re.findall(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text or "")
    n = len(units)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    first, second, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= 50:
        return n, "plain", None, None, text or ""
    low, high = sorted((first % (n + 1), second % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if order % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_texts_equal_plain_python_and_can_be_undone(docs):
    draw = random.Random(1)
    texts = ["".join(draw.choice("ab é\n\t你x<") for _ in range(draw.randrange(400))) for _ in range(600)]
    long = ["a" * 2_500_000, "a b" * 500_000, " " * 70_000, "é" * 5000 + " z " * 300]
    texts += [*long, *long, None, "", "x<P>y", "<S>", "   ", *[texts[0]] * 20]
    made = infilling.infilling_texts(docs(texts))
    rows = made.withColumn("text", infilling.restored(made["form"], made["output"])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:6] == _infilling(row.doc_id, texts[row.doc_id])
        assert row.text == (texts[row.doc_id] or "")
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    assert infilling.infilling_texts(docs([])).collect() == []


def test_all_texts_can_be_reordered(docs):
    rows = infilling.infilling_texts(docs(["one two three"] * 50), reordered=100, suffix_first=0).collect()
    assert {row.form for row in rows} == {"psm"} and len({row.output for row in rows}) > 5


def test_shared_passages_fall_into_equal_chunks():
    draw = random.Random(2)
    text = lambda size: " ".join(str(draw.random()) for _ in range(size)).encode()
    shared = text(400)
    chunks = lambda t: {t[a:b] for a, b in zip([0, *infilling.chunk_borders(t)], infilling.chunk_borders(t))}
    both = chunks(text(50) + shared) & chunks(text(70) + shared)
    assert sum(map(len, both)) > 0.8 * len(shared)


@pytest.fixture(scope="module")
def library():
    with open(byte_pairs.default_ranks(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_pair_ids_equal_the_library(docs, library):
    draw = random.Random(2)
    characters = [chr(c) for c in [*range(0, 0x3000, 7), *range(0x4E00, 0x4F00), 0x1F600, 0x85, 0xA0, 0x2028, 0x1C, 0x1F, 0x200B, 0xFEFF]]
    texts = ["".join(draw.choice(characters) for _ in range(draw.randrange(60))) for _ in range(1000)]
    texts += ["".join(draw.choice("ab' \n\tst1é.") for _ in range(draw.randrange(80))) for _ in range(2000)]
    texts += ["".join(draw.choice("etaoinsh") for _ in range(draw.randrange(150))) for _ in range(1000)]
    texts += [None, "", "a" * 5000, " " * 3000, "it's we'll 'S <|endoftext|>", "ab " * 500_000, "x" * 30_000 + " y", "same", "same"]
    encoded = byte_pairs.byte_pair_ids(docs(texts), byte_pairs.default_ranks())
    rows = byte_pairs.with_decoded(encoded.withColumn("ids", encoded["token_ids"]), byte_pairs.default_ranks()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.text_bytes == text.encode() and row.n_tokens == len(row.ids) // 4
    assert byte_pairs.byte_pair_ids(docs([]), byte_pairs.default_ranks()).collect() == []


def test_merges_of_lower_rank_come_first_within_a_word():
    """A merge may make room for one of lower rank, which then comes before others of its own rank in that word."""
    tokens = [bytes((b,)) for b in range(256)] + [b"cab", b"ab", b"ca", b"abc", b"bab"]
    codec = byte_pairs.BytePairCodec(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    ranks = {t: i for i, t in enumerate(tokens)}
    check = tiktoken.Encoding("small", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    texts = ["".join(draw.choice("abc") for _ in range(draw.randrange(30))) for _ in range(2000)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(texts)] == [check.encode_ordinary(t) for t in texts]


def _terms(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(lower))


def _ranking(texts, queries, best):
    counts = [Counter(_terms(text)) for text in texts]
    lengths = [sum(c.values()) for c in counts]
    documents, all_terms = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(term for c in counts for term in c)
    rows = set()
    for item, query in queries:
        scores = []
        for doc_id, c in enumerate(counts):
            score = 0
            for term in _terms(query):
                if c[term]:
                    rarity = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                    length = 75 + 25 * lengths[doc_id] * documents // all_terms
                    score += rarity * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * length))
            scores.append((-score, doc_id))
        rows |= {(item, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:best]) if score}
    return rows


@pytest.mark.parametrize("limits", [(16_384, 8_000_000, 24), (60, 3000, 3)])
def test_ranking_equals_scoring_every_document(spark, docs, monkeypatch, limits):
    monkeypatch.setattr(ranking, "_INDEXED", limits[1])
    monkeypatch.setattr(ranking, "_BLOCK_DOCUMENTS", limits[2])
    parts = ranking.in_passes
    monkeypatch.setattr(ranking, "in_passes", lambda queries, id_col: parts(queries, id_col, limits[0]))
    draw = random.Random(6)
    words = ["the", "The", "of", "é1", "x-y", "你好", *[f"w{i}" for i in range(60)]]
    text = lambda most: " ".join(draw.choice(words[: draw.randrange(1, len(words))]) for _ in range(draw.randrange(most)))
    texts = [text(40) for _ in range(500)] + ["w1 w2 w3"] * 60 + [None, "", "...", "w7 " * 50_000]
    queries = [(i, text(25)) for i in range(12)] + [(20, None), (21, ""), (22, "absent"), (23, "w1 w1 w2 é1")]
    items = spark.createDataFrame(queries, "item_id int, text string")
    rows = ranking.ranked(docs(texts), items).collect()
    assert len(rows) == len(set(map(tuple, rows)))
    assert set(map(tuple, rows)) == _ranking(texts, queries, 20)
    assert ranking.ranked(docs([]), items).collect() == [] == ranking.ranked(docs(texts), items.limit(0)).collect()
