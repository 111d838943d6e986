"""Document and vector groups against brute force on small made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitlens.llm import embeddings, groups, minhash
from visitlens.llm.components import connected_components


def _smallest_reachable(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def _shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _edited_texts():
    draw = random.Random(5)
    base = [f"w{draw.randrange(900)}" for _ in range(150)]
    texts = [" ".join(base), " ".join(base).upper().replace("W", "w")]
    for edits in [1, 1, 2, 2, 3, 3, 4, 5, 6, 8] * 3:
        words = base[:]
        for _ in range(edits):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        texts.append("\n".join(words))
    return texts + [None, "", " \n\t", "two words", "two  words", "two words more", "x " * 40_000]


@pytest.mark.parametrize("block", [1000, 4])
def test_document_groups_equal_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", block)
    texts = _edited_texts()
    sets = [_shingles(t) for t in texts]
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    ]
    expected = _smallest_reachable(range(len(texts)), links)
    got = {r.doc_id: r for r in minhash.near_duplicates(docs(texts)).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_bands_suit_the_similarity():
    assert minhash.band_bytes(0.85) == 8
    for similarity in [0.5, 0.7, 0.8, 0.9, 0.95]:
        width = minhash.band_bytes(similarity)
        assert (1 - similarity**width) ** (2 * minhash.PERMUTATIONS // width) < 1e-4


def test_no_documents_give_no_groups(docs):
    assert minhash.near_duplicates(docs([])).collect() == []


@pytest.mark.parametrize("block", [1500, 5])
def test_vector_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", block)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((3, 64))
    vectors = [centres[i % 3] * (1 + i) + draw.standard_normal(64) * (1 + i) * 0.12 for i in range(40)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2, "x") for i, v in enumerate(vectors)]
    rows += [(100, None, 0, "x"), (101, [0.0] * 64, 0, "x"), (102, rows[0][1], None, "x"), (103, rows[0][1], 0, "x")]
    rows += [(104, [float("nan")] + rows[0][1][1:], 0, "x"), (105, [None] + rows[0][1][1:], 0, "x")]
    rows += [(106, [], 0, "x"), (107, [1.0, 2.0], 0, "x"), (108, [2.0, 4.0], 0, "x")]
    # Many copies of one vector that has other neighbours too.
    rows += [(i, rows[2][1], 0, "x") for i in range(200, 230)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, part string")
    usable = {i: np.array(v, float) for i, v, _, _ in rows if i < 100 or i >= 200 or i in (103, 107, 108)}
    label = {r[0]: r[2] for r in rows}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = [
        (i, j)
        for i in usable
        for j in usable
        if j < i and label[i] == label[j] and len(usable[i]) == len(usable[j]) and cosine(usable[i], usable[j]) >= 0.98
    ]
    assert len(links) > 50
    expected = _smallest_reachable([r[0] for r in rows], links)
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in link for link in links) for i in expected}
    assert embeddings.near_duplicate_vectors(table.limit(0)).collect() == []


def test_estimates_are_unbiased_and_within_their_bounds():
    draw = np.random.default_rng(1)
    unit = draw.standard_normal((300, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    codes, factors = embeddings.binary_codes(unit)
    estimates, bounds = embeddings.estimated_cosines(unit, codes, factors)
    misses = estimates - unit @ unit.T
    assert abs(misses.mean()) < 0.005
    assert (np.abs(misses) <= bounds[:, None]).mean() > 0.9999


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (3, 2), (2, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def _numbered_groups(spark, numbers, block):
    """One group of all numbers, with the numbers as values."""
    n = len(numbers)
    rows = spark.createDataFrame(list(enumerate(numbers)), "doc_id bigint, value bigint")
    blocks = F.lit(-(-n // block)).cast("bigint").alias("blocks")
    members = rows.select(
        F.lit(1).cast("bigint").alias("grp"), "doc_id", F.lit(1 / block).alias("weight"), F.lit(n).alias("n"), blocks
    )
    return members, rows


@pytest.mark.parametrize("spread", [1, 40, 400])
def test_links_across_blocks_connect_what_all_pairs_connect(spark, spread):
    draw = random.Random(spread)
    numbers = [draw.randrange(10 * spread) for _ in range(120)]

    def near(values):
        v = values.to_numpy()
        return np.abs(v[:, None] - v[None, :]) <= 10

    pairs = [(i, j) for i in range(120) for j in range(i) if abs(numbers[i] - numbers[j]) <= 10]
    links = [(r.a, r.b) for r in groups.links_within_groups(*_numbered_groups(spark, numbers, 9), near).collect()]
    assert _smallest_reachable(range(120), links) == _smallest_reachable(range(120), pairs)


def test_values_of_one_large_group_are_sent_in_proportion_to_its_size(spark):
    """Near copies but for two members that are like nobody else."""
    for n in [500, 2000]:
        sent = spark.sparkContext.accumulator(0)

        def same(values, sent=sent):
            sent.add(len(values))
            v = values.to_numpy()
            return v[:, None] == v[None, :]

        links = groups.links_within_groups(*_numbered_groups(spark, [7] * (n - 2) + [8, 9], 100), same).collect()
        assert len({r.a for r in links if r.a != r.b}) >= n - 3
        assert n <= sent.value <= 4 * n


def test_roots_of_a_link_matrix():
    linked = np.zeros((5, 5), bool)
    for a, b in [(0, 3), (3, 4)]:
        linked[a, b] = linked[b, a] = True
    assert groups.component_roots(linked).tolist() == [0, 1, 2, 0, 0]
