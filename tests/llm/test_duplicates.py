"""Repeated passages, benchmark overlap and near-duplicates against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from starloom.llm import embeddings, graph, simhash, substrings

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "né", "ru") for b in ("s", "t", "ven", "dor")]


def low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts with copies, near copies, shared passages, nulls, empty, periodic and very long texts."""
    rng = random.Random(7)

    def text(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    shared = text(60)
    rows = [(i, text(rng.randint(0, 120))) for i in range(40)]
    rows += [(50 + i, f"{text(9)}\n{shared}  {text(12)}") for i in range(6)]
    rows += [(60 + i, rows[3][1]) for i in range(5)] + [(70, rows[3][1] + " Ka")]
    rows += [(80, None), (81, ""), (82, " \t\n"), (83, "a " * 90), (84, text(30_000)), (85, "x" * 50_000), (85, "x y")]
    rows += [(None, shared), (3, rows[3][1])]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, n_words string, row int")
    return rows, table.repartition(4)


def test_repeated_passages(corpus, monkeypatch):
    rows, table = corpus
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(own[i : i + 35]) for own in words for i in range(len(own) - 34))
    expected = []
    for (doc_id, _), own in zip(rows, words, strict=True):
        gone = {i + k for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for k in range(35)}
        expected.append((doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    got = [tuple(r) for r in substrings.remove_repeats(table).collect()]
    assert Counter(got) == Counter(expected)
    assert substrings.remove_repeats(table.limit(0)).collect() == []


def test_simhash_groups(corpus):
    rows, table = corpus
    prints = []
    for _, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", low(text))
        shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    named = {p for (i, _), p in zip(rows, prints, strict=True) if i is not None}
    labels = [i for i, _ in rows]
    while True:
        lower = [
            min((labels[j] for j, q in enumerate(prints) if labels[j] is not None and p in named and (p ^ q).bit_count() <= 3), default=None)
            for p in prints
        ]
        if lower == labels:
            break
        labels = lower
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(table).collect()]
    assert Counter(got) == Counter((i, p, c) for (i, _), p, c in zip(rows, prints, labels, strict=True))
    kept = {r.doc_id for r in simhash.keep_first_copies(table).collect()}
    assert kept == {i for (i, _), c in zip(rows, labels, strict=True) if i is None or i == c}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_ROWS", 7)
    chain = [0]
    for i in range(60):
        chain.append(chain[-1] ^ 1 << i % 20)
    rows = [(i, p) for i, p in enumerate(dict.fromkeys(chain))] + [(900, 2**62 + 12345)]
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long"), 1)
    assert {(r.node, r.component) for r in graph.connected_components(links).collect()} == {(i, 0) for i, _ in rows[:-1]}


def test_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    vectors = [(i, int(i % 3), (centres[i % 12] + rng.standard_normal(16) * 0.13).astype(float).tolist()) for i in range(120)]
    vectors += [(200 + i, 1, vectors[4][2]) for i in range(3)] + [(210, 2, vectors[4][2]), (211, None, vectors[4][2])]
    # Odd vectors made up for the test.
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, vectors[4][2][:8]]
    vectors += [(300 + i, 1, v) for i, v in enumerate(odd)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, label, v in vectors if label is not None and (i < 300 or i == 306)}
    label_of = {i: label for i, label, _ in vectors}
    near = {
        i: {j for j in usable if len(usable[i]) == len(usable[j]) and label_of[i] == label_of[j] and usable[i] @ usable[j] >= 0.98} | {i}
        if i in usable else {i}
        for i in label_of
    }
    labels = {i: i for i in near}
    while (lower := {i: min(labels[j] for j in near[i]) for i in near}) != labels:
        labels = lower
    table = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<double>")
    got = {tuple(r) for r in embeddings.near_duplicate_vectors(table).collect()}
    assert got == {(i, len(near[i]) - 1, labels[i], labels[i] == i) for i in near}
    assert sum(len(n) > 1 for n in near.values()) > 20
    assert embeddings.near_duplicate_vectors(table.limit(0)).collect() == []
