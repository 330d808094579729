"""Resampling, URL verdicts and hard negatives against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import negatives, resampling, url_trust
from starloom.llm.tokens import ALPHANUMERIC, split_words, text_chunks

WORDS = ["river", "Stone", "ÉTÉ", "naïve", "x1", "münze", "of", "straßenbahnhaltestellenschild", "agua"]


def words(text):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def drawn(docs, target, percent, min_words, seed):
    """The rows that resampling returns, computed one by one."""
    bucket = {w: zlib.crc32(w.encode()) % 10_000 for _, text in docs + target for w in words(text)}
    source, wanted = (Counter(bucket[w] for _, text in rows for w in words(text)) for rows in (docs, target))
    sizes = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        own = [bucket[w] for w in words(text)]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((source[b] + 1) * sizes[1]))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))
        rows.append([doc_id, len(own), weight, weight + noise, None])
    candidates = [r for r in rows if r[1] >= min_words]
    candidates.sort(key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], start=1):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize(("percent", "min_words"), [(10, 20), (55, 0), (100, 5), (1, 50)])
def test_resampling_equals_a_full_sort(spark, percent, min_words):
    rng = random.Random(percent)
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "..."), (403, "word " * 40_000), (404, "x" * 90_000)]
    docs += [(7, docs[7][1])] * 60 + [(None, docs[8][1])] * 3  # repeated rows, also across the last winner
    target = [(1, "river agua été"), (2, None), (3, "stone of x1")]
    frame = spark.createDataFrame([(*d, 5, "clash") for d in docs], "doc_id long, text string, score int, rank string")
    items = spark.createDataFrame(target, "item_id long, text string")
    got = resampling.resample(frame.repartition(5), items, percent, min_words, seed=3).collect()
    assert Counter(map(tuple, got)) == drawn(docs, target, percent, min_words, 3)


def test_resampling_of_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    assert resampling.resample(empty, some).collect() == []
    assert [r.rank for r in resampling.resample(some, empty, percent=50, min_words=1).collect()].count(1) == 1


def test_word_buckets_are_checksums():
    import pyarrow as pa

    for size in range(40):
        texts = pa.array([f"{'é' * size}a {'b' * size} c"])
        (_, offsets, data), = text_chunks(texts)
        got = resampling.word_buckets(split_words(offsets, data, ALPHANUMERIC))
        assert got.tolist() == [zlib.crc32(w.encode()) % 10_000 for w in texts[0].as_py().split()]


def linked(*hosts):
    return "".join(f'<a class=x HREF = "https://{host}/p?q#f">x</a><a href=/own>y</a>' for host in hosts)


def test_url_rules(spark):
    urls = {
        "http://A.Example.COM/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://m.www.example.com/en/a": ("m.www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://anexample.com/en/": ("anexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "ftp://some.net/es/x://y": ("some.net", "/es/x://y", "net/es/", "block"),
        "//x.com/": ("", "", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.com?/en/": ("x.com", "", None, "allow"),
        "http://ÄB.com/": ("Äb.com", "/", "com/", "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, None, "clash") for i, url in enumerate(urls)] + [(None, None, "<a href='http://x.com'>", "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: tuple(r[1:]) for r in url_trust.judge_urls(pages, url_trust.RULES).collect()}
    assert got == dict(enumerate(urls.values())) | {None: ("", "", None, "allow")}
    assert url_trust.judge_urls(pages.limit(0), url_trust.RULES).collect() == []


def test_trust_follows_links_and_distrust_goes_back(spark):
    rules = (url_trust.Rule("block", "bad.org"), url_trust.Rule("allow", "good.org"))
    pages = [
        ("http://bad.org/", linked("victim.net")),  # a bad host can link to anyone
        ("http://good.org/", linked("friend.net")),
        ("http://friend.net/", linked("good.org")),
        ("http://farm.net/", linked("bad.org", "farm.net")),
        ("http://feeds-the-farm.net/", linked("farm.net")),
        ("http://victim.net/", ""),
        ("http://torn.net/", linked("bad.org")),
        ("http://good.org/2", linked("torn.net", "torn.net")),
    ]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    links = url_trust.host_links(table)
    assert {tuple(r) for r in links.collect()} == {
        ("bad.org", "victim.net"), ("good.org", "friend.net"), ("friend.net", "good.org"), ("farm.net", "bad.org"),
        ("feeds-the-farm.net", "farm.net"), ("torn.net", "bad.org"), ("good.org", "torn.net"),
    }
    seeds = spark.createDataFrame([("bad.org", 0, url_trust.UNIT), ("good.org", url_trust.UNIT, 0)], "host string, trust long, distrust long")
    got = {r.host: (r.trust, r.distrust) for r in url_trust.spread_scores(links, seeds).collect()}
    names = sorted({h for r in links.collect() for h in r} | {"good.org", "bad.org"})
    edges = np.zeros((len(names), len(names)))
    for a, b in links.collect():
        edges[names.index(a), names.index(b)] = 1
    for kind, (graph, seed) in enumerate([(edges, "good.org"), (edges.T, "bad.org")]):
        flow = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        exact = np.linalg.solve(np.eye(len(names)) - 0.85 * flow.T, np.array([float(n == seed) for n in names]))
        for name, score in zip(names, exact, strict=True):
            assert got.get(name, (0, 0))[kind] / url_trust.UNIT == pytest.approx(score, rel=0.05, abs=1e-6)
    verdicts = {r.host: r.verdict for r in url_trust.judge_urls(table, rules).collect()}
    assert verdicts["victim.net"] == verdicts["friend.net"] == "allow"
    assert verdicts["farm.net"] == "allow"  # it shares the distrust with another host
    more = table.where("url not like '%torn%'").unionByName(table.where("page_id = 3"))
    assert {r.host: r.verdict for r in url_trust.judge_urls(more, rules).collect()}["farm.net"] == "block"


def mined(rows, anchors):
    """Anchor, positive, rank and negative for rows of id, label and vector, by comparing everything."""
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows], dtype=np.float32).astype(float)).astype(int)
    out = []
    for place in np.flatnonzero(np.isin(ids, anchors)):
        scores = vectors @ vectors[place]
        order = np.lexsort((ids, -scores))
        positives = [i for i in order if labels[i] == labels[place] and i != place][:5]
        for i in positives:
            fit = [j for j in order if labels[j] != labels[place] and 30 * scores[i] <= 100 * scores[j] <= 90 * scores[i]]
            out += [(ids[place], ids[i], rank, ids[j], scores[i], scores[j]) for rank, j in enumerate(fit[:10], start=1)]
    return sorted(tuple(map(int, r)) for r in out)


def test_hard_negatives_equal_a_full_comparison(spark):
    rng = np.random.default_rng(1)
    middle = rng.standard_normal((4, 6))
    rows = [(i, int(rng.integers(3)), (middle[i % 4] + rng.standard_normal(6) * 0.3).tolist()) for i in range(400)]
    rows += [(400 + i, i % 2, rows[5][2]) for i in range(40)]  # copies, so scores tie
    rows += [(500, 1, [0.0] * 6), (501, 2, [-1.0] + [0.0] * 5)]
    odd = [(600, 1, None), (601, None, [1.0] * 6), (None, 1, [1.0] * 6), (602, 1, [math.nan] + [1.0] * 5), (603, 1, [math.inf] * 6)]
    odd += [(604, 1, []), (605, 1, [None] * 6), (606, 2, [1.0, 2.0]), rows[3]]
    anchors = [0, 5, 7, 100, 401, 402, 500, 501, 600, 606]
    schema = "vec_id long, label int, embedding array<float>, cluster string, score int"
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows + odd], schema)
    got = negatives.hard_negatives(table.repartition(3), F.col("vec_id").isin(anchors)).collect()
    assert sorted(map(tuple, got)) == mined(rows, anchors)
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") > 0).collect() == []


def test_walk_ends_early_and_misses_nothing(monkeypatch):
    monkeypatch.setattr(negatives, "STEP", 16)
    rng = np.random.default_rng(2)
    near = rng.standard_normal((300, 8)) * 5 + [200, 0, 0, 0, 0, 0, 0, 0]
    far = rng.standard_normal((3000, 8)) * 5 + [0, 200, 0, 0, 0, 0, 0, 0]
    vectors = np.floor(np.concatenate([near, far]))
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            read.append(np.size(key))
            return np.asarray(self)[key]

    units, lengths = negatives._directions(vectors)
    centre = np.eye(8)[0]
    angles = negatives._angles(units, centre)
    bounds = lengths * np.cos(np.maximum(angles - angles[:3].max(), 0))
    order = np.argsort(-bounds)
    block = {"ids": np.arange(3300), "labels": np.zeros(3300), "vectors": vectors.view(Counted)}
    members = [{"vec_id": i, "label": 0, "searches": [negatives.Search(-np.inf, np.inf, 5)]} for i in range(3)]
    negatives.walk(members, vectors[:3], block, order, bounds[order], same=True)
    for i, member in enumerate(members):
        scores = vectors @ vectors[i]
        expected = [j for j in np.lexsort((np.arange(3300), -scores)) if j != i][:5]
        assert member["searches"][0].ids.tolist() == expected
    assert sum(read) < 600
