"""Vector and lexical search against plain versions that score every pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakaudit.llm import ranked_search, vector_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _vectors():
    """Clustered vectors with copies, a short one, and some that can't be compared."""
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(5, 8))
    rows = [(i, (centers[i % 5] + 0.1 * rng.normal(size=8)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(25)]
    return rows + [(400, [0.5, 0.25]), (401, None), (402, [1.0, None]), (500, [float("nan")] * 8), (600, [float("inf")] * 8), (None, [1.0] * 8), (700, [])]


def _nearest(rows, k: int) -> list[tuple]:
    whole = {i: np.array([math.floor(1024 * x) for x in v] + [0] * (8 - len(v)), dtype=np.int64) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for query in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:k]
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [600, 1 << 20])
def test_nearest_vectors(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", block_bytes)
    rows = _vectors()
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string").repartition(3)
    got = vector_search.nearest_vectors(frame, F.col("vec_id") % 100 == 0, k=6)
    assert sorted(map(tuple, got.collect())) == _nearest(rows, 6)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    is_query = F.col("vec_id") == 0
    assert [tuple(r) for r in vector_search.nearest_vectors(frame, is_query).collect()] == [(0, 1, 1, 2 * 1024 * 1024)]
    for none in (frame.limit(0), frame.where("vec_id = 1")):
        assert vector_search.nearest_vectors(none, is_query).count() == 0


def test_bounds_are_never_below_the_scores():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-400, 400, (200, 16))
    pivots = vector_search.choose_pivots(vectors, 12)
    distances = vector_search._distances(vectors, pivots).astype(np.float32)
    candidates = vector_search.Candidates(np.arange(200), vectors.astype(float), distances)
    for query, own in zip(vectors, distances):
        assert (candidates.bounds(query, own) >= vectors @ query).all()


def _ranked(docs, items, k: int) -> list[tuple]:
    terms = lambda text: Counter(TERM.findall((text or "").translate(LOWER)))
    counts = {d: c for d, text in docs if d is not None and (c := terms(text))}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in counts.items():
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, times in terms(text).items() if c[t])
            found += [(-score, doc)] * (score > 0)
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_ranked_documents(spark, block_bytes):
    rng = np.random.default_rng(8)
    words = ["the", "The", "été", "a1", "x_y", "Zoë", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 40)))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(30)] + [(300, None), (301, " -- "), (None, "the w1"), (302, "long w7 " * 300_000)]
    items = [(1, "the W1 w1 été"), (2, "w2,w3;x y"), (3, docs[3][1]), (4, None), (5, "unknown"), (6, "Été zoë ZOË")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    got = ranked_search.search_documents(frame, spark.createDataFrame([*items, (1, items[0][1]), (None, "the")], "item_id long, text string"), 7, block_bytes)
    assert sorted(map(tuple, got.collect())) == _ranked(docs, items, 7)


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
