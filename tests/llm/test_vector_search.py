"""Exact search against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, k, scale=256):
    usable = {
        i: [math.floor(scale * float(np.float32(x))) for x in v]
        for i, v, _ in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for q in usable:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=False)), i) for i, v in usable.items() if i != q)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 20, 400])
def test_all_queries(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(rng.normal(size=(300, 9)) * rng.gamma(1, 1, (300, 1)))]
    rows[10:20] = [(i, rows[10][1], 1) for i in range(10, 20)]  # ties
    rows += [
        (300, None, 1), (301, [], 1), (310, [1.0, None], 1), (320, [float("nan")], 1), (330, [float("inf")] * 9, 1),
        (340, [0.0] * 9, None), (350, [1.0, -2.0], 1), (None, [9.0] * 9, 1),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("label", "length")
    found = vector_search.top_k(vectors, F.col("vec_id") % 10 == 0, 5)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 5)


def test_few_and_large_vectors(spark):
    rows = [(0, [3e6, 1.0], 1), (10, [3e6, -1.0], 1), (3, [1.0, 1.0], 1)]
    found = vector_search.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 5)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 5)


def test_no_vectors_or_queries(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_search.top_k(none, F.col("vec_id") % 10 == 0, 5).count() == 0
    one = spark.createDataFrame([(0, [1.0], 1)], SCHEMA)
    assert vector_search.top_k(one, F.col("vec_id") % 10 == 0, 5).count() == 0
