"""Targets against a step-by-step version, and what the mix takes against targets."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from shoplytics.llm import mixing
from tests.llm.texts import SCHEMA, documents, words


def slow_targets(sizes, weights=(5, 2, 1), share=1.5, epochs=2):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, out = share * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= epochs * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in free}
        out |= {s: epochs * sizes[s] for s in full}
        left, free = left - sum(epochs * sizes[s] for s in full), free - full
    return out


def corpus():
    rows, place = [], 0
    for source, count in {"a": 400, "é": 30, "b": 3, None: 60, "empty": 2, "Z": 120}.items():
        for _ in range(count):
            text = words(place * 37 % 90 + 1, place)
            text = None if source == "empty" else f" {text}\n\n\t " if place % 5 else text
            rows.append((place, text, "en", source, 1))
            place += 1
    return rows


@pytest.mark.parametrize("docs_per_range", [100_000, 50])
def test_mix(spark, monkeypatch, docs_per_range):
    monkeypatch.setattr(mixing, "DOCS_PER_RANGE", docs_per_range)
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    size = {r[0]: len(re.findall("[^\x20\x09-\x0d]+", r[1] or "")) for r in rows}
    total, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        total[r[3]] += size[r[0]]
        largest[r[3]] = max(largest[r[3]], size[r[0]])
    targets = slow_targets(total)
    quality = spark.createDataFrame([(0, 2.0), (0, 1.0), (5, 0.5)], "id long, weight double")
    plan = mixing.plan_mix(docs, quality)
    found = {r.id: r for r in plan.collect()}
    taken = defaultdict(int)
    for r in rows:
        row = found[r[0]]
        assert (row.size, row.source_size) == (size[r[0]], total[r[3]])
        assert row.target == pytest.approx(targets[r[3]])
        assert row.taken in (0, row.size, 2 * row.size)
        assert row.taken >= row.size * (row.target // max(1, row.source_size))
        taken[r[3]] += row.taken
    for source in total:
        assert abs(taken[source] - targets[source]) <= largest[source]
    assert {r.id: r.taken for r in mixing.plan_mix(docs.repartition(7), quality).collect()} == {
        i: r.taken for i, r in found.items()
    }
    mixed = mixing.mix_documents(docs, plan)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.taken // r.size for r in found.values() if r.size)


def test_better_documents_are_taken_more_often(spark):
    docs = documents(spark, [words(10, i) for i in range(2000)], ["a"])
    quality = docs.selectExpr("doc_id id", "if(doc_id % 2 = 0, 4.0D, 1.0D) weight")
    twice = mixing.plan_mix(docs, quality).where("taken = 20").selectExpr("id % 2 odd").groupBy("odd").count()
    counts = dict(twice.collect())
    assert counts[0] > 1.5 * counts[1]


def test_empty_and_blank_tables(spark):
    assert mixing.plan_mix(documents(spark, [])).count() == 0
    rows = mixing.plan_mix(documents(spark, [None, ""])).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0.0, 0)] * 2
