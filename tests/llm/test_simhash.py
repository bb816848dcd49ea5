"""Fingerprints and groups against a brute-force version."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from shoplytics.llm import simhash
from tests.llm.texts import documents, words


def slow_fingerprint(text, shingle=3):
    own = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not own:
        return 0
    n = min(shingle, len(own))
    hashes = [xxhash.xxh64_intdigest(b" ".join(own[i : i + n]), 42) for i in range(len(own) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance=3):
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


@pytest.mark.parametrize("text", ["", " \t\n", "One", "É É x", "a b c", words(500, 1), None])
def test_fingerprint(text):
    assert simhash.simhash(text, 3) == slow_fingerprint(text)


def test_trie_finds_all_groups_of_random_codes():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = [int(x) for x in base]
    for x in base[:20]:  # chains of codes, each a few bits from the one before
        for _ in range(10):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            x = int(x) ^ sum(1 << int(f) for f in flips)
            codes.append(x)
    codes = np.unique(np.array(codes, np.uint64))
    parent = simhash.trie_self_join(np.zeros(len(codes), np.int64), codes, 3)
    assert parent.tolist() == list(slow_groups(dict(enumerate(codes.tolist()))).values())


def test_groups(spark, monkeypatch):
    long = words(400, 3)
    edited = long.replace("w", "x", 2)
    texts = [None, "", "  ", long, long, edited, words(400, 4), "one two", "ONE two", "é", words(60000, 9)]
    docs = documents(spark, texts)
    for crowded in (simhash.MAX_CELL, 1):  # the second deals every shared block to several tasks
        monkeypatch.setattr(simhash, "MAX_CELL", crowded)
        found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
        prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
        assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
        assert {i: r.component_id for i, r in found.items()} == slow_groups(prints)


def test_one_document_of_each_group_stays(spark):
    long = words(300, 3)
    docs = documents(spark, [long, words(300, 5), long, None, ""]).withColumnRenamed("n_chars", "fingerprint")
    twice = docs.unionByName(docs)
    unnamed = spark.createDataFrame([(None, long, None, None, 1), (None, words(90, 8), None, None, 1)], docs.schema)
    kept = simhash.drop_near_duplicates(twice.unionByName(unnamed))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 0), (False, 1), (False, 3), (True, None)]


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
