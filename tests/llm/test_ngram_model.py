"""The n-gram model against a plain version, and on held-out texts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.llm import ngram_model
from shoplytics.sources.tables import table_path
from tests.conftest import data_dir
from tests.llm.texts import documents, words


def tokens(text):
    return [*"".join(c.lower() if c.isascii() else c for c in text or "").encode().split(), b""]


def plain_model(texts):
    """Probability of a token after another, as a function."""
    pairs, count = Counter(), Counter()
    for text in texts:
        own = tokens(text)
        count.update(own)
        pairs.update(zip([b"", *own], own, strict=False))
    follows, after = Counter(w for _, w in pairs), defaultdict(Counter)
    for (v, _), n in pairs.items():
        after[v][min(n, 3)] += 1
    upper = ngram_model.discounts([float(sum(n == i for n in pairs.values())) for i in range(1, 5)])
    lower = ngram_model.discounts([float(sum(n == i for n in follows.values())) for i in range(1, 5)])
    unseen = sum(lower[min(n, 3)] for n in follows.values()) / len(pairs) / (len(count) + 1)

    def chance(v, w):
        short = unseen + ((follows[w] - lower[min(follows[w], 3)]) / len(pairs) if w in follows else 0)
        if v not in count:
            return short
        left = sum(upper[i] * n for i, n in after[v].items())
        return (pairs[v, w] - upper[min(pairs[v, w], 3)] + left * short) / count[v]

    return chance, count


TEXTS = [
    " the cat sat\ton the mat ", "The cat ate the rat", None, "", "É é the", "a b c d e f g " * 60,
    *(f"{words(20, i % 9)} the cat" for i in range(40)), "b " * 900,
]


@pytest.mark.parametrize("shard", [3_000_000, 300])
def test_scores(spark, scratch_dir, monkeypatch, shard):
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", shard)
    monkeypatch.setattr(ngram_model, "FLUSH_TOKENS", shard)
    model = ngram_model.train(documents(spark, TEXTS).repartition(3), scratch_dir)
    asked = [*TEXTS, "the unknown cat", "rat mat sat"]
    chance, count = plain_model(TEXTS)
    total = sum(count.values())
    found = ngram_model.score(documents(spark, asked), model).collect()
    assert len(found) == len(asked)
    for row in found:
        own = tokens(asked[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in count for w in own))
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip([b"", *own], own, strict=False)), rel=1e-5)
    for before in (b"the", b"", b"b", b"never seen"):
        assert sum(chance(before, w) for w in count) + chance(before, b"new") == pytest.approx(1)


def test_held_out_texts_are_likelier_than_by_frequency(spark, scratch_dir):
    docs = spark.read.parquet(table_path(data_dir("sf0.01"), "documents"))
    model = ngram_model.train(docs.where("doc_id % 5 != 1"), scratch_dir)
    base, score = ngram_model.score(docs.where("doc_id % 5 = 1"), model).agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_empty_tables(spark, scratch_dir):
    model = ngram_model.train(documents(spark, []), scratch_dir)
    (row,) = ngram_model.score(documents(spark, ["a"]), model).collect()
    assert (row.n_tokens, row.n_known) == (2, 0) and np.isfinite(row.score)
    assert ngram_model.score(documents(spark, []), model).count() == 0
