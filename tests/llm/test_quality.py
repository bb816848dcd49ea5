"""Quality scores: features by hand, held-out accuracy and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplytics.llm import quality
from tests.llm.texts import documents, words


def test_features(spark):
    texts = [None, " \n\t", "One one one two", "Ab! 12\nAb! 12", " é é ", words(50_000, 1)]
    docs = documents(spark, texts).select("doc_id", quality.text_features("text").alias("x"))
    found = [dict(zip(quality.FEATURES, r.x, strict=True)) for r in docs.orderBy("doc_id").collect()]
    assert set(found[0].values()) == set(found[1].values()) == {0.0}
    assert found[2]["repeated"] == 1 / 4 and found[2]["capitals"] == 1 / 12
    assert found[3]["symbols"] == 2 / 10 and found[3]["digits"] == 4 / 10 and found[3]["repeated_lines"] == 1 / 2
    assert found[4]["repeated"] == 1 / 2 and found[4]["capitals"] == 0
    assert found[5]["size"] == pytest.approx(0.94, abs=0.01)


def made_up_texts(n):
    """Prose, and the same shouted, stuttered or strewn with marks."""
    texts, labels = [], []
    for i in range(n):
        text = " ".join(chr(97 + int(w[1:]) % 26) * (1 + int(w[1:]) % 7) for w in words(20 + i % 50, i).split())
        worse = [text.upper(), " ".join(w for w in text.split() for _ in range(5)), text.replace(" ", " #%& ")]
        texts.append(worse[i % 3] if i % 4 == 0 else text)
        labels.append(int(i % 4 != 0))
    return texts, labels


def test_held_out_accuracy(spark):
    texts, labels = made_up_texts(600)
    docs = documents(spark, texts)
    known = spark.createDataFrame(list(enumerate(labels))[:400], "doc_id long, quality int")
    scored = quality.score_texts(docs, quality.train(docs, known)).where("doc_id >= 400").collect()
    right = [(r.quality_score >= quality.CUT_SCORE) == bool(labels[r.doc_id]) for r in scored]
    assert len(right) == 200 and sum(right) >= 190
    assert all(0 <= r.quality_score <= 1 for r in scored)


def test_odd_rows(spark):
    texts, labels = made_up_texts(40)
    docs = documents(spark, [*texts, None, ""]).withColumn("quality_score", F.lit("own"))
    docs = docs.unionByName(docs)
    known = [(i, q, 1) for i, q in enumerate(labels)]
    known += [known[0], (None, 1, None), (3, None, None), (40, 0, 0), (999, 1, 1)]
    labelled = spark.createDataFrame(known, "doc_id long, quality int, text int")
    scored = quality.score_texts(docs, quality.train(docs, labelled))
    assert scored.columns == docs.columns
    assert scored.where("quality_score between 0 and 1").count() == docs.count()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.0), ([(0, 1)], 1.0)])
def test_labels_of_one_kind(spark, labels, score):
    docs = documents(spark, ["a b", "c d", None])
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert [r.quality_score for r in quality.score_texts(docs, model).collect()] == [score] * 3
    assert quality.score_texts(documents(spark, []), model).count() == 0


def test_every_label_counts(spark):
    """Far more labels than fit in one part; the last one moves the share of good ones."""
    n = 60_000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    one_bad = labels.withColumn("quality", (F.xxhash64("doc_id") != labels.agg(F.max(F.xxhash64("doc_id"))).first()[0]).cast("int"))
    assert quality.train(docs, one_bad).good_share == (n - 1) / n


def test_exact_quantile(spark):
    values = spark.range(10_001).select((F.col("id") * F.col("id")).cast("double").alias("x"))
    for share in (0.0, 0.25, 0.50005, 1.0):
        expected = values.agg(F.percentile("x", F.lit(share))).first()[0]
        assert quality.exact_quantile(values, F.col("x"), share, 10_001) == pytest.approx(expected)
