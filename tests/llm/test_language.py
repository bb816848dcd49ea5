"""Held-out accuracy of language identification, and its fallbacks."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplytics.llm import language
from shoplytics.sources.tables import table_path
from tests.conftest import data_dir
from tests.llm.texts import SCHEMA


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(table_path(data_dir("sf0.01"), "documents")).where("lang is not null")
    model = language.train(docs.where("doc_id % 5 != 1"))
    rest = docs.where("doc_id % 5 = 1")
    by_text = language.identify(rest, model)
    right = by_text.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95


def test_evidence_decides_short_texts(spark):
    # Invented sentences in two languages.
    rows = [(i, "the thing with the other thing", "en", "x", 1) for i in range(50)]
    rows += [(i, "der die das und nicht auch", "de", "y", 1) for i in range(50, 100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.train(docs)
    asked = [
        (1, "a", "de", "y", 1), (2, "a", "en", "x", 1), (3, "the thing with the other", "de", "x", 1),
        (4, None, "en", "x", 1), (5, "123 ...", "en", "x", 1), (6, "", None, None, None), (7, "der die das und nicht", None, None, 1),
    ]
    rows = docs.unionByName(spark.createDataFrame(asked, SCHEMA).withColumn("doc_id", F.col("doc_id") + 1000))
    found = language.identify(rows, model, declared=F.col("lang"), host=F.col("source"))
    answers = {r.doc_id - 1000: r.language for r in found.where("doc_id > 1000").collect()}
    assert answers == {1: "de", 2: "en", 3: "en", 4: None, 5: None, 6: None, 7: "de"}


def test_rare_languages_are_kept(spark):
    # Invented sentences: 20 in one language beside 30,000 in another, and a label of copies.
    common = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("the thing with the other thing "), "id").alias("text"), F.lit("en").alias("lang")
    )
    rare = [(i, f"der die das und nicht auch {i}", "de") for i in range(20)]
    rare += [(i, "questo non era ancora della", "it") for i in range(300)]
    docs = common.unionByName(spark.createDataFrame(rare, "doc_id long, text string, lang string"))
    model = language.train(docs, sample=100)
    assert model.languages == ["de", "en", "it"]
    asked = spark.createDataFrame([("das und nicht die",), ("with the other",), ("non era della",)], "text string")
    found = {r.text: r.language for r in language.identify(asked, model).collect()}
    assert found == {"das und nicht die": "de", "with the other": "en", "non era della": "it"}


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "text", None, "x", 1)], SCHEMA)
    (row,) = language.identify(docs, language.train(docs)).collect()
    assert row.language is None and row.confidence is None
    assert language.identify(docs.limit(0), language.train(docs)).count() == 0


def test_pages(spark):
    # Made-up pages.
    html = '<!DOCTYPE html><HTML class="a" lang="fr-CA"><script>var t="</p>";</script><p>Un &amp; deux<!-- x --></p>'
    row = spark.createDataFrame([(html, "HTTPS://me@News.example.org:80/a"), (None, "nothing")], "h string, u string")
    found = row.select(
        F.trim(language.page_text(F.col("h"))), language.declared_language(F.col("h")), language.host_of(F.col("u"))
    ).collect()
    assert found[0][0].split() == ["Un", "deux"]
    assert tuple(found[0][1:]) == ("fr", "news.example.org")
    assert tuple(found[1]) == (None, None, None)
