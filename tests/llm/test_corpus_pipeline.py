"""Each stage of the corpus pipeline on made-up documents, odd ones included."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.texts import SCHEMA, documents, words

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prose(n, seed):
    """Words that mix common English letters, different for each seed."""
    return " ".join(f"the {'aeiou'[(i * seed) % 5]}n{'dgst'[(i + seed) % 4]}ing{'aeiou'[(i + seed * i) % 5]}" for i in range(n))


@pytest.fixture
def folder(spark, scratch_dir):
    quiz = "which " + words(12, 99)
    texts = [prose(40 + i, i) for i in range(30)] + [prose(45, 5)] * 3 + [f"{prose(30, 40)} {quiz}", None, "", "123 456"]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q", quiz), ("none", None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i in range(20)] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def ids(docs):
    return sorted(r.doc_id for r in docs.collect())


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert known.columns == COLUMNS and ids(known) == list(range(34))  # not the null, empty and letterless ones
    single = corpus_pipeline.drop_near_duplicates(spark, known, folder)
    assert single.columns == COLUMNS and not {30, 31, 32} & set(ids(single)) and 33 in ids(single)
    clean = corpus_pipeline.remove_benchmarks(spark, single, folder)
    assert clean.columns == COLUMNS and set(ids(single)) - set(ids(clean)) == {33}
    mixed = corpus_pipeline.mix_sources(spark, clean, folder)
    assert mixed.columns == COLUMNS and set(ids(mixed)) <= set(ids(clean))
    tokens = corpus_pipeline.write_tokens(spark, mixed, folder)
    assert ids(tokens) == ids(mixed) and all(r.n_tokens > 1 for r in tokens.collect())


def test_repeated_rows_and_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    twice = docs.unionByName(docs)
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, twice, folder).columns == COLUMNS
        assert stage(spark, empty, folder).count() == 0
    assert corpus_pipeline.drop_near_duplicates(spark, twice, folder).count() == corpus_pipeline.drop_near_duplicates(spark, docs, folder).count()


def test_whole_run(spark, folder):
    found = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    starts = [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    assert found and [r.start for r in found] == starts
