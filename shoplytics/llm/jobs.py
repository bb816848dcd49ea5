"""One job per corpus operator: ``job(spark, data_dir) -> DataFrame``.

Each job applies its operator to whole tables of ``data_dir`` and returns one
row per document, vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import (
    decontamination,
    divergence,
    language,
    mixing,
    ngram_model,
    quality,
    repeats,
    simhash,
    token_files,
    vector_search,
)
from shoplytics.llm import personal_data as personal_data_spans
from shoplytics.sources.sinks import new_version, work_dir
from shoplytics.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}


# Texts are long: ten thousand rows, the usual batch, can take a worker's whole memory.
BATCH_BYTES = 2_000_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of ``data_dir``; the session then hands it to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def hex64(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", hex64(F.col("fingerprint")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and of which items."""
    found = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weight of labelled documents: good ones four times that of bad ones."""
    weight = F.lit(1.0)
    for quality, value in QUALITY_WEIGHTS.items():
        weight = F.when(F.col("quality") == quality, value).otherwise(weight)
    return labels.select(F.col("doc_id").alias("id"), weight.alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    plan = mixing.plan_mix(
        read(spark, data_dir, "documents"), quality_weights(read(spark, data_dir, "labels"))
    )
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document starts in the token files of the corpus, and its checksum."""
    path = work_dir(spark, "tokens", new_version())
    token_files.write_token_files(
        read(spark, data_dir, "documents"), path, tokenizer_path(), END_ID, by_word=True
    )
    return token_files.read_documents(spark, path)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page from its text, markup and address."""
    pages = read(spark, data_dir, "pages")
    host = language.host_of(F.col("url"))
    found = language.identify(
        pages.withColumn("text", language.page_text(F.col("html"))),
        language.train(read(spark, data_dir, "documents")),
        declared=language.declared_language(F.col("html")),
        host=host,
        suffix=F.substring_index(host, ".", -1),
    )
    return found.select("page_id", "language", "confidence")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = personal_data_spans.find_personal_data(read(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(strict, kind) for kind in personal_data_spans.KINDS if kind != "secret"),
        F.sha2(places(strict), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
        count(F.col("spans"), "secret"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return vector_search.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = ngram_model.train(docs.where(~held_out), work_dir(spark, "ngrams", new_version()))
    return ngram_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that repeat."""
    found = repeats.remove_repeats(read(spark, data_dir, "documents"))
    cut = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        cut.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(docs, labels.where(~held_out))
    return quality.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.CUT_SCORE).cast("int").alias("predicted"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one apart."""
    return divergence.audit_sources(read(spark, data_dir, "documents"))
