"""From raw documents to token files for training.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run``
writes every stage's result as Parquet and reads it back for the next one. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import decontamination, jobs, language, mixing, simhash, token_files
from shoplytics.sources.sinks import new_version, work_dir

MIN_CONFIDENCE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told.

    These are null and letterless texts, and texts whose most likely language
    is less likely than not.
    """
    found = language.identify(
        docs.select(F.struct(*docs.columns).alias("doc")),
        language.train(jobs.read(spark, data_dir, "documents")),
        text_col="doc.text",
        declared=F.col("doc.lang"),
        host=F.col("doc.source"),
    )
    return found.where(F.col("confidence") >= MIN_CONFIDENCE).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.remove_contamination(docs, jobs.read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    quality = jobs.quality_weights(jobs.read(spark, data_dir, "labels"))
    return mixing.mix_documents(docs, mixing.plan_mix(docs, quality))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    path = work_dir(spark, "tokens", new_version())
    token_files.write_token_files(docs, path, jobs.tokenizer_path(), jobs.END_ID, by_word=True)
    return token_files.read_documents(spark, path)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = jobs.read(spark, data_dir, "documents")
    base = work_dir(spark, "pipeline", new_version())
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
