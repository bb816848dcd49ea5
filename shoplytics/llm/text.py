"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.operators import hash_sets
from shoplytics.sources.sinks import publish_table, work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SPACE = " \t\n\x0b\f\r"

# ASCII characters that separate alphanumeric words; every other character
# (digits, letters, anything outside ASCII) belongs to a word.
WORD_BREAKS = "".join(
    c for c in map(chr, range(128)) if not c.isalnum()
)

HASH_SET_ROWS = hash_sets.MAX_ROWS


def alphanumeric_words(text: Column) -> Column:
    """Words of digits, ASCII letters and non-ASCII characters, A-Z lower-cased.

    Null and text without words give an empty array.
    """
    spaced = F.translate(text, UPPER + WORD_BREAKS, UPPER.lower() + " " * len(WORD_BREAKS))
    trimmed = F.trim(spaced)
    return F.when(F.length(trimmed) > 0, F.split(trimmed, " +")).otherwise(
        F.array().cast("array<string>")
    )


def count_space_separated(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(ASCII_SPACE))
    words = F.size(F.split(trimmed, "[ \\t-\\r]+"))
    return F.when(F.length(trimmed) > 0, words).otherwise(0).cast("long")


def row_key(name: Column, *content: Column) -> Column:
    """A text that tells rows apart by an id, which may be null, and their content."""
    return F.to_json(F.struct(name.alias("id"), F.xxhash64(*content).alias("content")))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table of the shared folder and read back.

    Spark then knows their size when it plans a join with whole texts: small
    results are broadcast and the texts stay where they are; large ones are not.
    """
    return publish_table(rows, work_dir(rows.sparkSession, name))


def matching_rows(docs: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``wanted``, with its other columns.

    ``wanted`` holds each ``_key`` once, and as ``_rows`` the number of rows that
    have it. Of wholly equal rows one is returned; only these are shuffled.
    """
    wanted, keyed = stored(wanted, "wanted rows"), docs.withColumn("_key", key)
    once = keyed.join(wanted.where("_rows = 1"), "_key")
    repeated = keyed.join(wanted.where("_rows > 1"), "_key").dropDuplicates(["_key"])
    return once.unionByName(repeated).drop("_key", "_rows")


def hash_set(members: DataFrame, name: str) -> DataFrame:
    """``_hash_row`` and its ``_bits``, set for the values of column ``name``."""
    return hash_sets.hash_set(members, name, HASH_SET_ROWS)


def perhaps_listed(rows: DataFrame, name: str, listed: DataFrame) -> DataFrame:
    """``rows`` with ``_perhaps``: false only if the value of ``name`` is not in ``listed``.

    The values of ``listed``, however many, are broadcast as a hash set of bounded
    size. So only the rows that may be listed need a join, and the others, with
    their texts, stay where they are.
    """
    return hash_sets.perhaps_in(rows, name, hash_set(listed, name), HASH_SET_ROWS)
