"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=("a", "b")):
    """A documents table with ids from 0 and the given texts, null ones included."""
    rows = [
        (i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def words(n, seed):
    """``n`` invented words that differ between seeds."""
    return " ".join(f"w{(i * 7919 + seed * 104729) % 99991}" for i in range(n))
