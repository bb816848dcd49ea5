"""Language identification by Bayesian evidence fusion.

Three kinds of evidence about the language of a text are multiplied: the
likelihood of its letters under a byte trigram model of each language, the
language that its markup or metadata declares, and a prior for the place it
comes from. Hosts borrow their prior from their address suffix, and suffixes
from the whole collection, so a host with few pages is not taken at its word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.arrays import release_memory
from shoplytics.llm.text import stored
from shoplytics.sources.sinks import checkpoint_table

TRIGRAMS = 1 << 14
# Letters as they count for trigrams: A-Z lower-cased, other ASCII a space.
LETTERS = np.array(
    [ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)] + list(range(128, 256)),
    np.uint32,
)
LETTERLESS = 32 * (961 + 31 + 1) % TRIGRAMS
# Trigrams overlap and words repeat: a text weighs as this many independent ones at most.
FULL_WEIGHT = 60.0
# How often a declared language is right, and the weight of a parent's prior in documents.
DECLARED_RIGHT = 0.9
PARENT_WEIGHT = 20.0


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of trigrams, one column per language."""

    languages: list[str]
    logs: np.ndarray


def trigrams(text: str) -> np.ndarray:
    """Table places of a text's byte trigrams that hold a letter."""
    code = LETTERS[np.frombuffer(f" {text} ".encode(), np.uint8)]
    if len(code) < 3:
        return np.empty(0, np.int64)
    place = (code[:-2] * 961 + code[1:-1] * 31 + code[2:]) % TRIGRAMS
    return place[(code[:-2] != 32) | (code[1:-1] != 32) | (code[2:] != 32)].astype(np.int64)


def train(
    docs: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    sample: int = 20_000,
    min_rows: int = 5,
) -> LanguageModel:
    """Fit a trigram model to labelled texts.

    Uses about ``sample`` rows of each label, chosen by a hash of their text, and
    all its rows if there are fewer, so a rare language is fitted however many
    texts the others have. Rows without label or text are left out, and so are
    labels with under ``min_rows`` rows: smoothing would outweigh their text.
    """
    labelled = docs.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")).where(
        F.col("label").isNotNull() & F.col("text").isNotNull()
    )
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sizes = labelled.groupBy("label").agg(F.count("*").alias("n"), F.min(draw).alias("least"))
    # The least draw is always in, so many copies of one text cannot leave a label empty.
    limits = {r.label: max(sample / r.n, r.least) for r in sizes.where(F.col("n") >= min_rows).collect()}
    languages = sorted(limits)
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))
    chosen = labelled.where(draw <= F.try_element_at(limit, F.col("label"))) if limits else labelled.limit(0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = seen.setdefault(label, np.zeros(TRIGRAMS, np.int64))
                own += np.bincount(trigrams(text), minlength=TRIGRAMS)
        for label, own in seen.items():
            (place,) = np.nonzero(own)
            yield pa.record_batch(
                [pa.array([label] * len(place), pa.string()), pa.array(place), pa.array(own[place])],
                names=["label", "place", "n"],
            )

    counts = np.full((TRIGRAMS, len(languages)), 0.5)
    rows = chosen.mapInArrow(count, "label string, place long, n long").groupBy("label", "place").agg(F.sum("n").alias("n"))
    found = rows.toArrow()  # at most TRIGRAMS rows a language
    column = pc.index_in(found["label"], pa.array(languages, pa.string())).to_numpy()
    counts[found["place"].to_numpy(), column] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def text_evidence(text: Column, model: LanguageModel) -> Column:
    """Log likelihood of a text under each language; null without letters."""

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            places = trigrams(text.as_py() or "")
            if len(places):
                mean = model.logs[places].mean(axis=0, dtype=np.float64)
                out.append(mean * len(places) * FULL_WEIGHT / (len(places) + FULL_WEIGHT))
            else:
                out.append(None)
        release_memory()
        return pa.array(out, pa.list_(pa.float64()))

    return evidence(text)


def _normalise(logs: Column) -> Column:
    """Probabilities in proportion to the exponentials of ``logs``."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    total = F.aggregate(raised, F.lit(0.0), lambda a, x: a + x)
    return F.transform(raised, lambda x: x / total)


def host_priors(rows: DataFrame, model: LanguageModel, text_col: str, host: Column, suffix: Column) -> DataFrame:
    """Prior language probabilities by host: ``_host``, ``_suffix``, ``_prior``.

    The texts' own probabilities are added up by host, suffix and overall; each
    level is smoothed with the one above it.
    """
    n = len(model.languages)
    texts = rows.select(
        host.alias("_host"), suffix.alias("_suffix"), text_evidence(F.col(text_col), model).alias("logs")
    ).where("logs is not null")
    texts = texts.select("_host", "_suffix", _normalise(F.col("logs")).alias("p"))
    hosts = checkpoint_table(
        texts.groupBy("_host", "_suffix").agg(F.array(*(F.sum(F.get("p", F.lit(i))) for i in range(n))).alias("seen")),
        "language counts by host",
    )
    add_up = F.array(*(F.sum(F.get("seen", F.lit(i))) for i in range(n))).alias("above")
    overall = hosts.agg(add_up).first()[0]
    shares = [(x or 0.0) + 1.0 for x in overall] if overall else [1.0] * n
    top = F.array(*(F.lit(x / sum(shares)) for x in shares))

    def smooth(seen: Column, parent: Column) -> Column:
        total = F.aggregate(seen, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(seen, parent, lambda s, p: (s + PARENT_WEIGHT * p) / (total + PARENT_WEIGHT))

    suffixes = hosts.groupBy("_suffix").agg(add_up).select(
        F.col("_suffix").alias("_of"), smooth(F.col("above"), top).alias("parent")
    )
    return hosts.join(suffixes, F.col("_suffix").eqNullSafe(F.col("_of"))).select(
        "_host", "_suffix", smooth(F.col("seen"), F.col("parent")).alias("_prior")
    )


def identify(
    rows: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    declared: Column | None = None,
    host: Column | None = None,
    suffix: Column | None = None,
) -> DataFrame:
    """Add ``language`` and ``confidence`` to every row.

    ``confidence`` is the probability of the most likely language; ties go to
    the first in alphabetical order. Both are null for texts without letters,
    null texts among them, and for a model without languages. A declared
    language that the model lacks, or null, says nothing.
    """
    nothing = F.lit(None).cast("string")
    declared, host, suffix = (nothing if c is None else c for c in (declared, host, suffix))
    n = len(model.languages)
    if not n:
        return rows.select("*", nothing.alias("language"), F.lit(None).cast("double").alias("confidence"))
    priors = stored(host_priors(rows, model, text_col, host, suffix), "language priors")
    names = F.array(*(F.lit(x) for x in model.languages))
    wrong = (1 - DECLARED_RIGHT) / max(1, n - 1)
    told = F.transform(
        names,
        lambda x: F.when(~F.array_contains(names, F.col("_declared")) | F.col("_declared").isNull(), 0.0)
        .when(x == F.col("_declared"), float(np.log(DECLARED_RIGHT)))
        .otherwise(float(np.log(wrong or 1e-9))),
    )
    prior = F.coalesce("_prior", F.array(*(F.lit(1.0 / n) for _ in range(n))))
    logs = F.zip_with(
        F.zip_with("_logs", told, lambda a, b: a + b), prior, lambda a, p: a + F.log(p)
    )
    best = F.array_max("_chance")
    return (
        rows.withColumns(
            {
                "_at_host": host,
                "_at_suffix": suffix,
                "_declared": declared,
                "_logs": text_evidence(F.col(text_col), model),
            }
        )
        .join(
            priors,
            F.col("_at_host").eqNullSafe(F.col("_host")) & F.col("_at_suffix").eqNullSafe(F.col("_suffix")),
            "left",
        )
        .withColumn("_chance", _normalise(logs))
        .select(
            *(F.col(c) for c in rows.columns),
            F.get(names, (F.array_position("_chance", best) - 1).cast("int")).alias("language"),
            best.alias("confidence"),
        )
    )


def page_text(html: Column) -> Column:
    """Visible text of a page: without scripts, styles, comments, tags and entities."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return F.regexp_replace(html, hidden, " ")


def declared_language(html: Column) -> Column:
    """Two-letter language of the ``lang`` attribute of the ``html`` tag, or null."""
    found = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2})""", 1))
    return F.nullif(found, F.lit(""))


def host_of(url: Column) -> Column:
    """Lower-cased host of an address, or null."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(found, F.lit(""))
