"""Quality of texts, learned from pairs of better and worse ones.

A Bradley-Terry model gives every text a strength, so that the odds of one text
being preferred to another follow from the difference of their strengths. The
strength is a weighted sum of features of the whole text. The weights are fitted
by logistic loss on feature differences of pairs that hold one good and one bad
labelled text. The cut between good and bad lies at the quantile of labelled
strengths that equals the share of bad labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shoplytics.llm.text import ASCII_SPACE, UPPER
from shoplytics.sources.sinks import checkpoint_table

PAIRS_PER_TEXT = 4
CUT_SCORE = 0.3
# Marks and digits of ordinary prose do not count as symbols.
SYMBOLS = "!#$%&*+/<=>@[\\]^_`{|}~"


def _bytes(characters: str) -> np.ndarray:
    """Which of the 256 bytes are among some ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


LETTERS = _bytes(UPPER + UPPER.lower()) | (np.arange(256) > 127)
FEATURES = ("symbols", "digits", "capitals", "repeated", "distinct", "repeated_lines", "word_length", "size")


def _item_counts(split: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every list of texts: items, distinct items and items equal to the one before.

    Empty items do not count.
    """
    owner = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    items = pc.list_flatten(split)
    real = pc.greater(pc.binary_length(items), 0).to_numpy(zero_copy_only=False)
    coded = items.dictionary_encode()
    item, owner = coded.indices.to_numpy()[real].astype(np.int64), owner[real]
    same = (item[1:] == item[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.unique(owner * max(len(coded.dictionary), 1) + item) // max(len(coded.dictionary), 1)
    return tuple(np.bincount(x, minlength=len(split)) for x in (owner, distinct, owner[1:][same]))


@F.arrow_udf(ArrayType(DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    """FEATURES of whole texts, from about 0 to 1; shares are of bytes.

    Null and blank texts have only zeros. White space is the ASCII kind.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    content = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)

    def count(kind: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(kind[content], dtype=np.int64)])[ends]
        return np.diff(upto, prepend=0)

    shown = count(~_bytes(ASCII_SPACE))
    n_words, distinct_words, same = _item_counts(pc.ascii_split_whitespace(texts))
    n_lines, distinct_lines, _ = _item_counts(pc.split_pattern(texts, "\n"))
    some = np.maximum(n_words, 1)
    found = {
        "symbols": count(_bytes(SYMBOLS)) / np.maximum(shown, 1),
        "digits": count(_bytes("0123456789")) / np.maximum(shown, 1),
        "capitals": count(_bytes(UPPER)) / np.maximum(count(LETTERS), 1),
        "repeated": same / some,
        "distinct": np.log1p(distinct_words) / np.log1p(some),
        "repeated_lines": 1 - distinct_lines / np.maximum(n_lines, 1),
        "word_length": np.minimum(shown / some / 20, 1),
        "size": np.log10(some) / 5,
    }
    values = np.where(shown > 0, np.array([found[name] for name in FEATURES]), 0.0)
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), values.T.ravel())


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, the strength at the cut, and the share of good labels."""

    weights: tuple[float, ...]
    cut: float
    good_share: float

    def strength(self, features: Column) -> Column:
        weighted = F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, weight: x * weight)
        return F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x)

    def score(self, features: Column) -> Column:
        """From 0 to 1, higher for better texts, and CUT_SCORE at the cut.

        It is the odds of being preferred to a text at the cut, scaled to give
        CUT_SCORE there. A model without pairs gives the share of good labels.
        """
        if not any(self.weights):
            return F.lit(self.good_share)
        above = self.strength(features) - self.cut
        return 1 / (1 + F.exp(-above - math.log(CUT_SCORE / (1 - CUT_SCORE))))


def preference_pairs(labelled: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """``better`` and ``worse`` features: every text beside some of the other label.

    ``labelled`` holds ``id``, ``good``, ``features`` and ``part``, which numbers
    ranges of ``good`` and ``id`` in order. Texts of the rarer label come round
    again, beside others each time.
    """
    most = max(n_good, n_bad)
    turn, again = F.col("id") % most, F.floor(F.col("id") / most)
    better, worse = (turn, (turn + again) % n_bad) if n_good >= n_bad else ((turn + again) % n_good, turn)
    pairs = labelled.sparkSession.range(most * PAIRS_PER_TEXT).select(better.alias("better_place"), worse.alias("worse_place"))
    # Texts are numbered within their part; the parts before it are only counted.
    upto = Window.partitionBy("good").orderBy("part")
    parts = labelled.groupBy("good", "part").agg(F.count("*").alias("n"))
    parts = parts.select("good", "part", (F.sum("n").over(upto) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("good", "part").orderBy("id", "features")) - 1
    numbered = labelled.withColumn("place", place).join(F.broadcast(parts), ["good", "part"])
    numbered = numbered.withColumn("place", F.col("place") + F.col("before"))
    for name in ("better", "worse"):
        side = numbered.where(F.col("good") == (name == "better"))
        pairs = pairs.join(side.select(F.col("place").alias(f"{name}_place"), F.col("features").alias(name)), f"{name}_place")
    return pairs.select("better", "worse")


def exact_quantile(values: DataFrame, column: Column, share: float, n: int) -> float:
    """The quantile of ``n`` values, between neighbours by distance.

    Approximate quantiles on either side of it leave few values to be gathered.
    """
    near = F.percentile_approx("value", F.array(*(F.lit(min(max(share + x, 0.0), 1.0)) for x in (-0.001, 0.001))), 10_000)
    values = values.select(column.alias("value"))
    low, high = values.agg(near).first()[0]
    place = share * (n - 1)
    below, within = values.agg(
        F.count(F.when(F.col("value") < low, 1)), F.count(F.when(F.col("value").between(low, high), 1))
    ).first()
    inside = values.where(F.col("value").between(low, high))
    if not below <= place <= below + within - 1:
        inside, below, within = values, 0, n
    return inside.agg(F.percentile("value", F.lit((place - below) / max(within - 1, 1)))).first()[0]


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the model on texts labelled 1 (good) or 0 (bad); other labels are left out.

    Every labelled text is used. Repeated labels and texts count as often as they
    occur.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")
    )
    # Features are taken before the join, so that no text is shuffled.
    texts = docs.select(F.col(id_col).alias("id"), text_features(text_col).alias("features"))
    labelled = checkpoint_table(texts.join(known, "id").select("id", "good", "features"), "labelled texts")
    labelled = labelled.repartitionByRange("good", "id").withColumn("part", F.spark_partition_id())
    labelled = checkpoint_table(labelled, "labelled texts in order")
    n, good = labelled.agg(F.count("*"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0))).first()
    share = good / n if n else 0.5
    if good in (0, n):
        return QualityModel((0.0,) * len(FEATURES), 0.0, share)
    more = F.zip_with("better", "worse", lambda b, w: b - w)
    less = F.zip_with("better", "worse", lambda b, w: w - b)
    # Each pair is told once from either side, so that no side is always first.
    sides = F.array(*(F.struct(F.lit(label).alias("label"), x.alias("x")) for label, x in ((1.0, more), (0.0, less))))
    told = preference_pairs(labelled, good, n - good).select(F.inline(sides))
    told = told.select("label", array_to_vector("x").alias("features"))
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=50).fit(told)
    model = QualityModel(tuple(float(w) for w in fitted.coefficients), 0.0, share)
    cut = exact_quantile(labelled, model.strength(F.col("features")), 1 - share, n)
    return QualityModel(model.weights, float(cut), share)


def score_texts(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality_score``; a column of that name is replaced."""
    return docs.withColumn("quality_score", model.score(text_features(text_col)))
