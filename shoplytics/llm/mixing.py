"""Mixing text sources to target weights.

Every document draws an exponential key divided by its quality weight, so that
the documents with the smallest keys are a weighted sample without replacement
(Efraimidis and Spirakis). A source's target is met by whole epochs over all its
documents, then by documents in key order until their sizes add up to the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.text import count_space_separated, matching_rows, row_key
from shoplytics.sources.sinks import checkpoint_table

# Mean number of documents that one task sorts by key.
DOCS_PER_RANGE = 100_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int
) -> DataFrame:
    """How much to take from each source.

    ``sizes`` has ``source`` and ``source_size``, a row per source. Sources in
    code point order, null last, get ``weights`` in turn and share ``share``
    times all sizes by weight. No target exceeds ``max_epochs`` times its
    source; what is cut goes to the others by weight. Adds ``place`` and
    ``target``.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # Filling all sources evenly by weight, those with the least room a weight are full first.
    by_room = Window.orderBy("room", "place")
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = F.array(*(F.lit(float(w)) for w in weights))
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.get(order, (F.col("place") - 1) % len(weights)))
        .withColumn("limit", limit)
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    before = F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    full = ranked.withColumn("full", before + F.col("room") * open_weight <= F.col("budget"))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    level = rest / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight"))
    return full.select("source", "source_size", "place", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    quality: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes from every document.

    ``quality`` may give documents a positive ``weight`` by ``id``; others weigh
    1. Sizes count runs of characters other than ASCII white space; null and
    blank texts have size 0 and are never taken. Returns ``key`` (see
    ``row_key``), ``rows`` (equal ones), ``id``, ``size``, ``source_size``, ``target`` (both of the
    document's source) and ``taken``, a multiple of the size. Wholly equal rows
    count as one document. The result depends on the rows and the seed alone.
    """
    sized = docs.select(
        row_key(F.col(id_col), F.col(source_col), F.col(text_col)).alias("key"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        count_space_separated(F.col(text_col)).alias("size"),
    )
    sized = sized.groupBy(*sized.columns).agg(F.count("*").alias("rows"))
    if quality is not None:
        best = quality.groupBy("id").agg(F.max("weight").alias("weight"))
        sized = sized.join(best, "id", "left")
    else:
        sized = sized.withColumn("weight", F.lit(1.0))
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    arrival = -F.log(uniform) / F.coalesce("weight", F.lit(1.0))
    sized = checkpoint_table(sized.withColumn("arrival", arrival), "document sizes")

    ranges = sized.count() // DOCS_PER_RANGE + 1
    targets = checkpoint_table(
        source_targets(
            sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs
        ),
        "source targets",
    )
    placed = sized.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).withColumn("range", F.floor((1 - F.exp(-F.col("arrival"))) * ranges))
    earlier = Window.partitionBy("place").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        placed.groupBy("place", "range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .drop("range_size")
    )
    within = Window.partitionBy("place", "range").orderBy("arrival", "key")
    upto = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    # Rounding must not lose an epoch of a target that is a whole multiple.
    epochs = F.floor(F.try_divide("target", "source_size") + 1e-9)
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    again = middle <= F.col("target") - F.col("epochs") * F.col("source_size")
    times = F.when(F.col("size") > 0, F.col("epochs") + again.cast("long")).otherwise(0)
    return (
        placed.withColumn("upto", upto)
        .join(sums, ["place", "range"])
        .withColumn("epochs", epochs)
        .select(
            "key", "rows", "id", "size", "source_size", "target", (times * F.col("size")).cast("long").alias("taken")
        )
    )


def mix_documents(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of a plan made by ``plan_mix``, each as often as it is taken.

    Columns are unchanged; documents that are not taken are left out.
    """
    times = plan.where("taken > 0").select(
        F.col("key").alias("_key"),
        F.col("rows").alias("_rows"),
        F.try_divide("taken", "size").cast("int").alias("_times"),
    )
    key = row_key(F.col(id_col), F.col(source_col), F.col(text_col))
    return (
        matching_rows(docs, key, times)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
        .select(*docs.columns)
    )
