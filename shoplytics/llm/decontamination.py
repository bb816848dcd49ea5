"""Removing benchmark passages from training documents.

Benchmark items are cut into windows of consecutive words. A hash set of them, one
bit a window, is broadcast; its size has a fixed bound, however large the benchmark
is. Every window of every document is looked up in it, and only those whose bit is
set are joined with the benchmark's windows by their whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.text import WORD_BREAKS, alphanumeric_words, perhaps_listed, row_key, stored
from shoplytics.sources.sinks import checkpoint_table

def _window(words: Column, start: Column, size: int) -> Column:
    return F.concat_ws(" ", F.slice(words, start + 1, size))


def _windows(words: Column, size: int) -> Column:
    """All runs of ``size`` consecutive words as structs of start, words, gram."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    found = F.transform(
        starts,
        lambda i: F.struct(
            i.alias("start"), F.lit(size).alias("words"), _window(words, i, size).alias("gram")
        ),
    )
    return F.when(F.size(words) >= size, found)


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """The distinct windows of all items: ``gram``, ``words`` and its ``items``.

    An item with fewer than ``size`` words, but not none, is one window.
    """
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"),
        alphanumeric_words(F.col(text_col)).alias("all"),
    ).where(F.size("all") > 0)
    width = F.least(F.size("all"), F.lit(size))
    starts = F.explode(F.sequence(F.lit(0), F.size("all") - width))
    return (
        items.select("item", "all", width.alias("words"), starts.alias("start"))
        .select(
            "item", "words", F.expr("concat_ws(' ', slice(all, start + 1, words))").alias("gram")
        )
        .groupBy("gram", "words")
        .agg(F.collect_set("item").alias("items"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 10,
) -> DataFrame:
    """Which words of each document lie in a window of a benchmark item.

    Returns ``id``, ``content`` (hash of the text), ``n_words``, ``n_hit`` (words
    inside any occurring window), ``spans`` (merged runs of hit words, ``start``
    and exclusive ``end``) and ``items`` (sorted ids of items with an occurring
    window). Null and wordless texts have no words and no hits; wholly equal
    rows are reported once.
    """
    windows = checkpoint_table(
        benchmark_windows(benchmark, item_col, item_text_col, size), "benchmark windows"
    )
    # At most `size` lengths, whatever the size of the benchmark.
    lengths = [r[0] for r in windows.select("words").distinct().collect()]
    words = F.col("all")
    # One row per document carries its word count; the others are its windows. Its
    # text is like no window's, and unlike nulls, these rows spread over all tasks.
    no_gram = F.concat(F.lit("-"), F.col("content").cast("string"))
    count = F.array(F.struct(F.lit(-1).alias("start"), F.size(words).alias("words"), no_gram.alias("gram")))
    nothing = F.slice(count, 1, 0)
    rows = F.concat(count, *(F.coalesce(_windows(words, n), nothing) for n in sorted(lengths)))
    seen = (
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("content"),
            alphanumeric_words(F.col(text_col)).alias("all"),
        )
        .select("id", "content", F.inline(rows))
        .transform(perhaps_listed, "gram", windows)
        .where((F.col("start") < 0) | F.col("_perhaps"))
        .drop("_perhaps")
        .join(windows.select("gram", "items"), "gram", "left")
        .where((F.col("start") < 0) | F.col("items").isNotNull())
    )
    hit = F.col("start") >= 0
    span = F.struct(F.col("start"), (F.col("start") + F.col("words")).alias("end"))
    found = seen.groupBy("id", "content").agg(
        F.max(F.when(~hit, F.col("words"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_set(F.when(hit, span))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    spans = F.expr(
        """aggregate(hits, cast(array() as array<struct<start:int,end:int>>), (done, hit) ->
             if(size(done) > 0 and element_at(done, -1).end >= hit.start,
                concat(slice(done, 1, size(done) - 1), array(struct(
                  element_at(done, -1).start as start,
                  greatest(element_at(done, -1).end, hit.end) as end))),
                concat(done, array(hit))))"""
    )
    length = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.withColumn("spans", spans).select(
        "id", "content", "n_words", length.alias("n_hit"), "spans", "items"
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 10,
    spans_only: bool = False,
) -> DataFrame:
    """Drop documents with a benchmark window, or cut only the hit words out.

    With ``spans_only`` every document stays, and the hit words go together
    with the separators after them. Columns are unchanged.
    """
    hits = (
        find_contamination(docs, benchmark, id_col, text_col, size=size)
        .where("n_hit > 0")
        .select(F.to_json(F.struct("id", "content")).alias("_key"), F.col("spans").alias("_spans"))
    )
    hits = stored(hits, "contaminated rows")
    keyed = docs.withColumn("_key", row_key(F.col(id_col), F.col(text_col)))
    if not spans_only:
        keyed = keyed.transform(perhaps_listed, "_key", hits)
        unsure = keyed.where("_perhaps").join(hits, "_key", "left_anti")
        return keyed.where("not _perhaps").unionByName(unsure).select(*docs.columns)
    breaks = "".join(f"\\x{ord(c):02x}" for c in WORD_BREAKS)
    # Each piece is a word with the separators after it.
    pieces = F.split(text_col, f"(?<=[{breaks}])(?=[^{breaks}])")
    lead = F.when(F.col(text_col).rlike(f"^[{breaks}]"), 1).otherwise(0)
    kept = F.filter(
        pieces,
        lambda piece, i: ~F.exists("_spans", lambda s: (i - lead >= s.start) & (i - lead < s.end)),
    )
    text = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(F.concat_ws("", kept))
    return keyed.join(hits, "_key", "left").withColumn(text_col, text).select(*docs.columns)
