"""How far the word use of sources of one language lies apart.

Terms are counted by single-pass in-memory indexing. Each task gathers postings
(language, term, source, occurrences, documents) of its documents until memory
fills, and spills them as runs sorted by term, one for each hash shard. Every
shard merges its runs into the frequencies of its terms. Shares of terms that a
source lacks depend on its size alone, so two sources are compared as if they
shared no term, and the terms that they do share then correct the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from decimal import Decimal
from itertools import count, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.arrays import slices
from shoplytics.sources.sinks import checkpoint_table

SCALE = 1_000_000_000
MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Postings that a task holds in memory, and pairs of sources that it compares at once.
BLOCK_POSTINGS = 1_000_000
BLOCK_PAIRS = 1_000_000
MERGE_ROWS = 4_096
SHARDS_PER_PARTITION = 4

# Each byte of a text as it counts in terms: A-Z in lower case, and other ASCII characters as spaces.
TERM_BYTES = np.array([c if c > 127 or chr(c).isalpha() else 32 for c in range(256)], np.uint8)
TERM_BYTES[65:91] += 32

# A run holds the terms of one shard in order: keys are languages and terms with KEY_BREAK between
# them, which no term contains, and each key has its postings by source.
KEY_BREAK = "\0"
RUNS = (
    "shard int, keys array<string>, docs array<bigint>, ends array<bigint>, "
    "sources array<string>, counts array<bigint>"
)
FREQUENCIES = "lang string, term string, total bigint, sources array<string>, counts array<bigint>"


def split_terms(texts: pa.Array) -> pa.Array:
    """The terms of each text, with empty ones at either end of some."""
    texts = texts.cast(pa.large_string())
    _, ends, content = texts.buffers()
    plain = pa.py_buffer(TERM_BYTES[np.frombuffer(content or b"", np.uint8)].tobytes())
    return pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), ends, plain, offset=texts.offset).cast(pa.string())
    )


def add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def postings(batch: pa.RecordBatch) -> pa.Table:
    """``key, source, n, docs``: occurrences and documents of terms by language and source.

    ``batch`` holds ``lang``, ``source`` and ``text`` without nulls.
    """
    split = split_terms(batch.column("text"))
    doc = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    terms = pc.list_flatten(split)
    real = pc.greater(pc.binary_length(terms), 0)
    terms, doc = terms.filter(real).dictionary_encode(), doc[real.to_numpy(zero_copy_only=False)]
    size = max(len(terms.dictionary), 1)
    own, n = add_up(doc * size + terms.indices.to_numpy(), np.ones(len(doc), np.int64))
    lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    group = lang.indices.to_numpy().astype(np.int64) * max(len(source.dictionary), 1) + source.indices.to_numpy()
    own, n, docs = add_up(group[own // size] * size + own % size, n, np.ones(len(own), np.int64))
    group, term = np.divmod(own, size)
    lang_of, source_of = np.divmod(group, max(len(source.dictionary), 1))
    key = pc.binary_join_element_wise(
        lang.dictionary.take(pa.array(lang_of)), terms.dictionary.take(pa.array(term)), KEY_BREAK
    )
    return pa.table({"key": key, "source": source.dictionary.take(pa.array(source_of)), "n": n, "docs": docs})


def joined(tables: list[pa.Table]) -> pa.Table:
    """Postings of several tables, those of equal key and source added up."""
    sums = pa.concat_tables(tables).group_by(["key", "source"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select(["key", "source", "n", "docs"])


def sorted_runs(found: pa.Table, shards: int) -> pa.RecordBatch:
    """One run for each shard that has any of the postings."""
    keys = found.column("key").combine_chunks().dictionary_encode()
    names = keys.dictionary
    place = np.empty(len(names), np.int64)
    place[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
    shard = np.fromiter(map(xxhash.xxh32_intdigest, names.to_pylist()), np.int64, len(names)) % shards
    key = keys.indices.to_numpy()
    order = np.lexsort((place[key], shard[key]))
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))  # of each key, in the order of shards
    own_shard = shard[key[first]]
    starts = np.flatnonzero(np.diff(own_shard, prepend=-1))
    by_key = pa.array([*starts, len(first)], pa.int32())
    by_posting = pa.array([*first[starts], len(key)], pa.int32())
    sizes = np.diff(first, append=len(key))
    before = np.repeat(first[starts], np.diff(starts, append=len(first)))
    source, n = (found.column(c).combine_chunks().take(pa.array(order)) for c in ("source", "n"))
    columns = {
        "shard": pa.array(own_shard[starts], pa.int32()),
        "keys": pa.ListArray.from_arrays(by_key, names.take(pa.array(key[first]))),
        "docs": pa.ListArray.from_arrays(by_key, pa.array(np.add.reduceat(found.column("docs").to_numpy()[order], first))),
        "ends": pa.ListArray.from_arrays(by_key, pa.array(first + sizes - before)),
        "sources": pa.ListArray.from_arrays(by_posting, source),
        "counts": pa.ListArray.from_arrays(by_posting, n),
    }
    return pa.record_batch(columns)


def spill_runs(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Gather postings until memory fills, and give them out as sorted runs."""
    held, size = [], 0
    for batch in slices(batches, 2):
        held.append(postings(batch))
        size += held[-1].num_rows
        if size > BLOCK_POSTINGS:
            yield sorted_runs(joined(held), shards)
            held, size = [], 0
    if size:
        yield sorted_runs(joined(held), shards)


class Run:
    """A sorted run of one shard."""

    def __init__(self, number: int, batch: pa.RecordBatch, row: int):
        self.number = number
        self.keys, self.docs, self.ends, self.sources, self.counts = (c[row].values for c in batch.columns[1:])

    def terms(self) -> Iterator[tuple[str, int, int, int]]:
        """Key, run, place in the run, and documents; a few thousand as Python objects at a time."""
        for start in range(0, len(self.keys), MERGE_ROWS):
            keys, docs = (x.slice(start, MERGE_ROWS).to_pylist() for x in (self.keys, self.docs))
            yield from zip(keys, repeat(self.number), count(start), docs)

    def postings(self, place: int) -> Iterator[tuple[str, int]]:
        start, end = self.ends[place - 1].as_py() if place else 0, self.ends[place].as_py()
        return zip(*(x.slice(start, end - start).to_pylist() for x in (self.sources, self.counts)), strict=True)


def merge_runs(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each shard into frequencies of terms in enough documents.

    The rows of a shard follow each other. Postings are read only of terms that stay.
    """
    rows = ((b.column("shard")[i].as_py(), b, i) for b in batches for i in range(b.num_rows))
    for _, own in groupby(rows, itemgetter(0)):
        runs = [Run(number, b, i) for number, (_, b, i) in enumerate(own)]
        kept = []
        for key, found in groupby(heapq.merge(*(run.terms() for run in runs)), itemgetter(0)):
            found = list(found)
            if sum(docs for *_, docs in found) < min_docs:
                continue
            counts: dict[str, int] = {}
            for _, run, place, _ in found:
                for source, n in runs[run].postings(place):
                    counts[source] = counts.get(source, 0) + n
            lang, _, term = key.rpartition(KEY_BREAK)
            kept.append((lang, term, sum(counts.values()), list(counts), list(counts.values())))
            if len(kept) == MERGE_ROWS:
                yield frequency_batch(kept)
                kept = []
        if kept:
            yield frequency_batch(kept)


def frequency_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ("lang", "term", "total", "sources", "counts")
    kinds = (pa.string(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()))
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def term_frequencies(docs: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """Occurrences of each term by language and source, for terms in ``min_docs`` documents.

    ``docs`` holds ``lang``, ``source`` and ``text`` without nulls. A term is a
    run of letters and characters beyond ASCII, A-Z lower-cased.
    """
    spark = docs.sparkSession
    shards = SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.select("lang", "source", "text")
        .mapInArrow(lambda batches: spill_runs(batches, shards), RUNS)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(lambda batches: merge_runs(batches, min_docs), FREQUENCIES)
    )


def share(count: Column, total: Column, kept: Column) -> Column:
    """A smoothed share of a term in SCALE parts, from 1; exact for any counts."""
    wide = (count + 2).cast("decimal(19,0)") * F.lit(Decimal(SCALE))
    return 1 + F.call_function("div", wide, F.greatest(total + 2 * kept, F.lit(1)).cast("decimal(19,0)"))


def distance(p: Column, q: Column) -> Column:
    """The part of one term in the divergence of two sources."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share change in their divergence, summed by pair.

    Each row is a term of a language with its sources in order, their shares of
    it, and the shares that they would have without it.
    """

    def part(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def compare(first: np.ndarray, second: np.ndarray, p: np.ndarray, none: np.ndarray) -> np.ndarray:
        a, b, a0, b0 = p[first], p[second], none[first], none[second]
        return part(a, b) - part(a, b0) - part(a0, b) + part(a0, b0)

    for batch in batches:
        names = pc.list_flatten(batch.column("sources")).dictionary_encode()
        langs = batch.column("lang").dictionary_encode()
        sizes = pc.list_value_length(batch.column("sources")).to_numpy().astype(np.int64)
        source, lang = names.indices.to_numpy().astype(np.int64), np.repeat(langs.indices.to_numpy(), sizes)
        p, none = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("shares", "without"))
        later = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(source)) - 1  # postings after each, of its term
        slots = np.cumsum(later) // BLOCK_PAIRS
        cuts = [0, *(np.flatnonzero(np.diff(slots)) + 1), len(source)]
        sums: dict[int, int] = {}

        def summed() -> pa.RecordBatch:
            rest, second = np.divmod(np.fromiter(sums, np.int64, len(sums)), max(len(names.dictionary), 1))
            own_lang, first = np.divmod(rest, max(len(names.dictionary), 1))
            pair = (names.dictionary.take(pa.array(x)) for x in (first, second))
            columns = [langs.dictionary.take(pa.array(own_lang)), *pair, pa.array(list(sums.values()), pa.int64())]
            return pa.record_batch(columns, names=["lang", "source", "item", "value"])

        for start, end in zip(cuts, cuts[1:], strict=False):
            n = later[start:end]
            first = np.repeat(np.arange(start, end), n)
            second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n)
            pair = (lang[first] * len(names.dictionary) + source[first]) * len(names.dictionary) + source[second]
            value = compare(first, second, p, none)
            order = np.argsort(pair, kind="stable")
            pair, value = pair[order], value[order]
            own = np.flatnonzero(np.diff(pair, prepend=-1))
            totals = np.add.reduceat(value, own) if len(own) else own
            for key, total in zip(pair[own].tolist(), totals.tolist(), strict=True):
                sums[key] = sums.get(key, 0) + total
            if len(sums) > BLOCK_PAIRS:
                yield summed()
                sums.clear()
        yield summed()


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair from the view of either source."""
    ends = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return pairs.select("lang", "value", F.explode(ends).alias("ends")).select("lang", "ends.*", "value")


def source_pairs(groups: DataFrame, counted: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the divergence of every two sources of a language."""
    none = share(F.lit(0), F.col("n"), F.col("kept"))
    sizes = groups.select("lang", "source", "kept", none.alias("none"))
    # How many terms of a source have each share: all that matters where the other lacks them.
    shares = (
        counted.groupBy("lang", "source", "p").count()
        .groupBy("lang", "source").agg(F.collect_list(F.struct("p", "count")).alias("shares"))
    )
    others = sizes.select("lang", F.col("source").alias("item"), F.col("none").alias("other"))
    apart = distance(F.col("none"), F.col("other"))
    own_terms = F.aggregate(
        F.coalesce("shares", F.array().cast("array<struct<p:bigint,count:bigint>>")),
        F.lit(0).cast("long"),
        lambda total, s: total + s["count"] * (distance(s["p"], F.col("other")) - apart),
    )
    half_of_rest = F.when(F.col("source") < F.col("item"), F.col("kept") * apart).otherwise(0)
    one_sided = (
        sizes.join(shares, ["lang", "source"], "left")
        .join(others, "lang")
        .where(F.col("source") != F.col("item"))
        .select("lang", "source", "item", (own_terms + half_of_rest).alias("value"))
    )
    in_common = (
        counted.groupBy("lang", "term")
        .agg(F.array_sort(F.collect_list(F.struct("source", "p", "none"))).alias("own"))
        .where(F.size("own") > 1)
        .select("lang", F.col("own.source").alias("sources"), F.col("own.p").alias("shares"), F.col("own.none").alias("without"))
        .mapInArrow(shared_terms, "lang string, source string, item string, value bigint")
    )
    parts = both_ways(one_sided.unionByName(in_common))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the word use of every source with the others of its language.

    Returns ``lang, source, part, item, value, rank``. Rows of part ``pair`` name
    another source and how far it lies apart; rows of part ``term`` name the
    ``top`` terms that the source uses most beyond the language as a whole. Ranks
    start at 1, the highest value first, ties by item. Null languages, sources
    and texts count as empty ones; repeated rows count as often as they occur.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    frequencies = checkpoint_table(term_frequencies(texts, min_docs), "term frequencies")
    found = frequencies.select("lang", "term", "total", F.explode(F.arrays_zip("sources", "counts")).alias("own")).select(
        "lang", "term", "total", F.col("own.sources").alias("source"), F.col("own.counts").alias("count")
    )
    langs = frequencies.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_n"))
    groups = checkpoint_table(
        texts.select("lang", "source").distinct()
        .join(found.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["n", "kept", "lang_n"]),
        "source sizes",
    )
    counted = found.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        share(F.col("count"), F.col("n"), F.col("kept")).alias("p"),
        share(F.lit(0), F.col("n"), F.col("kept")).alias("none"),
        share(F.col("total"), F.col("lang_n"), F.col("kept")).alias("q"),
    )
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = (
        counted.where(F.col("p") > F.col("q"))
        .select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
        .withColumn("rank", ranked)
        .where(F.col("rank") <= top)
    )
    pairs = source_pairs(groups, counted).withColumn("rank", ranked)
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank"
    )
