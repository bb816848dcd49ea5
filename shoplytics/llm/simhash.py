"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the document's word shingles. Documents whose fingerprints differ in
few bits are linked, and linked documents form groups.

Two fingerprints that differ in at most ``d`` bits agree on one of ``d + 1``
blocks of bits. Fingerprints are therefore dealt to tasks once per block, and
each task joins its fingerprints with themselves as a binary trie: node pairs
are descended together, differing bits add up, and a pair is dropped as soon
as it has more than ``d`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.arrays import release_memory
from shoplytics.llm.components import connected_components
from shoplytics.llm.text import perhaps_listed, row_key, stored
from shoplytics.sources.sinks import checkpoint_table

HASH_SEED = 42
# Bits of every byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
# A block value shared by more fingerprints than this is dealt to several tasks.
MAX_CELL = 50_000
TRIE_STEP = 4
MAX_PAIRS = 200_000


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of one text as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    digest = xxhash.xxh64_intdigest
    count = len(words) - width + 1
    hashes = np.fromiter((digest(g, HASH_SEED) for g in grams), np.uint64, count)
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    seen = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ BYTE_BITS.astype(np.int64)).ravel()
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int) -> Column:
    """Fingerprint column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        values = [simhash(t.as_py(), shingle) for t in texts]
        release_memory()
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return prints(text)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """The fingerprint and group of every document.

    Returns one row per input row: the id, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest id among all documents reachable over links.
    Null and wordless texts have fingerprint 0 and are linked like any other.
    Null ids never name a group that has another id. An empty table gives an
    empty result.
    """
    prints = checkpoint_table(
        docs.select(
            F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")
        ),
        "fingerprints",
    )
    named = name_groups(prints, F.col("id"), max_distance)
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", F.col("name").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep one document of each group: the one with the smallest id.

    Rows without an id come last in that order; equal ids are told apart by
    their texts, and of wholly equal rows one stays. Columns are unchanged.
    """
    key = F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(F.col(text_col)).alias("content"),
    )
    prints = checkpoint_table(
        docs.select(key.alias("key"), fingerprint(F.col(text_col), shingle).alias("fingerprint")),
        "fingerprints",
    )
    kept = name_groups(prints, F.col("key"), max_distance).select(F.col("name").alias("key"), F.lit(True).alias("kept"))
    rows = prints.groupBy("key").agg(F.count("*").alias("rows")).join(kept.distinct(), "key", "left")
    # Most documents stay as they are: only the others are listed, and few have equal rows.
    others = rows.where("kept is null or rows > 1").select(
        F.to_json(F.struct("key.id", "key.content")).alias("_key"), F.coalesce("kept", F.lit(False)).alias("_kept")
    )
    others = stored(others, "near duplicates")
    keyed = docs.withColumn("_key", row_key(F.col(id_col), F.col(text_col))).transform(perhaps_listed, "_key", others)
    unsure = keyed.where("_perhaps").join(others, "_key", "left").where("_kept is null or _kept")
    return keyed.where("not _perhaps").unionByName(unsure.drop("_kept").dropDuplicates(["_key"])).select(*docs.columns)


def name_groups(prints: DataFrame, name: Column, max_distance: int) -> DataFrame:
    """The smallest ``name`` in the group of every distinct fingerprint.

    Returns ``fingerprint`` and ``name``.
    """
    nodes = checkpoint_table(
        prints.groupBy("fingerprint").agg(F.min(name).alias("name")), "distinct fingerprints"
    )
    links = close_fingerprints(nodes.select("fingerprint"), max_distance)
    roots = connected_components(links, "a", "b")
    rooted = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("name").alias("name"))
    return checkpoint_table(
        rooted.select("fingerprint", "root").join(names, "root").select("fingerprint", "name"),
        "group names",
    )


def close_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints of a group.

    Every two fingerprints at ``max_distance`` or fewer differing bits are
    connected by the links returned, directly or through others.
    """
    edges = np.linspace(0, 64, max_distance + 2).astype(int).tolist()
    blocks = F.array(
        *(
            F.struct(
                F.lit(i).alias("block"),
                F.shiftrightunsigned("fingerprint", low)
                .bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1))
                .alias("value"),
            )
            for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
        )
    )
    dealt = nodes.select("fingerprint", F.inline(blocks))
    crowded = (
        dealt.groupBy("block", "value")
        .count()
        .where(F.col("count") > MAX_CELL)
        .select("block", "value", F.ceil(F.col("count") / MAX_CELL).cast("int").alias("parts"))
    )
    # Each fingerprint of a crowded cell meets every part of the cell once.
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    cells = (
        dealt.join(crowded, ["block", "value"], "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            F.xxhash64(
                "block", "value", F.least("own", "other"), F.greatest("own", "other")
            ).alias("cell"),
            "fingerprint",
        )
    )
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(lambda batches: _join_cells(batches, max_distance), "a long, b long")
    )


def _join_cells(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Join whole cells, some hundred thousand fingerprints at a time."""
    cells, codes = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate([cells, batch.column(0).to_numpy()])
        codes = np.concatenate([codes, batch.column(1).to_numpy()])
        whole = np.searchsorted(cells, cells[-1]) if len(cells) else 0
        if whole >= MAX_PAIRS:
            yield _links(cells[:whole], codes[:whole], max_distance)
            cells, codes = cells[whole:], codes[whole:]
    if len(cells):
        yield _links(cells, codes, max_distance)


def _links(cells: np.ndarray, codes: np.ndarray, max_distance: int) -> pa.RecordBatch:
    order = np.lexsort((codes.view(np.uint64), cells))
    cells, codes = cells[order], codes[order].view(np.uint64)
    parent = trie_self_join(cells, codes, max_distance)
    (linked,) = np.nonzero(parent != np.arange(len(parent)))
    codes = codes.view(np.int64)
    return pa.record_batch(
        [pa.array(codes[linked]), pa.array(codes[parent[linked]])], names=["a", "b"]
    )


def trie_self_join(cells: np.ndarray, codes: np.ndarray, max_distance: int) -> np.ndarray:
    """Group the codes of each cell that differ in few bits.

    Takes codes sorted by cell, then by value. Returns for each position a
    smaller or equal position of the same group; positions that name
    themselves are one per group.
    """
    parent = np.arange(len(codes))
    starts = np.concatenate([[True], cells[1:] != cells[:-1]])
    levels = []  # per level: first position of each node, and the node of each position
    for shift in (64, *range(64 - TRIE_STEP, -1, -TRIE_STEP)):
        if shift < 64:
            prefix = codes >> np.uint64(shift)
            starts = starts | np.concatenate([[True], prefix[1:] != prefix[:-1]])
        levels.append((np.flatnonzero(starts), np.cumsum(starts) - 1, shift))
    roots = np.arange(len(levels[0][0]))
    stack = [(0, roots, roots, np.zeros(len(roots), np.int64))]
    while stack:
        level, a, b, bits = stack.pop()
        first, _, _ = levels[level]
        if level == len(levels) - 1:
            apart = a != b
            _unite(parent, first[a[apart]], first[b[apart]])
            continue
        below, node, shift = levels[level + 1]
        last = np.append(first[1:], len(codes)) - 1
        children = node[last] - node[first] + 1
        pairs = children[a] * children[b]
        total = np.cumsum(pairs)
        if len(a) > 1 and total[-1] > MAX_PAIRS:
            cut = min(max(1, int(np.searchsorted(total, total[-1] // 2))), len(a) - 1)
            stack.append((level, a[cut:], b[cut:], bits[cut:]))
            stack.append((level, a[:cut], b[:cut], bits[:cut]))
            continue
        pair = np.repeat(np.arange(len(a)), pairs)
        nth = np.arange(len(pair)) - np.repeat(total - pairs, pairs)
        wide = children[b][pair]
        left = node[first[a]][pair] + nth // wide
        right = node[first[b]][pair] + nth % wide
        differ = (codes[below[left]] ^ codes[below[right]]) >> np.uint64(shift)
        bits = bits[pair] + np.bitwise_count(differ & np.uint64((1 << TRIE_STEP) - 1))
        size = np.append(below[1:], len(codes)) - below
        keep = (left <= right) & (bits <= max_distance) & ((left != right) | (size[left] > 1))
        if keep.any():
            stack.append((level + 1, left[keep], right[keep], bits[keep]))
    return _roots(parent, np.arange(len(parent)))


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (above := parent[nodes]).size and (above != nodes).any():
        nodes = above
    return nodes


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while a.size:
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(parent, b, a)
