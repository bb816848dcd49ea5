"""Removing long passages that repeat, by hashes at anchors chosen by content.

A passage repeats if a string of ``length`` bytes starts at two places. A suffix
array would sort a row with its leading ``length`` bytes for every byte of the
corpus, so only anchors are compared: of every window of ``length`` bytes, the
``LEAD`` bytes at one place chosen by content. Equal windows have equal anchors
at equal distance. All neighbouring windows with one anchor form a run.

Runs are range-partitioned and sorted by two 64-bit hashes, of the anchor and of
the run's whole stretch of text, at splitters that Spark samples. The order has
no meaning but to bring equal hashes together; runs are compared with their
neighbours, also across partition borders. A run whose stretch has the same hash
as a neighbour's repeats as a whole. Where only the anchors are equal, the
stretches are brought together and the hashes of their windows are compared.
Different texts with one hash would count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.arrays import slices
from shoplytics.sources.sinks import new_version, publish_table, work_dir

LEAD = 128
WINDOWS_AT_ONCE = 2_000_000
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(400).integers(0, 2**63, 256, dtype=np.uint64)
_POWERS = {b: np.ones(1, np.uint64) for b in (BASE, pow(BASE, -1, 2**64))}

ANCHOR = "lead long, stretch long, doc long, place int, first int, last int"
# What a comparison of neighbours found out about a run.
REPEATS, COMPARE, FIRST_IN_PART, LAST_IN_PART = range(4)


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers modulo 2**64, kept for later calls."""
    known = _POWERS[base]
    if len(known) < count:
        steps = np.full(max(count, 2 * len(known)), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps)
    return known[:count]


class RollingHash:
    """64-bit hashes of all substrings of a text."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=self.sums[1:])
        self.shift = _powers(pow(BASE, -1, 2**64), len(data) + 1)

    def windows(self, size: int) -> np.ndarray:
        """Hash of each substring of ``size`` bytes."""
        sums = self.sums[size:] - self.sums[:-size]
        return sums * self.shift[: len(sums)]

    def around(self, place: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of substrings and of where ``place`` is in them."""
        return (self.sums[end] - self.sums[start]) * self.shift[place]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` consecutive ones."""
    filled = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    filled[: len(values)] = values
    rows = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Leading hash, stretch hash, place, and first and last window start of each run."""
    lead = min(LEAD, length)
    rolling = RollingHash(data)
    hashes = rolling.windows(lead)
    mixed = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    # The lowest hash wins; of equal ones the leftmost.
    ranked = mixed >> np.uint64(32) << np.uint64(32) | np.arange(len(mixed), dtype=np.uint64)
    chosen = (_lowest(ranked, length - lead + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.append(first[1:], len(chosen)) - 1
    place = chosen[first]
    return hashes[place], rolling.around(place, first, last + length), place, first, last


def _marks(rows: pa.RecordBatch, kind: int, chosen: np.ndarray, part: int) -> pa.RecordBatch:
    """Chosen rows of a batch with what is known about them."""
    own = rows.take(pa.array(np.flatnonzero(chosen)))
    notes = [pa.array(np.full(own.num_rows, x, np.int32)) for x in (kind, part)]
    return pa.record_batch([*own.columns, *notes], names=[*rows.schema.names, "kind", "part"])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs by their neighbours in the order of the hashes of anchor and stretch."""
    part, held = TaskContext.get().partitionId(), None
    ahead = (None, None)  # hashes of anchor and stretch of the row before the held batch

    def compare(rows: pa.RecordBatch, before: tuple, after: tuple) -> Iterator[pa.RecordBatch]:
        lead, stretch = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        same_lead = np.concatenate([[before[0] == lead[0]], lead[1:] == lead[:-1], [after[0] == lead[-1]]])
        same = np.concatenate([[before[1] == stretch[0]], stretch[1:] == stretch[:-1], [after[1] == stretch[-1]]])
        same &= same_lead
        yield _marks(rows, REPEATS, same[1:] | same[:-1], part)
        # One run of each stretch stands next to another stretch with equal leading bytes.
        yield _marks(rows, COMPARE, (same_lead & ~same)[1:] | (same_lead & ~same)[:-1], part)

    for batch in batches:
        if not batch.num_rows:
            continue
        if held is None:
            yield _marks(batch, FIRST_IN_PART, np.arange(batch.num_rows) == 0, part)
        else:
            yield from compare(held, ahead, (batch.column(0)[0].as_py(), batch.column(1)[0].as_py()))
            ahead = held.column(0)[-1].as_py(), held.column(1)[-1].as_py()
        held = batch
    if held is not None:
        yield from compare(held, ahead, (None, None))
        yield _marks(held, LAST_IN_PART, np.arange(held.num_rows) == held.num_rows - 1, part)


def _across_borders(marks: DataFrame) -> DataFrame:
    """Marks for runs that stand next to each other in different partitions."""
    names = [c for c in marks.columns if c not in ("kind", "part")]
    # Two rows a partition.
    ends = marks.where(F.col("kind") >= FIRST_IN_PART).orderBy("part", "kind").collect()
    found = []
    for a, b in zip(ends, ends[1:], strict=False):
        if a.part != b.part and a.lead == b.lead:
            kind = REPEATS if a.stretch == b.stretch else COMPARE
            found += [(*(row[c] for c in names), kind, row.part) for row in (a, b)]
    return marks.sparkSession.createDataFrame(found, marks.schema)


def _repeated_windows(length: int):
    """Compare the windows of all stretches with equal leading bytes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, np.ndarray]] = []  # document, first window start, hashes
        size, lead = 0, None

        def flush() -> Iterator[pa.RecordBatch]:
            hashes = np.concatenate([h for _, _, h in held])
            _, which, often = np.unique(hashes, return_inverse=True, return_counts=True)
            doc = np.repeat([d for d, _, _ in held], [len(h) for _, _, h in held])
            start = np.concatenate([f + np.arange(len(h)) for _, f, h in held])
            again = often[which] > 1
            doc, start = doc[again], start[again]
            if len(doc):
                breaks = np.flatnonzero((doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)) + 1
                first, last = np.concatenate([[0], breaks]), np.append(breaks, len(doc)) - 1
                yield pa.record_batch(
                    [pa.array(doc[first]), pa.array(start[first].astype(np.int32)), pa.array(start[last].astype(np.int32))],
                    names=["doc", "first", "last"],
                )
            held.clear()

        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True)
            for own, doc, first, text in rows:
                if own != lead and size > WINDOWS_AT_ONCE:
                    yield from flush()
                    size = 0
                lead = own
                held.append((doc, first, RollingHash(np.frombuffer(text, np.uint8)).windows(length)))
                size += len(held[-1][2])
        if held:
            yield from flush()

    return compare


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes that starts twice.

    Texts count as UTF-8 bytes, null as none; strings never cross documents, and
    both places may be in one document. Repeats are judged before anything is
    cut. Returns a row per input row: the id, ``n_bytes``, ``removed`` (maximal
    runs of cut bytes, ``start`` and exclusive ``end``) and ``kept`` (the
    remaining bytes). Wholly equal rows are copies of each other.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeats", new_version())
    texts = docs.select(
        F.xxhash64(F.to_json(F.struct(F.col(id_col))), F.col(text_col)).alias("doc"),
        F.col(id_col).alias("id"),
        F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("data"),
    )
    long = texts.where(F.octet_length("data") >= length)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = [anchors(np.frombuffer(t.as_buffer(), np.uint8), length) for t in batch.column(1)]
            lead, stretch, place, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
            doc = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            columns = [lead.view(np.int64), stretch.view(np.int64), doc, *(x.astype(np.int32) for x in (place, first, last))]
            yield pa.record_batch([pa.array(c) for c in columns], names=["lead", "stretch", "doc", "place", "first", "last"])

    order = ("lead", "stretch", "doc", "first")
    marks = publish_table(
        long.select("doc", "data")
        .mapInArrow(find_anchors, ANCHOR)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_compare_neighbours, f"{ANCHOR}, kind int, part int"),
        f"{folder}/marks",
    )
    marks = marks.unionByName(_across_borders(marks))

    # Stretches with equal leading bytes but other surroundings, cut from their texts.
    unsure = (
        marks.where(F.col("kind") == COMPARE)
        .select("doc", "lead", "first", "last")
        .distinct()
        .groupBy("doc")
        .agg(F.collect_list(F.struct("lead", "first", "last")).alias("runs"))
    )
    windows = (
        long.join(unsure, "doc")
        .select("doc", "data", F.explode("runs").alias("run"))
        .select(
            "run.lead",
            "doc",
            "run.first",
            F.substring("data", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + length).alias("text"),
        )
        .repartitionByRange("lead")
        .sortWithinPartitions("lead", "doc", "first")
        .mapInArrow(_repeated_windows(length), "doc long, first int, last int")
    )
    repeated = (
        marks.where(F.col("kind") == REPEATS)
        .select("doc", "first", "last")
        .unionByName(windows)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"))
    )
    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([_cut(t.as_py(), r.as_py() or [], length) for t, r in zip(texts, runs, strict=True)], CUT_TYPE)

    return texts.join(repeated, "doc", "left").select("id", cut("data", "runs").alias("cut")).select(
        F.col("id").alias(id_col), "cut.*"
    )


CUT = "struct<n_bytes:long,removed:array<struct<start:long,end:long>>,kept:binary>"
CUT_TYPE = pa.struct(
    [
        ("n_bytes", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept", pa.binary()),
    ]
)


def _cut(text: bytes, runs: list[dict], length: int) -> dict:
    """Merge sorted runs of window starts into cut spans, and join what is left."""
    spans: list[list[int]] = []
    for run in runs:
        if spans and run["first"] <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], run["last"] + length)
        else:
            spans.append([run["first"], run["last"] + length])
    edges = [0, *(e for s in spans for e in s), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return {"n_bytes": len(text), "removed": [{"start": a, "end": b} for a, b in spans], "kept": kept}
