"""Exact top-k search by inner product.

Vectors are sorted by length and packed into blocks, longest first. A block of
queries passes over candidate blocks in that order and is done with a stripe of
them once no remaining vector is long enough to reach its k-th best score. Before
that, an inner product is added up over the leading coordinates of a rotated
space only, and the Cauchy-Schwarz bound on the rest decides which pairs are
worth an exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.sources.sinks import checkpoint_table

BLOCK_BYTES = 1 << 20
QUERY_BLOCK = 1024
STRIPES = 16
ROTATION_SAMPLE = 4096
EXACT = 2.0**53  # sums of whole doubles below this are exact


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~wrong


def _matrix(values: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(values), dims))
    sizes = np.diff(values.offsets.to_numpy())
    row = np.repeat(np.arange(len(values)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, column] = values.flatten().to_numpy(zero_copy_only=False)
    return out


def _rotation(vectors: DataFrame, dims: int) -> np.ndarray:
    """Axes of largest spread first, from up to ROTATION_SAMPLE vectors.

    Any rotation gives exact results; a good one prunes more.
    """
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(ROTATION_SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        return np.eye(dims)
    x = _matrix(sample.column(0).combine_chunks(), dims)
    _, _, axes = np.linalg.svd(x / max(1.0, np.abs(x).max()), full_matrices=True)
    return axes.T


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Components are multiplied by ``scale`` and rounded down, so that scores are
    whole numbers. Every vector but those with the query's own id is a
    candidate. Ties go to the smaller id; queries with fewer than ``k``
    candidates return them all. Rows with a null id, and vectors that are null,
    empty or hold null or non-finite components, take no part; shorter vectors
    count as ending in zeros. Returns ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    def rounded_down(x: Column) -> Column:
        scaled = x.cast("double") * scale
        near = F.rint(scaled)  # floor() would return a long, which large numbers overflow
        return near - F.when(near > scaled, 1.0).otherwise(0.0)

    table = checkpoint_table(
        vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
        .select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, rounded_down).alias("vector"), is_query.alias("asks"))
        .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))),
        "whole vectors",
    )
    dims, queries = table.agg(F.max(F.size("vector")), F.count_if("asks")).first()
    if not queries:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    axes = _rotation(table, dims)
    groups = -(-queries // QUERY_BLOCK)

    def pack(rows: int):
        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, number = TaskContext.get().partitionId(), 0
            for batch in batches:
                for start in range(0, batch.num_rows, rows):
                    own = batch.slice(start, rows)
                    yield pa.record_batch(
                        [
                            pa.array([part * 1_000_000 + number]),
                            pa.array([own.column(0).to_numpy().tobytes()]),
                            pa.array([_matrix(own.column(1), dims).tobytes()]),
                        ],
                        names=["place", "ids", "values"],
                    )
                    number += 1

        return blocks

    kind = "place long, ids binary, values binary"
    by_length = table.select("id", "vector", "length")
    candidates = (
        by_length.repartitionByRange(F.desc("length"))
        .sortWithinPartitions(F.desc("length"), "id")
        .select("id", "vector")
        .mapInArrow(pack(max(1, BLOCK_BYTES // (8 * dims))), kind)
        .withColumn("stripe", F.pmod(F.xxhash64("place"), F.lit(STRIPES)))
        .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    )
    asked = (
        table.where("asks")
        .select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"))
        .groupBy("group")
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .select(
            F.lit(-1).cast("long").alias("place"),
            F.col("queries.id").alias("query_ids"),
            F.col("queries.vector").alias("query_vectors"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STRIPES - 1).cast("long"))).alias("stripe"),
            "group",
        )
    )
    found = (
        candidates.unionByName(asked, allowMissingColumns=True)
        .repartition("group", "stripe")
        .sortWithinPartitions("group", "stripe", "place")
        .select("place", "ids", "values", "query_ids", "query_vectors")
        .mapInArrow(lambda batches: _search(batches, axes, k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


class _Queries:
    """Queries with their best candidates so far."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.values, self.k = ids, values, k
        self.head = max(1, values.shape[1] // 4)
        self.axes = axes
        self.turned, self.rest, self.lengths = self.turn(values)
        self.floor = np.full(len(ids), -np.inf)  # k-th best score
        self.best = np.empty(0, [("query", int), ("id", int), ("score", float)])

    def turn(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leading rotated coordinates, length of the others, and whole length."""
        turned = values @ self.axes
        rest = np.linalg.norm(turned[:, self.head :], axis=1)
        return turned[:, : self.head], rest, np.linalg.norm(values, axis=1)

    def meet(self, ids: np.ndarray, values: np.ndarray) -> None:
        head, rest, lengths = self.turn(values)
        slack = 1e-9 * (1 + self.lengths * lengths.max())
        (near,) = np.nonzero(self.lengths * lengths.max() + slack >= self.floor)
        if not len(near):
            return
        bound = self.turned[near] @ head.T + self.rest[near, None] * rest
        row, column = np.nonzero(bound + slack[near, None] >= self.floor[near, None])
        own = self.ids[near][row] != ids[column]
        row, column = near[row[own]], column[own]
        if not len(row):
            return
        a, b = self.values, values
        if np.abs(a).max() * np.abs(b).max() * a.shape[1] >= EXACT:
            score = np.array([sum(int(x) * int(y) for x, y in zip(a[i], b[j], strict=True)) for i, j in zip(row, column, strict=True)])
            score = score.astype(float)
        elif len(row) * 8 > len(near) * len(ids):
            score = (a @ b.T)[row, column]
        else:
            score = np.einsum("ij,ij->i", a[row], b[column])
        keep = score >= self.floor[row]
        new = np.empty(int(keep.sum()), self.best.dtype)
        new["query"], new["id"], new["score"] = row[keep], ids[column[keep]], score[keep]
        both = np.concatenate([self.best, new])
        both = both[np.lexsort((both["id"], -both["score"], both["query"]))]
        first = np.searchsorted(both["query"], np.arange(len(self.ids)))
        rank = np.arange(len(both)) - first[both["query"]]
        self.best = both[rank < self.k]
        last = both[rank == self.k - 1]
        self.floor[last["query"]] = last["score"]

    def result(self) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(self.ids[self.best["query"]]),
                pa.array(self.best["id"]),
                pa.array(self.best["score"].astype(np.int64)),
            ],
            names=["query_id", "vec_id", "score"],
        )


def _search(batches: Iterator[pa.RecordBatch], axes: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Each run of rows starts with a group of queries; its candidate blocks follow."""
    queries, dims = None, len(axes)
    for batch in batches:
        for i in range(batch.num_rows):
            place, ids, values, query_ids, query_vectors = batch.slice(i, 1).columns
            if place[0].as_py() < 0:
                if queries:
                    yield queries.result()
                queries = _Queries(
                    query_ids.flatten().to_numpy(), _matrix(query_vectors.flatten(), dims), axes, k
                )
            elif queries:
                own = np.frombuffer(ids[0].as_py(), np.int64)
                queries.meet(own, np.frombuffer(values[0].as_py()).reshape(-1, dims))
    if queries:
        yield queries.result()
