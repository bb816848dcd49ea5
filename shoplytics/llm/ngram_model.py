"""Interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs. The model is stored as arrays sorted by
hash, which scoring workers map into memory: pairs with their counts, and
words with their count, the weight that their successors leave to the shorter
model, and their probability in it. Every document ends with an end token,
which is also what stands before the first word of a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm import arrays
from shoplytics.sources.sinks import checkpoint_table

END = int(np.uint64(xxhash.xxh64_intdigest(b"")).view(np.int64))  # no word is empty
SHARD_TOKENS = 3_000_000
FLUSH_TOKENS = 2_500_000
PAIR_MIX = np.uint64(0x9E3779B97F4A7C15)
WORD_PART = "path string, first long, n long"


@dataclass(frozen=True)
class NgramModel:
    """Where the model's arrays are, and its totals."""

    folder: str
    shards: int
    hot_words: np.ndarray  # sorted hashes of words whose pairs are spread over several shards
    hot_parts: np.ndarray
    word_files: list[str]
    word_starts: np.ndarray
    discounts: np.ndarray  # by count: none, once, twice, more often
    tokens: int
    words: int
    unseen: float  # probability of an unseen word in the shorter model

    def shard_of(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return place_pairs(before, word, self.shards, self.hot_words, self.hot_parts)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, the token before each, and the exclusive end of each text."""
    words, counts = arrays.hash_words(texts)
    tokens = np.insert(words, np.cumsum(counts), END)
    before = np.concatenate([[END], tokens[:-1]])[: len(tokens)]
    return tokens, before, np.cumsum(counts + 1)


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return word.view(np.uint64) * PAIR_MIX + before.view(np.uint64)


def place_pairs(
    before: np.ndarray, word: np.ndarray, shards: int, hot_words: np.ndarray, hot_parts: np.ndarray
) -> np.ndarray:
    """Shard of each pair: by its second word, and for frequent ones also by the first."""
    shard = (word.view(np.uint64) % np.uint64(shards)).astype(np.int64)
    if len(hot_words):
        near = np.minimum(np.searchsorted(hot_words, word), len(hot_words) - 1)
        parts = np.where(hot_words[near] == word, hot_parts[near], 1)
        shard = (shard + (before.view(np.uint64) >> np.uint64(32)).astype(np.int64) % parts) % shards
    return shard


def discounts(times: list[float]) -> np.ndarray:
    """Kneser-Ney discounts from how many entries occur once, twice, 3 and 4 times.

    Collections too small for the estimate get 0.5, 1 and 1.5.
    """
    n1, n2, n3, n4 = times
    if min(times) <= 0:
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    raw = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(raw, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, 0):
        word, n = np.unique(tokens_of(batch.column(0))[0], return_counts=True)
        yield pa.record_batch([pa.array(word), pa.array(n)], names=["word", "n"])


def _merge(before: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add up equal pairs; sorted by key."""
    if not len(word):
        return np.empty(0, np.uint64), before, word, n
    keys = pair_keys(before, word)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    own = order[first]
    return keys[first], before[own], word[own], np.add.reduceat(n[order], first)


def train(texts: DataFrame, folder: str, text_col: str = "text") -> NgramModel:
    """Count all ``texts`` and store the model below ``folder``.

    ``folder`` must be mounted by the driver and all workers. Null texts are
    empty; they count as one end token each.
    """
    folder = arrays.mounted(folder)
    texts = texts.select(F.col(text_col).alias("text"))
    words = checkpoint_table(
        texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
        "word counts",
    )
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shards = tokens // SHARD_TOKENS + 1
    # Fewer words than shards are that frequent.
    frequent = sorted(words.where(F.col("n") > SHARD_TOKENS // 10).limit(10 * shards).collect())
    hot_words = np.array([w for w, _ in frequent], np.int64)
    hot_parts = np.array([min(shards, 10 * n // SHARD_TOKENS + 1) for _, n in frequent], np.int64)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            _, before, word, n = _merge(*(np.concatenate(x) for x in zip(*held, strict=True)))
            shard = place_pairs(before, word, shards, hot_words, hot_parts)
            # By word within a shard: each word is then sent once, with its number of pairs.
            order = np.lexsort((word, shard))
            before, word, n, shard = before[order], word[order], n[order], shard[order]
            for start, end in _runs(shard):
                own = np.flatnonzero(np.concatenate([[True], word[start + 1 : end] != word[start : end - 1]]))
                row = {
                    "shard": int(shard[start]),
                    "words": word[start:end][own].tobytes(),
                    "pairs": np.diff(own, append=end - start).astype("<u4").tobytes(),
                    "before": before[start:end].tobytes(),
                    "often": _pack_counts(n[start:end]),
                }
                yield pa.RecordBatch.from_pylist([row], schema=PAIRS_SCHEMA)
            held.clear()

        for batch in arrays.slices(batches, 0):
            word, before, _ = tokens_of(batch.column(0))
            held.append(_merge(before, word, np.ones(len(word), np.int64))[1:])
            if sum(len(x[0]) for x in held) > FLUSH_TOKENS:
                yield from flush()
        if held:
            yield from flush()

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            keys, before, word, n = _merge(*(np.concatenate(x) for x in zip(*rows, strict=True)))
            arrays.save(f"{folder}/pairs-{shard}.npy", keys)
            arrays.save(f"{folder}/often-{shard}.npy", np.frombuffer(_pack_counts(n), np.uint8))
            times = np.bincount(np.minimum(n, 5), minlength=6)
            yield _statistics(np.array([None]), *(times[i : i + 1] for i in range(1, 5)))
            after, place = np.unique(before, return_inverse=True)
            seen = [np.bincount(place[c], minlength=len(after)) for c in (n == 1, n == 2, n > 2)]
            yield _statistics(after, *seen, np.zeros(len(after), np.int64))
            word, follows = np.unique(word, return_counts=True)
            none = np.zeros(len(word), np.int64)
            yield _statistics(word, none, none, none, follows)

    # Of each word: distinct successors seen once, twice and more often, and distinct
    # predecessors. In rows without a word: pairs seen once, twice, 3 and 4 times.
    seen = checkpoint_table(
        texts.mapInArrow(count_pairs, "shard long, words binary, pairs binary, before binary, often binary")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(store_pairs, "word long, once long, twice long, more long, follows long")
        .groupBy("word")
        .agg(*(F.sum(c).alias(c) for c in ("once", "twice", "more", "follows"))),
        "word successors",
    )
    pair_times = seen.where("word is null").first()
    upper = discounts([float(x) for x in pair_times[1:]] if pair_times else [0.0] * 4)
    seen = seen.where("word is not null")
    totals = seen.agg(
        *(F.coalesce(F.sum((F.col("follows") == i).cast("long")), F.lit(0)) for i in range(1, 5)),
        F.coalesce(F.sum("follows"), F.lit(0)),
    ).first()
    lower, pairs = discounts([float(x) for x in totals[:4]]), max(1, totals[4])
    left = lower[1] * totals[0] + lower[2] * totals[1] + lower[3] * (vocabulary - totals[0] - totals[1])
    unseen = left / pairs / (vocabulary + 1) if tokens else 1.0

    def discount(by: np.ndarray, n: Column) -> Column:
        return F.when(n > 2, float(by[3])).when(n == 2, float(by[2])).when(n == 1, float(by[1])).otherwise(0.0)

    kept = sum(F.col(c) * float(d) for c, d in zip(("once", "twice", "more"), upper[1:], strict=True))
    table = words.join(seen, "word").select(
        "word",
        "n",
        F.try_divide(kept, F.col("n")).cast("float").alias("rest"),
        ((F.col("follows") - discount(lower, F.col("follows"))) / float(pairs) + unseen).cast("float").alias("lower"),
    )

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not sum(b.num_rows for b in parts):
            return
        columns = [np.concatenate([b.column(i).to_numpy() for b in parts]) for i in range(4)]
        path = f"{folder}/words-{columns[0][0]}"
        for name, values in zip(("word", "n", "rest", "lower"), columns, strict=True):
            arrays.save(f"{path}-{name}.npy", values)
        yield pa.record_batch([pa.array([path]), pa.array(columns[0][:1]), pa.array([len(values)])], names=["path", "first", "n"])

    files = sorted(
        table.repartitionByRange("word").sortWithinPartitions("word").mapInArrow(store_words, WORD_PART).collect(),
        key=lambda r: r.first,
    )
    return NgramModel(
        folder, shards, hot_words, hot_parts, [r.path for r in files],
        np.array([r.first for r in files], np.int64), upper, tokens, vocabulary, unseen,
    )


PAIRS_SCHEMA = pa.schema(
    [("shard", pa.int64()), *((c, pa.binary()) for c in ("words", "pairs", "before", "often"))]
)


def _runs(sorted_values: np.ndarray) -> list[tuple[int, int]]:
    cuts = np.flatnonzero(np.diff(sorted_values)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(sorted_values)], strict=True)) if len(sorted_values) else []


def _pack_counts(n: np.ndarray) -> bytes:
    """A byte a count; larger ones follow as 64-bit integers in order."""
    small = np.minimum(n, 255).astype(np.uint8)
    return small.tobytes() + n[n >= 255].astype("<i8").tobytes()


def _unpack_counts(packed: np.ndarray, size: int) -> np.ndarray:
    n = packed[:size].astype(np.int64)
    n[n == 255] = packed[size:].copy().view("<i8")
    return n


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list]]:
    shard, rows = None, []
    for batch in batches:
        for i in range(batch.num_rows):
            row = {k: v[0].as_py() for k, v in zip(batch.schema.names, batch.slice(i, 1).columns, strict=True)}
            if row["shard"] != shard and rows:
                yield shard, rows
                rows = []
            shard = row["shard"]
            before = np.frombuffer(row["before"], np.int64)
            word = np.repeat(np.frombuffer(row["words"], np.int64), np.frombuffer(row["pairs"], "<u4"))
            rows.append((before, word, _unpack_counts(np.frombuffer(row["often"], np.uint8), len(before))))
    if rows:
        yield shard, rows


def _statistics(word: np.ndarray, once, twice, more, follows) -> pa.RecordBatch:
    columns = [pa.array(word, pa.int64()), *(pa.array(x.astype(np.int64)) for x in (once, twice, more, follows))]
    return pa.record_batch(columns, names=["word", "once", "twice", "more", "follows"])


def _look_up(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each sorted key in a sorted table, and whether it is there."""
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def word_entries(model: NgramModel, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, weight left to the shorter model, and probability in it of sorted words."""
    n, rest = np.zeros(len(words), np.int64), np.ones(len(words))
    lower = np.full(len(words), model.unseen)
    part = np.searchsorted(model.word_starts, words, "right") - 1
    for start, end in _runs(part):
        if part[start] >= 0:
            path = model.word_files[part[start]]
            place, known = _look_up(words[start:end], arrays.mapped(f"{path}-word.npy"))
            for out, name in ((n, "n"), (rest, "rest"), (lower, "lower")):
                out[start:end][known] = arrays.mapped(f"{path}-{name}.npy")[place[known]]
    return n, rest, lower


def pair_counts(model: NgramModel, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """How often each pair occurs in the training texts."""
    out = np.zeros(len(word), np.int64)
    keys, shard = pair_keys(before, word), model.shard_of(before, word)
    order = np.lexsort((keys, shard))
    for start, end in _runs(shard[order]):
        own = order[start:end]
        table = _pairs(model.folder, int(shard[own[0]]))
        if table is not None:
            place, known = _look_up(keys[own], table[0])
            small = table[1][place[known]].astype(np.int64)
            if (small == 255).any():
                big = small == 255
                nth = np.searchsorted(table[2], place[known][big])
                small[big] = table[1][len(table[0]) :].copy().view("<i8")[nth]
            out[own[known]] = small
    return out


_OPEN: dict[tuple[str, int], tuple | None] = {}


def _pairs(folder: str, shard: int) -> tuple | None:
    """Keys, packed counts and the places of large counts of a shard, if it has any."""
    if (folder, shard) not in _OPEN:
        try:
            keys, often = arrays.mapped(f"{folder}/pairs-{shard}.npy"), arrays.mapped(f"{folder}/often-{shard}.npy")
            _OPEN[folder, shard] = keys, often, np.flatnonzero(often[: len(keys)] == 255)
        except FileNotFoundError:  # no pair falls into this shard
            _OPEN[folder, shard] = None
    return _OPEN[folder, shard]


def score(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text.

    Returns the id, ``n_tokens`` (words and the end), ``n_known`` (tokens that
    occur in the training texts), ``base_score`` (under word frequencies with
    half a count added) and ``score`` (under the model). Null texts are empty.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, 1):
            tokens, before, ends = tokens_of(batch.column(1))
            words, place = np.unique(tokens, return_inverse=True)
            n, rest, lower = word_entries(model, words)
            # What stands before a token is a token too.
            ahead = np.concatenate([[np.searchsorted(words, END)], place[:-1]])
            often = pair_counts(model, before, tokens)
            seen = n[ahead]
            direct = (often - model.discounts[np.minimum(often, 3)]) / np.maximum(seen, 1)
            chance = direct + rest[ahead] * lower[place]
            base = np.log10((n + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(ends - starts),
                    pa.array(np.add.reduceat((n > 0)[place].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base[place], starts)),
                    pa.array(np.add.reduceat(np.log10(chance), starts)),
                ],
                names=[id_col, "n_tokens", "n_known", "base_score", "score"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("text")).mapInArrow(
        scored, f"`{id_col}` {kind}, n_tokens long, n_known long, base_score double, score double"
    )
