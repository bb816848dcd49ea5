"""Token id files with Elias-Fano document boundaries.

Documents are written in ascending id order as blocks. A block holds the
concatenated token ids of some documents as an array of 16- or 32-bit
integers, and the end of each document as an Elias-Fano sequence. Blocks are
rows of a Parquet table, so a lost task leaves no partial files, and any
storage that Spark writes to will do.
"""

from __future__ import annotations

import json
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shoplytics.llm import elias_fano
from shoplytics.llm.arrays import release_memory, slices
from shoplytics.sources.sinks import publish_table, work_dir

BLOCK_TOKENS = 1 << 20
BLOCKS = (
    "shard int, block int, shard_start long, n_tokens long, "
    "doc_ids array<long>, width int, ids binary, ends binary"
)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, read once per Python process."""
    return Tokenizer.from_file(path)


class _ByteLetters(dict):
    """How byte-level tokenizers spell each character."""

    def __missing__(self, code: int) -> str:
        spelt = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = "".join(piece for piece, _ in spelt)
        return self[code]


BYTE_LETTERS = _ByteLetters()
MARKS = string.punctuation
MAX_KNOWN = 300_000
# The settings of tokenizers that lower-case texts, drop white space and split letters from marks.
LOWER_CASE = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
LETTERS_OR_MARKS = {
    "type": "Split",
    "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def packed(ids: list[int]) -> bytes:
    """Token ids as 32-bit integers: they take less memory than a list and join faster."""
    return array("I", ids).tobytes()


class PlainWords:
    """Encodes words of letters and marks after them straight from the vocabulary.

    Keeps the packed ids of up to MAX_KNOWN runs of letters or marks for later texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize, self.known = tokenizer.model.tokenize, {"": b""}

    def piece(self, piece: str, spelt: str) -> bytes:
        ids = packed([token.id for token in self.tokenize(spelt)])
        if len(self.known) < MAX_KNOWN:
            self.known[piece] = ids
        return ids

    def letters(self, letters: str) -> bytes | None:
        """Packed ids of a word without marks, or None if it is not plain."""
        if not letters.isalpha():
            return None
        if letters.isascii():
            letters = letters.lower()
            return self.piece(letters, letters)
        if letters != letters.lower() or not is_normalized("NFC", letters):
            return None
        return self.piece(letters, letters.translate(BYTE_LETTERS))

    def encode(self, words: list[str]) -> list[bytes | None]:
        """Packed ids of each word, or None where it is not plain."""
        bare = [word.rstrip(MARKS) for word in words]
        ids = list(map(self.known.get, bare))
        for i, (word, letters, own) in enumerate(zip(words, bare, ids, strict=True)):
            if own is None:
                own = ids[i] = self.letters(letters)
            if own is not None and len(word) > len(letters):
                marks = word[len(letters) :]
                ids[i] = own + (self.known.get(marks) or self.piece(marks, marks))
        return ids


@cache
def plain_words(path: str) -> PlainWords | None:
    """For tokenizers that take letters and the marks after them for separate pieces."""
    tokenizer = load_tokenizer(path)
    settings = json.loads(tokenizer.to_str())
    splits = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
    known = settings["normalizer"] == LOWER_CASE and [s["type"] for s in splits] == ["Split", "ByteLevel"]
    # Added tokens are found before a text is split, so none may fit into a plain word.
    added = [token["content"].rstrip(MARKS) for token in settings["added_tokens"]]
    known = known and not any(letters.isalpha() or not letters for letters in added)
    return PlainWords(tokenizer) if known and splits[0] == LETTERS_OR_MARKS else None


def free_tokenizers() -> None:
    """Forget the tokenizers and give their memory back to the system."""
    plain_words.cache_clear()
    load_tokenizer.cache_clear()
    release_memory()


def encode_words(path: str, words: list[str]) -> list[bytes]:
    """Packed token ids of each word; plain words skip the slow splitting of texts."""
    plain = plain_words(path)
    ids = plain.encode(words) if plain else [None] * len(words)
    others = [i for i, own in enumerate(ids) if own is None]
    encoded = load_tokenizer(path).encode_batch_fast([words[i] for i in others], add_special_tokens=False)
    for i, e in zip(others, encoded, strict=True):
        ids[i] = packed(e.ids)
    return ids


def encode_texts(path: str, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and each text's number of ids.

    ``by_word`` encodes every distinct space-separated word once. That gives
    the same ids for tokenizers that drop white space and never look across
    it, and only for those.
    """
    texts = pc.fill_null(texts, "")
    if not by_word:
        encoded = load_tokenizer(path).encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        encoded = [e.ids for e in encoded]
        counts = np.array([len(e) for e in encoded], np.int64)
        return np.fromiter((i for e in encoded for i in e), np.uint32, counts.sum()), counts
    if plain_words(path):  # the tokenizer has no capitals: fewer distinct words
        texts = pc.ascii_lower(texts)
    split = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(split).dictionary_encode()
    each = encode_words(path, words.dictionary.to_numpy(zero_copy_only=False).tolist())
    found = pa.array(each, pa.large_binary()).take(words.indices)
    _, ends, content = found.buffers()
    ends = np.frombuffer(ends, np.int64, len(found) + 1) // 4
    last = np.cumsum(pc.list_value_length(split).to_numpy())
    return np.frombuffer(content or b"", np.uint32)[: ends[-1]], np.diff(ends[last], prepend=0)


def id_width(tokenizer_path: str, end_id: int) -> int:
    """Bytes that hold any id of a tokenizer."""
    return 2 if max(load_tokenizer(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else 4


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(counts), end_id)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_word: bool = False,
) -> None:
    """Encode all documents and write them to ``path`` in ascending id order.

    ``end_id`` ends every document; null and empty texts consist of it alone.
    Null ids come first, and rows of equal id are ordered by their token ids.
    Texts are encoded where they are read, and only their ids are stored, dealt
    to ranges and sorted.
    """

    width = id_width(tokenizer_path, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            ids, counts = encode_texts(tokenizer_path, batch.column(1), by_word)
            content = _with_end(ids.astype(f"<u{width}"), counts, end_id).tobytes()
            ends = np.concatenate([[0], np.cumsum(counts + 1) * width]).astype(np.int32)
            own = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(content)])
            yield pa.record_batch([batch.column(0), own], names=["id", "ids"])
        free_tokenizers()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, start = TaskContext.get().partitionId(), 0, 0
        for batch in slices(batches, 1):
            content = b"".join(batch.column(1).to_pylist())
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)) // width
            first = 0
            while first < len(ends):
                begin = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_TOKENS, "right")))
                own = ends[first:last] - begin
                size = int(own[-1])
                row = {
                    "shard": shard, "block": number, "shard_start": start, "n_tokens": size,
                    "doc_ids": batch.column(0)[first:last].to_pylist(), "width": width,
                    "ids": content[begin * width : (begin + size) * width], "ends": elias_fano.encode(own),
                }
                yield pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)
                first, number, start = last, number + 1, start + size

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    encoded = publish_table(texts.mapInArrow(encode, "id long, ids binary"), work_dir(docs.sparkSession, "token ids"))
    encoded.repartitionByRange("id").sortWithinPartitions("id", "ids").mapInArrow(blocks, BLOCKS).write.parquet(path)


BLOCK_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()), ("block", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("width", pa.int32()), ("ids", pa.binary()), ("ends", pa.binary()),
    ]
)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, and the checksum is
    over the document's ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                ends = elias_fano.EliasFano(row["ends"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.record_batch(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.full(len(ends), row["shard"], np.int32)),
                        pa.array(row["shard_start"] + starts),
                        pa.array(ends - starts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "shard", "start", "n_tokens", "ids_crc32"],
                )

    table = spark.read.schema(BLOCKS).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        table.groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
        .select("shard", F.coalesce(F.sum("shard_tokens").over(earlier), F.lit(0)).alias("before"))
    )
    found = table.select("shard", "shard_start", "doc_ids", "width", "ids", "ends").mapInArrow(
        documents, "doc_id long, shard int, start long, n_tokens long, ids_crc32 long"
    )
    return found.join(shards, "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
