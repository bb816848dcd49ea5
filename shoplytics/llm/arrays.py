"""Sorted arrays in shared files that every worker maps into memory.

Files lie in a folder that the driver and all workers mount at the same path.
A file appears under its name only when it is complete, and a repeated task
replaces it by an equal one.
"""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2_000_000


def mounted(path: str) -> str:
    """The local name of a mounted folder given as a path or ``file:`` address."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    if not path.startswith("/"):
        raise ValueError(f"{path} is not mounted: memory-mapped files need a shared file system")
    return path


def save(path: str, array: np.ndarray) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    partial = f"{path}.{uuid.uuid4().hex}"
    with open(partial, "wb") as out:
        np.save(out, array)
    os.replace(partial, path)


@cache
def mapped(path: str) -> np.ndarray:
    """The array of a file, mapped once per Python process."""
    return np.load(path, mmap_mode="r")


def release_memory() -> None:
    """Give unused memory back to the system: workers live on with other tasks, which need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of some megabytes of text, or of one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
    release_memory()


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all space-separated words, A-Z lower-cased, and their number by text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    counts = pc.list_value_length(split).to_numpy().astype(np.int64)
    words = pc.list_flatten(split)
    real = pc.greater(pc.binary_length(words), 0)
    if not pc.all(real, min_count=0).as_py():  # white space at either end leaves empty words
        text = np.repeat(np.arange(len(counts)), counts)[real.to_numpy(zero_copy_only=False)]
        counts, words = np.bincount(text, minlength=len(counts)), words.filter(real)
    words = words.dictionary_encode()
    digest = xxhash.xxh64_intdigest
    each = np.fromiter(map(digest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    return each.view(np.int64)[words.indices.to_numpy()], counts
