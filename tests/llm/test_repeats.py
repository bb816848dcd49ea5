"""Cut passages against a brute-force version."""

from __future__ import annotations

from collections import Counter

import pytest

from shoplytics.llm import repeats
from tests.llm.texts import documents, words


def slow_removed(texts, length):
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if starts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((len(d), bytes(b for b, g in zip(d, gone, strict=True) if not g), bytes(gone)))
    return out


def texts():
    shared = words(120, 50)
    return [
        None, "", "short", words(300, 1), words(300, 1), words(300, 1)[7:],
        f"{words(50, 2)} {shared} {words(50, 3)}", f"{words(90, 4)} {shared} {words(5, 5)}", shared,
        shared[:399], shared[:400], f"x{shared[:401]}y", shared.replace("w", "é"), f"é{shared[200:].replace('w', 'é')}",
        "a" * 1500, "ab" * 700 + words(80, 6), f"{words(100, 7)} {words(100, 7)}",
        *(f"{words(40 + i, 60 + i)} {shared[i:700]} {words(30, 90 + i)}" for i in range(12)),
    ]


@pytest.mark.parametrize("length", [400, 150, 60])
def test_all_repeats_are_cut(spark, length):
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts()).repartition(3), length).collect()}
    assert len(found) == len(texts())
    for i, (size, kept, gone) in enumerate(slow_removed(texts(), length)):
        row = found[i]
        assert (row.n_bytes, bytes(row.kept)) == (size, kept), i
        assert b"".join(b"\1" * (s.end - s.start) for s in row.removed) == gone.replace(b"\0", b"")
        assert len(row.removed) == len([g for g in gone.split(b"\0") if g])


def test_equal_and_unnamed_rows(spark):
    docs = documents(spark, [words(100, 1), words(100, 2)]).withColumnRenamed("lang", "doc")
    unnamed = docs.selectExpr("cast(null as long) doc_id", "text", "doc", "source", "n_chars").limit(1)
    rows = repeats.remove_repeats(docs.unionByName(docs.where("doc_id = 1")).unionByName(unnamed)).collect()
    assert len(rows) == 4 and all(not r.kept for r in rows)


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
