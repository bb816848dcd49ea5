"""Benchmark hits against a brute-force version."""

from __future__ import annotations

import re

from shoplytics.llm import decontamination, text
from tests.llm.texts import documents, words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def slow_hits(text, items, size=10):
    own, hit, found = split(text), set(), set()
    for name, item in items:
        theirs = split(item)
        n = min(size, len(theirs))
        grams = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else ()
        for i in range(len(own)):
            if tuple(own[i : i + n]) in grams:
                hit.update(range(i, i + n))
                found.add(str(name))
    return len(own), len(hit), sorted(found)


ITEMS = [(1, words(40, 1)), (2, words(12, 2)), (10, "Short ÉTÉ item"), (3, None), (4, " .,"), (5, words(40, 1))]


def texts():
    item = words(40, 1)
    return [
        f"{words(30, 7)} {item} {words(30, 8)} {item[60:160]} end",
        item.replace(" ", ",\n").upper(),
        "a short ÉTÉ item; short éTÉ item",
        "a b short",
        words(200, 9),
        None,
        "",
        "word",
        f"{words(50000, 11)} {words(12, 2)}",
    ]


def test_hits(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, texts())
    found = {r.id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    for i, text in enumerate(texts()):
        row = found[i]
        assert (row.n_words, row.n_hit, row["items"]) == slow_hits(text, ITEMS), i
        assert sum(s.end - s.start for s in row.spans) == row.n_hit


def test_hits_are_verified_when_the_hash_set_is_full(spark, monkeypatch):
    # With 64 bits in all, many windows that are in no item pass the hash set.
    monkeypatch.setattr(text, "HASH_SET_ROWS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        test_hits(spark)
        test_removal(spark)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_removal(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, texts()).withColumnRenamed("source", "items")
    clean = decontamination.remove_contamination(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 7]
    cut = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, benchmark, spans_only=True).collect()}
    assert cut[2] == "a short éTÉ item" and cut[4] == texts()[4] and cut[5] is None
    assert slow_hits(cut[0], ITEMS)[1] == 0 and cut[0].startswith(words(30, 7)) and cut[0].endswith("end")


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_contamination(documents(spark, []), none).count() == 0
    (row,) = decontamination.find_contamination(documents(spark, ["a b"]), none).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])
