"""The hash set that keeps unlisted rows out of joins."""

from __future__ import annotations

from shoplytics.llm import text


def test_hash_set_has_a_bounded_size_and_misses_no_member(spark, monkeypatch):
    monkeypatch.setattr(text, "HASH_SET_ROWS", 100)
    listed = spark.range(2_000).selectExpr("concat('value ', id) name")
    assert text.hash_set(listed, "name").count() <= 100
    rows = spark.range(10_000).selectExpr("id", "concat('value ', id) name", "'x' bits")
    found = text.perhaps_listed(rows, "name", listed)
    assert found.columns == ["id", "name", "bits", "_perhaps"]
    found = {r.id: r._perhaps for r in found.collect()}
    assert len(found) == 10_000 and all(found[i] for i in range(2_000))
    assert sum(found.values()) < 5_000


def test_empty_list_and_null_values(spark):
    rows = spark.createDataFrame([(None,), ("a",)], "name string")
    assert not any(r._perhaps for r in text.perhaps_listed(rows, "name", rows.limit(0)).collect())
    assert all(r._perhaps for r in text.perhaps_listed(rows, "name", rows).collect())
