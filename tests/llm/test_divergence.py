"""Source divergence against a brute-force version."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from shoplytics.llm import divergence
from tests.llm.texts import SCHEMA, documents


def slow_audit(docs, min_docs, top):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    rows = set()
    for lang in {g[0] for g in counts}:
        kept = sorted(t for t, n in seen[lang].items() if n >= min_docs)
        groups = {s: own for (g, s), own in counts.items() if g == lang}
        every = sum(groups.values(), Counter())

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(own) for s, own in groups.items()}, shares(every)
        for s, own in groups.items():
            apart = [(-sum((p[s][t] - x[t]) ** 2 // (p[s][t] + x[t]) for t in kept), o) for o, x in p.items() if o != s]
            more = [t for t in kept if own[t] and p[s][t] > q[t]]
            special = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in more]
            for part, found in (("pair", sorted(apart)), ("term", sorted(special)[:top])):
                rows |= {(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(found)}
    return rows


def made_up(n):
    """Texts of Zipf-like terms, some of them only in some sources, with odd rows."""
    texts = []
    for i in range(n):
        words = [f"{'aeiou'[(i * j) % 5]}{'xyzé'[(i + j * j) % 4]}{'bcd'[i % 3] * (j % 4)}" for j in range(i % 40)]
        texts.append((["en", "de", None, ""][i % 4], [None, "a", "b", "É", "z"][i % 7 % 5], " 1,".join(words)))
    texts += [("en", "empty", None), ("en", "rare", "onlyhere"), ("xx", "a", "two"), ("xx", "b", ""), ("yy", "a", "")]
    return texts + [("en", "a", "Hot hot HOT " * 3000)] * 3


def test_equals_slow_version(spark):
    texts = made_up(300)
    docs = spark.createDataFrame([(i, t, lang, s, 1) for i, (lang, s, t) in enumerate(texts)], SCHEMA)
    found = divergence.audit_sources(docs.repartition(5).withColumn("term", F.lit(1)), 4, 3).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == slow_audit(texts, 4, 3)


def test_many_small_runs_merge_to_the_same_frequencies(monkeypatch):
    texts = [(lang or "", s or "", t or "") for lang, s, t in made_up(120)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "text"), t, strict=True))]) for t in texts]

    def frequencies():
        runs = [run.slice(i, 1) for run in divergence.spill_runs(iter(batches), 3) for i in range(run.num_rows)]
        runs.sort(key=lambda run: run.column("shard")[0].as_py())
        return len(runs), [r for b in divergence.merge_runs(iter(runs), 2) for r in b.to_pylist()]

    few, expected = frequencies()
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", 20)
    monkeypatch.setattr(divergence, "MERGE_ROWS", 2)
    many, found = frequencies()
    assert few <= 3 < many and found == expected


def test_pairs_compared_a_few_at_a_time(monkeypatch):
    rows = [
        {"lang": "en", "sources": list("abcdef")[: n % 7], "shares": [n * 10 + i for i in range(n % 7)], "without": [5] * (n % 7)}
        for n in range(50)
    ]
    kinds = pa.schema([("lang", pa.string()), ("sources", pa.list_(pa.string())), ("shares", pa.list_(pa.int64())), ("without", pa.list_(pa.int64()))])

    def summed():
        total = Counter()
        for batch in divergence.shared_terms(iter([pa.RecordBatch.from_pylist(rows, schema=kinds)])):
            for r in batch.to_pylist():
                total[r["source"], r["item"]] += r["value"]
        return total

    expected = summed()
    monkeypatch.setattr(divergence, "BLOCK_PAIRS", 3)
    assert len(expected) == 15 and summed() == expected


def test_huge_counts_stay_exact(spark):
    big = 3 * 10**12
    row = spark.range(1).select(divergence.share(F.lit(big), F.lit(7 * 10**12), F.lit(10**7)).alias("p")).first()
    assert row.p == 1 + 10**9 * (big + 2) // (7 * 10**12 + 2 * 10**7)


def test_empty_table(spark):
    assert divergence.audit_sources(documents(spark, [])).count() == 0
