"""Spans of personal data against plain patterns. All data in the texts is made up."""

from __future__ import annotations

import random
import re

import numpy as np

from shoplytics.llm import personal_data
from tests.llm.texts import documents, words

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "Mail éa.b+c@x-y.example.com, a@b.c@d.e @x.y a@@b.c q@b",
    "ip 1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.255 1.2.3 10.0.0.256x 1.1.1.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 5500000000000004 123",
    "tel +49 (30) 123.45-67 or +1 23 +12345678901234567 ++1 222 333 4444-",
    None,
    "",
    "1" * 20_000 + "." * 20_000 + "@" * 20_000 + "a" * 20_000,
    words(20_000, 1),
    "📞 +33 1 23 45 67 89 a@b.co",
]


def right(kind, span):
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return all(int(p) <= 255 for p in span.split("."))
    if kind == "card":
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        if len(text) < 50_000 or kind == "card":
            found += [(m.start(), number, m.end(), kind) for m in re.finditer(pattern, text) if len(m[0]) < 4000 and right(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_strict_spans_are_always_found(spark):
    rows = personal_data.find_personal_data(documents(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        strict = [(s.kind, s.start, s.end) for s in row.spans if s.strict]
        assert strict == plain_spans(TEXTS[row.doc_id] or ""), TEXTS[row.doc_id]


def test_context_decides_on_loose_spans(spark):
    texts = [f"phone: +49 30 1234{i:03d}, call me" for i in range(100)]
    texts += [f"please call 030 555 {i:04d} today" for i in range(60)]
    texts += [f"see order 9{i:02d}-555-0000 there" for i in range(60)]
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    found = {r.doc_id: len(r.spans) for r in rows}
    assert all(found[i] == 1 for i in range(160))
    assert not any(found[i] for i in range(160, 220))


def test_spelled_out_addresses(spark):
    forms = ["NAME (AT) HOST (DOT) COM", "name[at]host[dot]com", "name (at) host.com", "Name[At]mail.host(Dot)org"]
    for form in forms:
        (span,) = personal_data.propose(f"see {form}")
        assert (span["start"], span["end"]) == (4, 4 + len(form)), form
        assert span["votes"] // 3 % 3 == 2, form  # the gazetteer knows the top-level domain
    texts = [f"mail: a{i}@b.com" for i in range(100)] + [f"mail: {form}" for form in forms]
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert all(len(r.spans) == 1 for r in rows)


def test_access_tokens_are_found_and_other_values_left_alone(spark):
    # All tokens are random characters made up for this test.
    draw = random.Random(3)

    def value(letters, n):
        return "".join(draw.choice(letters) for _ in range(n))

    hexadecimal, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secrets = [value(hexadecimal, 40) for _ in range(60)] + [value(mixed, 32) for _ in range(60)]
    texts = [f'set token = "{s}" there' if i % 2 else f"API_KEY={s}" for i, s in enumerate(secrets)]
    texts += [f"see commit {value(hexadecimal, 40)} of it" for _ in range(60)]
    texts += [f"uuid {value(hexadecimal, 8)}-{value(hexadecimal, 4)}-{value(hexadecimal, 12)}" for _ in range(30)]
    texts += [f"token /shop/summer-sale-2024/page-{i}/lamps" for i in range(30)]
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    for r in rows:
        found = [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "secret"]
        assert found == ([secrets[r.doc_id]] if r.doc_id < len(secrets) else []), texts[r.doc_id]


def test_estimate_trusts_labelers_that_agree():
    # Two labelers agree; the third votes at random.
    votes = np.array([[a, a, b] for a in (0, 2) for b in (0, 2)])
    chance = personal_data.estimate(np.zeros(4, int), votes, np.array([500, 500, 300, 300]))
    assert (chance[:2] < 0.1).all() and (chance[2:] > 0.9).all()


def test_empty_table(spark):
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0
