"""Per-state months, repeat addresses and order sizes on hand-built rows.

Each report is compared with a brute-force Python computation over the same
rows. The rows include an address used in one month only, one used in two
years of the same calendar month, an empty state, a hot order id with many
lines and a month that is unknown (null).
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from shoplytics.plans import geography, quality

SALES = "order_id string, product string, quantity_ordered int, price_each decimal(10,2), " \
        "order_date timestamp_ntz, purchase_address string, month string"
LINES = "order_id string, product string, quantity_ordered int, price_each decimal(10,2), " \
        "order_date string, purchase_address string, month string"

A = "1 Elm St, Bayport, CA 94016"
B = "9 Oak St, Dallas, TX 75001"
C = "x"  # too short to carry a state: the state is the empty string

SALES_ROWS = [
    ("1", "Phone", 1, Decimal("600.00"), dt.datetime(2019, 1, 5, 10, 0), A, "January"),
    ("2", "Cable", 2, Decimal("11.95"), dt.datetime(2019, 1, 20, 9, 30), A, "January"),
    ("3", "Phone", 1, Decimal("600.00"), dt.datetime(2019, 12, 1, 8, 0), A, "December"),
    ("4", "Cable", 3, Decimal("11.95"), dt.datetime(2019, 12, 2, 8, 0), B, "December"),
    ("5", "Cable", 1, Decimal("11.95"), dt.datetime(2019, 12, 9, 8, 0), B, "December"),
    ("6", "TV", 1, Decimal("400.00"), dt.datetime(2020, 1, 1, 0, 0), B, "January"),
    ("7", "TV", 1, Decimal("400.00"), dt.datetime(2019, 3, 1, 0, 0), B, None),
    ("8", "Cable", 1, Decimal("0.01"), dt.datetime(2019, 2, 1, 0, 0), C, "February"),
]


def _pct(part: Decimal, whole: Decimal) -> Decimal | None:
    if whole == 0:
        return None
    return (Decimal(100) * part / whole).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


def _state(address: str) -> str:
    n = len(address)
    start = max(n - 7, 1)
    size = max(n - 6 - start + 1, 0)
    return address[start - 1:start - 1 + size]


def test_state_month_revenue_matches_brute_force(spark):
    got = geography.state_month_revenue(spark.createDataFrame(SALES_ROWS, SALES)).collect()
    cells = defaultdict(lambda: [0, Decimal(0)])
    for _, _, q, p, _, addr, month in SALES_ROWS:
        cell = cells[(_state(addr), month)]
        cell[0] += 1
        cell[1] += q * p
    cal = ["January", "February", "March", "April", "May", "June", "July", "August",
           "September", "October", "November", "December"]
    key = {m: i for i, m in enumerate(cal)}
    expected = []
    for state in sorted({s for s, _ in cells}):
        months = [m for s, m in cells if s == state]
        total = sum(cells[(state, m)][1] for m in months)
        ranked = sorted(months, key=lambda m: (-cells[(state, m)][1], key.get(m, 12)))
        for m in sorted(months, key=lambda m: key.get(m, 12)):
            orders, revenue = cells[(state, m)]
            expected.append((state, m, orders, revenue, _pct(revenue, total), ranked.index(m) + 1))
    assert [tuple(r) for r in got] == expected
    # Texas peaks in December; the unknown month sorts after it.
    texas = [r for r in got if r["state"] == "TX"]
    assert [r["month"] for r in texas] == ["January", "December", None]


def test_repeat_addresses_matches_brute_force(spark):
    got = geography.repeat_addresses(spark.createDataFrame(SALES_ROWS, SALES)).collect()
    per = defaultdict(list)
    for row in SALES_ROWS:
        per[row[5]].append(row)
    expected = []
    for addr, rows in per.items():
        months = {(r[4].year, r[4].month) for r in rows}
        if len(months) > 1:
            expected.append((
                addr, len(rows), len(months), sum(r[2] * r[3] for r in rows),
                min(r[4] for r in rows), max(r[4] for r in rows),
            ))
    expected.sort(key=lambda e: (-e[2], -e[1], -e[3], e[0]))
    assert [tuple(r) for r in got] == expected
    # January 2019 and January 2020 are different months; C ordered once.
    assert {r["purchase_address"] for r in got} == {A, B}


def test_order_size_distribution_matches_brute_force(spark):
    # A hot order id with many lines, a two-line order and single-line orders.
    rows = [("hot", "Cable", 1, Decimal("1.00"), "01/01/19 00:00", A, "January")] * 40
    rows += [
        ("2", "Phone", 1, Decimal("600.00"), "01/02/19 10:00", A, "January"),
        ("2", "Cable", 2, Decimal("11.95"), "01/02/19 10:00", A, "January"),
        ("3", "TV", 1, Decimal("400.00"), "02/01/19 10:00", B, "February"),
        ("4", "TV", 3, Decimal("400.00"), "02/03/19 10:00", B, None),
    ]
    got = quality.order_size_distribution(spark.createDataFrame(rows, LINES)).collect()
    orders = defaultdict(list)
    for r in rows:
        orders[r[0]].append(r)
    sizes = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for lines in orders.values():
        s = sizes[len(lines)]
        s[0] += 1
        s[1] += len(lines)
        s[2] += sum(r[2] for r in lines)
        s[3] += sum(r[2] * r[3] for r in lines)
    total = sum(s[3] for s in sizes.values())
    expected = [(n, *sizes[n], _pct(sizes[n][3], total)) for n in sorted(sizes)]
    assert [tuple(r) for r in got] == expected
    assert [r["lines_per_order"] for r in got] == [1, 2, 40]
