"""The cleaning pipeline on a small hand-built delivery set with every defect."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplytics.operators import cleaning
from shoplytics.plans import pipeline, quality, revenue
from shoplytics.sources.tables import FEED_FILES_SCHEMA, ORDER_LINES_SCHEMA

ADDR = "12 Elm St, Bayport, CA 94016"
HEADER = ("Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address")
LONG_ID = "A" * 60

FILES = [
    (1, 1, "incoming/s1/sales_january.csv", dt.datetime(2024, 2, 2, 8, 0)),
    (2, 1, "incoming/s1/Sales_February.csv", dt.datetime(2024, 3, 2, 8, 0)),
    (3, 1, "incoming/s1/Sales_February.csv", dt.datetime(2024, 3, 20, 8, 0)),
    (4, 2, "incoming/s2/sales_sep.csv", dt.datetime(2024, 10, 3, 8, 0)),
]

# (file_id, line_no, six text fields, expected outcome)
LINES = [
    (1, 1, *HEADER, "header"),
    (1, 2, "100", "Korvel kPhone", "1", "700", "01/05/24 09:07", ADDR, "duplicate"),
    (1, 3, "100", "HDTV Antenna", "1", "19.99", "01/05/24 09:07", ADDR, "kept"),
    (1, 4, "101", "AA Batteries", "", "3.84", "01/06/24 10:00", ADDR, "blank"),
    (1, 5, "102", None, "1", "3.84", "01/06/24 10:00", ADDR, "missing"),
    (1, 6, "103", "X", "two", "3.84", "01/06/24 10:00", ADDR, "bad_quantity"),
    (1, 7, "104", "X", "1", "0.004", "01/06/24 10:00", ADDR, "bad_price"),
    (1, 8, "105", "X", "1", "5", "02/30/24 10:00", ADDR, "bad_date"),
    (1, 9, "106", "X", "2", "5.50", "1/7/24 8:05 ", ADDR, "kept"),
    (1, 10, "106", "X", "2", "5.50", "1/7/24 8:05 ", ADDR, "duplicate"),
    (1, 11, None, None, None, None, None, None, "blank"),
    (1, 12, LONG_ID, "X", "1", "1", "01/08/24 10:00", "", "kept"),
    (2, 1, "200", "Y", "1", "10", "02/01/24 10:00", ADDR, "superseded"),
    (3, 1, "200", "Y", "1", "12", "02/01/24 10:00", ADDR, "kept"),
    (3, 2, "201", "Z", "3", "1.10", "2024-02-03 10:00", ADDR, "bad_date"),
    (4, 1, "300", "W", "1", "99.99", "09/09/24 09:09", ADDR, "kept"),
]


@pytest.fixture()
def raw(spark):
    lines = spark.createDataFrame([r[2:8] + r[:2] for r in LINES], ORDER_LINES_SCHEMA)
    files = spark.createDataFrame(FILES, FEED_FILES_SCHEMA)
    return lines, files


def test_sales_rows(raw):
    sales = pipeline.build_sales_table(*raw)
    got = sorted(sales.collect(), key=lambda r: r["order_id"])
    assert [tuple(r) for r in got] == [
        ("100", "HDTV Antenna", 1, Decimal("19.99"), dt.datetime(2024, 1, 5, 9, 7), ADDR, "January"),
        ("106", "X", 2, Decimal("5.50"), dt.datetime(2024, 1, 7, 8, 5), ADDR, "January"),
        ("200", "Y", 1, Decimal("12.00"), dt.datetime(2024, 2, 1, 10, 0), ADDR, "February"),
        ("300", "W", 1, Decimal("99.99"), dt.datetime(2024, 9, 9, 9, 9), ADDR, None),
        ("A" * 50, "X", 1, Decimal("1.00"), dt.datetime(2024, 1, 8, 10, 0), "", "January"),
    ]


def test_outcomes_cover_every_line(raw):
    outcomes = {(r["file_id"], r["line_no"]): r["outcome"] for r in pipeline.line_outcomes(*raw).collect()}
    assert outcomes == {(r[0], r[1]): r[-1] for r in LINES}
    rejected = pipeline.quarantine_rejected_lines(*raw).collect()
    assert len(rejected) == sum(1 for r in LINES if r[-1] != "kept")
    report = {r["outcome"]: (r["rows"], r["percent"]) for r in pipeline.cleaning_report(*raw).collect()}
    assert sum(n for n, _ in report.values()) == len(LINES)
    assert report["kept"] == (5, Decimal("31.25"))


def test_staged_and_audits(raw):
    lines, files = raw
    staged = pipeline.build_staged_lines(lines, files)
    assert staged.count() == 9
    dup = {(r["file_id"], r["line_no"]) for r in quality.find_duplicate_orders(staged).collect()}
    assert dup == {(1, 2), (1, 3), (1, 9), (1, 10)}
    copies = {(r["file_id"], r["line_no"]) for r in pipeline.dedupe_exact_copies(staged).collect()}
    assert (1, 10) not in copies and {(1, 2), (1, 3), (1, 9)} <= copies
    empty = {(r["file_id"], r["line_no"]) for r in quality.find_empty_fields(staged).collect()}
    assert empty == {(1, 12)}
    headers = {r["month"]: r["header_rows"] for r in quality.count_header_rows(lines, files).collect()}
    assert headers == {"January": 1, "February": 0, None: 0}
    malformed = {r["order_id"] for r in quality.find_malformed_dates(pipeline.chosen_order_lines(lines, files)).collect()}
    assert malformed == {"106", "201"}
    loads = {r["file_id"]: (r["superseded"], r["lines"], r["staged_lines"])
             for r in quality.file_load_summary(lines, files).collect()}
    assert loads == {1: (False, 12, 6), 2: (True, 1, 0), 3: (False, 2, 2), 4: (False, 1, 1)}


def test_monthly_summary_and_totals_reconcile(raw):
    sales = pipeline.build_sales_table(*raw)
    rows = revenue.monthly_summary(sales).collect()
    assert [r["month"] for r in rows] == ["January", "February", None]
    jan = rows[0]
    assert (jan["orders"], jan["units"], jan["revenue"], jan["aov"]) == (3, 4, Decimal("31.99"), Decimal("10.66"))
    total = quality.grand_totals(sales).first()
    assert total["revenue"] == sum(r["revenue"] for r in rows)
    assert total["orders"] == 5


def test_empty_input_totals(spark):
    lines = spark.createDataFrame([], ORDER_LINES_SCHEMA)
    files = spark.createDataFrame([], FEED_FILES_SCHEMA)
    row = quality.grand_totals(pipeline.build_sales_table(lines, files)).collect()
    assert [tuple(r) for r in row] == [(None, None, 0)]


def test_one_line_per_order_ignores_partitioning(raw):
    lines, files = raw
    a = pipeline.build_sales_table(lines.repartition(5), files).collect()
    b = pipeline.build_sales_table(lines.coalesce(1), files).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


@pytest.mark.parametrize("choose", [cleaning.one_line_per_order, cleaning.exact_copies_removed])
def test_lines_are_sorted_in_parts_of_a_table_only(raw, choose, capsys):
    lines, files = raw
    staged = cleaning.staged_lines(lines, files).localCheckpoint()
    chosen = choose(staged, cleaning.shuffle_parts(staged))
    capsys.readouterr()
    chosen.explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange ")
    assert chosen.rdd.getNumPartitions() == 8 * staged.rdd.getNumPartitions()
