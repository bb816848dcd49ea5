"""Customers, baskets, revenue changes, anomalies and line repair on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from shoplytics.operators import standardize
from shoplytics.plans import baskets, changes, customers, forecast
from shoplytics.sources.tables import ORDER_ACCOUNTS_SCHEMA, TEXT_FIELDS, read_monthly_csv

SALES = ("order_id string, product string, quantity_ordered int, price_each decimal(10,2), "
         "order_date timestamp_ntz, purchase_address string, month string")
LINES = ("file_id long, line_no long, order_id string, product string, quantity_ordered int, "
         "price_each decimal(10,2), order_date string, purchase_address string, month string")


def _sales(spark, rows):
    """Rows of (order, product, units, price, time, month)."""
    return spark.createDataFrame([(o, p, q, D(c), t, "a", m) for o, p, q, c, t, m in rows], SALES)


def _lines(spark, rows):
    """Rows of (order, product, units, time text, address)."""
    return spark.createDataFrame(
        [(1, i, o, p, q, D("2.50"), t, a, "May") for i, (o, p, q, t, a) in enumerate(rows)], LINES
    )


def test_buying_patterns_count_every_line_and_ignore_bad_times(spark):
    lines = _lines(spark, [
        ("1", "A", 1, "5/1/24 9:00", "x"), ("1", "B", 2, "never", "x"), ("2", "A", 2, "5/3/24 8:00", "x"),
        ("3", "A", 9, "never", "x"), ("4", "A", 7, "5/1/24 9:00", "x"), ("5", "A", 7, "5/1/24 9:00", "x"),
    ])
    accounts = spark.createDataFrame([("1", 7), ("2", 7), ("3", 8), ("4", None), ("9", 9)], ORDER_ACCOUNTS_SCHEMA)
    got = {r["customer_id"]: tuple(r)[1:] for r in customers.customer_buying_patterns(lines, accounts).collect()}
    assert got == {
        7: (2, 5, D("12.50"), D("2.50"), D("6.25"), dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 5, 3, 8)),
        8: (1, 9, D("22.50"), D("9.00"), D("22.50"), None, None),
    }


def test_retention_follows_the_month_of_the_first_order(spark):
    january, march = dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 3, 1)
    sales = _sales(spark, [
        ("1", "A", 1, "1", january, None), ("2", "A", 1, "2", march, None), ("3", "A", 1, "3", march, None),
        ("4", "A", 1, "4", january, None), ("5", "A", 1, "5", january, None), ("6", "A", 1, "6", march, None),
    ])
    accounts = spark.createDataFrame(
        [("1", 1), ("2", 1), ("3", 1), ("4", 2), ("5", 3), ("6", 4)], ORDER_ACCOUNTS_SCHEMA
    )
    assert [tuple(r) for r in customers.customer_retention(sales, accounts).collect()] == [
        (dt.date(2024, 1, 1), 0, 3, 3, D("10.00"), D("100.00")),
        (dt.date(2024, 1, 1), 2, 1, 2, D("5.00"), D("33.33")),
        (dt.date(2024, 3, 1), 0, 1, 1, D("6.00"), D("100.00")),
    ]


def test_pairs_count_orders_once_and_leave_out_lines_without_order(spark):
    rows = [("1", "b"), ("1", "a"), ("1", "a"), ("2", "a"), ("2", "b"), ("2", ""), ("3", "a"), ("", "a"), ("", "c")]
    got = baskets.product_pairs_bought_together(_lines(spark, [(o, p, 1, "t", "x") for o, p in rows]))
    assert sorted(map(tuple, got.collect())) == [("", "a", 1, 1, 3), ("", "b", 1, 1, 2), ("a", "b", 2, 3, 2)]


def test_revenue_change_is_split_into_volume_and_price(spark):
    day = dt.datetime(2024, 1, 1)
    sales = _sales(spark, [
        ("1", "A", 2, "10", day, "January"), ("2", "B", 1, "5", day, "January"),
        ("3", "A", 3, "12", day, "March"), ("4", "C", 1, "7", day, "March"), ("5", "A", 9, "99", day, None),
    ])
    assert [tuple(r) for r in changes.revenue_change_drivers(sales).collect()] == [
        ("March", "A", 1, D("16.00"), D("10.00"), D("6.00")),
        ("March", "B", -1, D("-5.00"), D("-5.00"), D("0.00")),
        ("March", "C", 1, D("7.00"), D("7.00"), D("0.00")),
    ]
    assert changes.revenue_change_drivers(sales.limit(0)).count() == 0


def test_anomalies_need_a_full_window_and_leave_out_exact_limits(spark):
    def days(product, units):
        start = dt.datetime(2024, 1, 1)
        return [(f"{product}{i}", product, u, "1", start + dt.timedelta(days=2 * i), None) for i, u in enumerate(units)]

    rows = days("steady", [4] * 28 + [5, 4]) + days("short", [4] * 27 + [50])
    # Mean 10 and deviation sqrt(28 / 27): 13 lies inside three deviations, 14 outside.
    rows += days("inside", [9, 11] * 14 + [13]) + days("outside", [9, 11] * 14 + [14])
    got = [(r["product"], r["day"], r["units"]) for r in changes.sales_anomalies(_sales(spark, rows)).collect()]
    day = dt.date(2024, 1, 1) + dt.timedelta(days=56)
    assert sorted(got) == [("outside", day, 14), ("steady", day, 5)]


def test_forecast_trial_uses_earlier_months_only(spark):
    day = dt.datetime(2024, 1, 1)
    units = {"January": 2, "February": 4, "March": 6, "May": 1}
    rows = [(m, "A", u, "1", day, m) for m, u in units.items()] + [("x", "B", 3, "1", day, "March")]
    got = [tuple(r) for r in forecast.forecast_accuracy(_sales(spark, rows)).collect()]
    assert got == [
        ("February", "A", 4, 2, 2.0, -2.0), ("March", "A", 6, 4, 4.0, -2.0),  # the trend was right here, so it is used from then on
        ("May", "A", 1, 6, 8.0, 7.0), ("May", "B", 0, 3, 4.0, 4.0),
    ]
    assert forecast.forecast_accuracy(_sales(spark, rows[:1])).count() == 0


def test_lines_are_repaired_not_dropped(spark):
    lines = _lines(spark, [
        ("1", "Lamp", 1, "2024-05-01 09:30", "1 Elm St , Apt 2,  new york ,NY 00501"),
        ("2", " lamp ", 1, "5/1/24 9:30\n", "Elm St, NY"), ("3", "Lamp", 1, "2024-02-30 09:30", "1 Elm St, Bay, CA94016"),
        ("4", "Tall\t lamp", 1, "", ""),
    ])
    got = {r["order_id"]: tuple(r)[7:] for r in standardize.standardize_sales_lines(lines).collect()}
    names = {r["order_id"]: r["product"] for r in standardize.standardize_sales_lines(lines).collect()}
    time = dt.datetime(2024, 5, 1, 9, 30)
    assert names == {"1": "Lamp", "2": "Lamp", "3": "Lamp", "4": "Tall lamp"}
    assert got == {
        "1": (time, "1 Elm St, Apt 2", "New York", "NY", "00501"), "2": (time, None, None, "NY", None),
        "3": (None, None, None, None, None), "4": (None, None, None, None, None),
    }


def test_lines_to_repair_are_computed_once(spark, capsys):
    rows = [("1", "Lamp", 1, "", "Bay"), ("1", "Lamp", 1, "", "Bay"), ("", "lamp", 1, None, None), ("2", None, 1, "", "")]
    lines = _lines(spark, rows)
    repaired = standardize.standardize_sales_lines(lines.repartition("order_id"))
    capsys.readouterr()
    repaired.explain()
    assert "Exchange hashpartitioning(order_id" not in capsys.readouterr().out
    assert sorted(tuple(r)[1:4] for r in repaired.collect()) == [(0, "1", "Lamp"), (1, "1", "Lamp"), (2, "", "Lamp")]
    assert standardize.standardize_sales_lines(lines.limit(0)).count() == 0


def test_csv_tells_null_from_empty_and_keeps_quotes_and_line_breaks(spark, scratch_dir):
    # Made-up lines with every kind of field a shop's export may hold.
    with open(os.path.join(scratch_dir, "sales_may.csv"), "w", encoding="utf-8") as fh:
        fh.write("Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address\n")
        fh.write('1,"Lamp 27"" ""tall""","",, 5/1/24 9:00 ,"1 Elm St\nBay, CA"\n')
        fh.write('"2\n",Löwe,1,2.5,"5/1/24 9:00\n", 1 Elm St, Apt 2, Bay, CA 94016 \n')
    got = sorted(tuple(r) for r in read_monthly_csv(spark, scratch_dir).select(*TEXT_FIELDS).collect())
    assert got == [
        ("1", 'Lamp 27" "tall"', "", None, " 5/1/24 9:00 ", "1 Elm St\nBay, CA"),
        ("2\n", "Löwe", "1", "2.5", "5/1/24 9:00\n", " 1 Elm St, Apt 2, Bay, CA 94016 "),
    ]


def test_customers_of_every_span_are_near_the_exact_number(spark):
    # Most customers order in two months of the year, 1 to 4 of them apart.
    orders = spark.range(60_000).selectExpr(
        "cast(id as string) as order_id",
        "timestamp_ntz '2024-01-15 10:00:00' + make_ym_interval(0, cast(if(id < 30000, id % 5, (id + id div 30000 * (id % 4 + 1)) % 5) * 2 as int)) as order_date",
        "if(id % 17 = 0, null, id % 30000) as customer_id",
    )
    accounts = orders.select("order_id", "customer_id")
    found = customers.customers_by_period(customers.monthly_customer_sketches(orders.drop("customer_id"), accounts)).collect()
    rows = [(r.order_date.date().replace(day=1), r.customer_id) for r in orders.where("customer_id is not null").collect()]
    months = sorted({m for m, _ in rows})
    assert [(r.first_month, r.last_month) for r in found] == [(a, b) for a in months for b in months if a <= b]
    for r in found:
        exact = len({c for m, c in rows if r.first_month <= m <= r.last_month})
        assert abs(r.customers - exact) <= 0.05 * exact
