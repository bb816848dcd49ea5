"""Column expressions on small hand-built inputs, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplytics.functions import address, dates, measures, metrics, months


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_quantity_and_price_validation(spark):
    qty = ["1", "12", "0", "-1", "two", "", "1.0", " 2", "99999999999", "+3", None]
    got = dict(
        _one_col(spark, qty)
        .select("v", measures.valid_quantity(F.col("v")).alias("ok"))
        .collect()
    )
    assert [k for k, ok in got.items() if ok] == ["1", "12"]

    prices = ["600", "11.95", "699.0", "0", "N/A", "-5.00", "0.004", "0.005", ".5", "1e2", "", None]
    rows = (
        _one_col(spark, prices)
        .select("v", measures.price_value(F.col("v")).alias("p"), measures.valid_price(F.col("v")).alias("ok"))
        .collect()
    )
    by = {r["v"]: (r["p"], r["ok"]) for r in rows}
    assert by["600"] == (Decimal("600.00"), True)
    assert by["11.95"] == (Decimal("11.95"), True)
    assert by["0.004"] == (Decimal("0.00"), False)
    assert by["0.005"] == (Decimal("0.01"), True)
    assert by["N/A"] == (None, False)
    assert by["-5.00"][1] is False
    assert by["1e2"] == (None, False)
    assert by[None] == (None, False)


def test_parse_order_time(spark):
    cases = {
        "01/05/24 09:07": dt.datetime(2024, 1, 5, 9, 7),
        "1/5/24 9:07": dt.datetime(2024, 1, 5, 9, 7),
        "02/29/24 10:00": dt.datetime(2024, 2, 29, 10, 0),
        "02/30/24 10:00": None,
        "12/31/99 23:59": dt.datetime(1999, 12, 31, 23, 59),
        "01/01/69 00:00": dt.datetime(2069, 1, 1, 0, 0),
        "01/01/70 00:00": dt.datetime(1970, 1, 1, 0, 0),
        "2024-01-05 09:07": None,
        "01/05/24 09:07 ": dt.datetime(2024, 1, 5, 9, 7),
        "01/05/24 09:07\n": dt.datetime(2024, 1, 5, 9, 7),
        "13/01/24 00:00": None,
        "01/01/24 24:00": None,
        "01/01/24 23:60": None,
        "01/01/24 1:5": None,
        "": None,
        None: None,
    }
    rows = _one_col(spark, list(cases)).select("v", dates.parse_order_time(F.col("v")).alias("t")).collect()
    assert {r["v"]: r["t"] for r in rows} == cases


def test_parse_order_time_splits_a_text_once(spark, capsys):
    text = F.concat(F.lit("1/2/24 3:0"), F.col("id") % 10)
    capsys.readouterr()
    spark.range(3).select(dates.parse_order_time(text).alias("t")).explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_strict_date_shape(spark):
    cases = {"02/30/24 10:00": True, "1/5/24 9:07": False, "01/05/24 09:07\n": False,
             "01/05/24 09:07": True, "": False, None: False}
    rows = _one_col(spark, list(cases)).select("v", dates.has_strict_shape(F.col("v")).alias("ok")).collect()
    assert {r["v"]: r["ok"] for r in rows} == cases


def test_month_from_path(spark):
    cases = {
        "incoming/shop7/SALES_MARCH.CSV": "March",
        "incoming/shop7/Sales_March.csv": "March",
        "incoming/shop7/sales_december.csv": "December",
        "incoming/shop7/sales_sep.csv": None,
        "incoming/shop7/sales_march.csv.bak": None,
        "incoming/sales_may/other.csv": None,
    }
    rows = _one_col(spark, list(cases)).select("v", months.month_from_path(F.col("v")).alias("m")).collect()
    assert {r["v"]: r["m"] for r in rows} == cases
    order = _one_col(spark, ["May", "January", None, "Smarch"]).select(
        "v", months.calendar_sort_key(F.col("v")).alias("k")
    ).collect()
    assert {r["v"]: r["k"] for r in order} == {"May": 5, "January": 1, None: 13, "Smarch": 13}


def test_address_parts(spark):
    rows = _one_col(spark, [
        "12 Elm St, Bayport, CA 94016",
        "9 Oak Rd,  port alder , MA 02215",
        "1 A St, Apt 4, Coldwater, WA 98101",
        "no commas here 12345",
        "abcdefg",
        "abc",
        "",
    ]).select(
        "v",
        address.state(F.col("v")).alias("state"),
        address.city(F.col("v")).alias("city"),
        address.city_untrimmed(F.col("v")).alias("raw_city"),
        address.zip_code(F.col("v")).alias("zip"),
        address.city_normalized(F.col("v")).alias("norm"),
    ).collect()
    by = {r["v"]: r for r in rows}
    assert tuple(by["12 Elm St, Bayport, CA 94016"][1:]) == ("CA", "Bayport", "Bayport", "94016", "Bayport")
    assert tuple(by["9 Oak Rd,  port alder , MA 02215"][1:]) == ("MA", "port alder", " port alder ", "02215", "Port Alder")
    assert by["1 A St, Apt 4, Coldwater, WA 98101"]["city"] == "Apt 4"
    assert tuple(by["no commas here 12345"][1:]) == ("re", "", "", "12345", "")
    assert by["abcdefg"]["state"] == "a"
    assert by["abc"]["state"] == ""
    assert by[""]["zip"] == ""


def test_title_case_words(spark):
    cases = {"winston-SALEM": "Winston-Salem", "  port alder ": "  Port Alder ",
             "puerto úbeda": "Puerto Úbeda", "o9x": "O9x", "st. louis": "St. Louis", "": ""}
    rows = _one_col(spark, list(cases)).select("v", address.title_case_words(F.col("v")).alias("t")).collect()
    assert {r["v"]: r["t"] for r in rows} == cases


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), 8), (Decimal("-1.00"), 8), (Decimal("2.00"), 3), (Decimal("0.00"), 5),
         (Decimal("5.00"), 0), (Decimal("0.05"), 2), (Decimal("10.05"), 2)],
        "n decimal(31,2), d bigint",
    )
    got = df.select(metrics.rounded_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()
    assert [r["r"] for r in got] == [
        Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), Decimal("0.00"), None, Decimal("0.03"), Decimal("5.03"),
    ]
    pct = df.limit(1).select(metrics.percent_of(F.lit(Decimal("1.00")), F.lit(Decimal("3.00")), 1)).first()[0]
    assert pct == Decimal("33.3")
