"""Demand forecast against a brute-force version."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from shoplytics.plans import forecast

SCHEMA = ("order_id string, product string, quantity_ordered int, price_each decimal(10,2), "
          "order_date timestamp_ntz, purchase_address string, month string")


def _sales(spark, rows):
    return spark.createDataFrame(
        [(str(i), p, q, Decimal("1.00"), t, "a", None) for i, (p, q, t) in enumerate(rows)], SCHEMA
    )


def slow_forecasts(series):
    """Forecast, slope and choice of the trend for every month from the second on."""
    units = np.array(series, dtype=float)
    lead, found = 0.0, {}
    for t in range(1, units.shape[1] + 1):
        past = units[:, :t]
        totals, sold = past.sum(axis=0), past.sum(axis=1)
        own = past.var(axis=1) / np.maximum(past.mean(axis=1), 1e-9) ** 2
        weight = np.where(own > 0, own / (own + totals.var() / totals.mean() ** 2 + 1e-300), 0)
        level = weight * sold / sold.sum() * totals[-1] + (1 - weight) * past[:, -1]
        lines = [np.polyfit(np.arange(t), row, 1) if t > 1 else (0.0, row[0]) for row in past]
        trend = np.maximum([np.polyval(line, t) for line in lines], 0)
        found[t] = (trend if lead > 1e-9 else level, [line[0] for line in lines], lead > 1e-9)
        if t < units.shape[1]:
            known = sold > 0
            lead += (abs(level - units[:, t]) - abs(trend - units[:, t]))[known].sum()
    return found


def test_forecasts_match_brute_force(spark):
    rng = np.random.default_rng(5)
    noisy = (rng.poisson(30, (6, 9)) * rng.uniform(0.5, 2, 9)).astype(int)
    noisy[0, :4] = 0  # a new product
    noisy[1] = 12  # equal units
    growing = [[10 + 5 * t + p * t for t in range(9)] for p in range(3)]
    for series, trend_wins in ((noisy, False), (growing, True)):
        rows = [(f"p{p}", t, int(u)) for p, row in enumerate(series) for t, u in enumerate(row) if u]
        expected = slow_forecasts(series)
        assert expected[9][2] == trend_wins
        got = forecast.monthly_forecasts(spark.createDataFrame(rows, "product string, t int, units long"), 9).collect()
        assert len(got) == 9 * len(series)
        for r in got:
            forecasts, slopes, by_trend = expected[r["t"]]
            p = int(r["product"][1:])
            assert abs(r["forecast"] - forecasts[p]) < 1e-6 and abs(r["slope"] - slopes[p]) < 1e-6, r
            assert r["by_trend"] == by_trend
            if not trend_wins and p == 1:
                assert abs(r["forecast"] - 12) < 1e-9


def test_months_without_sales_count_as_zero(spark):
    # Product A sells 2, 4, 6 units in three consecutive months; product B only
    # in the first and last of four months, so two months count as zero.
    rows = [
        ("A", 2, dt.datetime(2024, 1, 1)), ("A", 4, dt.datetime(2024, 2, 3)),
        ("A", 3, dt.datetime(2024, 3, 3)), ("A", 3, dt.datetime(2024, 3, 9)),
        ("B", 5, dt.datetime(2024, 1, 10)), ("B", 1, dt.datetime(2024, 4, 30, 23, 59)),
    ]
    got = forecast.product_demand_forecast(_sales(spark, rows), horizon=2).collect()
    forecasts, slopes, by_trend = slow_forecasts([[2, 4, 6, 0], [5, 0, 0, 1]])[4]
    for r in got:
        p = "AB".index(r["product"])
        expected = max(forecasts[p] + by_trend * slopes[p] * (r["horizon"] - 1), 0.0)
        assert abs(r["forecast_units"] - expected) < 1e-9
        assert abs(r["trend_per_month"] - slopes[p]) < 1e-9
        assert r["history_months"] == 4
        assert r["forecast_month"] == dt.date(2024, 4 + r["horizon"], 1)
    assert sorted((r["product"], r["horizon"]) for r in got) == [("A", 1), ("A", 2), ("B", 1), ("B", 2)]


def test_no_sales_gives_no_rows(spark):
    assert forecast.product_demand_forecast(_sales(spark, [])).count() == 0


def test_holdout_beats_mean_on_trending_series(spark):
    # A steadily growing product: fitting months 1-5 must predict month 6
    # better than the plain monthly mean would.
    units = [10, 12, 14, 16, 18, 20]
    days = [1, 15, 15, 15, 31, 15]
    rows = [("G", u, dt.datetime(2024, m + 1, d)) for m, (u, d) in enumerate(zip(units, days, strict=True))]
    fit = forecast.product_demand_forecast(_sales(spark, rows[:-1]), horizon=1).first()
    mean_error = abs(sum(units[:-1]) / 5 - units[-1])
    assert abs(fit["forecast_units"] - units[-1]) < mean_error
    assert abs(fit["forecast_units"] - 20.0) < 1e-9


def test_partly_covered_months_at_the_edges_are_left_out(spark):
    # Twelve whole months with stray sales in the month before and after.
    rows = [("A", 99, dt.datetime(2023, 12, 31, 22)), ("A", 99, dt.datetime(2025, 1, 1, 3))]
    rows += [("A", 10, dt.datetime(2024, m, 1)) for m in range(1, 13)] + [("A", 0, dt.datetime(2024, 12, 31))]
    got = forecast.product_demand_forecast(_sales(spark, rows), horizon=1).first()
    assert (got["history_months"], got["forecast_month"]) == (12, dt.date(2025, 1, 1))
    assert abs(got["forecast_units"] - 10) < 1e-9


def test_products_of_the_running_month_are_kept(spark):
    # New is sold only in a month that is covered in part.
    rows = [("Old", 10, dt.datetime(2024, m, 1)) for m in range(1, 5)] + [("New", 7, dt.datetime(2024, 4, 2))]
    got = forecast.product_demand_forecast(_sales(spark, rows), horizon=1).collect()
    assert [(r["product"], r["forecast_month"], r["history_months"]) for r in got] == [
        (p, dt.date(2024, 4, 1), 3) for p in ("New", "Old")
    ]
    assert [round(r["forecast_units"], 9) for r in got] == [0, 10]
