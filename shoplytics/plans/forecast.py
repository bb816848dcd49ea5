"""Demand forecast per product for stock planning, and its trial on past months.

Two forecasts compete. The *level* is what the product sold last month, mixed with
its share of all units so far times last month's total. The share counts the
more, the more the product's own sales vary compared with the total: then last
month is mostly chance, while the share averages it out. The *trend* is a
least-squares line through the product's months. Whichever was closer over all
products and earlier months is used, so a month's forecast depends on earlier
months only.

Months without sales count as zero. Everything a forecast needs is a running sum
over a product's months; only a few numbers per month reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import months
from shoplytics.sources import sinks


def monthly_product_units(sales: DataFrame) -> DataFrame:
    """Units per product and calendar month of the order time."""
    return sales.groupBy(
        "product", F.trunc(F.col("order_date").cast("date"), "month").alias("period")
    ).agg(
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        F.min(F.col("order_date").cast("date")).alias("first_day"),
        F.max(F.col("order_date").cast("date")).alias("last_day"),
    )


def whole_months(first_day: dt.date, last_day: dt.date) -> tuple[dt.date, dt.date]:
    """First days of the first and last month that the days from one to the other cover whole."""
    first, last = first_day.replace(day=1), last_day.replace(day=1)
    start = first if first_day == first else (first + dt.timedelta(days=31)).replace(day=1)
    ends_month = (last_day + dt.timedelta(days=1)).day == 1
    end = last if ends_month else (last - dt.timedelta(days=1)).replace(day=1)
    return (start, end) if start <= end else (first, last)


def monthly_forecasts(monthly: DataFrame, months: int) -> DataFrame:
    """A forecast of every month, and the one after them, from the months before it.

    ``monthly`` has ``units`` per ``product`` and ``t``, the number of the month from 0.
    Returns a row per product and ``t`` from 1 to ``months`` with ``units`` (0 for the
    month to come), ``previous_units``, ``sold`` (units of all earlier months),
    ``slope`` of the trend, ``forecast`` and ``by_trend``, whether the trend gave it.
    """
    units = F.coalesce(F.try_element_at("sold_in", F.col("t")), F.lit(0).cast("bigint"))
    grid = (
        monthly.groupBy("product")
        .agg(F.map_from_entries(F.collect_list(F.struct("t", "units"))).alias("sold_in"))
        .select("product", "sold_in", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("t"))
        .select("product", "t", units.alias("units"))
    )
    totals = grid.groupBy("t").agg(F.sum("units").alias("total"))

    def variation(n, total, squares):
        """Squared deviation of ``n`` values relative to their squared mean."""
        return F.greatest(n * squares / (total * total) - 1, F.lit(0.0))

    n = F.col("t").cast("double")
    value, total = F.col("units").cast("double"), F.col("total").cast("double")
    market_before = Window.partitionBy(F.lit(0)).orderBy("t")
    earlier = market_before.rowsBetween(Window.unboundedPreceding, -1)
    market = totals.select(  # one row per month
        "t",
        F.sum(total).over(earlier).alias("all_units"),
        F.sum(total * total).over(earlier).alias("all_squares"),
        F.lag(total).over(market_before).alias("last_total"),
    )
    by_month = Window.partitionBy("product").orderBy("t")
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    sums = grid.select(
        "product", "t", "units",
        F.lag("units").over(by_month).alias("previous_units"),
        F.sum("units").over(before).alias("sold"),
        F.sum(value * value).over(before).alias("squares"),
        F.sum(value * n).over(before).alias("moments"),
    ).where("t > 0")

    sold = F.col("sold").cast("double")
    own = variation(n, sold, F.col("squares"))
    weight = F.when(own > 0, own / (own + variation(n, F.col("all_units"), F.col("all_squares")))).otherwise(0.0)
    share = sold / F.col("all_units") * F.col("last_total")
    middle = (n - 1) / 2
    slope = F.when(n > 1, (F.col("moments") - middle * sold) * 12 / (n * (n * n - 1))).otherwise(0.0)
    both = sinks.checkpoint_table(
        sums.join(F.broadcast(market), "t").select(
            "product", "t", "units", "previous_units", "sold", slope.alias("slope"),
            F.when(sold > 0, weight * share + (1 - weight) * F.col("previous_units")).otherwise(0.0).alias("level"),
            F.greatest(sold / n + slope * (n - middle), F.lit(0.0)).alias("trend"),
        ),
        "forecasts by month",
    )

    def missed(name: str):
        """Summed error in thousandths, which add up alike in any order."""
        return F.sum(F.round(F.abs(F.col(name) - F.col("units")) * 1000).cast("bigint")).alias(name)

    trials = both.where((F.col("t") < months) & (F.col("sold") > 0)).groupBy("t").agg(missed("level"), missed("trend"))
    lead, trend_months = 0, []
    for row in sorted(trials.collect()):
        lead += row["level"] - row["trend"]
        if lead > 0:
            trend_months.append(row["t"] + 1)
    by_trend = F.col("t").isin(trend_months)
    return both.select(
        "product", "t", "units", "previous_units", "sold", "slope",
        F.when(by_trend, F.col("trend")).otherwise(F.col("level")).alias("forecast"), by_trend.alias("by_trend"),
    )


def product_demand_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast units per product for the ``horizon`` months after the data.

    Months are those of the order time. A first month without sales on its first
    day, or a last month without sales on its last day, is covered in part and
    left out, unless no whole month is left. A product sold only in months left
    out has no units to project, so its forecast is zero.

    Columns: ``product, forecast_month (date), horizon int, forecast_units
    double, trend_per_month double, mean_monthly_units double,
    history_months int``. A level forecast is the same for all months ahead; a
    trend goes on. No rows when there are no sales.
    """
    monthly = sinks.checkpoint_table(monthly_product_units(sales), "product_month_units")
    bounds = monthly.agg(F.min("first_day").alias("first"), F.max("last_day").alias("last")).first()
    if bounds is None or bounds["first"] is None:
        return monthly.select(
            "product",
            F.col("period").alias("forecast_month"),
            F.lit(0).alias("horizon"),
            F.lit(0.0).alias("forecast_units"),
            F.lit(0.0).alias("trend_per_month"),
            F.lit(0.0).alias("mean_monthly_units"),
            F.lit(0).alias("history_months"),
        ).limit(0)
    first, last = whole_months(bounds["first"], bounds["last"])
    span = (last.year - first.year) * 12 + (last.month - first.month) + 1

    # Months left out have numbers outside the span, which keeps products sold only in them.
    number = F.months_between("period", F.lit(first)).cast("int")
    numbered = monthly.select("product", F.when(number == span, -2).otherwise(number).alias("t"), "units")
    ahead = F.when(F.col("by_trend"), F.col("slope") * (F.col("horizon") - 1)).otherwise(0.0)
    return (
        monthly_forecasts(numbered, span)
        .where(F.col("t") == span)
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
        .select(
            "product",
            F.add_months(F.lit(last), F.col("horizon")).alias("forecast_month"),
            F.col("horizon").cast("int").alias("horizon"),
            F.greatest(F.col("forecast") + ahead, F.lit(0.0)).alias("forecast_units"),
            F.col("slope").alias("trend_per_month"),
            (F.col("sold") / F.lit(span)).alias("mean_monthly_units"),
            F.lit(span).cast("int").alias("history_months"),
        )
        .orderBy("product", "horizon")
    )


def forecast_accuracy(sales: DataFrame) -> DataFrame:
    """The forecast tried on past months, beside the units really sold.

    Each month present after the first is forecast from the months present
    before it, for every product sold in one of them, as in
    :func:`product_demand_forecast`. Here months are those of the delivered
    files. ``previous_units``, the month before, shows what simply repeating last
    month would have given.
    """
    monthly = sales.filter(F.col("month").isNotNull()).groupBy("product", "month").agg(
        F.sum("quantity_ordered").cast("bigint").alias("units")
    )
    monthly = sinks.checkpoint_table(monthly, "units per product and month")
    present = months.months_present(monthly)
    names = F.array(*(F.lit(m) for m in present)).cast("array<string>")
    numbered = monthly.select("product", (F.array_position(names, F.col("month")) - 1).cast("int").alias("t"), "units")
    return (
        monthly_forecasts(numbered, len(present))
        .where((F.col("t") < len(present)) & (F.col("sold") > 0))
        .select(
            F.get(names, F.col("t")).alias("month"), "product", F.col("units").alias("actual_units"), "previous_units",
            F.round("forecast", 6).alias("forecast_units"),
            F.round(F.round("forecast", 6) - F.col("units"), 6).alias("error"),
        )
        .orderBy(months.calendar_sort_key(F.col("month")), "product")
    )
