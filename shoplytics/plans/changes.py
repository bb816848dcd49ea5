"""What moved sales: monthly revenue changes by product, and unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import metrics, months
from shoplytics.sources import sinks


def revenue_change_drivers(sales: DataFrame) -> DataFrame:
    """Each product's part in a month's revenue change, split into volume and price.

    Months present are compared with the one present before them. The price
    effect is this month's revenue less what its units would have brought at
    the earlier average price; a product missing from either month has none.
    The volume effect is the rest of the change. Each product and month total
    is counted once for its own month and once for the month that follows, so
    both months meet in one aggregation without a join.
    """
    totals = sales.filter(F.col("month").isNotNull()).groupBy("month", "product").agg(
        F.sum("quantity_ordered").cast("bigint").alias("units"), metrics.revenue().alias("revenue")
    )
    totals = sinks.checkpoint_table(totals, "units and revenue per product and month")
    present = months.months_present(totals)
    following = dict(zip(present, present[1:]))

    def role(month, now: bool):
        units, revenue = F.col("units"), F.col("revenue")
        zero, none = F.lit(0).cast("bigint"), F.lit(0).cast(metrics.REVENUE_TYPE)
        return F.struct(
            month.alias("month"),
            (units if now else zero).alias("units_now"), (revenue if now else none).alias("revenue_now"),
            (zero if now else units).alias("units_before"), (none if now else revenue).alias("revenue_before"),
        )

    next_month = F.lit(None).cast("string")
    for month, after in following.items():
        next_month = F.when(F.col("month") == month, after).otherwise(next_month)
    compared = totals.select("product", F.inline(F.array(role(F.col("month"), True), role(next_month, False))))
    sums = compared.filter(F.col("month").isin(list(following.values()))).groupBy("month", "product").agg(
        *[F.sum(c).alias(c) for c in ("units_now", "units_before")],
        *[F.sum(c).cast(metrics.REVENUE_TYPE).alias(c) for c in ("revenue_now", "revenue_before")],
    )
    change = (F.col("revenue_now") - F.col("revenue_before")).cast("decimal(38,2)")
    at_old_price = F.col("revenue_now") * F.col("units_before") - F.col("revenue_before") * F.col("units_now")
    in_both = (F.col("units_now") > 0) & (F.col("units_before") > 0)
    price = F.when(in_both, metrics.rounded_ratio(at_old_price, F.col("units_before"), 2)).otherwise(F.lit(0))
    return (
        sums.select(
            "month", "product", (F.col("units_now") - F.col("units_before")).alias("units_change"),
            change.alias("revenue_change"), price.cast("decimal(38,2)").alias("price_effect"),
        )
        .select(
            "month", "product", "units_change", "revenue_change",
            (F.col("revenue_change") - F.col("price_effect")).cast("decimal(38,2)").alias("volume_effect"),
            "price_effect",
        )
        .orderBy(months.calendar_sort_key(F.col("month")), "product")
    )


def sales_anomalies(sales: DataFrame, days_before: int = 28, deviations: int = 3) -> DataFrame:
    """Days on which a product's units lie far from those of its sales days before.

    A day is judged by the ``days_before`` days with sales immediately before
    it, and listed when it differs from their mean by more than ``deviations``
    sample standard deviations. The test compares whole numbers (both sides
    squared and multiplied out), so ties are exact. The window runs over one
    row per product and day.
    """
    n = days_before
    daily = sales.groupBy("product", F.to_date("order_date").alias("day")).agg(
        F.sum("quantity_ordered").cast("bigint").alias("units")
    )
    before = Window.partitionBy("product").orderBy("day").rowsBetween(-n, -1)
    units = F.col("units").cast("decimal(18,0)")
    judged = daily.select(
        "product", "day", "units",
        F.count("units").over(before).alias("days"),
        F.sum(units).over(before).cast("decimal(19,0)").alias("total"),
        F.sum(units * units).over(before).cast("decimal(34,0)").alias("squares"),
    ).filter(F.col("days") == n)
    spread = F.col("squares") * n - F.col("total") * F.col("total")
    off = units * n - F.col("total")
    unusual = off * off * (n - 1) > spread * (n * deviations ** 2)
    return judged.filter(unusual).select(
        "product", "day", "units",
        (F.col("total").cast("double") / n).alias("expected"),
        F.sqrt(spread.cast("double") / (n * (n - 1))).alias("deviation"),
    )
