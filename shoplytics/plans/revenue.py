"""Revenue over time: monthly and daily reports of the sales table.

Every report aggregates first (partial aggregation on each partition, then
a small shuffle on the group key); windows for shares, ranks, lags and
moving averages run over the aggregated rows only (at most 13 months, or
one row per calendar day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import metrics, months


def _cal():
    """Calendar order of ``month``, unknown months last."""
    return months.calendar_sort_key(F.col("month"))


def _present_months(sales: DataFrame) -> DataFrame:
    """Monthly revenue, orders and units, for rows with a known month."""
    return (
        sales.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            metrics.revenue().alias("revenue"),
            metrics.order_count().alias("orders"),
        )
    )


def monthly_summary(sales: DataFrame, one_row_per_order: bool = True) -> DataFrame:
    """Orders, units, revenue and average order value per month, calendar order.

    Pass ``one_row_per_order=False`` for line-level input (several lines per
    order), where orders are counted as distinct ids.
    """
    agg = sales.groupBy("month").agg(
        metrics.order_count(one_row_per_order).alias("orders"),
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        metrics.revenue().alias("revenue"),
    )
    aov = metrics.rounded_ratio(F.col("revenue"), F.col("orders"), 2)
    return agg.select("month", "orders", "units", "revenue", aov.alias("aov")).orderBy(_cal())


def monthly_summary_first_sale(sales: DataFrame) -> DataFrame:
    """The monthly summary plus each month's first sale, ordered by it."""
    agg = sales.groupBy("month").agg(
        metrics.order_count().alias("orders"),
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        metrics.revenue().alias("revenue"),
        F.min("order_date").alias("first_sale"),
    )
    aov = metrics.rounded_ratio(F.col("revenue"), F.col("orders"), 2)
    return agg.select(
        "month", "orders", "units", "revenue", aov.alias("aov"), "first_sale"
    ).orderBy("first_sale", F.col("month").asc_nulls_last())


def _line_summary(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy("month").agg(
        F.count("order_id").alias("lines"),
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        metrics.revenue().alias("revenue"),
    )
    avg = metrics.rounded_ratio(F.col("revenue"), F.col("lines"), 2)
    return agg.withColumn("avg_line_value", avg)


def monthly_line_summary(sales: DataFrame) -> DataFrame:
    """Lines (non-null ids), units, revenue and average line value per month."""
    return _line_summary(sales).select(
        "month", "lines", "units", "revenue", "avg_line_value"
    ).orderBy(_cal())


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Distinct orders and revenue per month (unordered)."""
    return sales.groupBy("month").agg(
        metrics.order_count().alias("orders"), metrics.revenue().alias("revenue")
    )


def months_by_revenue(sales: DataFrame) -> DataFrame:
    """Months ranked by revenue, with line counts and average line value."""
    by_revenue = Window.orderBy(F.col("revenue").desc(), F.col("month").asc_nulls_first())
    return (
        _line_summary(sales)
        .withColumn("rank", F.row_number().over(by_revenue))
        .select("month", "lines", "revenue", "avg_line_value", "rank")
        .orderBy("rank")
    )


def seasonal_index(sales: DataFrame) -> DataFrame:
    """Each known month's revenue over the mean revenue of the months present."""
    mean = F.avg(F.col("revenue").cast("double")).over(Window.partitionBy())
    return (
        _present_months(sales)
        .select("month", "revenue", (F.col("revenue").cast("double") / mean).alias("seasonal_index"))
        .orderBy(_cal())
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Revenue change in percent from the previous month present."""
    prev = F.lag("revenue").over(Window.orderBy(_cal()))
    change = metrics.percent_of(F.col("revenue") - prev, prev, 2)
    return (
        _present_months(sales)
        .select("month", "revenue", change.alias("change_percent"))
        .orderBy(_cal())
    )


def revenue_extremes(sales: DataFrame) -> DataFrame:
    """The best and the worst month by revenue, and their ratio.

    Ties go to the earlier calendar month. No row when no month is known.
    """
    m = _present_months(sales).withColumn("n", months.month_number(F.col("month")))
    best = F.max(F.struct(F.col("revenue"), (-F.col("n")).alias("k"), F.col("month")))
    worst = F.min(F.struct(F.col("revenue"), F.col("n").alias("k"), F.col("month")))
    ext = m.agg(best.alias("hi"), worst.alias("lo"))
    return ext.filter(F.col("hi").isNotNull()).select(
        F.col("hi.month").alias("peak_month"),
        F.col("hi.revenue").alias("peak_revenue"),
        F.col("lo.month").alias("low_month"),
        F.col("lo.revenue").alias("low_revenue"),
        metrics.rounded_ratio(F.col("hi.revenue"), F.col("lo.revenue"), 2).alias("ratio"),
    )


def premium_mix(sales: DataFrame, min_price: float = 500) -> DataFrame:
    """Units and revenue of lines priced at ``min_price`` or more, per month."""
    premium = F.col("price_each") >= metrics.decimal_lit(min_price)
    agg = sales.groupBy("month").agg(
        F.sum(F.when(premium, F.col("quantity_ordered")).otherwise(0)).cast("bigint").alias("premium_units"),
        F.coalesce(
            F.sum(F.when(premium, metrics.amount())), F.lit(0)
        ).cast(metrics.REVENUE_TYPE).alias("premium_revenue"),
        metrics.revenue().alias("revenue"),
    )
    pct = metrics.percent_of(F.col("premium_revenue"), F.col("revenue"), 2)
    return agg.select("month", "premium_units", "premium_revenue", pct.alias("percent")).orderBy(_cal())


def order_value_trend(sales: DataFrame) -> DataFrame:
    """Average order value per known month and its change from the month before."""
    aov = metrics.rounded_ratio(F.col("revenue"), F.col("orders"), 2)
    prev = F.lag("aov").over(Window.orderBy(_cal()))
    return (
        _present_months(sales)
        .select("month", aov.alias("aov"))
        .select("month", "aov", (F.col("aov") - prev).cast("decimal(38,2)").alias("aov_change"))
        .orderBy(_cal())
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Lines and revenue per calendar day of the order time."""
    return (
        sales.groupBy(F.to_date("order_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"), metrics.revenue().alias("revenue"))
        .orderBy("day")
    )


def revenue_moving_average(sales: DataFrame, preceding: int = 7) -> DataFrame:
    """Trailing mean of daily revenue over the day and ``preceding`` sales days before it.

    Days without sales are skipped, not counted as zero. The window runs
    over one row per calendar day, whose number does not grow with volume.
    """
    frame = Window.orderBy("day").rowsBetween(-preceding, 0)
    daily = sales.groupBy(F.to_date("order_date").alias("day")).agg(metrics.revenue().alias("revenue"))
    avg = metrics.rounded_ratio(F.sum("revenue").over(frame), F.count("revenue").over(frame), 6)
    return daily.select("day", "revenue", avg.alias("moving_avg")).orderBy("day")


DASHBOARD_DIMENSIONS = ("month", "state", "category", "order_hour")


def dashboard_totals(enriched: DataFrame) -> DataFrame:
    """Orders, units and revenue for every choice of month, state, category and hour.

    ``grouped_by`` names the dimensions that a row is about, so that a null value
    in one of them is told from a subtotal. Sales are added up once by all four;
    the subtotals are sums of those few rows, as each order is in one of them.
    """
    cells = enriched.groupBy(*DASHBOARD_DIMENSIONS).agg(
        metrics.order_count().alias("orders"),
        F.sum("quantity_ordered").alias("units"),
        metrics.revenue().alias("revenue"),
    )
    named = F.concat_ws(",", *(F.when(F.grouping(d) == 0, d) for d in DASHBOARD_DIMENSIONS))
    return cells.cube(*DASHBOARD_DIMENSIONS).agg(
        named.alias("grouped_by"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(metrics.REVENUE_TYPE).alias("revenue"),
    ).select("grouped_by", *DASHBOARD_DIMENSIONS, "orders", "units", "revenue")
