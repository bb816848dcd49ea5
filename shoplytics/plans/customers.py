"""Customers: how often and how much they order, and how many come back.

``order_accounts`` names the customer of each order placed under an account,
one row per order. Guest orders have no row there and are left out, as are
orders of closed accounts (null customer). Lines are summed per order before
they meet the accounts, so both sides of that join hold one row per order id
and a hot order id or a large reseller causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import dates, metrics


def open_accounts(order_accounts: DataFrame) -> DataFrame:
    """``order_id, customer_id`` of the orders whose customer is known."""
    return order_accounts.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")


def customer_buying_patterns(lines: DataFrame, order_accounts: DataFrame) -> DataFrame:
    """Orders, units, revenue, basket size and order times of each customer.

    ``lines`` are staged lines without exact copies; all lines of an order
    count. Order times that do not parse are ignored for the first and last
    order, which are null when none parses.
    """
    time = dates.parse_order_time(F.col("order_date"))
    per_order = lines.groupBy("order_id").agg(
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        metrics.revenue().alias("revenue"),
        F.min(time).alias("first_order"),
        F.max(time).alias("last_order"),
    )
    per_customer = per_order.join(open_accounts(order_accounts), "order_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(metrics.REVENUE_TYPE).alias("revenue"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )
    return per_customer.select(
        "customer_id", "orders", "units", "revenue",
        metrics.rounded_ratio(F.col("units"), F.col("orders"), 2).alias("units_per_order"),
        metrics.rounded_ratio(F.col("revenue"), F.col("orders"), 2).alias("revenue_per_order"),
        "first_order", "last_order",
    )


# A month's sketch takes at most 2^14 registers, whatever the number of customers. The
# standard error is then 0.8 percent, so 5 percent is more than six times that.
SKETCH_BITS = 14


def monthly_customer_sketches(sales: DataFrame, order_accounts: DataFrame) -> DataFrame:
    """``month, customers``: a small summary of the customers who ordered in each calendar month."""
    month = F.trunc(F.col("order_date").cast("date"), "month")
    return (
        sales.join(open_accounts(order_accounts), "order_id")
        .groupBy(month.alias("month"))
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
    )


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """Different customers in every span of months, from the months' sketches alone.

    A span runs from ``first_month`` to ``last_month``, both months with orders.
    Each start gathers the sketches of the months after it one by one, so a span
    costs one more union, and no orders are read. Counts are estimates.
    """
    months = F.collect_set("month").over(Window.partitionBy())  # one row per month
    starts = F.explode(F.filter("months", lambda m: m <= F.col("month")))
    span = Window.partitionBy("first_month").orderBy("month")
    return (
        sketches.withColumn("months", months)
        .select("month", "customers", starts.alias("first_month"))
        .select(
            "first_month",
            F.col("month").alias("last_month"),
            F.hll_sketch_estimate(F.hll_union_agg("customers").over(span)).cast("double").alias("customers"),
        )
        .orderBy("first_month", "last_month")
    )


def customer_retention(sales: DataFrame, order_accounts: DataFrame) -> DataFrame:
    """Customers, orders and revenue by month of first order and months since.

    ``percent`` is the share of the cohort's customers who ordered in that
    month. The windows see one row per customer and month, then one per
    cohort and month.
    """
    month = F.trunc(F.col("order_date").cast("date"), "month")
    per_month = sales.join(open_accounts(order_accounts), "order_id").groupBy(
        "customer_id", month.alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"), metrics.revenue().alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort").cast("int")
    cells = per_month.withColumn("cohort", cohort).groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast(metrics.REVENUE_TYPE).alias("revenue"),
    )
    joined = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn(
        "percent", metrics.percent_of(F.col("customers"), joined, 2)
    ).orderBy("cohort", "months_since")
