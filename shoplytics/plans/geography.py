"""Geography reports: states, cities and ZIP codes taken from the address.

Cities and ZIP codes are few compared with sales, so each report
aggregates by the cheap positional key first. The costlier city
normalisation (title-casing word by word) then runs once per distinct raw
city on the aggregated rows; the sales table holds one row per order, so
order counts add up across the raw spellings of one city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import address, metrics, months


def _addr():
    return F.col("purchase_address")


def _ranked_top(df: DataFrame, order: Sequence, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _share(df: DataFrame, places: int = 1) -> DataFrame:
    """Add ``percent``: each row's revenue over the total of all rows."""
    total = F.sum("revenue").over(Window.partitionBy())
    return df.withColumn("percent", metrics.percent_of(F.col("revenue"), total, places))


def state_revenue(sales: DataFrame) -> DataFrame:
    """Lines and revenue per state, largest revenue first."""
    return (
        sales.groupBy(address.state(_addr()).alias("state"))
        .agg(F.count(F.lit(1)).alias("lines"), metrics.revenue().alias("revenue"))
        .orderBy(F.col("revenue").desc(), "state")
    )


def state_orders(sales: DataFrame) -> DataFrame:
    """Distinct orders and revenue per state."""
    return sales.groupBy(address.state(_addr()).alias("state")).agg(
        metrics.order_count().alias("orders"), metrics.revenue().alias("revenue")
    )


def state_order_value(sales: DataFrame) -> DataFrame:
    """Average order value per state, highest first."""
    aov = metrics.rounded_ratio(F.col("revenue"), F.col("orders"), 2)
    return (
        state_orders(sales)
        .select("state", "orders", "revenue", aov.alias("aov"))
        .orderBy(F.col("aov").desc(), "state")
    )


def city_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per city split on comma-space and left untrimmed."""
    return sales.groupBy(address.city_untrimmed(_addr()).alias("city")).agg(
        metrics.revenue().alias("revenue")
    )


def _city_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(address.city(_addr()).alias("city")).agg(
        F.count(F.lit(1)).alias("lines"),
        metrics.order_count().alias("orders"),
        metrics.revenue().alias("revenue"),
    )


def city_revenue_normalized(sales: DataFrame) -> DataFrame:
    """Orders and revenue per trimmed, title-cased city name."""
    per_city = _city_totals(sales)
    return (
        per_city.groupBy(address.title_case_words(F.col("city")).alias("city_normalized"))
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast(metrics.REVENUE_TYPE).alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), "city_normalized")
    )


def top_cities(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` cities (trimmed name) with the most revenue."""
    per_city = _city_totals(sales).select("city", "revenue")
    return _ranked_top(per_city, [F.col("revenue").desc(), F.col("city")], n).select(
        "rank", "city", "revenue"
    )


def _zip_city_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(
        address.zip_code(_addr()).alias("zip_code"), address.city(_addr()).alias("city")
    ).agg(F.count(F.lit(1)).alias("lines"), metrics.revenue().alias("revenue"))


def top_zip_codes(sales: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` (ZIP code, city) pairs with the most revenue."""
    order = [F.col("revenue").desc(), F.col("zip_code"), F.col("city")]
    return _ranked_top(_zip_city_totals(sales), order, n).select(
        "rank", "zip_code", "city", "lines", "revenue"
    )


def zip_revenue_share(sales: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (ZIP code, city) pairs with their share of all revenue.

    The share is taken over every pair before the cut.
    """
    shared = _share(_zip_city_totals(sales).select("zip_code", "city", "revenue"))
    order = [F.col("revenue").desc(), F.col("zip_code"), F.col("city")]
    return _ranked_top(shared, order, n).select("rank", "zip_code", "city", "revenue", "percent")


def city_revenue_share(sales: DataFrame) -> DataFrame:
    """Every city's revenue and share of all revenue (1 place)."""
    return (
        _share(_city_totals(sales).select("city", "revenue"))
        .orderBy(F.col("revenue").desc(), "city")
    )


def _city_product_lines(sales: DataFrame) -> DataFrame:
    return sales.groupBy(address.city(_addr()).alias("city"), "product").agg(
        F.count(F.lit(1)).alias("lines")
    )


def city_product_counts(sales: DataFrame) -> DataFrame:
    """Sales per (city, product): by city, then most sales, then product."""
    return _city_product_lines(sales).orderBy("city", F.col("lines").desc(), "product")


def top_products_per_city(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the most sales in each city.

    The per-city window runs over aggregated (city, product) pairs, at most
    one row per product in a city, so even the largest city is small.
    """
    by_lines = Window.partitionBy("city").orderBy(F.col("lines").desc(), "product")
    return (
        _city_product_lines(sales)
        .withColumn("rank", F.row_number().over(by_lines).cast("int"))
        .filter(F.col("rank") <= n)
        .select("city", "rank", "product", "lines")
        .orderBy("city", "rank")
    )


def state_month_revenue(sales: DataFrame) -> DataFrame:
    """Orders and revenue per state and month, with each month's share of
    the state's revenue and its revenue rank within the state (1 = peak).

    Shows whether the seasonal peak holds in every state. The share and
    rank windows run over the aggregated (state, month) rows only, at most
    13 per state. Ordered by state, then calendar month (unknown last).
    """
    per_month = sales.groupBy(address.state(_addr()).alias("state"), "month").agg(
        metrics.order_count().alias("orders"), metrics.revenue().alias("revenue")
    )
    cal = months.calendar_sort_key(F.col("month"))
    state_total = F.sum("revenue").over(Window.partitionBy("state"))
    by_revenue = Window.partitionBy("state").orderBy(F.col("revenue").desc(), cal)
    return (
        per_month.withColumn("percent", metrics.percent_of(F.col("revenue"), state_total, 1))
        .withColumn("rank", F.row_number().over(by_revenue).cast("int"))
        .select("state", "month", "orders", "revenue", "percent", "rank")
        .orderBy("state", cal)
    )


def repeat_addresses(sales: DataFrame) -> DataFrame:
    """Purchase addresses with orders in more than one calendar month.

    The shop keeps no customer id, so an exact address ordering again in a
    later month stands in for a returning customer. Months are distinct
    year-months of the order time. The distinct months are counted by
    first aggregating (address, month) pairs with map-side partial
    aggregation, so an address holding a large share of all orders is
    combined on each partition before any shuffle. Ordered by months, then
    orders, then revenue (all descending), then address.
    """
    pairs = sales.groupBy(
        _addr().alias("purchase_address"),
        F.date_trunc("month", F.col("order_date")).alias("order_month"),
    ).agg(
        metrics.order_count().alias("orders"),
        metrics.revenue().alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return (
        pairs.groupBy("purchase_address")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast(metrics.REVENUE_TYPE).alias("revenue"),
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
        )
        .filter(F.col("months") > 1)
        .select("purchase_address", "orders", "months", "revenue", "first_order", "last_order")
        .orderBy(
            F.col("months").desc(), F.col("orders").desc(), F.col("revenue").desc(),
            "purchase_address",
        )
    )
