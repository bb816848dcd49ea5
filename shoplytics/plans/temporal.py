"""Buying patterns by hour of day and day of week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions import metrics


def _ts():
    return F.col("order_date")


# Weekday names in ISO order, Monday = 1.
ISO_WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def orders_by_hour(sales: DataFrame) -> DataFrame:
    """Sales per hour of the order time (0-23); empty hours are absent."""
    return (
        sales.groupBy(F.hour(_ts()).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy("hour")
    )


def orders_by_dow(sales: DataFrame) -> DataFrame:
    """Sales per weekday, Sunday = 0 to Saturday = 6."""
    return (
        sales.groupBy((F.dayofweek(_ts()) - 1).cast("int").alias("dow"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy("dow")
    )


def weekday_summary(sales: DataFrame) -> DataFrame:
    """Sales, revenue and average line value per named weekday, Monday first."""
    agg = sales.groupBy((F.weekday(_ts()) + 1).cast("int").alias("iso_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        metrics.revenue().alias("revenue"),
    )
    name = F.element_at(F.array(*[F.lit(d) for d in ISO_WEEKDAYS]), F.col("iso_day"))
    avg = metrics.rounded_ratio(F.col("revenue"), F.col("lines"), 2)
    return agg.select(
        "iso_day", name.alias("weekday"), "lines", "revenue", avg.alias("avg_line_value")
    ).orderBy("iso_day")


def hour_weekday_activity(sales: DataFrame) -> DataFrame:
    """Sales and revenue per (weekday, hour), Sunday = 0, to find busy times."""
    return (
        sales.groupBy(
            (F.dayofweek(_ts()) - 1).cast("int").alias("dow"),
            F.hour(_ts()).cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("lines"), metrics.revenue().alias("revenue"))
        .orderBy("dow", "hour")
    )
