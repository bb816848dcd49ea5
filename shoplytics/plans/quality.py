"""Data-quality audits of the raw lines, the staged lines and the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import dates, metrics, months
from shoplytics.operators import cleaning
from shoplytics.operators.deliveries import delivered_files, lines_of_current_files
from shoplytics.sources import sinks
from shoplytics.sources.tables import TEXT_FIELDS


def audit_source_columns(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Profile the six text columns per monthly file group.

    Over the current deliveries, grouped as ``sales_<month>`` (or
    ``sales_unknown``): one row per group and column with its ordinal, the
    group's row count and the column's null and empty-string counts. All
    counts come from one aggregation pass; the per-column rows are then
    unpivoted from the aggregated rows.
    """
    lines = lines_of_current_files(order_lines, feed_files)
    table = F.concat(F.lit("sales_"), F.coalesce(F.lower("month"), F.lit("unknown")))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in TEXT_FIELDS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(F.col(c) == "").alias(f"{c}__empties"))
    per_table = lines.groupBy(table.alias("table_name")).agg(*aggs)
    profile = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("ordinal"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__empties").alias("empties"),
        )
        for i, c in enumerate(TEXT_FIELDS, start=1)
    ])
    return (
        per_table.select("table_name", "rows", F.inline(profile))
        .select(
            "table_name", "column_name", F.lit("string").alias("data_type"),
            F.col("ordinal").cast("int"), "rows", "nulls", "empties",
        )
        .orderBy("table_name", "ordinal")
    )


def count_header_rows(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Header lines embedded in the data, per month of the current deliveries."""
    lines = lines_of_current_files(order_lines, feed_files)
    return (
        lines.groupBy("month")
        .agg(F.count_if(F.col("order_id") == cleaning.HEADER_ORDER_ID).alias("header_rows"))
        .orderBy(months.calendar_sort_key(F.col("month")))
    )


def month_coverage(staged: DataFrame) -> DataFrame:
    """Staged line count and earliest ``order_date`` text per month."""
    return (
        staged.groupBy("month")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("order_date").alias("first_date"))
        .orderBy(F.col("first_date").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


def find_empty_fields(staged: DataFrame) -> DataFrame:
    """Staged lines holding an empty string in a text column (nothing removed)."""
    text = ("order_id", "product", "order_date", "purchase_address", "month")
    cond = F.lit(False)
    for c in text:
        cond = cond | F.coalesce(F.col(c) == "", F.lit(False))
    return staged.filter(cond)


def find_malformed_dates(chosen: DataFrame) -> DataFrame:
    """Kept order lines whose date text is not exactly ``NN/NN/NN NN:NN``."""
    return chosen.filter(~dates.has_strict_shape(F.col("order_date"))).select(
        "order_id", "order_date", "file_id", "line_no"
    )


def find_duplicate_orders(staged: DataFrame) -> DataFrame:
    """Staged lines whose ``order_id`` occurs on two or more staged lines.

    The repeated ids are found with a partially aggregated count, stored, and
    then semi-joined back. Both sides of that join are plain shuffles, so
    adaptive execution can split the lines of a very frequent id.
    """
    repeated = (
        staged.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1).select("order_id")
    )
    repeated = sinks.checkpoint_table(repeated, "repeated order ids")
    return staged.join(repeated, "order_id", "left_semi").select(*staged.columns)


def month_date_mismatch(sales: DataFrame) -> DataFrame:
    """Sales per (file month, order-time month) pair where the two differ."""
    date_month = months.month_name_of(F.col("order_date"))
    return (
        sales.select("month", date_month.alias("date_month"))
        .filter(~F.col("month").eqNullSafe(F.col("date_month")))
        .groupBy("month", "date_month")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(months.calendar_sort_key(F.col("month")), "date_month")
    )


def file_load_summary(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per delivered file: its month, whether it was replaced, lines and staged lines.

    One pass over the lines counts, per file, all of its lines and those
    that pass the line checks; a replaced file stages none. Lines are
    counted per file before joining, so the join only sees one row per file.
    """
    files = delivered_files(feed_files)
    per_file = order_lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(cleaning.line_reject_reason().isNull()).alias("valid_lines"),
    )
    staged_lines = F.when(F.col("superseded"), F.lit(0)).otherwise(F.coalesce("valid_lines", F.lit(0)))
    return (
        files.join(per_file, "file_id", "left")
        .select(
            "file_id", "feed_id", "month", "superseded",
            F.coalesce("lines", F.lit(0)).alias("lines"),
            staged_lines.cast("bigint").alias("staged_lines"),
        )
        .orderBy("file_id")
    )


def grand_totals(sales: DataFrame) -> DataFrame:
    """Control totals: units, revenue and distinct orders (one row)."""
    return sales.agg(
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        metrics.revenue().alias("revenue"),
        metrics.order_count().alias("orders"),
    )


def preview_rows(df: DataFrame, columns: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of ``columns``, sorted on them, for spot checks."""
    return df.select(*columns).orderBy(*columns).limit(n)


def order_size_distribution(lines: DataFrame) -> DataFrame:
    """Orders, lines, units and revenue by the number of lines per order.

    Meant for staged lines with exact copies removed. It shows how much of
    the revenue sits in multi-line orders, which the one-row-per-order sales
    table reduces to a single line. The first aggregation per order id is
    partially aggregated on each partition, so a hot order id is combined
    before the shuffle; the share of revenue (1 place) is a window over the
    few size rows. Ordered by ``lines_per_order``.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        metrics.revenue().alias("revenue"),
    )
    sizes = per_order.groupBy(F.col("lines").cast("int").alias("lines_per_order")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(metrics.REVENUE_TYPE).alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return (
        sizes.withColumn("percent", metrics.percent_of(F.col("revenue"), total, 1))
        .orderBy("lines_per_order")
    )
