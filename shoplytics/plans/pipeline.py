"""The cleaning pipeline: staged lines, the sales table and its by-products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import dates, metrics
from shoplytics.operators import cleaning, enrich

OUTCOMES = ("kept",) + cleaning.REJECT_REASONS


def build_staged_lines(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """All valid, typed order lines of the current deliveries (before dedupe).

    Columns: ``file_id, line_no, order_id, product, quantity_ordered int,
    price_each decimal(10,2), order_date (text), purchase_address, month``.
    """
    return cleaning.staged_lines(order_lines, feed_files)


def build_sales_table(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The sales table: one row per order with a parsed ``order_date``.

    Columns: ``order_id, product, quantity_ordered int, price_each
    decimal(10,2), order_date timestamp_ntz, purchase_address, month``.
    """
    return cleaning.sales_rows(order_lines, feed_files)


def chosen_order_lines(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The one staged line kept per order, before its time is parsed."""
    staged = cleaning.staged_lines(order_lines, feed_files)
    return cleaning.one_line_per_order(staged, cleaning.shuffle_parts(order_lines))


def line_outcomes(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """``file_id, line_no, outcome`` for every raw line.

    ``outcome`` is ``kept`` for lines that become sales rows, else the first
    rejection reason: superseded, header, blank, missing, bad_quantity,
    bad_price, duplicate (another line was kept for its order id) or
    bad_date (kept for its order, but its time does not parse).

    The kept line of each order is found with the same aggregation as the
    sales table and joined back on the uniformly distributed
    ``(file_id, line_no)`` key, so hot order ids cause no skew. Every line
    is joined (rejected lines find no partner), so the lines are read twice:
    once for the choice and once for the outcomes.
    """
    classified = cleaning.classified_lines(order_lines, feed_files)
    staged = classified.filter(F.col("reason").isNull()).select(*cleaning.typed_line_columns())
    chosen = cleaning.one_line_per_order(staged, cleaning.shuffle_parts(order_lines)).select(
        "file_id", "line_no",
        dates.parse_order_time(F.col("order_date")).isNotNull().alias("time_ok"),
    )
    judged = classified.select("file_id", "line_no", "reason").join(
        chosen, ["file_id", "line_no"], "left"
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("time_ok").isNull(), "duplicate")
        .when(F.col("time_ok"), "kept")
        .otherwise("bad_date")
    )
    return judged.select("file_id", "line_no", outcome.alias("outcome"))


def quarantine_rejected_lines(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Every raw line that does not become a sales row, with its first reason."""
    return (
        line_outcomes(order_lines, feed_files)
        .filter(F.col("outcome") != "kept")
        .select("file_id", "line_no", F.col("outcome").alias("reason"))
    )


def cleaning_report(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Raw lines per cleaning outcome and their percent of all lines.

    The ``rows`` column sums to the number of raw lines. Only counts are
    needed, so the lines are read once and no line is joined back. One
    aggregation keys each line by its rejection reason, and valid lines also
    by their (cut) order id; map-side partial aggregation collapses each
    reason, and any hot order id, before the shuffle. An order's kept line
    has the order's smallest ``order_date`` text (the first preference), so
    that text alone decides whether the order is kept or has a bad date;
    its other valid lines are duplicates. The share uses a window over the
    handful of outcome rows only.
    """
    classified = cleaning.classified_lines(order_lines, feed_files)
    valid = F.col("reason").isNull()
    per_key = classified.groupBy(
        F.coalesce("reason", F.lit("valid")).alias("outcome"),
        F.when(valid, F.substring("order_id", 1, cleaning.ORDER_ID_LENGTH)).alias("order_key"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(valid, F.col("order_date"))).alias("first_date"),
    )
    time_ok = dates.parse_order_time(F.col("first_date")).isNotNull()

    def part(outcome, rows):
        return F.struct(F.lit(outcome).alias("outcome"), rows.cast("bigint").alias("rows"))

    parts = F.when(
        F.col("outcome") == "valid",
        F.array(
            part("kept", F.when(time_ok, 1).otherwise(0)),
            part("bad_date", F.when(time_ok, 0).otherwise(1)),
            part("duplicate", F.col("rows") - 1),
        ),
    ).otherwise(F.array(F.struct(F.col("outcome"), F.col("rows").cast("bigint").alias("rows"))))
    counts = (
        per_key.select(F.inline(parts))
        .groupBy("outcome")
        .agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows") > 0)
    )
    total = F.sum("rows").over(Window.partitionBy())
    pct = metrics.percent_of(F.col("rows"), total, 2).cast("decimal(5,2)")
    order = F.array_position(F.array(*[F.lit(o) for o in OUTCOMES]), F.col("outcome"))
    return counts.select("outcome", "rows", pct.alias("percent")).orderBy(order)


def dedupe_exact_copies(staged: DataFrame, parts: int | None = None) -> DataFrame:
    """Staged lines with repeated copies removed; multi-line orders intact."""
    return cleaning.exact_copies_removed(staged, parts)


def enrich_sales(sales: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Sales rows plus location, product label and calendar attributes."""
    return enrich.enrich(sales, label_rules)
