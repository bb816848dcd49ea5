"""Cleaning steps from delivered order lines to the one-row-per-order table.

The canonical chain is::

    order_lines + feed_files
      -> lines of the current delivery per path, tagged with month
      -> drop headers, blank/missing fields, bad quantities and prices
      -> type the measures, cut order_id to 50 and product to 200 characters
         (= staged lines)
      -> keep one line per order_id (smallest order_date text, then ties)
      -> parse the order time, dropping orders whose time does not parse
         (= sales)

Every step is a narrow projection or filter except the one-line-per-order
choice. Nearly every order has one or two lines, so there is little to gather
before the shuffle: lines are dealt by ``order_id`` first, into parts whose
number follows the size of the table, and only such a part is sorted at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions import dates, measures
from shoplytics.operators.deliveries import delivered_files, lines_of_current_files

# The text a CSV header line leaves in order_id.
HEADER_ORDER_ID = "Order ID"
ORDER_ID_LENGTH = 50
PRODUCT_LENGTH = 200

# Rejection reasons, in the order they are tested.
REJECT_REASONS = (
    "superseded", "header", "blank", "missing",
    "bad_quantity", "bad_price", "duplicate", "bad_date",
)

STAGED_COLUMNS = (
    "file_id", "line_no", "order_id", "product", "quantity_ordered",
    "price_each", "order_date", "purchase_address", "month",
)
SALES_COLUMNS = (
    "order_id", "product", "quantity_ordered", "price_each",
    "order_date", "purchase_address", "month",
)
# Which line of an order is kept: smallest first, compared field by field.
ORDER_LINE_PREFERENCE = (
    "order_date", "product", "quantity_ordered", "price_each",
    "purchase_address", "month", "file_id", "line_no",
)


def line_reject_reason(superseded: Column | None = None) -> Column:
    """First reason a raw line cannot be staged, or null when it can.

    Tested in order: superseded delivery, embedded header, blank measure,
    another missing field, bad quantity, bad price.
    """
    oid, qty, price = F.col("order_id"), F.col("quantity_ordered"), F.col("price_each")
    missing = (
        oid.isNull() | F.col("product").isNull()
        | F.col("order_date").isNull() | F.col("purchase_address").isNull()
    )
    checks = [] if superseded is None else [(superseded, "superseded")]
    checks += [
        (oid == HEADER_ORDER_ID, "header"),
        (measures.is_blank(qty) | measures.is_blank(price), "blank"),
        (missing, "missing"),
        (~measures.valid_quantity(qty), "bad_quantity"),
        (~measures.valid_price(price), "bad_price"),
    ]
    (cond, label), rest = checks[0], checks[1:]
    reason = F.when(cond, label)
    for cond, label in rest:
        reason = reason.when(cond, label)
    return reason


def typed_line_columns(with_month: bool = True) -> list[Column]:
    """Staged projection of a raw line that passed ``line_reject_reason``."""
    cols = [
        F.col("file_id"),
        F.col("line_no"),
        F.substring("order_id", 1, ORDER_ID_LENGTH).alias("order_id"),
        F.substring("product", 1, PRODUCT_LENGTH).alias("product"),
        measures.quantity_value(F.col("quantity_ordered")).alias("quantity_ordered"),
        measures.price_value(F.col("price_each")).alias("price_each"),
        F.col("order_date"),
        F.col("purchase_address"),
    ]
    return cols + [F.col("month")] if with_month else cols


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Remove embedded header lines (``order_id`` exactly ``Order ID``); null ids stay."""
    return lines.filter(~F.col("order_id").eqNullSafe(HEADER_ORDER_ID))


def drop_blank_measures(lines: DataFrame) -> DataFrame:
    """Remove lines whose quantity or price is null or the empty string."""
    return lines.filter(
        ~(measures.is_blank(F.col("quantity_ordered")) | measures.is_blank(F.col("price_each")))
    )


def drop_missing_fields(lines: DataFrame) -> DataFrame:
    """Remove lines with a null order id, product, order date or address."""
    return lines.dropna(subset=["order_id", "product", "order_date", "purchase_address"])


def keep_positive_measures(lines: DataFrame) -> DataFrame:
    """Keep lines whose quantity is a whole number above 0 and whose price is
    above 0 once rounded to cents."""
    return lines.filter(
        measures.valid_quantity(F.col("quantity_ordered")) & measures.valid_price(F.col("price_each"))
    )


def cast_sales_types(lines: DataFrame) -> DataFrame:
    """Type the measures and cut ``order_id`` / ``product`` to 50 / 200 characters."""
    return lines.select(*typed_line_columns("month" in lines.columns))


def staged_lines(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Valid, typed lines of the current deliveries; ``order_date`` stays text.

    One row per kept ``order_lines`` row: repeated lines and the several
    lines of one order all stay. Keyed by ``file_id, line_no``. The steps
    are separate filters that Catalyst merges into one.
    """
    lines = lines_of_current_files(order_lines, feed_files)
    for step in (drop_header_rows, drop_blank_measures, drop_missing_fields, keep_positive_measures):
        lines = step(lines)
    return cast_sales_types(lines)


def classified_lines(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Every raw line with ``month``, ``superseded`` and its pre-order ``reason``.

    Lines whose file has no feed-file record belong to no current delivery
    and are classed as superseded.
    """
    files = delivered_files(feed_files).select("file_id", "month", "superseded")
    lines = order_lines.join(files, "file_id", "left")
    superseded = F.coalesce(F.col("superseded"), F.lit(True))
    return lines.withColumn("reason", line_reject_reason(superseded))


def shuffle_parts(lines: DataFrame) -> int:
    """How many parts to deal ``lines``, a table as it is read, into for sorting.

    A task reads up to 128 MB of a table, which can be millions of lines and take
    gigabytes to sort, so there are several parts for each such piece.
    """
    return 8 * max(lines.rdd.getNumPartitions(), 1)


def _dealt(lines: DataFrame, keys: Sequence[str], parts: int | None) -> DataFrame:
    return lines.repartition(*keys) if parts is None else lines.repartition(parts, *keys)


def one_line_per_order(staged: DataFrame, parts: int | None = None) -> DataFrame:
    """Keep one staged line per ``order_id``, working in ``parts`` (see ``shuffle_parts``).

    The kept line has the smallest ``order_date`` text (code-point order),
    ties broken by product, quantity, price, address, month and finally the
    source position. Note that this drops the other lines of multi-line
    orders, with their revenue; ``dedupe_exact_copies`` removes repeated
    copies only.
    """
    pick = F.min(F.struct(*ORDER_LINE_PREFERENCE)).alias("pick")
    return _dealt(staged, ["order_id"], parts).groupBy("order_id").agg(pick).select(
        *[F.col(f"pick.{c}").alias(c) if c != "order_id" else F.col(c) for c in STAGED_COLUMNS]
    )


def parse_sales(chosen: DataFrame) -> DataFrame:
    """Parse the order time of the chosen lines; drop those that do not parse."""
    parsed = chosen.withColumn("order_date", dates.parse_order_time(F.col("order_date")))
    return parsed.filter(F.col("order_date").isNotNull()).select(*SALES_COLUMNS)


def sales_rows(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The sales table: one typed row per order (see module docstring)."""
    return parse_sales(one_line_per_order(staged_lines(order_lines, feed_files), shuffle_parts(order_lines)))


def exact_copies_removed(staged: DataFrame, parts: int | None = None) -> DataFrame:
    """One staged row per distinct line content, keeping multi-line orders.

    The lines are sorted in ``parts`` (see ``shuffle_parts``).

    Lines equal in all seven content columns collapse to the first one by
    ``file_id`` then ``line_no``; lines differing anywhere (even in case or
    white space) all stay.
    """
    content = [c for c in STAGED_COLUMNS if c not in ("file_id", "line_no")]
    first = F.min(F.struct("file_id", "line_no")).alias("first")
    return (
        _dealt(staged, content, parts)
        .groupBy(*content)
        .agg(first)
        .select("first.file_id", "first.line_no", *content)
    )
