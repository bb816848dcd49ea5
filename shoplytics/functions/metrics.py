"""Sales metrics and exact decimal arithmetic.

Money is ``decimal``: a line amount is ``int x decimal(10,2)`` =
``decimal(21,2)`` and a revenue sum is ``decimal(31,2)``, so totals are
exact. Ratios are rounded half away from zero with integer arithmetic
instead of Spark's bounded-scale decimal division, so a value such as
``x.xx4999999996`` is never rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(31,2)"


def amount(quantity: Column | None = None, price: Column | None = None) -> Column:
    """Line amount: quantity times unit price (exact decimal)."""
    q = F.col("quantity_ordered") if quantity is None else quantity
    p = F.col("price_each") if price is None else price
    return q * p


def revenue() -> Column:
    """Sum of line amounts, as decimal(31,2)."""
    return F.sum(amount()).cast(REVENUE_TYPE)


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Exact for decimal and integral inputs: with ``x = num * 10^places``,
    ``q = floor((2|x| + |den|) / (2|den|))`` is computed from an exact
    remainder, then the sign is restored. Null when ``den`` is 0 or either
    input is null. Result type ``decimal(38, places)``.
    """
    x = F.abs(num * F.lit(10 ** places))
    d = F.abs(den)
    n = x * 2 + d
    m = d * 2
    q = ((n - n % m) / m).cast("decimal(38,0)")
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -q).otherwise(q)
    value = (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(den != 0, value)


def percent_of(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return rounded_ratio(part * 100, whole, places)


def order_count(one_row_per_order: bool = True) -> Column:
    """Number of distinct order ids.

    The sales table holds one row per order id, so there this is a plain
    count of ids, computed with map-side partial aggregation. Pass
    ``one_row_per_order=False`` for tables with several lines per order
    (an exact distinct count, which shuffles on the order id).
    """
    if one_row_per_order:
        return F.count("order_id")
    return F.count_distinct("order_id")


def unweighted_mean(values: Column, places: int) -> Column:
    """Mean of ``values`` over the group's rows, rounded to ``places``."""
    return rounded_ratio(F.sum(values), F.count(values), places)


def exact_mean(values: Column) -> Column:
    """Mean as a wide decimal (20 fractional digits), for ranking on the exact value."""
    return F.sum(values) / F.count(values)


def decimal_lit(value: float | int | str) -> Column:
    """An exact decimal literal (``500`` or ``"499.99"``), never a double."""
    return F.lit(str(value)).cast("decimal(20,6)")
