"""Validation and typing of the text measures of an order line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_TYPE = "int"
PRICE_TYPE = "decimal(10,2)"

# A whole number: ASCII digits only, no sign, no spaces. \z anchors at the
# very end, so a trailing newline does not pass.
_WHOLE_NUMBER = r"\A[0-9]+\z"
# A plain decimal number with an optional sign and fraction.
_DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_blank(text: Column) -> Column:
    """True when a text field is null or the empty string (never null)."""
    return text.isNull() | (text == F.lit(""))


def quantity_value(text: Column) -> Column:
    """The quantity as int when the text is a whole number that fits, else null."""
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast(QUANTITY_TYPE))


def price_value(text: Column) -> Column:
    """The unit price rounded half-up to cents as decimal(10,2), else null.

    ``0.004`` becomes ``0.00`` (and then fails the positivity check);
    ``N/A`` or values beyond decimal(10,2) become null.
    """
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast(PRICE_TYPE))


def valid_quantity(text: Column) -> Column:
    """True when the quantity is a whole number above zero (never null)."""
    return F.coalesce(quantity_value(text) > 0, F.lit(False))


def valid_price(text: Column) -> Column:
    """True when the price is a number above zero once rounded to cents."""
    return F.coalesce(price_value(text) > 0, F.lit(False))
