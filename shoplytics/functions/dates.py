"""Order-time text: shape checks and parsing into ``timestamp_ntz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# M/D/YY H:MM with one- or two-digit month, day and hour.
_ORDER_TIME = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}\z"
# YYYY-MM-DD HH:MM.
_ISO_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
# White space trimmed from both ends (a trailing space or newline is common).
WHITE_SPACE = " \t\n\r\f\u000b"

# Exactly NN/NN/NN NN:NN with nothing before or after, not even a newline.
_STRICT_SHAPE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z"

# Two-digit years below this pivot are 20YY, the others 19YY.
CENTURY_PIVOT = 70


def has_strict_shape(text: Column) -> Column:
    """True when the text is exactly ``NN/NN/NN NN:NN`` (shape only)."""
    return F.coalesce(text.rlike(_STRICT_SHAPE), F.lit(False))


def parse_order_time(text: Column) -> Column:
    """Parse ``M/D/YY H:MM`` order times into ``timestamp_ntz``.

    Surrounding white space is ignored; impossible times such as
    ``02/30/24 10:00`` or ``1/1/24 24:00`` give null, as does any other
    layout. The result carries no time zone, so no daylight-saving gap can
    move it. Text of the usual strict shape has its fields in fixed places. Other
    text is trimmed and split once for all fields: each step passes its value on as
    the only element of an array.
    """
    def from_values(month: Column, day: Column, yy: Column, hour: Column, minute: Column) -> Column:
        year = yy + F.when(yy < CENTURY_PIVOT, 2000).otherwise(1900)
        return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))

    def from_fields(fields: Column) -> Column:
        return from_values(*(fields[i] for i in range(5)))

    def from_trimmed(trimmed: Column) -> Column:
        fields = F.split(trimmed, "[/ :]").cast("array<int>")
        return F.when(trimmed.rlike(_ORDER_TIME), F.transform(F.array(fields), from_fields)[0])

    usual = from_values(*(F.substring(text, at, 2).cast("int") for at in (1, 4, 7, 10, 13)))
    other = F.transform(F.array(F.trim(text, F.lit(WHITE_SPACE))), from_trimmed)[0]
    return F.when(text.rlike(_STRICT_SHAPE), usual).otherwise(other)


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM`` into ``timestamp_ntz``; anything else gives null."""
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    fields = F.split(trimmed, "[- :]")
    parsed = F.try_make_timestamp_ntz(*[F.element_at(fields, i).cast("int") for i in range(1, 6)], F.lit(0))
    return F.when(trimmed.rlike(_ISO_TIME), parsed)
