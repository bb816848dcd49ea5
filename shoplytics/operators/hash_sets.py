"""Sets of bounded size that tell which values are surely not among many others.

A set is broadcast however many members it has, so a large table can be narrowed
to the rows that matter before any of it is shuffled. A value that is not a member
may pass for one, but all rows of a value are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A hash set has at most this many rows of 64 bits, which take some 130 MB. With ten
# million members it takes 7 in 100 other values for members.
MAX_ROWS = 1 << 21


def _row(name: str, size: int) -> Column:
    """Row of a hash set that a value belongs to."""
    return F.pmod(F.shiftrightunsigned(F.xxhash64(name), 6), F.lit(size))


def _bit(name: str) -> Column:
    """Bit of that row, from 0 to 63."""
    return F.xxhash64(name).bitwiseAND(F.lit(63)).cast("int")


def hash_set(members: DataFrame, name: str, size: int = MAX_ROWS) -> DataFrame:
    """``_hash_row`` and its ``_bits``, set for the values of column ``name``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(name))
    return members.groupBy(_row(name, size).alias("_hash_row")).agg(F.bit_or(bit).alias("_bits"))


def perhaps_in(rows: DataFrame, name: str, members: DataFrame, size: int = MAX_ROWS) -> DataFrame:
    """``rows`` with ``_perhaps``: false only if the value of ``name`` is not in the hash set."""
    seen = F.coalesce(F.getbit("_bits", _bit(name)) == 1, F.lit(False))
    return (
        rows.withColumn("_hash_row", _row(name, size))
        .join(F.broadcast(members), "_hash_row", "left")
        .withColumn("_perhaps", seen)
        .drop("_hash_row", "_bits")
    )
