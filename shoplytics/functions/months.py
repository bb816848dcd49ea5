"""Month names: parsing them out of feed file names and ordering them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The twelve English month names in calendar order.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# A feed file is called sales_<month>.csv, in any letter case.
_FILE_NAME_WORD = r"(?i)^sales_([a-z]+)\.csv$"


def file_name(path: Column) -> Column:
    """The last component of a ``/``-separated path."""
    return F.substring_index(path, "/", -1)


def month_from_path(path: Column) -> Column:
    """Capitalised English month named by the feed file, else null.

    ``incoming/shop7/SALES_MARCH.CSV`` gives ``March``; abbreviations such as
    ``sales_sep.csv`` name no full month and give null.
    """
    word = F.lower(F.regexp_extract(file_name(path), _FILE_NAME_WORD, 1))
    return F.when(word.isin([m.lower() for m in MONTH_NAMES]), F.initcap(word))


def month_number(month: Column) -> Column:
    """1 for ``January`` to 12 for ``December``; null for anything else."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    pos = F.array_position(names, month)
    return F.when(pos > 0, pos.cast("int"))


def calendar_sort_key(month: Column) -> Column:
    """Sort key putting months in calendar order and unknown months last."""
    return F.coalesce(month_number(month), F.lit(13))


def month_name_of(ts: Column) -> Column:
    """Full English month name of a timestamp or date."""
    return F.date_format(ts, "MMMM")


def months_present(df: DataFrame) -> list[str]:
    """The month names (at most twelve) in ``df``'s ``month`` column, in calendar order."""
    found = {r["month"] for r in df.select("month").distinct().collect()}
    return [m for m in MONTH_NAMES if m in found]
