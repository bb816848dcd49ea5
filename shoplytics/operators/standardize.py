"""One format for order lines: product spellings, order times and addresses.

Lines are repaired, never dropped: what cannot be read becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions import address, dates
from shoplytics.sources import sinks

# "CA" or "CA 94016" at the end of an address, alone or after white space.
_STATE_ZIP = r"(?:\A|\s)([A-Z]{2})(?:\s+([0-9]{5}))?\z"
_ONLY_STATE_ZIP = r"\A[A-Z]{2}(?:\s+[0-9]{5})?\z"


def tidy_spaces(text: Column) -> Column:
    """``text`` trimmed, with each run of ASCII white space made one space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def common_spellings(lines: DataFrame) -> DataFrame:
    """``product_key, spelling``: the most frequent spelling of each product.

    Names equal in lower case are one product; ties go to the smallest name.
    """
    counts = lines.groupBy(tidy_spaces(F.col("product")).alias("name")).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("name"))).alias("best")
    return counts.groupBy(F.lower("name").alias("product_key")).agg(best).select(
        "product_key", F.col("best.name").alias("spelling")
    )


def address_parts(text: Column) -> dict[str, Column]:
    """``street, city, state, zip_code`` of a comma-separated address.

    State and ZIP code are read from the end of the last part. Street and
    city are given only if that part holds nothing else and at least two
    parts come before it; the street keeps extra parts such as a flat.
    """
    parts = F.transform(F.split(text, ","), lambda p: F.trim(p, F.lit(dates.WHITE_SPACE)))
    last = F.element_at(parts, -1)
    whole = last.rlike(_ONLY_STATE_ZIP) & (F.size(parts) >= 3)
    return {
        "street": F.when(whole, F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 2, F.lit(0))), ", ")),
        "city": F.when(whole, address.title_case_words(F.try_element_at(parts, F.lit(-2)))),
        "state": F.nullif(F.regexp_extract(last, _STATE_ZIP, 1), F.lit("")),
        "zip_code": F.nullif(F.regexp_extract(last, _STATE_ZIP, 2), F.lit("")),
    }


def standardize_sales_lines(lines: DataFrame) -> DataFrame:
    """Staged lines with one spelling per product, typed times and address parts.

    All lines must be counted before the first one gets its spelling, so they
    are stored in between, and whatever ``lines`` takes to compute is done once.
    The spellings are stored as a table of known size too: they are broadcast
    only while they are small, and otherwise adaptive execution can split the
    lines of a very frequent product.
    """
    time = F.coalesce(dates.parse_order_time(F.col("order_date")), dates.parse_iso_time(F.col("order_date")))
    parts = address_parts(F.col("purchase_address"))
    repaired = lines.select(
        "file_id", "line_no", "order_id", tidy_spaces(F.col("product")).alias("product"),
        "quantity_ordered", "price_each", "month", time.alias("order_time"),
        *[column.alias(name) for name, column in parts.items()],
    )
    repaired = sinks.checkpoint_table(repaired, "repaired lines", as_files=True)
    spellings = sinks.checkpoint_table(common_spellings(repaired), "product spellings", as_files=True)
    return (
        repaired.withColumn("product_key", F.lower("product"))
        .join(spellings, "product_key")
        .withColumn("product", F.col("spelling"))
        .select(*repaired.columns)
    )
