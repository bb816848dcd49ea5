"""Reporting attributes derived from each sales row.

All attributes are row-local ``Column`` expressions, so enrichment is a
single projection fused into the scan's code-generated stage. Product
labels come from the ``label_rules`` configuration table, compiled into a
``CASE WHEN`` chain once per job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions import address, labels, months

ENRICHED_COLUMNS = (
    "state", "city", "zip_code", "city_normalized", "category", "brand",
    "order_hour", "day_of_week", "month_name",
)


def with_location(sales: DataFrame) -> DataFrame:
    """Add ``state``, ``city``, ``zip_code`` and ``city_normalized``."""
    a = F.col("purchase_address")
    return sales.withColumns({
        "state": address.state(a),
        "city": address.city(a),
        "zip_code": address.zip_code(a),
        "city_normalized": address.city_normalized(a),
    })


def with_labels(
    sales: DataFrame,
    category_rules: Sequence[tuple[str, str]],
    brand_rules: Sequence[tuple[str, str]],
) -> DataFrame:
    """Add ``category`` and ``brand``: first matching rule of each kind."""
    p = F.col("product")
    return sales.withColumns({
        "category": labels.first_match_label(p, category_rules),
        "brand": labels.first_match_label(p, brand_rules),
    })


def with_calendar(sales: DataFrame) -> DataFrame:
    """Add ``order_hour`` (0-23), ``day_of_week`` (Sunday 0) and ``month_name``."""
    ts = F.col("order_date")
    return sales.withColumns({
        "order_hour": F.hour(ts).cast("int"),
        "day_of_week": (F.dayofweek(ts) - 1).cast("int"),
        "month_name": months.month_name_of(ts),
    })


def enrich(sales: DataFrame, label_rules: DataFrame) -> DataFrame:
    """All reporting attributes: location, product labels and calendar."""
    cat = labels.load_rules(label_rules, "category")
    brand = labels.load_rules(label_rules, "brand")
    return with_calendar(with_labels(with_location(sales), cat, brand))
