"""Reading the raw tables and the monthly CSV feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six text fields of a monthly feed file, in file order, with the
# header text each one carries in the CSV files.
TEXT_FIELDS = (
    "order_id", "product", "quantity_ordered",
    "price_each", "order_date", "purchase_address",
)
CSV_HEADERS = (
    "Order ID", "Product", "Quantity Ordered",
    "Price Each", "Order Date", "Purchase Address",
)

ORDER_LINES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_FIELDS]
    + [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
)

FEED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])

ORDER_ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
])

LABEL_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("label", T.StringType()),
])


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename the six CSV header names to snake case (idempotent)."""
    present = {h: c for h, c in zip(CSV_HEADERS, TEXT_FIELDS) if h in df.columns}
    return df.withColumnsRenamed(present) if present else df


def tag_source_month(df: DataFrame, month: str | None = None) -> DataFrame:
    """Add ``month``: the given name, or the month named by the ``path`` column."""
    from shoplytics.functions.months import month_from_path

    value = F.lit(month) if month is not None else month_from_path(F.col("path"))
    return df.withColumn("month", value.cast("string"))


def consolidate_months(frames: dict[str, DataFrame]) -> DataFrame:
    """Union per-month frames of raw lines, tagging each with its month.

    Duplicates are kept. A single multi-file scan (``read_monthly_csv``)
    does the same work without the union.
    """
    from functools import reduce

    tagged = [tag_source_month(normalize_columns(df), month) for month, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered order lines: six text fields plus ``file_id`` and ``line_no``."""
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(table_path(data_dir, "order_lines"))


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered file: ``file_id, feed_id, path, delivered_at``."""
    return spark.read.schema(FEED_FILES_SCHEMA).parquet(table_path(data_dir, "feed_files"))


def read_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substring rules that label products with a category or a brand."""
    return spark.read.schema(LABEL_RULES_SCHEMA).parquet(table_path(data_dir, "label_rules"))


def read_order_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer of each order placed under an account."""
    return spark.read.schema(ORDER_ACCOUNTS_SCHEMA).parquet(table_path(data_dir, "order_accounts"))


def read_monthly_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read monthly ``sales_<month>.csv`` files with every field as text.

    The first line of each file is its header; header lines repeated inside
    the data stay as rows (with ``Order ID`` in ``order_id``) for the
    cleaning steps to count and drop. A line with more fields than the header
    has an unquoted address with commas; the address then is all of the line
    after the fifth field. Quoted fields may hold line breaks and doubled
    quotes; nothing between two commas is null, ``""`` the empty text.
    ``path`` records the source file, so the month can
    be taken from its name.
    """
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in [*CSV_HEADERS, "wide_line"]]
    )
    after_fifth = r'(?s)^(?:(?:"(?:[^"]++|"")*+"|[^,]*+),){5}(.*)$'
    df = normalize_columns(
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("columnNameOfCorruptRecord", "wide_line")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", "\u0000")  # so that "" stays an empty text and nothing is null
        .option("columnPruning", False)  # lines are wide by all their fields
        .csv(paths)
    )
    address = F.when(
        F.col("wide_line").isNotNull() & F.col("purchase_address").isNotNull(),
        F.regexp_extract("wide_line", after_fifth, 1),
    ).otherwise(F.col("purchase_address"))
    return df.withColumns({"path": F.col("_metadata.file_path"), "purchase_address": address}).drop(
        "wide_line"
    )
