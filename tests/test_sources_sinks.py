"""Reading monthly CSV files, publishing tables and single-file CSV exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplytics.plans import pipeline
from shoplytics.sources import sinks
from shoplytics.sources.tables import FEED_FILES_SCHEMA, ORDER_LINES_SCHEMA, read_monthly_csv
from tests.test_pipeline import FILES, LINES

BRANDS = [("kPhone", "Korvel"), ("Antenna", "Antennas"), ("", "Other Electronics")]


def _sales(spark):
    lines = spark.createDataFrame([r[2:8] + r[:2] for r in LINES], ORDER_LINES_SCHEMA)
    return pipeline.build_sales_table(lines, spark.createDataFrame(FILES, FEED_FILES_SCHEMA))


def test_read_monthly_csv_keeps_text_and_headers(spark, scratch_dir):
    # A made-up monthly file: a header line repeated inside the data, a blank
    # line and an address left unquoted (one field too many).
    path = os.path.join(scratch_dir, "Sales_March.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address\n")
        fh.write('"A-1",Paper Lamp,2,7.25,03/02/24 10:15,"5 Mill Lane, Northby, ZZ 00001"\n')
        fh.write("Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address\n")
        fh.write(",,,,,\n")
        fh.write('A-2,"Lamp, tall",1,31.00,03/05/24 18:40,8 Quay Road, Apt 3, Southby, ZZ 00002\n')
    rows = read_monthly_csv(spark, path).select(
        "order_id", "quantity_ordered", "purchase_address",
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file"),
    ).collect()
    assert rows[0]["purchase_address"] == "5 Mill Lane, Northby, ZZ 00001"
    assert rows[0]["quantity_ordered"] == "2"
    assert rows[1]["order_id"] == "Order ID"
    assert rows[-1]["purchase_address"] == "8 Quay Road, Apt 3, Southby, ZZ 00002"
    assert len(rows) == 4
    assert {r["file"] for r in rows} == {"Sales_March.csv"}


def test_publish_table_swaps_view(spark, scratch_dir):
    sales = _sales(spark)
    first = sinks.publish_table(sales, scratch_dir, name="sales_test_view", partition_by=["month"])
    assert first.columns == sales.columns and first.count() == 5
    second = sinks.publish_table(sales.filter(F.col("month") == "January"), scratch_dir, name="sales_test_view",
                                 partition_by=["month"])
    assert second.count() == 3
    assert spark.table("sales_test_view").count() == 3
    assert first.count() == 5


def test_write_sales_table_appends_and_replaces_months(spark, scratch_dir):
    sales = _sales(spark)
    target = os.path.join(scratch_dir, "sales_by_month")
    january = sales.filter(F.col("month") == "January")
    others = sales.filter(~F.col("month").eqNullSafe("January"))
    sinks.write_sales_table(january, target)
    table = sinks.write_sales_table(others, target)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, sales.collect()))
    # Reloading January (with changed quantities) replaces only that month.
    reloaded = january.withColumn("quantity_ordered", F.col("quantity_ordered") * 2)
    table = sinks.write_sales_table(reloaded, target, mode="replace_months")
    expected = reloaded.unionByName(others)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, expected.collect()))
    with pytest.raises(ValueError):
        sinks.write_sales_table(january, target, mode="upsert")


def test_normalize_tag_and_consolidate(spark):
    from shoplytics.plans.quality import preview_rows
    from shoplytics.sources.tables import consolidate_months, normalize_columns, tag_source_month

    raw = spark.createDataFrame([("1", "A", "2", "3.00", "01/02/24 10:00", "x")],
                                ["Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address"])
    snake = normalize_columns(raw)
    assert snake.columns == ["order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address"]
    assert normalize_columns(snake).columns == snake.columns
    tagged = tag_source_month(snake.withColumn("path", F.lit("in/s/SALES_MAY.CSV")))
    assert tagged.first()["month"] == "May"
    both = consolidate_months({"January": raw, "February": snake})
    assert sorted(r["month"] for r in both.collect()) == ["February", "January"]
    assert [r["month"] for r in preview_rows(both, ["month", "order_id"], 1).collect()] == ["February"]


def test_reloaded_months_without_rows_are_emptied(spark, scratch_dir):
    sales = _sales(spark)
    target = os.path.join(scratch_dir, "sales_by_month")
    sinks.write_sales_table(sales, target)
    none = sales.limit(0)
    left = sinks.write_sales_table(none, target, mode="replace_months", months=["January"])
    assert left.filter("month = 'January'").count() == 0
    assert left.count() == sales.filter("not month <=> 'January'").count()


def test_partitions_are_written_as_few_files(spark, scratch_dir):
    rows = spark.range(0, 4000, 1, 16).selectExpr("id", "concat('m', id % 12) month")
    sinks.publish_table(rows, scratch_dir, partition_by=["month"])
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(scratch_dir) for f in files) == 12
