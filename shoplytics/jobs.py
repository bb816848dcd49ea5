"""Runnable jobs: each takes a ``SparkSession`` and a data folder.

The data folder holds the raw tables ``order_lines``, ``feed_files`` and
``label_rules`` as ``<name>.parquet``. Every job builds its plan from those
tables, so each one can run on its own; the jobs that publish a table write
it under the shared folder named by ``spark.checkpoint.dir`` and return the
published rows.

In a scheduled deployment, run :func:`build_sales_table` once per load and
point the report functions of :mod:`shoplytics.plans` at the published
``sales`` table instead of rebuilding it per report.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shoplytics.functions.labels import load_rules
from shoplytics.operators import cleaning, standardize
from shoplytics.plans import (
    baskets, changes, customers, exports, forecast, geography, pipeline, products, quality, revenue, temporal,
)
from shoplytics.sources import sinks
from shoplytics.sources.tables import (
    read_feed_files, read_label_rules, read_order_accounts, read_order_lines,
)
from shoplytics.streaming import reload


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_order_lines(spark, data_dir), read_feed_files(spark, data_dir)


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table plan (one row per order), not written."""
    return pipeline.build_sales_table(*_raw(spark, data_dir))


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged lines plan (all valid lines before dedupe), not written."""
    return pipeline.build_staged_lines(*_raw(spark, data_dir))


def rules(spark: SparkSession, data_dir: str, kind: str) -> list[tuple[str, str]]:
    """Label rules of one kind, in priority order."""
    return load_rules(read_label_rules(spark, data_dir), kind)


# --- cleaning pipeline -----------------------------------------------------

def build_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales table and publish it partitioned by month as ``sales``."""
    return sinks.publish_table(
        sales(spark, data_dir), sinks.work_dir(spark, "tables", "sales"),
        name="sales", partition_by=["month"],
    )


def build_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged lines and publish them as ``staged_lines``."""
    return sinks.publish_table(
        staged(spark, data_dir), sinks.work_dir(spark, "tables", "staged_lines"),
        name="staged_lines", partition_by=["month"],
    )


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched sales table and publish it as ``sales_enriched``."""
    enriched = pipeline.enrich_sales(sales(spark, data_dir), read_label_rules(spark, data_dir))
    return sinks.publish_table(
        enriched, sinks.work_dir(spark, "tables", "sales_enriched"),
        name="sales_enriched", partition_by=["month"],
    )


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every rejected raw line with its reason as ``quarantine``."""
    rejected = pipeline.quarantine_rejected_lines(*_raw(spark, data_dir))
    return sinks.publish_table(
        rejected, sinks.work_dir(spark, "tables", "quarantine"),
        name="quarantine", partition_by=["reason"],
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per cleaning outcome."""
    return pipeline.cleaning_report(*_raw(spark, data_dir))


def dedupe_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines without repeated copies."""
    parts = cleaning.shuffle_parts(read_order_lines(spark, data_dir))
    return pipeline.dedupe_exact_copies(staged(spark, data_dir), parts)


def standardize_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without copies, with one spelling per product, typed times and address parts."""
    return standardize.standardize_sales_lines(dedupe_exact_copies(spark, data_dir))


def reload_redelivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries month of arrival by month of arrival into ``sales_by_month``.

    Each load rewrites only the months whose rows changed; re-delivered
    paths replace their earlier delivery. Running the job again on the same
    data changes nothing. Returns the resulting table.
    """
    lines, files = _raw(spark, data_dir)
    key = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    location = sinks.work_dir(spark, "tables", "sales_by_month", key)
    return reload.reload_by_arrival(spark, lines, files, location, name="sales_by_month")


# --- audits ----------------------------------------------------------------

def audit_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_source_columns(*_raw(spark, data_dir))


def count_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.count_header_rows(*_raw(spark, data_dir))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.month_coverage(staged(spark, data_dir))


def find_empty_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.find_empty_fields(staged(spark, data_dir))


def find_malformed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.find_malformed_dates(pipeline.chosen_order_lines(*_raw(spark, data_dir)))


def find_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.find_duplicate_orders(staged(spark, data_dir))


def month_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.month_date_mismatch(sales(spark, data_dir))


def file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, files = _raw(spark, data_dir)
    return quality.file_load_summary(lines, files)


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.grand_totals(sales(spark, data_dir))


# --- monthly and daily revenue ---------------------------------------------

def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_summary(sales(spark, data_dir))


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue by lines per order, over lines without exact copies."""
    return quality.order_size_distribution(dedupe_exact_copies(spark, data_dir))


def monthly_summary_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary counting every line of multi-line orders.

    The sales table keeps one line per order; this variant sums the staged
    lines with only exact repeated copies removed, so the revenue of the
    other products of an order is not lost. Orders are distinct ids.
    """
    lines = dedupe_exact_copies(spark, data_dir)
    return revenue.monthly_summary(lines, one_row_per_order=False)


def monthly_summary_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_summary_first_sale(sales(spark, data_dir))


def monthly_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_line_summary(sales(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue(sales(spark, data_dir))


def months_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.months_by_revenue(sales(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.seasonal_index(sales(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_growth(sales(spark, data_dir))


def revenue_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_extremes(sales(spark, data_dir))


def premium_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.premium_mix(sales(spark, data_dir))


def order_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.order_value_trend(sales(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_revenue(sales(spark, data_dir))


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_moving_average(sales(spark, data_dir))


def export_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly summary CSV under the shared folder; return its rows."""
    return exports.export_monthly_summary(
        sales(spark, data_dir), sinks.work_dir(spark, "exports", "monthly_summary")
    )


# --- products --------------------------------------------------------------

def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_revenue(sales(spark, data_dir))


def top10_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_product_revenue(sales(spark, data_dir), n=10)


def product_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_price_ranking(sales(spark, data_dir))


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_drift(sales(spark, data_dir))


def product_month_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_month_units(sales(spark, data_dir))


def watchlist_month_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.watchlist_month_units(sales(spark, data_dir))


def product_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_analysis(sales(spark, data_dir), rules(spark, data_dir, "brand"))


def export_product_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product scorecard CSV under the shared folder; return its rows."""
    return exports.export_product_analysis(
        sales(spark, data_dir), rules(spark, data_dir, "brand"),
        sinks.work_dir(spark, "exports", "product_analysis"),
    )


def top_priced_in_september(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_priced_products(sales(spark, data_dir), n=10, month="September")


def top_priced_in_february(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_priced_products(sales(spark, data_dir), n=10, month="February")


def top_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_priced_products(sales(spark, data_dir), n=5).select(
        "rank", "product", "avg_price"
    )


def abc_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.abc_analysis(sales(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_catalog(sales(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_revenue(sales(spark, data_dir), rules(spark, data_dir, "category"))


def brand_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.brand_revenue_share(sales(spark, data_dir), rules(spark, data_dir, "brand"))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.product_demand_forecast(sales(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_accuracy(sales(spark, data_dir))


def product_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_pairs_bought_together(staged(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.revenue_change_drivers(sales(spark, data_dir))


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.sales_anomalies(sales(spark, data_dir))


# --- customers ---------------------------------------------------------------

def customer_buying_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_buying_patterns(
        dedupe_exact_copies(spark, data_dir), read_order_accounts(spark, data_dir)
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention(sales(spark, data_dir), read_order_accounts(spark, data_dir))


def customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary of customers per month, and answer every span from the stored ones."""
    found = customers.monthly_customer_sketches(sales(spark, data_dir), read_order_accounts(spark, data_dir))
    location = sinks.work_dir(spark, "tables", "monthly_customers")
    return customers.customers_by_period(sinks.publish_table(found, location, name="monthly_customers"))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.dashboard_totals(
        pipeline.enrich_sales(sales(spark, data_dir), read_label_rules(spark, data_dir))
    )


# --- geography -------------------------------------------------------------

def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.state_revenue(sales(spark, data_dir))


def state_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.state_orders(sales(spark, data_dir))


def state_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.state_order_value(sales(spark, data_dir))


def state_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.state_month_revenue(sales(spark, data_dir))


def repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.repeat_addresses(sales(spark, data_dir))


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.city_revenue(sales(spark, data_dir))


def city_revenue_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.city_revenue_normalized(sales(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.top_cities(sales(spark, data_dir))


def top_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.top_zip_codes(sales(spark, data_dir))


def zip_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.zip_revenue_share(sales(spark, data_dir))


def city_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.city_revenue_share(sales(spark, data_dir))


def city_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.city_product_counts(sales(spark, data_dir))


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.top_products_per_city(sales(spark, data_dir))


# --- time of day and week --------------------------------------------------

def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.orders_by_hour(sales(spark, data_dir))


def orders_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.orders_by_dow(sales(spark, data_dir))


def weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.weekday_summary(sales(spark, data_dir))


def hour_weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.hour_weekday_activity(sales(spark, data_dir))
