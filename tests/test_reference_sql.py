"""Every query with reference SQL returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from shoplytics import jobs
from shoplytics.plans import reference_sql
from tests.compare import diff, duck
from tests.conftest import data_dir

# Queries whose row order is part of their result.
ORDERED = {
    "month_coverage", "category_revenue", "brand_revenue_share", "state_revenue",
    "state_order_value", "city_product_counts", "monthly_summary", "monthly_summary_first_sale",
    "monthly_line_summary", "product_revenue", "product_price_ranking", "price_drift",
    "product_month_units", "product_analysis", "abc_analysis", "weekday_summary",
    "export_monthly_summary", "export_product_analysis", "monthly_growth", "order_value_trend",
    "months_by_revenue", "monthly_summary_all_lines", "top_products_per_city", "daily_revenue", "revenue_moving_average",
    "state_month_revenue", "repeat_addresses", "order_size_distribution", "customer_retention", "revenue_change_drivers", "forecast_accuracy",
}

QUERIES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    got = getattr(jobs, name)(spark, folder)
    spark_rows = got.collect()
    sql = reference_sql.all_queries()[name]
    ref = duck(folder).execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    assert got.columns == ref_cols
    problem = diff(spark_rows, ref_rows, ordered=name in ORDERED)
    assert not problem, problem
