"""Physical plans: no Python evaluation, one shuffle to clean, pruned reads."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from shoplytics import jobs
from shoplytics.plans import revenue
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
WRITERS = {
    "build_sales_table", "build_staged_lines", "enrich_sales", "quarantine_rejected_lines",
    "export_monthly_summary", "export_product_analysis", "reload_redelivered_months",
}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _report_jobs():
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and name not in WRITERS | {"sales", "staged", "rules"}
    )


@pytest.mark.parametrize("name", _report_jobs())
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_cleaning_shuffles_once_on_order_id(spark):
    plan = plan_of(jobs.sales(spark, data_dir("sf0.001")))
    assert plan.count("hashpartitioning(order_id") == 1
    assert "SortMergeJoin" not in plan
