"""Relations between metrics that must hold on any data, and what the plans must look like."""

import contextlib
import io

import pytest

from orderlens.plans import jobs
from orderlens.plans import reports as r
from orderlens.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_series_add_up_to_the_summary(spark, folder):
    (summary,) = r.sales_summary_report(spark, folder).collect()
    for job in (r.order_series_day_report, r.order_series_week_report, r.order_series_month_report):
        rows = job(spark, folder).collect()
        assert sum(x.orders for x in rows) == summary.orders
        assert sum(x.revenue for x in rows) == summary.total_revenue


def test_retention_is_bounded_and_new_plus_returning_is_active(spark, folder):
    retention = {x.month: x for x in r.monthly_retention_report(spark, folder).collect()}
    split = {x.month: x for x in r.new_vs_returning_report(spark, folder).collect()}
    assert retention.keys() == split.keys()
    for month, x in retention.items():
        assert x.retained_customers <= min(x.customers, x.previous_customers)
        assert split[month].new_customers + split[month].returning_customers == x.customers


def test_cohort_first_months_count_each_customer_once(spark, folder):
    cohort = r.cohort_matrix_report(spark, folder).collect()
    first = sum(x.customers for x in cohort if x.cohort_month == x.order_month)
    scoped = r.filter_order_scope_report(spark, folder)
    orders = read_table(spark, folder, "shop_orders").select("order_id", "customer_id")
    customers = scoped.join(orders, "order_id").filter("customer_id IS NOT NULL").select("customer_id").distinct()
    assert first == customers.count()


def test_purge_leaves_no_orphans(spark, folder):
    counts = {x.table_name: (x.deleted, x.kept) for x in jobs.purge_other_channels(spark, folder).collect()}
    for name, (deleted, kept) in counts.items():
        assert deleted + kept == read_table(spark, folder, name).count()


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_scans_push_the_window_and_prune_columns(spark):
    plan = plan_text(r.sales_summary_report(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(creation_ts" in plan and "LessThan(creation_ts" in plan
    assert "user_agent" not in plan


@pytest.mark.parametrize("job", [r.top_products_by_revenue_report, r.coupon_performance_report,
                                 jobs.normalize_order_items, jobs.latest_document_versions])
def test_no_python_in_plans(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
