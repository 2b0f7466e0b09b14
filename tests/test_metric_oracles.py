"""Each metric job against its SQL statement, run independently in DuckDB."""

import json

import pytest

from orderlens.plans import dashboard, insights, reference_sql, visits
from orderlens.plans import reports as r
from tests.conftest import data_dir
from tests.oracle import run_sql

# job, SQL name, whether the row order is part of the result
EXACT = [
    (r.filter_order_scope_report, "filter_order_scope", False),
    (r.sales_summary_report, "sales_summary", False),
    (r.sales_summary_completed_report, "sales_summary_completed", False),
    (r.lifetime_sales_summary_report, "lifetime_sales_summary", False),
    (r.sales_by_channel_report, "sales_by_channel", False),
    (r.order_series_day_report, "order_series_day", True),
    (r.order_series_week_report, "order_series_week", True),
    (r.order_series_month_report, "order_series_month", True),
    (r.order_series_direct_report, "order_series_direct", True),
    (r.order_series_source_report, "order_series_source", True),
    (r.period_over_period_report, "period_over_period_summary", True),
    (r.customer_acquisition_report, "customer_acquisition", False),
    (r.top_customers_report, "top_customers", True),
    (r.customer_type_split_report, "customer_type_split", True),
    (r.customer_lifetime_value_report, "customer_lifetime_value", False),
    (r.monthly_retention_report, "monthly_retention", True),
    (r.cohort_matrix_report, "cohort_matrix", True),
    (r.new_vs_returning_report, "new_vs_returning", True),
    (r.utm_performance_report, "utm_performance", True),
    (r.coupon_performance_report, "coupon_performance", True),
    (r.coupon_performance_deduped_report, "coupon_performance_deduped", True),
    (r.promotion_performance_report, "promotion_performance", True),
    (r.shipping_performance_report, "shipping_performance", True),
    (r.shipping_estimate_by_carrier_report, "shipping_estimate_by_carrier", False),
    (r.payment_performance_report, "payment_performance", True),
    (r.installment_breakdown_report, "installment_breakdown", False),
    (r.payment_status_breakdown_report, "payment_status_breakdown", False),
    (r.top_products_by_revenue_report, "top_products_by_revenue", True),
    (r.top_products_by_quantity_report, "top_products_by_quantity", True),
    (r.product_discount_summary_report, "product_discount_summary", False),
    (insights.quarantine_summary, "quarantine_summary", False),
    (insights.customer_rfm_scores, "customer_rfm_scores", False),
    (insights.acquisition_source_value, "acquisition_source_value", False),
    (insights.order_status_history, "order_status_history", False),
    (insights.product_affinity, "product_affinity", False),
    (insights.sales_by_region, "sales_by_region", False),
    (insights.audit_order_listing, "audit_order_listing", False),
    (visits.purchase_funnel, "purchase_funnel", False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_monthly_customers_within_five_percent(spark, sf):
    folder = data_dir(sf)
    actual = sorted(tuple(x) for x in r.approx_monthly_customers_report(spark, folder).collect())
    exact = sorted(run_sql(reference_sql("approx_monthly_customers"), folder))
    assert [a[0] for a in actual] == [e[0] for e in exact]
    for (_, est), (_, true) in zip(actual, exact):
        assert (est == 0) == (true == 0)
        assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_value_quantiles_within_two_percent(spark, sf):
    folder = data_dir(sf)
    (actual,) = r.order_value_quantiles_report(spark, folder).collect()
    (exact,) = run_sql(reference_sql("order_value_quantiles"), folder)
    for a, e in zip(actual, exact):
        assert abs(a - e) <= 0.02 * abs(e)


def test_dashboard_holds_every_metric_in_order(spark):
    """Each metric's rows, put together again from the tidy table, equal the metric's own job."""
    folder = data_dir("odd")
    found = {}
    for row in dashboard.dashboard_snapshot(spark, folder).collect():
        rows = found.setdefault(row["metric"], {})
        measures = rows.setdefault(row["position"], {"group": json.loads(row["group"])})
        assert row["measure"] not in measures
        measures[row["measure"]] = row["value"]
    jobs = {name.removesuffix("_summary") if name.startswith("period") else name: (job, ordered) for job, name, ordered in EXACT}
    assert len(found) == 19
    for metric, rows in found.items():
        job, ordered = jobs[metric]
        expected = []
        for row in job(spark, folder).collect():
            whole = {k: v for k, v in row.asDict().items() if isinstance(v, int) and not isinstance(v, bool)}
            names = {k: str(v) for k, v in row.asDict().items() if k not in whole and v is not None}
            expected.append({"group": names, **whole})
        actual = [rows[i] for i in sorted(rows)]
        if not ordered:
            actual, expected = sorted(actual, key=str), sorted(expected, key=str)
        assert actual == expected, metric
