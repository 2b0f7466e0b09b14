"""Metric jobs: each reads the stored tables under ``root`` and returns the
metric of the standard report (``REPORT_SCOPE``: local dates 2025-07-01 to
2026-06-30 in America/Sao_Paulo, sales channel '1', all statuses).

Every function takes ``(spark, root)``; pass another ``scope`` to report a
different window, zone, channel or status list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.scope import REPORT_SCOPE, Scope, filter_order_scope
from orderlens.plans import metrics as m
from orderlens.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def filter_order_scope_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """The stored orders every metric counts, with their local creation date."""
    return filter_order_scope(_t(spark, root, "shop_orders"), scope).select("order_id", "local_date")


def sales_summary_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.sales_summary(_t(spark, root, "shop_orders"), scope)


def sales_summary_completed_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE,
                                   statuses: str = "invoiced, delivered") -> DataFrame:
    """The summary of completed orders only."""
    return m.sales_summary(_t(spark, root, "shop_orders"), scope.with_statuses(statuses))


def lifetime_sales_summary_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.lifetime_sales_summary(_t(spark, root, "shop_orders"), scope)


def sales_by_channel_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.sales_by_channel(_t(spark, root, "shop_orders"), scope)


def order_series_day_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.order_series(_t(spark, root, "shop_orders"), scope, "day")


def order_series_week_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.order_series(_t(spark, root, "shop_orders"), scope, "week")


def order_series_month_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.order_series(_t(spark, root, "shop_orders"), scope, "month")


def order_series_direct_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """Monthly series of direct traffic (no campaign source)."""
    return m.order_series(_t(spark, root, "shop_orders"), scope, "month", utm_source=m.DIRECT_TRAFFIC)


def order_series_source_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE,
                               utm_source: str = "google") -> DataFrame:
    """Weekly series of one campaign source, matched exactly."""
    return m.order_series(_t(spark, root, "shop_orders"), scope, "week", utm_source=utm_source)


def period_over_period_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.period_over_period(_t(spark, root, "shop_orders"), scope)


def customer_acquisition_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.customer_acquisition(_t(spark, root, "shop_orders"), scope)


def top_customers_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.top_customers(_t(spark, root, "shop_orders"), _t(spark, root, "shoppers"), scope)


def customer_type_split_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.customer_type_split(_t(spark, root, "shop_orders"), _t(spark, root, "shoppers"), scope)


def customer_lifetime_value_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.customer_lifetime_value(_t(spark, root, "shop_orders"), scope)


def monthly_retention_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.monthly_retention(_t(spark, root, "shop_orders"), scope)


def cohort_matrix_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.cohort_matrix(_t(spark, root, "shop_orders"), scope)


def new_vs_returning_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.new_vs_returning(_t(spark, root, "shop_orders"), scope)


def approx_monthly_customers_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.approx_monthly_customers(_t(spark, root, "shop_orders"), scope)


def order_value_quantiles_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.order_value_quantiles(_t(spark, root, "shop_orders"), scope)


def utm_performance_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.utm_performance(_t(spark, root, "shop_orders"), scope)


def coupon_performance_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.coupon_performance(_t(spark, root, "shop_orders"), _t(spark, root, "order_benefits"), scope)


def coupon_performance_deduped_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.coupon_performance(_t(spark, root, "shop_orders"), _t(spark, root, "order_benefits"), scope,
                                dedupe_revenue=True)


def promotion_performance_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.promotion_performance(_t(spark, root, "shop_orders"), _t(spark, root, "order_benefits"), scope)


def shipping_performance_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.shipping_performance(_t(spark, root, "shop_orders"), _t(spark, root, "order_shipments"), scope)


def shipping_estimate_by_carrier_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.shipping_estimate_by_carrier(_t(spark, root, "shop_orders"), _t(spark, root, "order_shipments"), scope)


def payment_performance_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.payment_performance(_t(spark, root, "shop_orders"), _t(spark, root, "order_payments"), scope)


def installment_breakdown_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.installment_breakdown(_t(spark, root, "shop_orders"), _t(spark, root, "order_payments"), scope)


def payment_status_breakdown_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.payment_status_breakdown(_t(spark, root, "shop_orders"), _t(spark, root, "order_payments"), scope)


def top_products_by_revenue_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.top_products(_t(spark, root, "shop_orders"), _t(spark, root, "order_lines"),
                          _t(spark, root, "catalog_skus"), _t(spark, root, "catalog_products"), scope, "revenue")


def top_products_by_quantity_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.top_products(_t(spark, root, "shop_orders"), _t(spark, root, "order_lines"),
                          _t(spark, root, "catalog_skus"), _t(spark, root, "catalog_products"), scope, "quantity")


def product_discount_summary_report(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    return m.product_discount_summary(_t(spark, root, "shop_orders"), _t(spark, root, "order_lines"), scope)
