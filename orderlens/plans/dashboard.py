"""Every dashboard metric of one scope in one run, over shared scans of the stored tables.

The wide tables are scanned once each: orders projected to the columns the
metrics use, child tables projected and reduced to the orders of the
report's UTC window (any channel, so the channel-free breakdown is still
covered). Those slim copies are written to the run folder and every metric
reads them, so the Parquet scans and their decoding are paid once, not once
per metric. The result is one tidy table: metric, the group it describes
(as JSON) and one row per measure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderlens.operators.scope import REPORT_SCOPE, Scope
from orderlens.plans import metrics as m
from orderlens.plans.loads import stage
from orderlens.session import new_run_dir
from orderlens.sources.tables import read_table

_ORDER_COLUMNS = ("order_id", "status", "creation_ts", "total_value", "items_value", "shipping_value",
                  "discounts_value", "tax_value", "sales_channel", "utm_source", "utm_medium", "utm_campaign",
                  "customer_id")


def shared_inputs(spark: SparkSession, root: str, scope: Scope, run_dir: str) -> dict[str, DataFrame]:
    """Slim copies of the stored tables that all metrics of ``scope`` read."""
    orders = stage(spark, read_table(spark, root, "shop_orders").select(*_ORDER_COLUMNS), f"{run_dir}/orders")
    lo, hi = scope.utc_superset()
    window_ids = orders.filter((F.col("creation_ts") >= F.lit(lo).cast("timestamp_ntz"))
                               & (F.col("creation_ts") < F.lit(hi).cast("timestamp_ntz"))).select("order_id")
    out = {"orders": orders, "shoppers": read_table(spark, root, "shoppers"),
           "skus": read_table(spark, root, "catalog_skus"), "products": read_table(spark, root, "catalog_products")}
    for name in ("order_lines", "order_payments", "order_shipments", "order_benefits"):
        child = read_table(spark, root, name).join(window_ids, "order_id", "left_semi")
        out[name] = stage(spark, child, f"{run_dir}/{name}")
    return out


def dashboard_metrics(t: dict[str, DataFrame], scope: Scope) -> dict[str, DataFrame]:
    o = t["orders"]
    return {
        "sales_summary": m.sales_summary(o, scope),
        "order_series_day": m.order_series(o, scope, "day"),
        "order_series_week": m.order_series(o, scope, "week"),
        "order_series_month": m.order_series(o, scope, "month"),
        "sales_by_channel": m.sales_by_channel(o, scope),
        "period_over_period": m.period_over_period(o, scope),
        "customer_acquisition": m.customer_acquisition(o, scope),
        "top_customers": m.top_customers(o, t["shoppers"], scope),
        "customer_type_split": m.customer_type_split(o, t["shoppers"], scope),
        "monthly_retention": m.monthly_retention(o, scope),
        "cohort_matrix": m.cohort_matrix(o, scope),
        "new_vs_returning": m.new_vs_returning(o, scope),
        "utm_performance": m.utm_performance(o, scope),
        "coupon_performance": m.coupon_performance(o, t["order_benefits"], scope),
        "promotion_performance": m.promotion_performance(o, t["order_benefits"], scope),
        "shipping_performance": m.shipping_performance(o, t["order_shipments"], scope),
        "payment_performance": m.payment_performance(o, t["order_payments"], scope),
        "top_products_by_revenue": m.top_products(o, t["order_lines"], t["skus"], t["products"], scope, "revenue"),
        "top_products_by_quantity": m.top_products(o, t["order_lines"], t["skus"], t["products"], scope,
                                                   "quantity"),
    }


def tidy(metric: str, df: DataFrame) -> DataFrame:
    """One row per (position, measure): whole-number columns are measures, the rest describe the group.

    ``position`` numbers the metric's rows in their order. It also tells apart groups that read
    alike, such as a missing campaign and one named "(none)". A metric has few rows (days, months
    or a top list), so numbering them in one task is cheap.
    """
    measures = [f.name for f in df.schema.fields if isinstance(f.dataType, IntegralType)]
    keys = [c for c in df.columns if c not in measures]
    group = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in keys])) if keys else F.lit("{}")
    placed = df.withColumn("_place", F.monotonically_increasing_id())
    position = F.row_number().over(Window.orderBy("_place"))
    cast = placed.select(position.alias("position"), group.alias("group"), *[F.col(c).cast("bigint").alias(c) for c in measures])
    long = cast.unpivot(["position", "group"], measures, "measure", "value")
    return long.select(F.lit(metric).alias("metric"), "position", "group", "measure", "value")


def dashboard_snapshot(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """All dashboard metrics of ``scope`` as one tidy table (metric, position, group, measure, value)."""
    inputs = shared_inputs(spark, root, scope, new_run_dir(spark, "dashboard"))
    parts = [tidy(name, df) for name, df in dashboard_metrics(inputs, scope).items()]
    return reduce(DataFrame.unionByName, parts)
