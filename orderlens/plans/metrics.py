"""Sales metrics of a report scope.

Each function takes stored-table DataFrames and a ``Scope`` and returns a small
result DataFrame. Patterns used throughout, because one customer (a
marketplace account) or the no-customer group can hold a large share of rows:

* aggregate to one row per key before any join, so a hot key is collapsed by
  the map-side partial aggregation instead of landing in one join task;
* count distinct orders in two steps (group by ``(key, order_id)``, then by
  ``key``) rather than a single ``count_distinct`` over a hot group;
* join dimensions only after a top-k has cut the rows to k.
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import ratio_half_up, ratio_truncated
from orderlens.functions.times import iso_date_text, local_date, month_start, week_start
from orderlens.operators.scope import Scope, filter_order_scope, month_spine, prune_months

DIRECT_TRAFFIC = "Direto"
NO_UTM_LABEL = "(none)"
NO_COUPON_LABEL = "(sem cupom)"
NO_PROMOTION_LABEL = "(sem promocao)"


def _sum0(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _asc_nulls_last(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def check_limit(limit: int | None, maximum: int) -> int | None:
    if limit is None:
        return None
    if not isinstance(limit, int) or limit < 0:
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")
    if limit > maximum:
        raise ValueError(f"limit must be at most {maximum}, got {limit}")
    return limit


# ---- one-row summaries ------------------------------------------------------------

def summarize(scoped: DataFrame) -> DataFrame:
    agg = scoped.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        _sum0("total_value").alias("total_revenue"),
        _sum0("items_value").alias("items_value"),
        _sum0("shipping_value").alias("shipping_value"),
        _sum0("discounts_value").alias("discounts_value"),
        _sum0("tax_value").alias("tax_value"),
    )
    return agg.select(
        "orders", "customers", "total_revenue",
        ratio_half_up(F.col("total_revenue"), F.col("orders")).alias("avg_order_value"),
        "items_value", "shipping_value", "discounts_value", "tax_value",
    )


def sales_summary(orders: DataFrame, scope: Scope) -> DataFrame:
    """Always one row: orders, customers, revenue, average order value, money parts."""
    return summarize(filter_order_scope(orders, scope))


def lifetime_sales_summary(orders: DataFrame, scope: Scope) -> DataFrame:
    """The summary over all history: the date predicate is left off."""
    return summarize(filter_order_scope(orders, scope, with_dates=False))


def sales_by_channel(orders: DataFrame, scope: Scope) -> DataFrame:
    scoped = filter_order_scope(orders, scope.without_channel())
    agg = scoped.groupBy("sales_channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        _sum0("total_value").alias("revenue"),
    )
    return agg.select(
        "sales_channel", "orders", "customers", "revenue",
        ratio_half_up(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
    )


# ---- series -----------------------------------------------------------------------

def _source_filter(df: DataFrame, utm_source: str | None) -> DataFrame:
    if utm_source is None:
        return df
    if utm_source == DIRECT_TRAFFIC:
        return df.filter(F.col("utm_source").isNull() | F.col("utm_source").isin("", NO_UTM_LABEL))
    return df.filter(F.col("utm_source") == F.lit(utm_source))


def order_series(orders: DataFrame, scope: Scope, grain: str = "day",
                 utm_source: str | None = None) -> DataFrame:
    """Orders and revenue per local day, Monday week or month; an unknown grain means day."""
    scoped = _source_filter(filter_order_scope(orders, scope), utm_source)
    d = F.col("local_date")
    bucket = {"week": week_start(d), "month": month_start(d)}.get(grain, d)
    agg = scoped.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"), _sum0("total_value").alias("revenue"))
    return agg.orderBy("bucket").select(iso_date_text(F.col("bucket")).alias("period"), "orders", "revenue")


def period_over_period(orders: DataFrame, scope: Scope) -> DataFrame:
    """Monthly orders and revenue beside the previous month and the same month a year before.

    One scan of the reported months and the year before them. Each month's totals then go to
    every month that shows them.
    """
    first = scope.start.replace(day=1)
    last = scope.end.replace(day=monthrange(scope.end.year, scope.end.month)[1])
    span = replace(scope, start=first.replace(year=first.year - 1), end=last)
    monthly = filter_order_scope(orders, span).groupBy(month_start(F.col("local_date")).alias("own")).agg(
        F.count(F.lit(1)).alias("n"), _sum0("total_value").alias("value"))
    shown = monthly.withColumn("after", F.explode(F.array(F.lit(0), F.lit(1), F.lit(12)))).groupBy(
        F.add_months("own", F.col("after")).alias("month")).agg(
        F.sum(F.when(F.col("after") == 0, F.col("n"))).alias("orders"),
        *[F.sum(F.when(F.col("after") == months, F.col("value"))).alias(name)
          for months, name in ((0, "revenue"), (1, "prev_month_revenue"), (12, "prev_year_revenue"))])
    return _per_month(orders.sparkSession, scope, shown, "orders", "revenue", "prev_month_revenue", "prev_year_revenue")


# ---- customers --------------------------------------------------------------------

def _customer_orders(orders: DataFrame, scope: Scope, with_dates: bool = True) -> DataFrame:
    return filter_order_scope(orders, scope, with_dates).filter(F.col("customer_id").isNotNull())


def customer_acquisition(orders: DataFrame, scope: Scope) -> DataFrame:
    """New: first-ever local date in the window. Returning: first date before it."""
    history = _customer_orders(orders, scope, with_dates=False).filter(F.col("creation_ts").isNotNull())
    first = history.groupBy("customer_id").agg(F.min("local_date").alias("first"))
    return first.agg(
        F.count_if(F.col("first").between(F.lit(scope.start), F.lit(scope.end))).alias("new_customers"),
        F.count_if(F.col("first") < F.lit(scope.start)).alias("returning_customers"),
    )


def top_customers(orders: DataFrame, shoppers: DataFrame, scope: Scope, limit: int | None = 20) -> DataFrame:
    limit = check_limit(limit, 100)
    per_customer = filter_order_scope(orders, scope).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), _sum0("total_value").alias("revenue"))
    ranked = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id").asc_nulls_last())
    if limit is not None:
        ranked = ranked.limit(limit)
    names = shoppers.select(
        "customer_id", "email",
        F.concat_ws(" ", F.nullif("first_name", F.lit("")), F.nullif("last_name", F.lit(""))).alias("name"))
    out = ranked.join(names, "customer_id", "left")
    return out.select(
        "customer_id", "email", F.coalesce("name", F.lit("")).alias("name"), "orders", "revenue",
    ).orderBy(F.col("revenue").desc(), F.col("customer_id").asc_nulls_last())


def customer_type_split(orders: DataFrame, shoppers: DataFrame, scope: Scope) -> DataFrame:
    """Two rows, pf (individual) and pj (corporate), zero-filled."""
    per_customer = _customer_orders(orders, scope).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), _sum0("total_value").alias("revenue"))
    typed = per_customer.join(shoppers.select("customer_id", "is_corporate"), "customer_id", "inner")
    by_type = typed.groupBy("is_corporate").agg(
        F.count(F.lit(1)).alias("total_customers"),
        _sum0("orders").alias("total_orders"),
        _sum0("revenue").alias("total_revenue"),
    )
    spine = orders.sparkSession.createDataFrame([("pf", False), ("pj", True)], "customer_type STRING, is_corporate BOOLEAN")
    out = F.broadcast(spine).join(by_type, "is_corporate", "left")
    c = {k: F.coalesce(k, F.lit(0)).cast("bigint") for k in ("total_customers", "total_orders", "total_revenue")}
    return out.select(
        "customer_type", c["total_customers"].alias("total_customers"),
        c["total_orders"].alias("total_orders"), c["total_revenue"].alias("total_revenue"),
        ratio_truncated(c["total_revenue"], c["total_orders"]).alias("avg_order_value"),
    ).orderBy("customer_type")


def customer_lifetime_value(orders: DataFrame, scope: Scope) -> DataFrame:
    history = _customer_orders(orders, scope, with_dates=False)
    agg = history.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _sum0("total_value").alias("revenue"),
        F.min("local_date").alias("first_order_date"),
        F.max("local_date").alias("last_order_date"),
    )
    return agg.select(
        "customer_id", "orders", "revenue", "first_order_date", "last_order_date",
        ratio_half_up(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
    )


def _per_month(spark: SparkSession, scope: Scope, monthly: DataFrame, *counts: str) -> DataFrame:
    """The counts of each month of the scope, 0 where there are none."""
    out = F.broadcast(month_spine(spark, scope)).join(monthly, "month", "left")
    return out.select("month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]).orderBy("month")


def _active_months(orders: DataFrame, scope: Scope) -> DataFrame:
    """Each customer's distinct ``months`` with scoped orders.

    The months are gathered before the shuffle, so a customer with a large share of all orders
    sends a few short lists.
    """
    return _customer_orders(orders, scope).groupBy("customer_id").agg(
        F.collect_set(month_start(F.col("local_date"))).alias("months"))


def monthly_retention(orders: DataFrame, scope: Scope) -> DataFrame:
    months = F.col("months")
    following = F.transform(months, lambda m: F.add_months(m, 1))
    seen = _active_months(orders, scope).select("months", F.explode(F.array_union(months, following)).alias("month"))
    now = F.array_contains(months, F.col("month"))
    before = F.array_contains(months, F.add_months("month", -1))
    per_month = seen.groupBy("month").agg(
        F.count_if(now).alias("customers"), F.count_if(before).alias("previous_customers"),
        F.count_if(now & before).alias("retained_customers"))
    return _per_month(orders.sparkSession, scope, per_month, "customers", "previous_customers", "retained_customers")


def cohort_matrix(orders: DataFrame, scope: Scope) -> DataFrame:
    """Sparse (cohort_month, order_month, customers); the cohort is the first month inside the window."""
    pairs = _active_months(orders, scope).select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("order_month"))
    return (pairs.groupBy("cohort_month", "order_month")
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("cohort_month", "order_month"))


def new_vs_returning(orders: DataFrame, scope: Scope) -> DataFrame:
    """Customers per month by whether their first order ever was in that month or before it."""
    history = _customer_orders(orders, scope, with_dates=False).filter(F.col("creation_ts").isNotNull())
    month = month_start(F.col("local_date"))
    per_customer = history.groupBy("customer_id").agg(
        F.min(month).alias("first_month"),
        F.collect_set(F.when(F.col("local_date").between(F.lit(scope.start), F.lit(scope.end)), month)).alias("months"))
    per_month = per_customer.select("first_month", F.explode("months").alias("month")).groupBy("month").agg(
        F.count_if(F.col("first_month") == F.col("month")).alias("new_customers"),
        F.count_if(F.col("first_month") < F.col("month")).alias("returning_customers"))
    return _per_month(orders.sparkSession, scope, per_month, "new_customers", "returning_customers")


def approx_monthly_customers(orders: DataFrame, scope: Scope, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per month; the sketch merges map-side."""
    per_month = _customer_orders(orders, scope).groupBy(month_start(F.col("local_date")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("estimate"))
    spine = month_spine(orders.sparkSession, scope)
    out = F.broadcast(spine).join(per_month, "month", "left")
    return out.select("month", F.coalesce("estimate", F.lit(0)).cast("double").alias("customers_estimate")).orderBy("month")


# ---- marketing --------------------------------------------------------------------

def utm_performance(orders: DataFrame, scope: Scope, limit: int | None = 200) -> DataFrame:
    """Grouped on the raw values; NULL is labelled '(none)' only after grouping."""
    limit = check_limit(limit, 500)
    keys = ("utm_source", "utm_medium", "utm_campaign")
    agg = filter_order_scope(orders, scope).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), _sum0("total_value").alias("revenue"))
    ranked = agg.orderBy(F.col("revenue").desc(), *_asc_nulls_last(*keys))
    if limit is not None:
        ranked = ranked.limit(limit)
    return ranked.select(*[F.coalesce(k, F.lit(NO_UTM_LABEL)).alias(k) for k in keys], "orders", "revenue")


def _order_benefit_pairs(orders: DataFrame, benefits: DataFrame, scope: Scope) -> DataFrame:
    """Each scoped order with each of its benefits, or once with none."""
    scoped = filter_order_scope(orders, scope).select("order_id", "total_value")
    b = prune_months(benefits, scope).select("order_id", "coupon_code", "name", "type", F.col("value").alias("benefit_value"))
    return scoped.join(b, "order_id", "left")


def coupon_performance(orders: DataFrame, benefits: DataFrame, scope: Scope, limit: int | None = 200,
                       dedupe_revenue: bool = False) -> DataFrame:
    """Orders and revenue per benefit coupon code; NULL shows as '(sem cupom)' after grouping.

    By default an order's total is added once per benefit row; ``dedupe_revenue``
    adds it once per code.
    """
    limit = check_limit(limit, 500)
    pairs = _order_benefit_pairs(orders, benefits, scope)
    per_order = pairs.groupBy("coupon_code", "order_id").agg(
        _sum0("total_value").alias("pair_revenue"), F.first("total_value").alias("order_total"))
    revenue = "order_total" if dedupe_revenue else "pair_revenue"
    agg = per_order.groupBy("coupon_code").agg(F.count(F.lit(1)).alias("orders"), _sum0(revenue).alias("revenue"))
    ranked = agg.orderBy(F.col("revenue").desc(), F.col("coupon_code").asc_nulls_last())
    if limit is not None:
        ranked = ranked.limit(limit)
    return ranked.select(F.coalesce("coupon_code", F.lit(NO_COUPON_LABEL)).alias("coupon_code"), "orders", "revenue")


def promotion_performance(orders: DataFrame, benefits: DataFrame, scope: Scope,
                          limit: int | None = 200) -> DataFrame:
    """Per (name, type); a NULL name is labelled '(sem promocao)' before grouping."""
    limit = check_limit(limit, 500)
    pairs = _order_benefit_pairs(orders, benefits, scope).withColumn(
        "promotion_name", F.coalesce("name", F.lit(NO_PROMOTION_LABEL)))
    per_order = pairs.groupBy("promotion_name", F.col("type").alias("promotion_type"), "order_id").agg(
        _sum0("total_value").alias("pair_revenue"), _sum0("benefit_value").alias("pair_discount"))
    agg = per_order.groupBy("promotion_name", "promotion_type").agg(
        F.count(F.lit(1)).alias("orders"), _sum0("pair_revenue").alias("revenue"),
        _sum0("pair_discount").alias("discount"))
    ranked = agg.orderBy(F.col("revenue").desc(), *_asc_nulls_last("promotion_name", "promotion_type"))
    if limit is not None:
        ranked = ranked.limit(limit)
    return ranked


# ---- logistics and payments ---------------------------------------------------------

def _scoped_children(child: DataFrame, orders: DataFrame, scope: Scope, *order_cols: str) -> DataFrame:
    scoped = filter_order_scope(orders, scope).select("order_id", *order_cols)
    how = "inner" if order_cols else "left_semi"
    return prune_months(child, scope).join(scoped, "order_id", how)


def shipping_performance(orders: DataFrame, shipments: DataFrame, scope: Scope, limit: int | None = 20) -> DataFrame:
    """By shipments; the order total is added once per shipment row."""
    limit = check_limit(limit, 100)
    keys = ("carrier", "delivery_channel", "shipping_sla")
    rows = _scoped_children(shipments, orders, scope, "total_value")
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipments"), _sum0("total_value").alias("revenue"),
        _sum0("shipping_value").alias("shipping_value"))
    ranked = agg.orderBy(F.col("shipments").desc(), *_asc_nulls_last(*keys))
    return ranked.limit(limit) if limit is not None else ranked


def shipping_estimate_by_carrier(orders: DataFrame, shipments: DataFrame, scope: Scope) -> DataFrame:
    """Promised business days from estimates such as '5bd' or '3d'."""
    rows = _scoped_children(shipments, orders, scope)
    days = F.when(F.col("shipping_estimate").rlike(r"^[0-9]+(bd|d)$"),
                  F.regexp_extract("shipping_estimate", r"^([0-9]+)", 1).try_cast("int"))
    return rows.withColumn("estimate_days", days).groupBy("carrier", "delivery_channel").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("estimate_days").alias("estimated"),
        F.avg("estimate_days").alias("avg_estimate_days"),
        F.max("estimate_days").alias("max_estimate_days"),
    )


def payment_performance(orders: DataFrame, payments: DataFrame, scope: Scope, limit: int | None = 20) -> DataFrame:
    """Revenue here is the sum of payment values, not order totals."""
    limit = check_limit(limit, 100)
    keys = ("payment_group", "payment_name")
    agg = _scoped_children(payments, orders, scope).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("payments"), _sum0("value").alias("revenue"))
    ranked = agg.orderBy(F.col("revenue").desc(), *_asc_nulls_last(*keys))
    return ranked.limit(limit) if limit is not None else ranked


def _payment_breakdown(orders: DataFrame, payments: DataFrame, scope: Scope, *keys: str) -> DataFrame:
    per_order = _scoped_children(payments, orders, scope).groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("n"), _sum0("value").alias("v"))
    return per_order.groupBy(*keys).agg(
        _sum0("n").alias("payments"), _sum0("v").alias("value"), F.count(F.lit(1)).alias("orders"))


def installment_breakdown(orders: DataFrame, payments: DataFrame, scope: Scope) -> DataFrame:
    return _payment_breakdown(orders, payments, scope, "payment_group", "installments")


def payment_status_breakdown(orders: DataFrame, payments: DataFrame, scope: Scope) -> DataFrame:
    return _payment_breakdown(orders, payments, scope, "status")


# ---- products -----------------------------------------------------------------------

def _line_revenue() -> Column:
    return F.coalesce("selling_price", "price", F.lit(0)) * F.col("quantity")


def top_products(orders: DataFrame, lines: DataFrame, skus: DataFrame, products: DataFrame, scope: Scope,
                 sort: str = "revenue", limit: int | None = 20) -> DataFrame:
    """Best-selling (sku_id, product_id) pairs by revenue then quantity, or the reverse."""
    limit = check_limit(limit, 100)
    agg = _scoped_children(lines, orders, scope).groupBy("sku_id", "product_id").agg(
        _sum0("quantity").alias("quantity"), _sum0(_line_revenue()).alias("revenue"))
    measures = ["revenue", "quantity"] if sort != "quantity" else ["quantity", "revenue"]
    order = [F.col(m).desc() for m in measures] + _asc_nulls_last("sku_id", "product_id")
    ranked = agg.orderBy(*order)
    if limit is not None:
        ranked = ranked.limit(limit)
    named = (ranked
             .join(skus.select("sku_id", F.col("name").alias("sku_name")), "sku_id", "left")
             .join(products.select("product_id", F.col("name").alias("product_name")), "product_id", "left"))
    return named.select("sku_id", "product_id", "sku_name", "product_name", "quantity", "revenue").orderBy(*order)


def product_discount_summary(orders: DataFrame, lines: DataFrame, scope: Scope) -> DataFrame:
    rows = _scoped_children(lines, orders, scope)
    return rows.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("quantity").alias("quantity"),
        _sum0(F.col("list_price") * F.col("quantity")).alias("list_value"),
        _sum0(_line_revenue()).alias("sold_value"),
        _sum0(F.col("total_discount") * F.col("quantity")).alias("discount_value"),
    )


# ---- distribution -------------------------------------------------------------------

def order_value_quantiles(orders: DataFrame, scope: Scope, quantiles=(0.5, 0.9, 0.99),
                          relative_error: float = 0.01) -> DataFrame:
    """Quantiles of order totals within a guaranteed relative error.

    A logarithmic histogram (as in DDSketch): each value falls in the bucket
    ``ceil(log_gamma |v|)`` and the bucket's midpoint is within
    ``relative_error`` of every value in it. The histogram is an ordinary
    grouped count, merged map-side; its size is bounded by the value range
    (under 4,500 buckets for any 64-bit value at 1%), so ranking the buckets in
    one window is cheap whatever the row count.
    """
    import math

    gamma = (1 + relative_error) / (1 - relative_error)
    log_gamma = math.log(gamma)
    v = F.col("total_value")
    scoped = filter_order_scope(orders, scope).filter(v.isNotNull()).select(v)
    sign = F.signum(v).cast("int")
    index = F.when(v == 0, F.lit(0)).otherwise(F.ceil(F.log(F.abs(v).cast("double")) / F.lit(log_gamma)).cast("int"))
    hist = scoped.groupBy(sign.alias("sign"), index.alias("idx")).agg(F.count(F.lit(1)).alias("n"))
    # Order buckets by value: negatives by descending index, then zero, then positives.
    order_key = F.col("sign") * F.col("idx") * 1000000 + F.col("sign")
    from pyspark.sql import Window

    w = Window.orderBy(order_key.asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select("sign", "idx", F.sum("n").over(w).alias("cum"), F.sum("n").over(Window.partitionBy()).alias("total"))
    mid = F.when(F.col("sign") == 0, F.lit(0.0)).otherwise(
        F.col("sign") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("idx")) / F.lit(gamma + 1))
    picks = []
    for q in quantiles:
        name = f"p{int(round(q * 100))}"
        picks.append(F.min_by(mid, F.when(F.col("cum") >= F.lit(q) * F.col("total"), order_key)).alias(name))
    return ranked.agg(*picks)
