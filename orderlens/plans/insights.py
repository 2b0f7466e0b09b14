"""Reports on customers, baskets, order histories and the health of the document feed.

Each job takes ``(spark, root)``. Those with a window report ``REPORT_SCOPE`` unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.text import blank_to_null
from orderlens.functions.times import local_date, month_start
from orderlens.operators import documents as docs
from orderlens.operators.scope import DEFAULT_ZONE, REPORT_SCOPE, Scope, filter_order_scope, prune_months
from orderlens.plans.metrics import DIRECT_TRAFFIC, NO_UTM_LABEL
from orderlens.sources.headers import read_order_headers
from orderlens.sources.tables import read_table


def _revenue() -> Column:
    return F.coalesce(F.sum("total_value"), F.lit(0)).cast("bigint").alias("revenue")


def quarantine_summary(spark: SparkSession, root: str, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Rejected landings per local day and reason, beside all landings of that day."""
    parsed = docs.parse_landings(read_table(spark, root, "order_feed"))
    landings = parsed.select("landing_id", "order_id", local_date("fetched_at", tz).alias("day"), "reason").dropDuplicates(["landing_id"])
    per_order = landings.groupBy("day", "reason", "order_id").agg(F.count(F.lit(1)).alias("n"))
    per_reason = per_order.groupBy("day", "reason").agg(
        F.sum("n").alias("rejected_landings"), F.count("order_id").alias("rejected_orders"))
    whole_day = F.sum("rejected_landings").over(Window.partitionBy("day"))  # one row per reason, and one for the valid
    return per_reason.withColumn("day_landings", whole_day).filter(F.col("reason").isNotNull())


def _fifth_cuts(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row with, per measure, the four values that part its rows into fifths.

    Exact at any size: rows are counted per value, values are ranked inside narrow ranges, and only
    the totals of those ranges (a few thousand) are ranked as a whole.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("bigint").alias("value")) for m, v in measures.items()]))
    counts = rows.select(pairs.alias("p")).groupBy("p.measure", "p.value").agg(F.count(F.lit(1)).alias("n"))
    reach = F.signum("value") * F.ceil(F.log(F.abs("value") + 1.0) * 50)
    counts = counts.withColumn("range", reach.cast("int"))
    ranges = counts.groupBy("measure", "range").agg(F.sum("n").alias("n"))
    lower = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("measure", "range", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("below"),
                           F.sum("n").over(Window.partitionBy("measure")).alias("total"))
    within = F.sum("n").over(Window.partitionBy("measure", "range").orderBy("value"))
    ranked = counts.withColumn("within", within).join(F.broadcast(ranges), ["measure", "range"])
    reached = 5 * (F.col("below") + F.col("within"))
    return ranked.agg(*[
        F.array(*[F.min(F.when((F.col("measure") == m) & (reached >= k * F.col("total")), F.col("value"))) for k in range(1, 5)]).alias(f"{m}_cuts")
        for m in measures])


def customer_rfm_scores(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """Customers of the window, scored 1 to 5 on recency, frequency and revenue; equal values score alike."""
    scoped = filter_order_scope(read_table(spark, root, "shop_orders"), scope).filter(F.col("customer_id").isNotNull())
    customers = scoped.groupBy("customer_id").agg(
        F.max("local_date").alias("last_order_date"), F.count(F.lit(1)).alias("orders"), _revenue())
    measures = {"recency": F.unix_date("last_order_date"), "frequency": F.col("orders"), "monetary": F.col("revenue")}
    scored = customers.crossJoin(F.broadcast(_fifth_cuts(customers, measures)))  # one row

    def score(name: str) -> Column:
        passed = F.filter(f"{name}_cuts", lambda cut: measures[name] > cut)
        return (F.size(passed) + 1).alias(f"{name}_score")

    return scored.select("customer_id", "last_order_date", "orders", "revenue", *[score(m) for m in measures])


def acquisition_source_value(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """What customers have bought in all, by campaign source and month of their first order.

    Of the scope, the channel, statuses and zone count, not its dates.
    """
    history = filter_order_scope(read_table(spark, root, "shop_orders"), scope, with_dates=False).filter(
        F.col("customer_id").isNotNull() & F.col("creation_ts").isNotNull())
    customers = history.groupBy("customer_id").agg(
        F.min(F.struct("creation_ts", "order_id", "utm_source", "local_date")).alias("first"),
        F.count(F.lit(1)).alias("orders"), F.sum("total_value").alias("total_value"))
    source = F.col("first.utm_source")
    direct = source.isNull() | source.isin("", NO_UTM_LABEL)
    return customers.groupBy(
        F.when(direct, F.lit(DIRECT_TRAFFIC)).otherwise(source).alias("source"),
        month_start(F.col("first.local_date")).alias("first_month"),
    ).agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") > 1).alias("repeat_customers"),
          F.sum("orders").alias("orders"), _revenue())


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods an order spent in each status, from its landed versions and its stored row.

    Landings of one version are reduced to one before the shuffle, so an order landed over and
    over costs no more than its distinct versions.
    """
    valid = docs.valid_landings(docs.parse_landings(read_table(spark, root, "order_feed")))
    landed = valid.select("order_id", F.col("version_ts").alias("at"), F.lit(True).alias("landed"), "fetched_at", "landing_id",
                          blank_to_null(F.col("doc.status")).alias("status"))
    stored = read_table(spark, root, "shop_orders").select(
        "order_id", F.date_trunc("millisecond", F.col("last_change_ts")).cast("timestamp_ntz").alias("at"), F.lit(False).alias("landed"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(None).cast("bigint").alias("landing_id"),
        blank_to_null(F.col("status")).alias("status"))
    versions = landed.unionByName(stored).filter(F.col("at").isNotNull()).groupBy("order_id", "at").agg(
        F.max(F.struct("landed", "fetched_at", "landing_id", "status")).alias("v")).select("order_id", "at", F.col("v.status").alias("status"))
    in_time = Window.partitionBy("order_id").orderBy("at")
    changed = (F.row_number().over(in_time) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(in_time))
    periods = versions.withColumn("changed", changed).filter("changed")
    return periods.select("order_id", "status", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"))


def product_affinity(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """SKUs bought together in the window, and how much more often than by chance (lift)."""
    orders = filter_order_scope(read_table(spark, root, "shop_orders"), scope).select("order_id")
    lines = prune_months(read_table(spark, root, "order_lines"), scope).filter(F.col("sku_id").isNotNull())
    baskets = lines.join(orders, "order_id", "left_semi").groupBy("order_id").agg(F.sort_array(F.collect_set("sku_id")).alias("skus"))
    single = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    firsts = baskets.select("skus", F.posexplode("skus").alias("at", "sku_a"))
    pairs = firsts.select("sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
    together = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))
    counted = (together.join(single.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a")
               .join(single.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
               .crossJoin(F.broadcast(baskets.agg(F.count(F.lit(1)).alias("baskets")))))  # one row
    lift = F.col("orders").cast("double") * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def sales_by_region(spark: SparkSession, root: str, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """Orders, customers, revenue and freight of the window per delivery state, as the kept documents name it.

    Only the state of a document is shuffled, not its body. Customers are first reduced to one row
    per state, so an account with very many orders is summed before the shuffle.
    """
    place = "shippingData STRUCT<address: STRUCT<state: STRING>>"
    body = F.col("body")
    state = F.nullif(F.upper(F.trim(F.from_json(body, place)["shippingData"]["address"]["state"])), F.lit(""))
    states = read_table(spark, root, "order_originals").select(
        "order_id", F.when(docs.is_json_object(body), state).alias("delivery_state")).filter(F.col("delivery_state").isNotNull())
    scoped = filter_order_scope(read_table(spark, root, "shop_orders"), scope).select(
        "order_id", "customer_id", "total_value", "shipping_value")
    customers = scoped.join(states, "order_id", "left").groupBy("delivery_state", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_value").alias("total_value"), F.sum("shipping_value").alias("freight"))
    return customers.groupBy("delivery_state").agg(
        F.sum("orders").alias("orders"), F.count("customer_id").alias("customers"), _revenue(),
        F.coalesce(F.sum("freight"), F.lit(0)).cast("bigint").alias("shipping_value"))


def audit_order_listing(spark: SparkSession, root: str) -> DataFrame:
    """Orders on which the service's listing and the stored orders disagree.

    ``missing``: listed, not stored. ``outdated``: stored in an older version than listed.
    ``unlisted``: stored, on no page, though its creation day (UTC) was listed. ``queued`` tells
    whether the load backlog holds the order.
    """
    pages = read_table(spark, root, "header_pages")
    listed = read_order_headers(pages).select("order_id", F.lit(True).alias("listed"), F.col("last_change_ts").alias("listed_change_ts"))
    stored = read_table(spark, root, "shop_orders").select(
        "order_id", F.lit(True).alias("stored"), F.to_date("creation_ts").alias("slice_day"),
        F.date_trunc("millisecond", "last_change_ts").cast("timestamp_ntz").alias("stored_change_ts"))
    days = pages.select("slice_day").distinct().withColumn("day_listed", F.lit(True))  # one row per calendar day
    both = listed.join(stored, "order_id", "full").join(F.broadcast(days), "slice_day", "left")
    older = F.col("listed_change_ts").isNotNull() & F.coalesce(F.col("stored_change_ts") < F.col("listed_change_ts"), F.lit(True))
    problem = (F.when(F.col("stored").isNull(), F.lit("missing"))
               .when(F.col("listed") & older, F.lit("outdated"))
               .when(F.col("listed").isNull() & F.col("day_listed"), F.lit("unlisted")))
    found = both.withColumn("problem", problem).filter(F.col("problem").isNotNull())
    queued = read_table(spark, root, "order_queue").select("order_id").distinct().withColumn("queued", F.lit(True))
    return found.join(queued, "order_id", "left").select(
        "order_id", "problem", "listed_change_ts", "stored_change_ts", F.coalesce("queued", F.lit(False)).alias("queued"))
