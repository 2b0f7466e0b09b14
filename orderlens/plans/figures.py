"""Daily sales and customer figures kept current from what a load, purge or reload changed.

The figures lie in the table store beside the orders they come from, with the number of that
version. A refresh compares the orders of that version with those of the newest: only months
written since are read, and only days with a changed order are counted anew. A customer's first day
is looked up again only for customers of changed orders, over all history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import local_date
from orderlens.operators.scope import DEFAULT_ZONE
from orderlens.plans.jobs import AS_OF
from orderlens.plans.loads import stage, store_from_tables
from orderlens.plans.store_loads import load_feed
from orderlens.session import new_run_dir
from orderlens.sources.tables import read_table
from orderlens.sources.versions import TableStore, Version, in_months

FIGURES = "daily_figures"
COUNTS = ("orders", "revenue", "customers", "new_customers")


def counted_orders(orders: DataFrame, channel: str = "1", tz: str = DEFAULT_ZONE) -> DataFrame:
    """order_id, day, total and customer_id of the orders that count: one channel, with a creation time."""
    counted = orders.filter((F.col("sales_channel") == channel) & F.col("creation_ts").isNotNull())
    return counted.select("order_id", local_date("creation_ts", tz).alias("day"), F.col("total_value").alias("total"), "customer_id")


def changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of counted orders that only one side has; an order that changed is there twice."""
    sides = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    return sides.groupBy(*before.columns).agg(F.sum("side").alias("side")).filter("side != 0")


def first_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """customer_id and first day of the given customers."""
    return orders.join(customers, "customer_id", "left_semi").groupBy("customer_id").agg(F.min("day").alias("day"))


def refresh_figures(store: TableStore) -> Version:
    """Bring the daily figures up to the newest version of the orders; the first refresh counts all."""
    spark, now = store.spark, store.version()
    seen = store.version(int(now.notes["figures_of"])) if "figures_of" in now.notes else Version(0, {})
    months = now.rewritten(seen, "shop_orders")
    if not months and seen.number:
        return now
    before, after = (counted_orders(store.read("shop_orders", version)) for version in (seen, now))
    written = [counted_orders(store.read("shop_orders", version).filter(in_months(months))) for version in (seen, now)]
    run = new_run_dir(spark, "figures")
    changes = stage(spark, changed_orders(*written), f"{run}/changes")
    days = changes.select("day").distinct()

    # A local day can reach into the next UTC month, so its orders may lie in a month that nothing wrote.
    reach = F.array(F.date_format("day", "yyyy-MM"), F.date_format(F.date_add("day", 1), "yyyy-MM"), F.date_format(F.date_sub("day", 1), "yyyy-MM"))
    near = {row["month"] for row in days.select(F.explode(reach).alias("month")).distinct().collect()}
    current = counted_orders(store.read("shop_orders", now).filter(in_months(near))).join(F.broadcast(days), "day", "left_semi")
    recounted = current.groupBy("day").agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"),
                                           F.count_distinct("customer_id").alias("customers"))
    customers = changes.filter("customer_id is not null").select("customer_id").distinct()
    firsts = first_days(before, customers).withColumn("moved", F.lit(-1)).unionByName(first_days(after, customers).withColumn("moved", F.lit(1)))
    moved = firsts.groupBy("day").agg(F.sum("moved").alias("moved"))

    old = store.read(FIGURES, now)
    joined = old.join(days.withColumn("again", F.lit(True)), "day", "full").join(
        recounted.select("day", F.struct("orders", "revenue", "customers").alias("new")), "day", "left").join(moved, "day", "left")
    figures = joined.select("day", *[
        F.coalesce(F.when(F.col("again"), F.col(f"new.{name}")).otherwise(F.col(name)), F.lit(0)).cast("long").alias(name) for name in COUNTS[:3]],
        (F.coalesce("new_customers", F.lit(0)) + F.coalesce("moved", F.lit(0))).cast("long").alias("new_customers"))
    return store.publish(now, {FIGURES: figures}, notes={"figures_of": str(now.number)})


def refresh_daily_metrics(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Loads the landed feed and refreshes the figures; returns them with the days that moved."""
    store = store_from_tables(spark, root)
    first = refresh_figures(store)
    load_feed(store, read_table(spark, root, "order_feed"), read_table(spark, root, "profile_directory"), now)
    old = store.read(FIGURES, first).select("day", F.struct(*COUNTS).alias("old"))
    none = F.struct(*[F.lit(0).cast("long").alias(name) for name in COUNTS])
    return store.read(FIGURES, refresh_figures(store)).join(old, "day", "left").select(
        "day", *COUNTS, (F.struct(*COUNTS) != F.coalesce("old", none)).alias("changed"))
