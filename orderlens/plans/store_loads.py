"""Loads that continue from the tables the last load published.

The store (``orderlens.sources.versions``) knows its newest version, so a load needs only the
store's folder. Each load leaves its run in a folder of its own, like every other load.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.maintain import purge_channel
from orderlens.plans import loads, runs
from orderlens.plans.jobs import AS_OF
from orderlens.session import new_run_dir
from orderlens.sources.files import exists
from orderlens.sources.headers import created_between, date_bounds, read_order_headers
from orderlens.sources.live import fetch_documents, read_live_pages
from orderlens.sources.tables import read_table, table_path
from orderlens.sources.versions import BY_MONTH, DOCUMENTS, TableStore, Version, in_months


def load_feed(store: TableStore, feed: DataFrame, profiles: DataFrame | None, now: datetime) -> tuple[Version, DataFrame]:
    """Load landed documents into the store: its new version, and the outcome of each order."""
    run = new_run_dir(store.spark, "store-load")
    with runs.recorded(store.spark, run, "feed") as settle:
        landings = loads.prepare_landings(store.spark, feed, run, DOCUMENTS in store.version().folders)
        version, chosen = loads.load_into_store(store, landings, profiles, run, now)
        outcomes = loads.stage(store.spark, loads.load_outcomes(landings, chosen), f"{run}/outcomes")
        settle(outcomes)
    return version, outcomes


def purge_store(store: TableStore, channel: str = "1") -> Version:
    """Delete the orders of other channels and their rows; months without any stay as they are."""
    before = store.version()
    orders = store.read("shop_orders", before)
    leaving = orders.filter(~F.coalesce(F.col("sales_channel") == channel, F.lit(False)))
    months = {row["created_month"] for row in leaving.select("created_month").distinct().collect()}
    if not months:
        return before
    rows = {name: store.read(name, before).filter(in_months(months)) for name in BY_MONTH if name != "shop_orders"}
    kept, children = purge_channel(orders.filter(in_months(months)), rows, channel)
    return store.publish(before, {"shop_orders": kept, **children}, months)


def landed(spark: SparkSession, name: str, make: Callable[[], DataFrame], run: str, earlier: str | None) -> DataFrame:
    """A table fetched into ``run``, or the one that an earlier run finished fetching."""
    if earlier and exists(spark, f"{table_path(earlier, name)}/_SUCCESS"):
        return spark.read.parquet(table_path(earlier, name))
    return loads.stage(spark, make(), table_path(run, name))


def ingest_range(store: TableStore, listing: str, documents: str, profiles: DataFrame | None, now: datetime,
                 start: date | None = None, end: date | None = None, channel: str | None = None,
                 earlier: str | None = None) -> DataFrame:
    """Lists the orders created from ``start`` to ``end``, fetches their documents and loads them.

    ``listing`` and ``documents`` are transports (see ``orderlens.sources.live``). Pages and
    documents land in the run's folder as ``header_pages`` and ``order_feed`` before anything reads
    them; documents that could not be fetched land without a body and leave their order as it was.
    A run that stopped can be finished: ``earlier``, its folder, supplies what it had landed.

    Returns each listed order's outcome (loaded, stale or missing) and its total in the store.
    """
    spark = store.spark
    start, end = date_bounds(start, end, now.date())
    run = new_run_dir(spark, "ingest-range")
    with runs.recorded(spark, run, "range") as settle:
        pages = landed(spark, "header_pages", lambda: read_live_pages(spark, start, end, listing, channel), run, earlier)
        headers = created_between(read_order_headers(pages), start, end).select("order_id")
        fetched = landed(spark, "order_feed", lambda: fetch_documents(headers, documents), run, earlier)
        landings = loads.prepare_landings(spark, fetched.filter(F.col("body").isNotNull()), run, DOCUMENTS in store.version().folders)
        version, chosen = loads.load_into_store(store, landings, profiles, run, now)
        outcome = F.when(F.col("wins"), F.lit(loads.LOADED)).when(~F.col("wins"), F.lit(loads.STALE)).otherwise(F.lit("missing"))
        totals = store.read("shop_orders", version).select("order_id", "total_value")
        outcomes = loads.stage(spark, headers.join(chosen.select("order_id", "wins"), "order_id", "left").join(
            totals, "order_id", "left").select("order_id", outcome.alias("outcome"), "total_value"), f"{run}/outcomes")
        settle(outcomes)
    return outcomes


def scheduled_feed_loads(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Loads the landed feed month by month of its fetch time, each into what the month before left.

    Returns per month how its orders ended and how many orders are stored after it.
    """
    store = loads.store_from_tables(spark, root)
    feed, profiles = read_table(spark, root, "order_feed"), read_table(spark, root, "profile_directory")
    month = F.trunc("fetched_at", "month")
    report = []
    for (first,) in feed.select(month).distinct().orderBy(month).collect():
        version, outcomes = load_feed(store, feed.filter(month.eqNullSafe(F.lit(first))), profiles, now)
        counts = {row["outcome"]: row["count"] for row in outcomes.groupBy("outcome").count().collect()}
        stored = store.read("shop_orders", version).count()
        report.append((first, *[counts.get(name, 0) for name in (loads.LOADED, loads.STALE, loads.REJECTED)], stored))
    return spark.createDataFrame(report, "run_month DATE, loaded BIGINT, stale BIGINT, rejected BIGINT, stored_orders BIGINT")


def load_single_day(spark: SparkSession, root: str, day: date = date(2026, 12, 10), now: datetime = AS_OF) -> DataFrame:
    """Loads one day's landings (UTC); returns per creation month its orders and whether it was written."""
    store = loads.store_from_tables(spark, root)
    before = store.version()
    start = datetime.combine(day, datetime.min.time())
    fetched = F.col("fetched_at")
    feed = read_table(spark, root, "order_feed").filter((fetched >= F.lit(start)) & (fetched < F.lit(start + timedelta(days=1))))
    after, outcomes = load_feed(store, feed, read_table(spark, root, "profile_directory"), now)
    loaded = outcomes.filter(F.col("outcome") == loads.LOADED).select("order_id", F.lit(True).alias("loaded"))
    orders = store.read("shop_orders", after).select("order_id", "created_month").join(loaded, "order_id", "left")
    counts = orders.groupBy("created_month").agg(F.count(F.lit(1)).alias("orders"), F.count("loaded").alias("loaded"))
    months = after.rewritten(before, "shop_orders")
    written = spark.createDataFrame([(month, True) for month in months], "written_month STRING, rewritten BOOLEAN")
    joined = counts.join(written, F.col("created_month").eqNullSafe(F.col("written_month")), "full")
    return joined.select(
        F.to_date(F.coalesce("created_month", "written_month"), "yyyy-MM").alias("created_month"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("orders", "loaded")],
        F.coalesce("rewritten", F.lit(False)).alias("rewritten"))
