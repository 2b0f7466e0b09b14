"""Whole loads: loading twice changes nothing, and a restarted stream equals one batch load."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlens.operators import maintain
from orderlens.plans import jobs, loads, reference_sql
from orderlens.sources.schemas import STORED_TABLES
from orderlens.sources.tables import OrderTables, read_table
from orderlens.streaming import feeds
from tests.conftest import data_dir
from tests.oracle import run_sql, same_rows, sort_key

NOW = datetime(2027, 1, 1)


def run_load(spark, root, stored_root, run_dir):
    landings = loads.prepare_landings(spark, read_table(spark, root, "order_feed"), run_dir)
    result = loads.load_landings(spark, landings, OrderTables.read(spark, stored_root),
                                 read_table(spark, root, "profile_directory"), run_dir, NOW)
    return loads.load_outcomes(landings, result.chosen), result.root


def table_rows(spark, root, name):
    df = OrderTables.read(spark, root).as_dict()[name]
    return sorted((tuple(r) for r in df.drop("created_month").collect()), key=sort_key)


@pytest.fixture(scope="module")
def first_load(spark):
    root = data_dir("odd")
    run = tempfile.mkdtemp(prefix="load-1-")
    outcomes, tables = run_load(spark, root, root, f"{run}/r")
    return root, outcomes.collect(), tables


def test_outcomes_cover_every_landed_order(spark, first_load):
    root, outcomes, _ = first_load
    landed = {r.order_id for r in read_table(spark, root, "order_feed").select("order_id").distinct().collect()}
    assert {r.order_id for r in outcomes} == landed
    assert {r.outcome for r in outcomes} <= {"loaded", "stale", "rejected"}


def test_second_load_changes_nothing(spark, first_load):
    root, outcomes, tables = first_load
    run = tempfile.mkdtemp(prefix="load-2-")
    again, tables2 = run_load(spark, root, tables, f"{run}/r")
    loaded_first = {r.order_id for r in outcomes if r.outcome == "loaded"}
    assert {r.order_id for r in again.collect() if r.outcome == "loaded"} == loaded_first
    for name in STORED_TABLES:
        assert table_rows(spark, tables2, name) == table_rows(spark, tables, name), name


def test_loaded_orders_have_no_orphans(spark, first_load):
    _, _, tables = first_load
    t = OrderTables.read(spark, tables)
    for child in ("order_lines", "order_payments", "order_shipments", "order_benefits"):
        assert getattr(t, child).join(t.shop_orders, "order_id", "left_anti").count() == 0


def test_restarted_stream_equals_one_batch_load(spark, first_load):
    root, _, tables = first_load
    feed = read_table(spark, root, "order_feed")
    landing = tempfile.mkdtemp(prefix="landing-")
    # Split the feed into files by landing_id so the stream sees several micro-batches.
    # Later landings come first, so that older documents meet newer ones already stored.
    ranges = [(400, 10**12), (200, 400), (0, 200)]
    for i, (lo, hi) in enumerate(ranges):
        part = feed.filter((F.col("landing_id") >= lo) & (F.col("landing_id") < hi))
        part.coalesce(1).write.parquet(f"{landing}/tmp-{i}")
    store = loads.store_from_tables(spark, root, tempfile.mkdtemp(prefix="stream-"))
    days = tempfile.mkdtemp(prefix="days-")
    load = feeds.order_feed_loader(store, read_table(spark, root, "profile_directory"), NOW)

    def publish(i):
        src = f"{landing}/tmp-{i}"
        (name,) = [f for f in os.listdir(src) if f.endswith(".parquet")]
        os.rename(os.path.join(src, name), os.path.join(landing, f"order_feed-{i}.parquet"))

    def stream():
        return (spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1)
                .option("pathGlobFilter", "order_feed-*.parquet").parquet(landing))

    def run():
        feeds.run_available(stream(), load, f"{store.root}/checkpoint")
        feeds.update_daily_sales(spark, stream(), days)

    publish(0)
    publish(1)
    run()
    publish(2)
    run()
    assert (store.version().number, store.version().notes["batch"]) == (4, "2")
    for name in STORED_TABLES:
        streamed = sorted((tuple(r) for r in store.read(name).drop("created_month").collect()), key=sort_key)
        assert streamed == table_rows(spark, tables, name), name
    load(feed, 2)  # a replay of a published batch
    assert store.version().number == 4
    expected = run_sql(reference_sql("stream_daily_sales"), root)
    assert same_rows([tuple(r) for r in feeds.daily_sales(spark, days).collect()], expected)


def test_streamed_backlog_entries_can_be_settled(spark):
    added = jobs.stream_enqueue_headers(spark, data_dir("odd"))
    folder = added.inputFiles()[0].split("/order_queue.parquet/")[0]
    backlog = read_table(spark, folder, "order_queue")
    streamed = added.select("order_id").join(backlog, "order_id")
    assert streamed.count() == added.count() and backlog.count() == added.count() + read_table(spark, data_dir("odd"), "order_queue").count()
    outcomes, left = maintain.settle(backlog, maintain.pick_backlog(streamed.select(*backlog.columns), limit=None), streamed, NOW)
    assert outcomes.filter("outcome = 'loaded'").count() == added.count() == backlog.count() - left.count()
