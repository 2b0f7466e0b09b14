"""Load and maintenance jobs over a folder of stored tables and landed inputs.

Every function takes ``(spark, root)``: ``root`` holds the stored tables
(``shop_orders`` … ``catalog_skus``, ``order_queue``) and the landed inputs
(``order_feed``, ``header_pages``, ``profile_directory``). Jobs that write
never touch ``root``: they write a new run folder under the session's
shared folder (``spark.checkpoint.dir``) and return what they read back.

``now`` defaults to the as-of time of the standard run, so results are
reproducible; pass the real time for a live run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import customers as cu
from orderlens.operators import documents as docs
from orderlens.operators import maintain as mt
from orderlens.operators import normalize as nz
from orderlens.operators import quality as qa
from orderlens.plans import loads, runs
from orderlens.session import new_run_dir
from orderlens.sources import headers as hd
from orderlens.sources.schemas import ORDER_CHILDREN
from orderlens.sources.store import read_stored, write_tables
from orderlens.sources.tables import OrderTables, read_table

# As-of time of the standard runs (UTC).
AS_OF = datetime(2027, 1, 1)


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_feed")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return docs.parse_landings(docs.distinct_landings(_feed(spark, root)))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return docs.valid_landings(_parsed(spark, root))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return docs.latest_per_order(_valid(spark, root))


# --- Reading landed documents ---------------------------------------------------------

def parse_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landing: header fields, total and item count, or the parse error."""
    return docs.parse_report(_parsed(spark, root))


def quarantine_bad_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes rejected landings (with body and reason) to a quarantine table; returns them."""
    out = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    docs.quarantine(_parsed(spark, root)).write.parquet(out)
    return spark.read.parquet(out).select("landing_id", "order_id", "reason")


def latest_document_versions(spark: SparkSession, root: str) -> DataFrame:
    return docs.latest_versions(_valid(spark, root))


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    return docs.late_landings(_valid(spark, root))


def derive_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return nz.derive_order_totals(_parsed(spark, root))


def normalize_orders(spark: SparkSession, root: str) -> DataFrame:
    return nz.normalize_orders(_valid(spark, root))


def lookup_profile_email(spark: SparkSession, root: str) -> DataFrame:
    return cu.lookup_profile_email(_valid(spark, root), read_table(spark, root, "profile_directory"))


def resolve_customers(spark: SparkSession, root: str) -> DataFrame:
    buyers = cu.resolve_buyers(_latest(spark, root), read_table(spark, root, "shoppers"))
    return buyers.select("order_id", "customer_id", "is_corporate")


def normalize_addresses(spark: SparkSession, root: str) -> DataFrame:
    return nz.order_addresses(_latest(spark, root)).select(
        "order_id", "role", "city", "state", "postal_code", "geo_lat", "geo_lng")


def normalize_products(spark: SparkSession, root: str) -> DataFrame:
    return nz.products(_valid(spark, root)).select("product_id", "name", "brand")


def normalize_skus(spark: SparkSession, root: str) -> DataFrame:
    return nz.skus(_valid(spark, root)).select("sku_id", "product_id", "name", "ref_id", "ean")


def normalize_order_items(spark: SparkSession, root: str) -> DataFrame:
    return nz.order_lines(_latest(spark, root)).select(
        "order_id", "pos", "unique_item_id", "sku_id", "product_id", "quantity", "price",
        "selling_price", "total_discount", "is_gift")


def normalize_payments(spark: SparkSession, root: str) -> DataFrame:
    return nz.order_payments(_latest(spark, root)).select(
        "order_id", "transaction_pos", "pos", "payment_group", "payment_name", "installments", "value",
        "gateway", "card_bin", "card_last4")


def normalize_shipments(spark: SparkSession, root: str) -> DataFrame:
    return nz.order_shipments(_latest(spark, root)).select(
        "order_id", "pos", "delivery_channel", "carrier", "shipping_sla", "shipping_value",
        "shipping_estimate_ts", "is_delivered")


def normalize_promotions(spark: SparkSession, root: str) -> DataFrame:
    return nz.order_benefits(_latest(spark, root)).select(
        "order_id", "pos", "name", "type", "value", "is_cumulative", "coupon_code")


# --- Merges -------------------------------------------------------------------------

def merge_orders(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Upserts each order's newest landed version into the stored orders; writes the new table."""
    buyers = cu.resolve_buyers(_latest(spark, root), read_table(spark, root, "shoppers"))
    batch = nz.order_rows(buyers, "customer_id")
    merged = mt.merge_orders(read_table(spark, root, "shop_orders"), batch, now)
    out = f"{new_run_dir(spark, 'merge-orders')}/shop_orders"
    merged.write.parquet(out)
    return spark.read.parquet(out).select("order_id", "status", "last_change_ts", "customer_id", "from_batch")


def merge_customers(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Upserts document buyers into the stored customers, withholding clashing emails."""
    shoppers = read_table(spark, root, "shoppers")
    buyers = cu.resolve_buyers(_latest(spark, root), shoppers)
    run = new_run_dir(spark, "merge-customers")
    merged = loads.stage(spark, mt.merge_customers(shoppers, cu.customer_batch(buyers), now), f"{run}/merged")
    rows, clashes = cu.unique_emails(merged, shoppers)
    rows.write.parquet(f"{run}/shoppers")
    clashes.write.parquet(f"{run}/email_clashes")
    return spark.read.parquet(f"{run}/shoppers").select(
        "customer_id", "email", "first_name", "last_name", "is_corporate", "from_batch")


def merge_products(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    merged = mt.merge_products(read_table(spark, root, "catalog_products"), nz.products(_valid(spark, root)), now)
    out = f"{new_run_dir(spark, 'merge-products')}/catalog_products"
    merged.write.parquet(out)
    return spark.read.parquet(out).select("product_id", "name", "brand", "from_batch")


def merge_skus(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    merged = mt.merge_skus(read_table(spark, root, "catalog_skus"), nz.skus(_valid(spark, root)), now)
    out = f"{new_run_dir(spark, 'merge-skus')}/catalog_skus"
    merged.write.parquet(out)
    return spark.read.parquet(out).select("sku_id", "product_id", "name", "from_batch")


def replace_order_children(spark: SparkSession, root: str) -> DataFrame:
    """Swaps the child rows of every reloaded order; returns child counts per order."""
    stored = OrderTables.read(spark, root)
    run = new_run_dir(spark, "replace-children")
    chosen = loads.stage(spark, loads.choose_versions(_valid(spark, root), stored.shop_orders), f"{run}/chosen")
    reloaded_docs = chosen.filter(F.col("wins"))
    fresh = {"order_lines": nz.order_lines(reloaded_docs), "order_payments": nz.order_payments(reloaded_docs),
             "order_shipments": nz.order_shipments(reloaded_docs), "order_benefits": nz.order_benefits(reloaded_docs)}
    counts = stored.shop_orders.select("order_id").unionByName(reloaded_docs.select("order_id")).distinct()
    for name in ORDER_CHILDREN:
        table = mt.replace_children(getattr(stored, name), fresh[name], reloaded_docs.select("order_id"))
        table.write.parquet(f"{run}/{name}")
        per_order = spark.read.parquet(f"{run}/{name}").groupBy("order_id").agg(
            F.count(F.lit(1)).alias(_CHILD_COUNT[name]))
        counts = counts.join(per_order, "order_id", "left")
    return counts.select("order_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in _CHILD_COUNT.values()])


_CHILD_COUNT = {"order_lines": "lines", "order_payments": "payments", "order_shipments": "shipments",
                "order_benefits": "benefits"}


# --- Whole loads ----------------------------------------------------------------------

def ingest_order_documents(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Loads the whole landed feed into a new published version of the nine tables.

    Returns one outcome per landed order id: loaded, stale or rejected.
    """
    run = new_run_dir(spark, "ingest")
    with runs.recorded(spark, run, "feed") as settle:
        landings = loads.prepare_landings(spark, _feed(spark, root), run)
        result = loads.load_landings(spark, landings, OrderTables.read(spark, root),
                                     read_table(spark, root, "profile_directory"), run, now)
        outcomes = loads.stage(spark, loads.load_outcomes(landings, result.chosen), f"{run}/outcomes")
        settle(outcomes)
    return outcomes


def _ingest_mode(spark: SparkSession, root: str, mode: str, now: datetime, days: int) -> DataFrame:
    run = new_run_dir(spark, f"ingest-{mode}")
    with runs.recorded(spark, run, mode) as settle:
        stored = OrderTables.read(spark, root)
        headers = hd.read_order_headers(read_table(spark, root, "header_pages"))
        window = hd.ingest_window(headers, stored.shop_orders, mode, now, days).select("order_id", "creation_ts")
        # Whether an order is skipped is settled once, before the feed and the outcomes read it.
        stored_ids = stored.shop_orders.select("order_id", F.lit(mode != hd.RECENT).alias("_stored"))
        selected = loads.stage(spark, window.join(stored_ids, "order_id", "left").select(
            "order_id", "creation_ts", F.coalesce("_stored", F.lit(False)).alias("skip")), f"{run}/selected")
        to_load = selected.filter(~F.col("skip"))
        landings = loads.prepare_landings(
            spark, _feed(spark, root).join(to_load.select("order_id"), "order_id", "left_semi"), run)
        result = loads.load_landings(spark, landings, stored, read_table(spark, root, "profile_directory"),
                                     run, now, only=to_load)
        joined = selected.join(result.chosen.select("order_id", "wins"), "order_id", "left")
        outcome = (F.when(F.col("skip"), F.lit("skipped")).when(F.col("wins").isNull(), F.lit("missing"))
                   .when(F.col("wins"), F.lit(loads.LOADED)).otherwise(F.lit(loads.STALE)))
        outcomes = loads.stage(spark, joined.select("order_id", "creation_ts", outcome.alias("outcome")), f"{run}/outcomes")
        settle(outcomes)
    return outcomes


def ingest_orders_recent(spark: SparkSession, root: str, now: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Lists the last ``days`` of orders and loads them, reloading stored ones."""
    return _ingest_mode(spark, root, hd.RECENT, now, days)


def ingest_orders_rescan(spark: SparkSession, root: str, now: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Lists orders from the oldest stored one to now and loads those not stored."""
    return _ingest_mode(spark, root, hd.RESCAN, now, days)


def ingest_orders_backfill(spark: SparkSession, root: str, now: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Lists the ``days`` before the oldest stored order and loads those not stored."""
    return _ingest_mode(spark, root, hd.BACKFILL, now, days)


def reprocess_stored_orders(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Reloads every stored order from its newest valid landing; reports the success rate."""
    run = new_run_dir(spark, "reprocess")
    stored = OrderTables.read(spark, root)
    with runs.recorded(spark, run, "reprocess") as settle:
        feed = _feed(spark, root).join(stored.shop_orders.select("order_id"), "order_id", "left_semi")
        landings = loads.prepare_landings(spark, feed, run)
        result = loads.load_landings(spark, landings, stored, read_table(spark, root, "profile_directory"), run, now,
                                     only=stored.shop_orders.select("order_id"), force=True)
        tried = stored.shop_orders.select("order_id").join(result.chosen.select("order_id", "wins"), "order_id", "left")
        settle(tried.select("order_id", F.when(F.col("wins"), F.lit(loads.LOADED)).otherwise(F.lit("missing")).alias("outcome")))
    processed = result.chosen.select(F.count(F.lit(1)).alias("processed"))
    orders = stored.shop_orders.select(F.count(F.lit(1)).alias("orders"))
    report = orders.crossJoin(processed).select(
        "orders", "processed", (F.col("orders") - F.col("processed")).alias("errors"),
        F.when(F.col("orders") == 0, F.lit(0.0))
        .otherwise(F.round(F.col("processed") * 100.0 / F.col("orders"), 2)).alias("success_rate"))
    return loads.stage(spark, report, f"{run}/report")


# --- Listing and the backlog ----------------------------------------------------------

def read_order_headers(spark: SparkSession, root: str) -> DataFrame:
    return hd.read_order_headers(read_table(spark, root, "header_pages"))


def skip_existing_orders(spark: SparkSession, root: str) -> DataFrame:
    pages = hd.pages_per_order(read_table(spark, root, "header_pages"))
    return hd.skip_existing_orders(pages, read_table(spark, root, "shop_orders"))


def _window(spark: SparkSession, root: str, mode: str, now: datetime, days: int) -> DataFrame:
    headers = hd.read_order_headers(read_table(spark, root, "header_pages"))
    orders = read_table(spark, root, "shop_orders")
    selected = hd.ingest_window(headers, orders, mode, now, days)
    if mode != hd.RECENT:
        selected = hd.skip_existing_orders(selected, orders)
    return selected.select("order_id", "creation_ts")


def ingest_window_recent(spark: SparkSession, root: str, now: datetime = AS_OF, days: int = 30) -> DataFrame:
    return _window(spark, root, hd.RECENT, now, days)


def ingest_window_rescan(spark: SparkSession, root: str, now: datetime = AS_OF, days: int = 30) -> DataFrame:
    return _window(spark, root, hd.RESCAN, now, days)


def ingest_window_backfill(spark: SparkSession, root: str, now: datetime = AS_OF, days: int = 30) -> DataFrame:
    return _window(spark, root, hd.BACKFILL, now, days)


_BACKLOG_COLUMNS = ("order_id", "sequence", "status", "creation_ts", "last_change_ts", "processing_status",
                    "attempts")


def enqueue_orders(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Appends every listed id not yet in the backlog as pending; returns the added rows."""
    backlog = read_table(spark, root, "order_queue")
    headers = hd.read_order_headers(read_table(spark, root, "header_pages"), as_given=True)
    added = mt.new_backlog_rows(headers, backlog, now)
    run = new_run_dir(spark, "enqueue")
    added = loads.stage(spark, added, f"{run}/added")
    backlog.unionByName(added).write.parquet(f"{run}/order_queue")
    return added.select(*_BACKLOG_COLUMNS)


def purge_other_channels(spark: SparkSession, root: str, channel: str = "1") -> DataFrame:
    """Writes the five order tables without orders of other channels; counts deleted and kept rows."""
    stored = OrderTables.read(spark, root)
    children = {n: getattr(stored, n) for n in ORDER_CHILDREN}
    orders, kept_children = mt.purge_channel(stored.shop_orders, children, channel)
    run = new_run_dir(spark, "purge")
    kept = {"shop_orders": orders, **kept_children}
    write_tables(spark, kept, f"{run}/tables")
    before = {"shop_orders": stored.shop_orders, **children}
    rows = [
        before[n].agg(F.count(F.lit(1)).alias("total")).crossJoin(
            read_stored(spark, f"{run}/tables", n).agg(F.count(F.lit(1)).alias("kept")))
        .select(F.lit(n).alias("table_name"), (F.col("total") - F.col("kept")).alias("deleted"), "kept")
        for n in before
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def queue_order_headers(spark: SparkSession, root: str, now: datetime = AS_OF, days: int = 30,
                        channel: str = "1") -> DataFrame:
    """Purges other channels, then queues recent listed orders of the channel not yet queued."""
    stored = OrderTables.read(spark, root)
    children = {n: getattr(stored, n) for n in ORDER_CHILDREN}
    orders, kept_children = mt.purge_channel(stored.shop_orders, children, channel)
    run = new_run_dir(spark, "queue")
    write_tables(spark, {"shop_orders": orders, **kept_children}, f"{run}/tables")
    elements = hd.recent_channel_elements(read_table(spark, root, "header_pages"), channel, now, days)
    recent = hd.latest_headers(elements, as_given=True)
    backlog = read_table(spark, root, "order_queue")
    added = loads.stage(spark, mt.new_backlog_rows(recent, backlog, now), f"{run}/added")
    backlog.unionByName(added).write.parquet(f"{run}/order_queue")
    return added.select(*_BACKLOG_COLUMNS)


def _loadable_ids(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Ids among ``ids`` that have a valid landed document."""
    feed = _feed(spark, root).join(ids.select("order_id").distinct(), "order_id", "left_semi")
    valid = docs.valid_landings(docs.parse_landings(docs.distinct_landings(feed)))
    return valid.select("order_id").distinct()


def _settle(spark: SparkSession, root: str, include_failed: bool, now: datetime) -> DataFrame:
    backlog = read_table(spark, root, "order_queue")
    run = new_run_dir(spark, "settle")
    picked = loads.stage(spark, mt.pick_backlog(backlog, include_failed), f"{run}/picked")
    outcomes, updated = mt.settle(backlog, picked, _loadable_ids(spark, root, picked), now)
    outcomes = loads.stage(spark, outcomes, f"{run}/outcomes")
    updated.write.parquet(f"{run}/order_queue")
    return outcomes


def settle_backlog(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Tries the 50 oldest pending backlog entries."""
    return _settle(spark, root, False, now)


def settle_backlog_with_failed(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Tries the 50 oldest pending or failed entries that have attempts left."""
    return _settle(spark, root, True, now)


def process_order_queue(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Tries every eligible pending entry, loads the loadable ones and writes the new backlog.

    Batches of the oldest 50 repeated until none remain try every eligible
    pending row exactly once (a failure leaves the pending state), so one
    set-based pass over all of them gives the same backlog.
    """
    run = new_run_dir(spark, "process-queue")
    backlog = read_table(spark, root, "order_queue")
    with runs.recorded(spark, run, "queue") as settle:
        picked = loads.stage(spark, mt.pick_backlog(backlog, limit=None), f"{run}/picked")
        feed = _feed(spark, root).join(picked.select("order_id"), "order_id", "left_semi")
        landings = loads.prepare_landings(spark, feed, run)
        valid_ids = docs.valid_landings(landings).select("order_id").distinct()
        result = loads.load_landings(spark, landings, OrderTables.read(spark, root),
                                     read_table(spark, root, "profile_directory"), run, now, only=valid_ids)
        tried = picked.select("order_id").join(result.chosen.select("order_id", "wins"), "order_id", "left")
        outcome = F.when(F.col("wins"), F.lit(loads.LOADED)).when(~F.col("wins"), F.lit(loads.STALE)).otherwise(F.lit("missing"))
        settle(tried.select("order_id", outcome.alias("outcome")))
    _, updated = mt.settle(backlog, picked, valid_ids, now)
    after = loads.stage(spark, updated, f"{run}/order_queue")
    return after.select("order_id", "processing_status", "attempts", "last_error")


# --- Customers ------------------------------------------------------------------------

def export_masked_emails(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Writes the masked customers as a JSON export: rows, then a manifest with total and time.

    The rows are written by every task in parallel; only the one-row
    manifest (count and generation time) is a single file.
    """
    rows = cu.export_masked_emails(read_table(spark, root, "shoppers"))
    run = new_run_dir(spark, "masked-emails")
    rows = loads.stage(spark, rows, f"{run}/rows")
    rows.select(F.col("customer_id").alias("id"), F.col("masked_email").alias("maskedEmail"),
                F.col("candidate_email").alias("candidateEmail")).write.json(f"{run}/export/customers")
    rows.agg(F.count(F.lit(1)).alias("total"),
             F.lit(now).cast("timestamp_ntz").alias("generated_at")).write.json(f"{run}/export/manifest")
    return rows


def sync_masked_emails(spark: SparkSession, root: str) -> DataFrame:
    """Replaces masked emails with directory emails; writes shoppers and per-outcome counts."""
    outcomes, updated = cu.sync_masked_emails(read_table(spark, root, "shoppers"),
                                              read_table(spark, root, "profile_directory"))
    run = new_run_dir(spark, "sync-emails")
    outcomes = loads.stage(spark, outcomes, f"{run}/outcomes")
    updated.write.parquet(f"{run}/shoppers")
    outcomes.groupBy("outcome").count().write.parquet(f"{run}/counts")
    return outcomes


# --- Storage and quality --------------------------------------------------------------

WRITTEN_TABLES = ("shop_orders", *ORDER_CHILDREN, "shoppers", "catalog_products", "catalog_skus", "order_queue")


def write_order_tables(spark: SparkSession, root: str) -> DataFrame:
    """Writes the stored tables to a new root (orders and children by creation month); row counts read back."""
    tables = {n: read_table(spark, root, n) for n in WRITTEN_TABLES}
    return write_tables(spark, tables, f"{new_run_dir(spark, 'tables')}/tables", count_by_reading=True)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return qa.unique_key_violations({n: read_table(spark, root, n) for n in qa.UNIQUE_KEYS})


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    names = {n for (child, _, parent, _) in qa.FOREIGN_KEYS for n in (child, parent)}
    return qa.orphans({n: read_table(spark, root, n) for n in names})


# --- Streams --------------------------------------------------------------------------

def stream_order_feed(spark: SparkSession, root: str, now: datetime = AS_OF,
                      files_per_batch: int | None = None) -> DataFrame:
    """Loads the landed feed as a stream into versions of the stored tables.

    Returns the stored orders of the last version that have a valid landing.
    """
    from orderlens.streaming import feeds

    store = loads.store_from_tables(spark, root)
    loader = feeds.order_feed_loader(store, read_table(spark, root, "profile_directory"), now)
    feeds.run_available(feeds.stream_table(spark, root, "order_feed", files_per_batch), loader, f"{store.root}/checkpoint")
    # Copies of a landing name the same order, so only ids are shuffled here, not the documents.
    landed = docs.valid_landings(docs.parse_landings(_feed(spark, root))).select("order_id").distinct()
    return store.read("shop_orders").join(landed, "order_id", "left_semi").select("order_id", "status", "last_change_ts")


def stream_enqueue_headers(spark: SparkSession, root: str, now: datetime = AS_OF,
                           files_per_batch: int | None = None) -> DataFrame:
    """Feeds listing pages as a stream into a backlog table; returns every row the stream added.

    The run folder then holds ``order_queue``, from which backlog jobs take streamed entries too.
    """
    from orderlens.streaming import feeds

    run = new_run_dir(spark, "stream-headers")
    pages = feeds.stream_table(spark, root, "header_pages", files_per_batch)
    feeds.start_backlog(read_table(spark, root, "order_queue"), run)
    feeds.run_available(pages, feeds.header_enqueuer(spark, run, now), f"{run}/checkpoint")
    return feeds.added_rows(spark, run).select(
        "order_id", "sequence", "status", "processing_status", "attempts")


def stream_daily_sales(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keeps daily channel-1 orders and revenue of the landed feed current as a stream."""
    from orderlens.streaming import feeds

    run = new_run_dir(spark, "stream-daily")
    feeds.update_daily_sales(spark, feeds.stream_table(spark, root, "order_feed", files_per_batch), run)
    return feeds.daily_sales(spark, run)
