"""The load: landed documents in, nine stored tables out, published as one new version.

Stages, each cut from the previous one by a table written to the run folder
(so a lost executor recomputes one stage, never the whole lineage):

1. ``landings``: each distinct landing parsed once against the declared
   document schema, with its version and rejection reason. The body is kept
   only for rejected landings, which also go to ``quarantine``.
2. ``chosen``: each order's newest valid landing, with whether it beats the
   stored row (``wins``). Only winners are loaded; stale versions change
   nothing, links and children included.
3. The nine tables, derived from ``chosen`` and the stored tables, written
   under ``tables/`` and published by their manifest.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import iso_to_utc_ms
from orderlens.operators import customers as cu
from orderlens.operators import documents as docs
from orderlens.operators import maintain as mt
from orderlens.operators import normalize as nz
from orderlens.operators.originals import kept_documents
from orderlens.session import new_run_dir
from orderlens.sources.schemas import schema_of
from orderlens.sources.store import write_tables
from orderlens.sources.tables import OrderTables
from orderlens.sources.versions import BY_MONTH, DOCUMENTS, TableStore, Version, in_months, with_months

LOADED = "loaded"
STALE = "stale"
REJECTED = "rejected"


def stage(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write an intermediate result once and continue from the written copy."""
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def prepare_landings(spark: SparkSession, feed: DataFrame, run_dir: str, keep_bodies: bool = False) -> DataFrame:
    """Parse every distinct landing once; writes ``landings`` and ``quarantine``.

    The body stays with rejected landings, and with all if ``keep_bodies``.
    """
    parsed = docs.parse_landings(docs.distinct_landings(feed))
    kept = parsed.select("landing_id", "order_id", "fetched_at", "version_ts", "reason", "doc",
                         F.when(F.col("reason").isNotNull() | F.lit(keep_bodies), F.col("body")).alias("body"))
    landings = stage(spark, kept, f"{run_dir}/landings")
    docs.quarantine(landings).write.mode("errorifexists").parquet(f"{run_dir}/quarantine")
    return landings


def created_month_of_document() -> F.Column:
    """UTC creation month of a parsed document, as the stored tables partition it."""
    return F.date_format(iso_to_utc_ms(F.col("doc.creationDate")), "yyyy-MM")


def version_key() -> F.Column:
    """Full version order of a landing: lastChange (missing lowest), fetched_at, landing_id."""
    return F.struct(F.col("version_ts").isNotNull().alias("has_version"), "version_ts", "fetched_at", "landing_id")


def choose_versions(valid: DataFrame, stored_orders: DataFrame, force: bool = False,
                    known: DataFrame | None = None) -> DataFrame:
    """Each order's newest valid landing and whether it replaces the stored order.

    Against a stored row only ``last_change_ts`` is known, and the landing
    wins unless the stored one is strictly newer. ``known`` (``order_id``,
    ``version``) holds full version keys of landings loaded earlier, such as
    by previous micro-batches; for those orders the landing must be strictly
    newer in the full order. ``force`` reloads every chosen landing.
    """
    latest = docs.latest_per_order(valid)
    stored = stored_orders.select("order_id", F.col("last_change_ts").alias("stored_version"),
                                  F.lit(True).alias("is_stored"))
    joined = latest.join(stored, "order_id", "left")
    s, b = F.col("stored_version"), F.col("version_ts")
    wins = F.col("is_stored").isNull() | s.isNull() | (b.isNotNull() & (b >= s))
    if known is not None:
        joined = joined.join(known.select("order_id", F.col("version").alias("_known")), "order_id", "left")
        wins = F.when(F.col("_known").isNotNull(), version_key() > F.col("_known")).otherwise(wins)
    if force:
        wins = F.lit(True)
    cols = [c for c in joined.columns if c not in ("stored_version", "is_stored", "_known")]
    return joined.select(*cols, wins.alias("wins"))


@dataclass
class Series:
    """Loads that together give the tables that one load of all their landings would give.

    ``before`` holds the tables before the first of them. The others hold what the loads so far took
    from their landings: each loaded order's version and buyer, and the latest values of each
    product and SKU. Customers and the catalog are always merged from these into ``before``, so
    neither the order of the loads nor a superseded document leaves a trace.
    """

    before: OrderTables
    orders: DataFrame | None = None
    products: DataFrame | None = None
    skus: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, before: OrderTables, run_dir: str | None) -> "Series":
        """As the load in ``run_dir`` left it; None starts a new one."""
        if run_dir is None:
            return cls(before)
        return cls(before, *(spark.read.parquet(f"{run_dir}/series/{name}") for name in ("orders", "products", "skus")))

    def extended(self, valid: DataFrame, chosen: DataFrame) -> "Series":
        """With the landings of one more load."""
        taken = chosen.filter(F.col("wins")).select(
            "order_id", version_key().alias("version"), "version_ts", "fetched_at", "landing_id", "customer_id",
            "is_corporate", F.struct(F.col("doc.clientProfileData").alias("clientProfileData")).alias("doc"))
        if self.orders is not None:
            taken = self.orders.join(taken.select("order_id"), "order_id", "left_anti").unionByName(taken)
        return Series(self.before, taken, nz.product_versions(valid, self.products), nz.sku_versions(valid, self.skus))

    def written(self, spark: SparkSession, run_dir: str) -> "Series":
        for name in ("orders", "products", "skus"):
            getattr(self, name).write.mode("errorifexists").parquet(f"{run_dir}/series/{name}")
        return Series.read(spark, self.before, run_dir)


@dataclass
class LoadResult:
    root: str
    tables: dict[str, DataFrame]
    chosen: DataFrame
    clashes: DataFrame


def build_tables(spark: SparkSession, chosen: DataFrame, stored: OrderTables, series: Series,
                 profiles: DataFrame | None, loaded_at: datetime,
                 run_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The nine new tables (lazy) and the customers whose email was withheld.

    ``chosen`` carries each order's chosen document, ``wins`` and its
    resolved ``customer_id`` (see ``choose_versions``, ``resolve_buyers``).
    ``series`` includes this load.
    """
    before = series.before
    reloaded_docs = chosen.filter(F.col("wins"))
    reloaded = reloaded_docs.select("order_id")
    batch_orders = nz.order_rows(reloaded_docs, "customer_id")
    sticky = ("customer_id",)
    if stored is not before:  # a missing link keeps the one from before the series, not a superseded one
        links = before.shop_orders.select("order_id", F.col("customer_id").alias("_link"))
        batch_orders = batch_orders.join(links, "order_id", "left").withColumn(
            "customer_id", F.coalesce("customer_id", "_link")).drop("_link")
        sticky = ()
    shop_orders = mt.upsert(stored.shop_orders, batch_orders, "order_id", "shop_orders", loaded_at,
                            batch_wins=F.lit(True), sticky=sticky).drop("from_batch")
    # Losing versions were filtered out above, so every batch row here wins.

    fresh = {
        "order_lines": nz.order_lines(reloaded_docs),
        "order_payments": nz.order_payments(reloaded_docs),
        "order_shipments": nz.order_shipments(reloaded_docs),
        "order_benefits": nz.order_benefits(reloaded_docs),
        "addresses": nz.order_addresses(reloaded_docs).withColumn("created_at", F.lit(loaded_at).cast("timestamp_ntz")),
    }
    # Stored child rows of a published version carry their order's month;
    # new rows take it from their document, a join of batch size only.
    months = reloaded_docs.select("order_id", created_month_of_document().alias("created_month"))
    children = {}
    for name, rows in fresh.items():
        old = getattr(stored, name)
        new = rows.join(months, "order_id", "left") if "created_month" in old.columns else rows
        children[name] = mt.replace_children(old, new, reloaded)

    merged_customers = mt.merge_customers(before.shoppers, cu.customer_batch(series.orders, profiles), loaded_at)
    # Written once: the email check reads the merged rows more than once.
    merged_customers = stage(spark, merged_customers, f"{run_dir}/merged_customers")
    touched = merged_customers.filter(F.col("from_batch")).select("email")
    shoppers, clashes = cu.unique_emails(merged_customers.drop("from_batch"), before.shoppers, touched)

    # A merge reads its batch several times, and these come from every landed item.
    products = stage(spark, nz.product_rows(series.products), f"{run_dir}/products")
    skus = stage(spark, nz.sku_rows(series.skus), f"{run_dir}/skus")
    catalog_products = mt.merge_products(before.catalog_products, products, loaded_at).drop("from_batch")
    catalog_skus = mt.merge_skus(before.catalog_skus, skus, loaded_at).drop("from_batch")

    tables = {"shop_orders": shop_orders, **children, "shoppers": shoppers,
              "catalog_products": catalog_products, "catalog_skus": catalog_skus}
    def columns(name: str, df: DataFrame) -> list[str]:
        cols = [f.name for f in schema_of(name).fields]
        return cols + (["created_month"] if name in children and "created_month" in df.columns else [])

    return {n: df.select(*columns(n, df)) for n, df in tables.items()}, clashes


def load_landings(spark: SparkSession, landings: DataFrame, stored: OrderTables, profiles: DataFrame | None,
                  run_dir: str, loaded_at: datetime, only: DataFrame | None = None,
                  force: bool = False) -> LoadResult:
    """Load parsed landings into new tables under ``run_dir/tables``.

    ``only`` (a frame of ``order_id``) restricts the load to those orders.
    """
    valid = docs.valid_landings(landings)
    if only is not None:
        valid = valid.join(only.select("order_id").distinct(), "order_id", "left_semi")
    chosen = stage(spark, cu.resolve_buyers(choose_versions(valid, stored.shop_orders, force), stored.shoppers), f"{run_dir}/chosen")
    series = Series(stored).extended(valid, chosen)
    tables, clashes = build_tables(spark, chosen, stored, series, profiles, loaded_at, run_dir)
    root = f"{run_dir}/tables"
    write_tables(spark, tables, root)
    clashes.write.mode("errorifexists").parquet(f"{run_dir}/email_clashes")
    return LoadResult(root=root, tables=tables, chosen=chosen,
                      clashes=spark.read.parquet(f"{run_dir}/email_clashes"))


def store_from_tables(spark: SparkSession, root: str, folder: str | None = None) -> TableStore:
    """A new store whose first version holds the stored tables of ``root``."""
    store = TableStore(spark, folder or f"{new_run_dir(spark, 'store')}/tables")
    store.publish(store.version(), with_months(OrderTables.read(spark, root)))
    return store


def changed_months(winners: DataFrame, stored_orders: DataFrame) -> set[str | None]:
    """Months that loaded orders leave or enter; None stands for orders without a creation time."""
    entered = winners.select(created_month_of_document().alias("created_month"))
    left = stored_orders.join(winners.select("order_id"), "order_id", "left_semi").select("created_month")
    return {row["created_month"] for row in entered.unionByName(left).distinct().collect()}


def load_into_store(store: TableStore, landings: DataFrame, profiles: DataFrame | None, run_dir: str,
                    loaded_at: datetime, only: DataFrame | None = None, force: bool = False,
                    series: Series | None = None, notes: dict[str, str] | None = None) -> tuple[Version, DataFrame]:
    """Load parsed landings into the newest version of a store and publish the next one.

    Only the months of loaded orders are read whole and written; of all others only the order ids
    and versions are read. ``series`` makes the load continue earlier ones and leaves its own part in
    ``run_dir/series``; ``notes`` go into the new version. Returns that version and each order's chosen landing.
    """
    spark, before = store.spark, store.version()
    stored = store.tables(before)
    valid = docs.valid_landings(landings)
    if only is not None:
        valid = valid.join(only.select("order_id").distinct(), "order_id", "left_semi")
    so_far = series or Series(stored)
    versions = choose_versions(valid, stored.shop_orders, force, so_far.orders)
    chosen = stage(spark, cu.resolve_buyers(versions, so_far.before.shoppers), f"{run_dir}/chosen")
    months = changed_months(chosen.filter("wins"), stored.shop_orders)
    touched = stored.replace(**{name: getattr(stored, name).filter(in_months(months)) for name in BY_MONTH})
    extended = series.extended(valid, chosen).written(spark, run_dir) if series else Series(touched).extended(valid, chosen)
    tables, clashes = build_tables(spark, chosen, touched, extended, profiles, loaded_at, run_dir)
    if DOCUMENTS in before.folders:
        fresh = kept_documents(chosen.filter("wins").select("order_id", "body", created_month_of_document().alias("created_month")), "created_month")
        tables[DOCUMENTS] = mt.replace_children(store.read(DOCUMENTS, before).filter(in_months(months)), fresh, chosen.filter("wins"))
    version = store.publish(before, tables, months, notes)
    clashes.write.mode("errorifexists").parquet(f"{run_dir}/email_clashes")
    return version, chosen


def load_outcomes(landings: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row per landed order id: loaded, stale (a newer version is stored) or rejected."""
    ids = landings.select("order_id").distinct()
    picked = chosen.select("order_id", "version_ts", "wins")
    return ids.join(picked, "order_id", "left").select(
        "order_id",
        F.when(F.col("wins").isNull(), F.lit(REJECTED))
        .when(F.col("wins"), F.lit(LOADED)).otherwise(F.lit(STALE)).alias("outcome"),
        "version_ts",
    )
