"""Keeping order documents in a store, and filling columns from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.originals import FILLED_COLUMNS, document_benefits, filled_benefits, filled_orders, kept_documents
from orderlens.plans.loads import stage, store_from_tables
from orderlens.session import new_run_dir
from orderlens.sources.tables import read_table
from orderlens.sources.versions import DOCUMENTS, TableStore, Version, in_months


def keep_documents(store: TableStore, originals: DataFrame) -> Version:
    """Start keeping documents, with those of the orders stored so far (order_id, body)."""
    before = store.version()
    months = store.read("shop_orders", before).select("order_id", "created_month")
    return store.publish(before, {DOCUMENTS: kept_documents(originals).join(months, "order_id")})


def fill_columns(store: TableStore, columns: dict[str, str] = FILLED_COLUMNS) -> Version:
    """Fill ``columns`` of all stored orders, and the coupons of their benefits, from the kept documents.

    Writes only months in which a value changes; without any, the store stays at its version.
    """
    before = store.version()
    documents = store.read(DOCUMENTS, before)
    filled = {"shop_orders": filled_orders(store.read("shop_orders", before), documents, columns),
              "order_benefits": filled_benefits(store.read("order_benefits", before), documents)}
    # Written once: the changed months are known only after every document has been read.
    run = new_run_dir(store.spark, "fill-columns")
    filled = {name: stage(store.spark, df, f"{run}/{name}") for name, df in filled.items()}
    changed = [df.filter("changed").select("created_month") for df in filled.values()]
    months = {row["created_month"] for row in changed[0].unionByName(changed[1]).distinct().collect()}
    if not months:
        return before
    return store.publish(before, {name: df.filter(in_months(months)) for name, df in filled.items()}, months)


def fill_columns_from_originals(spark: SparkSession, root: str) -> DataFrame:
    """Fills coupon and delivery place of every stored order; counts its benefits that have a coupon."""
    store = store_from_tables(spark, root)
    keep_documents(store, read_table(spark, root, "order_originals"))
    version = fill_columns(store)
    documents = store.read(DOCUMENTS, version)
    stored = store.read("order_benefits", version).join(documents, "order_id", "left_anti")
    coded = stored.select("order_id", "coupon_code").unionByName(document_benefits(documents).select("order_id", "coupon_code"))
    counts = coded.groupBy("order_id").agg(F.count("coupon_code").alias("coupon_benefits"))
    return store.read("shop_orders", version).join(counts, "order_id", "left").select(
        "order_id", *FILLED_COLUMNS, F.coalesce("coupon_benefits", F.lit(0)).alias("coupon_benefits"))
