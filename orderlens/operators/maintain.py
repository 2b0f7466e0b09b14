"""Keeping the stored tables current: upserts, child replacement, purges and the backlog.

Parquet files are immutable, so every operator here is a pure function from
the old table (and a batch) to the new table; callers write the result to a
new folder. The batch is always reduced to one row per key first, so no key
can multiply rows, and stored rows outside the batch never meet it in a join.
A batch row that would rewrite a stored row with identical content keeps the
stored row, audit times included: loading the same feed twice changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.schemas import schema_of

PENDING = "pending"
FAILED = "failed"
MAX_ATTEMPTS = 3
BATCH_LIMIT = 50
ERROR_LIMIT = 2000


def _ts(value: datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def upsert(stored: DataFrame, batch: DataFrame, key: str, table: str, loaded_at: datetime,
           batch_wins: Column | None = None, sticky: tuple[str, ...] = ()) -> DataFrame:
    """Type-1 upsert of ``batch`` (one row per key) into ``stored``.

    Adds ``from_batch`` (the batch row won). ``batch_wins`` may refer to
    ``s.<col>`` and ``b.<col>``; by default the batch always wins. Columns in
    ``sticky`` keep the stored value when the batch value is NULL. Columns
    the batch lacks (audit times, links it does not know) come from the
    stored row. ``created_at`` survives from the stored row; ``updated_at``
    moves only when the row really changes.

    Stored rows whose key is not in the batch pass through an anti-join on
    the batch keys, and only the stored rows the batch touches meet the
    batch in a join. For an incremental batch Spark broadcasts its keys, so
    the stored table is scanned but never shuffled.
    """
    columns = [f.name for f in schema_of(table).fields]
    audit = {"created_at", "updated_at"}
    business = [c for c in columns if c not in audit and c != key]
    keys = batch.select(key)
    untouched = stored.join(keys, key, "left_anti").select(*columns, F.lit(False).alias("from_batch"))
    s = stored.join(keys, key, "left_semi").select(*columns).alias("s")
    b = batch.alias("b")
    joined = b.join(s, F.col(f"b.{key}") == F.col(f"s.{key}"), "left")
    wins = F.lit(True) if batch_wins is None else (F.col(f"s.{key}").isNull() | batch_wins)

    def merged(c: str) -> Column:
        if c not in batch.columns:
            return F.col(f"s.{c}")
        if c in sticky:
            return F.coalesce(F.col(f"b.{c}"), F.col(f"s.{c}"))
        return F.col(f"b.{c}")

    new_cols = {c: merged(c) for c in business}
    unchanged = F.col(f"s.{key}").isNotNull() & F.struct(*new_cols.values()).eqNullSafe(
        F.struct(*[F.col(f"s.{c}") for c in business]))
    out = [F.col(f"b.{key}").alias(key)]
    for c in business:
        out.append(F.when(wins, new_cols[c]).otherwise(F.col(f"s.{c}")).alias(c))
    out.append(F.coalesce(F.col("s.created_at"), _ts(loaded_at)).alias("created_at"))
    out.append(F.when(wins & ~unchanged, _ts(loaded_at)).otherwise(F.col("s.updated_at")).alias("updated_at"))
    out.append(wins.alias("from_batch"))
    return untouched.unionByName(joined.select(*out).select(*columns, "from_batch"))


def order_version_wins() -> Column:
    """The batch version replaces the stored order unless the stored one is strictly newer.

    A stored row with no version loses to anything; a batch with no version
    loses to a stored row that has one.
    """
    s, b = F.col("s.last_change_ts"), F.col("b.last_change_ts")
    return s.isNull() | (b.isNotNull() & (b >= s))


def merge_orders(stored: DataFrame, batch: DataFrame, loaded_at: datetime) -> DataFrame:
    """Upsert of order rows; a missing customer link keeps the stored one."""
    return upsert(stored, batch, "order_id", "shop_orders", loaded_at,
                  batch_wins=order_version_wins(), sticky=("customer_id",))


def merge_products(stored: DataFrame, batch: DataFrame, loaded_at: datetime) -> DataFrame:
    return upsert(stored, batch, "product_id", "catalog_products", loaded_at)


def merge_skus(stored: DataFrame, batch: DataFrame, loaded_at: datetime) -> DataFrame:
    """Upsert of SKUs; a batch SKU that names no product keeps the stored link."""
    return upsert(stored, batch, "sku_id", "catalog_skus", loaded_at, sticky=("product_id",))


def merge_customers(stored: DataFrame, batch: DataFrame, loaded_at: datetime) -> DataFrame:
    """Upsert of customers; a customer attached by email keeps its stored profile id."""
    return upsert(stored, batch, "customer_id", "shoppers", loaded_at, sticky=("profile_id",))


def replace_children(stored: DataFrame, fresh: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Child rows of reloaded orders are swapped for the new ones, even for an empty new set.

    ``reloaded`` holds one ``order_id`` per reloaded order. The anti-join
    drops old rows by order id, not by child key, so children that vanished
    from the new version vanish from the table too.
    """
    kept = stored.join(reloaded.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def purge_channel(orders: DataFrame, children: dict[str, DataFrame],
                  channel: str = "1") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Orders of other channels (NULL included) go, with their child rows."""
    keep = F.coalesce(F.col("sales_channel") == F.lit(channel), F.lit(False))
    kept_orders = orders.filter(keep)
    ids = kept_orders.select("order_id")
    return kept_orders, {name: df.join(ids, "order_id", "left_semi") for name, df in children.items()}


def new_backlog_rows(headers: DataFrame, backlog: DataFrame, queued_at: datetime) -> DataFrame:
    """Listed ids not yet in the backlog, as pending entries with no attempts."""
    fresh = headers.join(backlog.select("order_id"), "order_id", "left_anti")
    return fresh.select(
        "order_id", "sequence", "status", "creation_ts", "last_change_ts",
        F.lit(PENDING).alias("processing_status"),
        F.lit(0).alias("attempts"),
        F.lit(None).cast("string").alias("last_error"),
        _ts(queued_at).alias("created_at"),
        _ts(queued_at).alias("updated_at"),
    )


def pick_backlog(backlog: DataFrame, include_failed: bool = False,
                 limit: int | None = BATCH_LIMIT, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Oldest entries that may be tried: pending (optionally failed) with attempts left.

    The attempt filter comes before the limit, so exhausted rows never crowd
    out live ones. ``limit=None`` takes every eligible row.
    """
    states = [PENDING, FAILED] if include_failed else [PENDING]
    eligible = backlog.filter(F.col("processing_status").isin(states) & (F.col("attempts") < max_attempts))
    if limit is None:
        return eligible
    return eligible.orderBy("created_at", "order_id").limit(limit)


def settle(backlog: DataFrame, picked: DataFrame, loadable: DataFrame, attempted_at: datetime,
           error: str = "no valid landed document") -> tuple[DataFrame, DataFrame]:
    """Record the tries of ``picked``: successes leave the backlog, failures count an attempt.

    ``loadable`` holds the order ids that have a valid landed document.
    Returns (outcomes, new backlog).
    """
    tried = (picked.select("order_id", "attempts")
             .join(loadable.select("order_id").distinct().withColumn("_ok", F.lit(True)), "order_id", "left"))
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    outcomes = tried.select(
        "order_id",
        F.when(ok, F.lit("loaded")).otherwise(F.lit(FAILED)).alias("outcome"),
        F.when(ok, F.col("attempts")).otherwise(F.col("attempts") + 1).alias("attempts"),
    )
    marks = outcomes.select("order_id", F.col("outcome").alias("_outcome"))
    joined = backlog.join(marks, "order_id", "left")
    failed = F.col("_outcome") == F.lit(FAILED)
    updated = joined.filter(F.coalesce(F.col("_outcome") != F.lit("loaded"), F.lit(True))).select(
        "order_id", "sequence", "status", "creation_ts", "last_change_ts",
        F.when(failed, F.lit(FAILED)).otherwise(F.col("processing_status")).alias("processing_status"),
        F.when(failed, F.col("attempts") + 1).otherwise(F.col("attempts")).alias("attempts"),
        F.when(failed, F.substring(F.lit(error), 1, ERROR_LIMIT)).otherwise(F.col("last_error")).alias("last_error"),
        "created_at",
        F.when(failed, _ts(attempted_at)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return outcomes, updated
