"""Listing pages: one header per order id, and the windows a load takes from them."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import blank_to_null
from orderlens.functions.times import iso_to_utc_ms

RECENT = "recent"
RESCAN = "rescan"
BACKFILL = "backfill"
DEFAULT_DAYS = 30


def header_elements(pages: DataFrame) -> DataFrame:
    """Every list element with an order id, with the page it came from and its position."""
    return (pages.select("page_id", "fetched_at", F.posexplode("list").alias("list_pos", "h"))
            .filter(F.col("h.orderId").isNotNull()))


def read_order_headers(pages: DataFrame, as_given: bool = False) -> DataFrame:
    """One header per order id, from the page fetched last (then the greatest page id, then
    the first position on it).

    Ids repeat across overlapping slices and re-listed days; ``max_by`` keeps
    one per id with partial aggregation, so repeats never reach the shuffle
    in bulk. Empty text is NULL, unless it is to stay ``as_given``.
    """
    return latest_headers(header_elements(pages), as_given)


def latest_headers(el: DataFrame, as_given: bool = False) -> DataFrame:
    """One header per order id from listing elements (see ``read_order_headers``)."""
    text = (lambda column: column) if as_given else blank_to_null
    rank = F.struct("fetched_at", "page_id", (-F.col("list_pos")).alias("first_pos"))
    best = el.groupBy(F.col("h.orderId").alias("order_id")).agg(F.max_by("h", rank).alias("h"))
    h = F.col("h")
    return best.select(
        "order_id",
        text(h["sequence"]).alias("sequence"),
        text(h["status"]).alias("status"),
        iso_to_utc_ms(h["creationDate"]).alias("creation_ts"),
        iso_to_utc_ms(h["lastChange"]).alias("last_change_ts"),
        text(h["salesChannel"]).alias("sales_channel"),
    )


def recent_channel_elements(pages: DataFrame, channel: str, now: datetime, days: int = DEFAULT_DAYS) -> DataFrame:
    """Listing elements of one sales channel created in [now - days, now + 1 day)."""
    created = iso_to_utc_ms(F.col("h.creationDate"))
    lo, hi = _ts(now - timedelta(days=days)), _ts(now + timedelta(days=1))
    return header_elements(pages).filter(
        (F.col("h.salesChannel") == F.lit(channel)) & (created >= lo) & (created < hi))


def pages_per_order(pages: DataFrame) -> DataFrame:
    """How many distinct pages list each order id."""
    return header_elements(pages).groupBy(F.col("h.orderId").alias("order_id")).agg(
        F.count_distinct("page_id").alias("pages"))


def _ts(value: datetime):
    return F.lit(value).cast("timestamp_ntz")


def created_between(headers: DataFrame, start: date, end: date) -> DataFrame:
    """Headers of orders created from ``start`` to ``end``, both days included (UTC)."""
    created = F.col("creation_ts")
    return headers.filter((created >= _ts(_midnight(start))) & (created < _ts(_midnight(end) + timedelta(days=1))))


def date_bounds(start: date | None, end: date | None, today: date, days: int = DEFAULT_DAYS) -> tuple[date, date]:
    """Both days of a range; a missing one lies ``days`` from the other, or from today if both are."""
    if start is None:
        start = (end or today) - timedelta(days=days)
        return start, end or today
    return start, end or start + timedelta(days=days)


def _midnight(day: date) -> datetime:
    return datetime.combine(day, datetime.min.time())


def oldest_stored(orders: DataFrame) -> DataFrame:
    """One row: the earliest creation time of any stored order (NULL when none)."""
    return orders.agg(F.min("creation_ts").alias("oldest"))


def ingest_window(headers: DataFrame, orders: DataFrame, mode: str, now: datetime,
                  days: int = DEFAULT_DAYS) -> DataFrame:
    """Headers a load of ``mode`` takes; the upper bound is padded by one day.

    ``recent``: [now - days, now + 1 day). ``rescan``: [oldest stored, now + 1
    day). ``backfill``: [oldest - days, oldest + 1 day). With no stored order,
    rescan and backfill fall back to the recent window. The oldest time is a
    one-row aggregate joined to the headers by broadcast.
    """
    recent_lo, recent_hi = _ts(now - timedelta(days=days)), _ts(now + timedelta(days=1))
    if mode == RECENT:
        return headers.filter((F.col("creation_ts") >= recent_lo) & (F.col("creation_ts") < recent_hi))
    if mode not in (RESCAN, BACKFILL):
        raise ValueError(f"unknown ingest mode {mode!r}")
    oldest = F.col("oldest")
    if mode == RESCAN:
        lo, hi = F.coalesce(oldest, recent_lo), recent_hi
    else:
        lo = F.coalesce(oldest - F.expr(f"INTERVAL {days} DAYS"), recent_lo)
        hi = F.coalesce(oldest + F.expr("INTERVAL 1 DAY"), recent_hi)
    bounded = headers.crossJoin(F.broadcast(oldest_stored(orders)))
    return bounded.filter((F.col("creation_ts") >= lo) & (F.col("creation_ts") < hi)).drop("oldest")


def skip_existing_orders(headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Headers whose order is not stored yet (exact id match)."""
    return headers.join(orders.select("order_id"), "order_id", "left_anti")
