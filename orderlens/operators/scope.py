"""The report scope every metric shares.

A scope is an inclusive range of local calendar dates in a named zone, an
optional status list and the configured sales channel. The date predicate is
written twice: as a half-open UTC range on ``creation_ts`` (widened by a day on
each side) that Parquet can push down and prune with, and as the exact local
date test that defines the result.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import local_date, month_start

DEFAULT_ZONE = "America/Sao_Paulo"
DEFAULT_CHANNEL = "1"


def parse_status_list(text: str | None) -> tuple[str, ...]:
    """Comma-separated statuses, entries trimmed, empty entries dropped."""
    if not text:
        return ()
    return tuple(p.strip() for p in text.split(",") if p.strip())


@dataclass(frozen=True)
class Scope:
    start: date
    end: date
    tz: str = DEFAULT_ZONE
    statuses: tuple[str, ...] = ()
    sales_channel: str | None = DEFAULT_CHANNEL

    def with_statuses(self, text: str) -> "Scope":
        return replace(self, statuses=parse_status_list(text))

    def without_channel(self) -> "Scope":
        return replace(self, sales_channel=None)

    def utc_superset(self) -> tuple[datetime, datetime]:
        """A zoneless UTC range that contains every instant of the local dates."""
        lo = datetime.combine(self.start, time()) - timedelta(days=1)
        hi = datetime.combine(self.end, time()) + timedelta(days=2)
        return lo, hi


# The fiscal-year report the dashboard opens with: July 2025 to June 2026.
REPORT_SCOPE = Scope(start=date(2025, 7, 1), end=date(2026, 6, 30))


def channel_filter(df: DataFrame, scope: Scope) -> DataFrame:
    if scope.sales_channel is not None:
        df = df.filter(F.col("sales_channel") == F.lit(scope.sales_channel))
    if scope.statuses:
        df = df.filter(F.col("status").isin(list(scope.statuses)))
    return df


def date_predicate(scope: Scope, ts: str = "creation_ts") -> Column:
    lo, hi = scope.utc_superset()
    pushed = (F.col(ts) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(ts) < F.lit(hi).cast("timestamp_ntz"))
    exact = local_date(ts, scope.tz).between(F.lit(scope.start), F.lit(scope.end))
    return pushed & exact


def prune_months(df: DataFrame, scope: Scope) -> DataFrame:
    """Leave out whole months outside the scope where ``df`` is stored by its order's month."""
    if "created_month" not in df.columns:
        return df
    lo, hi = scope.utc_superset()
    return df.filter(F.col("created_month").between(lo.strftime("%Y-%m"), hi.strftime("%Y-%m")))


def filter_order_scope(orders: DataFrame, scope: Scope, with_dates: bool = True) -> DataFrame:
    """Scoped orders with their ``local_date``; ``with_dates=False`` keeps all history."""
    df = channel_filter(orders, scope)
    if with_dates:
        df = prune_months(df, scope).filter(date_predicate(scope))
    return df.withColumn("local_date", local_date("creation_ts", scope.tz))


def month_spine(spark: SparkSession, scope: Scope) -> DataFrame:
    """One row per calendar month touched by the scope, as its first day.

    The spine has one row per month of the window: its size is fixed by the
    parameters, not the data, so joining it by broadcast is always safe.
    """
    start = scope.start.replace(day=1)
    end = scope.end.replace(day=1)
    if start > end:
        return spark.createDataFrame([], "month DATE")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_start(F.col("local_date")))
