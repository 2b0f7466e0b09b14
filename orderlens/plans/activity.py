"""How many different customers bought in any period, from a summary that is kept per day.

Distinct counts of single days can't be added up. Instead, each day keeps how many of its customers
bought last on which earlier day. A customer is then counted in a period on the first of their days
in it, the one whose previous day lies before the period. The summary has one row per pair of days,
however many customers there are, and its counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.times import local_date
from orderlens.operators.scope import DEFAULT_ZONE
from orderlens.plans.loads import stage
from orderlens.session import new_run_dir
from orderlens.sources.tables import read_table

PERIODS = (1, 7, 30, 90)


def returning_days(orders: DataFrame, channel: str = "1", tz: str = DEFAULT_ZONE) -> DataFrame:
    """day, previous (the customers' last earlier day with an order, null for none) and customers.

    A customer's orders are reduced to days before anything is put in order, so an account with
    very many orders brings one row per day.
    """
    days = orders.filter((F.col("sales_channel") == channel) & F.col("customer_id").isNotNull() & F.col("creation_ts").isNotNull()).select(
        "customer_id", local_date("creation_ts", tz).alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return days.withColumn("previous", previous).groupBy("day", "previous").agg(F.count(F.lit(1)).alias("customers"))


def active_customers(summary: DataFrame, start: date, end: date) -> DataFrame:
    """One row: the customers with an order from ``start`` to ``end``, both days included."""
    first_in_period = F.col("day").between(F.lit(start), F.lit(end)) & (F.col("previous").isNull() | (F.col("previous") < F.lit(start)))
    return summary.filter(first_in_period).agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"))


def rolling_active(summary: DataFrame, start: date, end: date, periods: Sequence[int] = PERIODS) -> DataFrame:
    """For every day from ``start`` to ``end``: ``active_<n>``, the customers of the last n days, that day included.

    Within a period of n days that moves on, a row of the summary starts to count on its day, or n
    days after the previous one if that is later, and stops n days after its own.
    """
    steps = []
    for n in periods:
        since = F.greatest("day", F.date_add("previous", n))  # ignores a missing previous day
        steps += [F.struct(since.alias("at"), F.lit(n).alias("period"), F.col("customers").alias("change")),
                  F.struct(F.date_add("day", n).alias("at"), F.lit(n).alias("period"), (-F.col("customers")).alias("change"))]
    changes = summary.select(F.explode(F.array(*steps)).alias("s")).select("s.*").filter(F.col("at") <= F.lit(end))
    # What changed before the first day counts on it.
    moved = changes.groupBy(F.greatest("at", F.lit(start)).alias("day")).agg(
        *[F.sum(F.when(F.col("period") == n, F.col("change"))).alias(f"active_{n}") for n in periods])
    days = summary.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per reported day
    return days.join(moved, "day", "left").select(
        "day", *[F.coalesce(F.sum(f"active_{n}").over(so_far), F.lit(0)).alias(f"active_{n}") for n in periods])


def rolling_active_customers(spark: SparkSession, root: str, start: date = date(2025, 7, 1), end: date = date(2026, 6, 30)) -> DataFrame:
    """Writes the daily summary of all stored orders; returns the rolling counts of the report window."""
    summary = stage(spark, returning_days(read_table(spark, root, "shop_orders")), f"{new_run_dir(spark, 'activity')}/returning_days")
    return rolling_active(summary, start, end)
