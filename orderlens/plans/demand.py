"""Weekly demand per SKU: what was sold, and a forecast to plan purchases by.

A forecast is the SKU's own level times the season of the week. The level is the SKU's mean weekly
units of the past year, carried to the present by the growth of the whole shop. The season says how
the whole shop sold in the same week a year earlier, compared with the weeks before that period.
Shops with few sales have noisy seasons, so both factors are drawn towards 1 by ``STEADY_UNITS``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import local_date, week_start
from orderlens.operators.scope import DEFAULT_CHANNEL, DEFAULT_ZONE
from orderlens.sources.tables import read_table

FIRST_WEEK = date(2026, 10, 5)
WEEKS = 8
YEAR = 52
STEADY_UNITS = 100.0


def weekly_units(orders: DataFrame, lines: DataFrame, channel: str = DEFAULT_CHANNEL, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Units sold per sku_id and local week (its Monday)."""
    week = week_start(local_date("creation_ts", tz))
    dated = orders.filter((F.col("sales_channel") == channel) & F.col("creation_ts").isNotNull()).select("order_id", week.alias("week"))
    sold = lines.filter(F.col("sku_id").isNotNull()).select("order_id", "sku_id", "quantity")
    return sold.join(dated, "order_id").groupBy("sku_id", "week").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def _mean_units(first: date, weeks: int) -> Column:
    """Mean weekly units of the ``weeks`` before ``first``."""
    inside = (F.col("week") >= F.lit(first - timedelta(weeks=weeks))) & (F.col("week") < F.lit(first))
    return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)) / weeks


def _factor(now: Column, usual: Column) -> Column:
    return (now + STEADY_UNITS) / (usual + STEADY_UNITS)


def forecast_units(weekly: DataFrame, first: date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """sku_id, week, actual_units and forecast_units of every SKU sold before ``first``, for ``weeks`` from then on.

    Forecasts use weeks before ``first`` only.
    """
    ahead = [first + timedelta(weeks=i) for i in range(weeks)]
    year_ago = first - timedelta(weeks=YEAR)
    in_week = lambda day: F.coalesce(F.sum(F.when(F.col("week") == F.lit(day), F.col("units"))), F.lit(0))
    shop = weekly.groupBy("week").agg(F.sum("units").alias("units")).agg(
        _factor(_mean_units(first, weeks), _mean_units(first, YEAR)).alias("growth"),
        F.array(*[_factor(in_week(day - timedelta(weeks=YEAR)), _mean_units(year_ago, weeks)) for day in ahead]).alias("seasons"))
    known = F.col("week") < F.lit(first)
    age = F.least(F.lit(YEAR), F.greatest(F.lit(weeks), F.date_diff(F.lit(first), F.min(F.when(known & (F.col("units") > 0), F.col("week")))) / 7))
    skus = weekly.groupBy("sku_id").agg(
        F.max(F.when(known, F.col("units"))).alias("best"), (_mean_units(first, YEAR) * YEAR / age).alias("level"),
        F.array(*[in_week(day) for day in ahead]).alias("sold"))
    rows = skus.filter("best > 0").crossJoin(F.broadcast(shop)).select(  # one row
        "sku_id", "level", "growth", "seasons", F.posexplode("sold").alias("step", "actual_units"))
    return rows.select("sku_id", F.date_add(F.lit(first), F.col("step") * 7).alias("week"), F.col("actual_units").cast("bigint"),
                       F.greatest(F.lit(0.0), F.col("level") * F.col("growth") * F.get("seasons", F.col("step"))).alias("forecast_units"))


def forecast_sku_demand(spark: SparkSession, root: str) -> DataFrame:
    """The forecast of every SKU for eight weeks, beside the units then sold."""
    return forecast_units(weekly_units(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_lines")))
