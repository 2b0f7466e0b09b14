"""Shopping visits and how far they get on the way to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.times import local_date
from orderlens.operators.scope import DEFAULT_ZONE
from orderlens.sources.tables import read_table

PAUSE_HOURS = 24


def join_visits(parts: DataFrame, *keys: str, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Join the parts of each key into visits.

    A part has ``began``, ``ended``, ``first_view``, ``last_click`` and ``bought`` (whether it ended
    in a purchase). A visit ends with a purchase, or before a pause longer than ``pause_hours``.
    """
    in_time = Window.partitionBy(*keys).orderBy("began")
    since = F.timestamp_diff("MICROSECOND", F.lag("ended").over(in_time), F.col("began"))
    begins = since.isNull() | (since > pause_hours * 3_600_000_000) | F.lag("bought").over(in_time)
    numbered = parts.withColumn("begins", begins.cast("long")).withColumn("visit", F.sum("begins").over(in_time))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("began").alias("began"), F.max("ended").alias("ended"), F.min("first_view").alias("first_view"),
        F.max("last_click").alias("last_click"), F.bool_or("bought").alias("bought")).drop("visit")


def visits_of(events: DataFrame) -> DataFrame:
    """Every user's visits, with ``user_id`` and the columns of :func:`join_visits`.

    Events of a user at one time count as one moment. Moments are joined within each UTC day first
    and the days' parts then, so a user with very many events is spread over tasks by day.
    """
    ts, kind = F.col("ts"), F.col("event_type")
    moments = events.filter(F.col("user_id").isNotNull() & ts.isNotNull()).groupBy("user_id", "ts").agg(
        F.max(F.when(kind == "view", ts)).alias("first_view"), F.max(F.when(kind == "click", ts)).alias("last_click"),
        F.coalesce(F.bool_or(kind == "purchase"), F.lit(False)).alias("bought"))
    parts = moments.withColumns({"began": ts, "ended": ts, "day": F.to_date(ts)})
    return join_visits(join_visits(parts, "user_id", "day").drop("day"), "user_id")


def purchase_funnel(spark: SparkSession, root: str, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Visits per local day on which they began, and how many got to a view, a click and a purchase.

    A step counts at or after the step before it. A purchase is always the last moment of its
    visit, so it can't come before a click.
    """
    visits = visits_of(read_table(spark, root, "events"))
    viewed = F.col("first_view").isNotNull()
    clicked = viewed & F.coalesce(F.col("last_click") >= F.col("first_view"), F.lit(False))
    bought = clicked & F.col("bought")
    return visits.groupBy(local_date("began", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(viewed).alias("viewed"), F.count_if(clicked).alias("clicked"),
        F.count_if(bought).alias("purchased"), (F.count_if(bought) / F.count(F.lit(1))).alias("conversion_rate"))
