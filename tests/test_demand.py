"""The demand forecast: exact sales, no knowledge of later weeks, and no worse than a plain mean."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderlens.plans import demand
from orderlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import run_sql

WEEKLY = """
SELECT sku_id, date_trunc('week', timezone('America/Sao_Paulo', timezone('UTC', creation_ts)))::date AS week, sum(quantity)::BIGINT AS units
FROM shop_orders JOIN order_lines USING (order_id)
WHERE sales_channel = '1' AND sku_id IS NOT NULL AND creation_ts IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_mean_of_recent_weeks(spark, sf):
    units = {(sku, week): n for sku, week, n in run_sql(WEEKLY, data_dir(sf))}
    ahead = [demand.FIRST_WEEK + timedelta(weeks=i) for i in range(8)]
    recent = [demand.FIRST_WEEK - timedelta(weeks=i) for i in range(1, 9)]
    skus = {sku for (sku, week), n in units.items() if week < demand.FIRST_WEEK and n > 0}
    rows = demand.forecast_sku_demand(spark, data_dir(sf)).collect()
    assert {(r.sku_id, r.week): r.actual_units for r in rows} == {(s, w): units.get((s, w), 0) for s in skus for w in ahead}
    assert len(rows) == 8 * len(skus) and all(0 <= r.forecast_units < float("inf") for r in rows)
    naive = {s: sum(units.get((s, w), 0) for w in recent) / 8 for s in skus}
    ours = sum((r.forecast_units - r.actual_units) ** 2 for r in rows)
    assert ours <= sum((naive[r.sku_id] - r.actual_units) ** 2 for r in rows)


def test_later_orders_leave_the_forecast_alone(spark):
    orders, lines = read_table(spark, data_dir("sf0.001"), "shop_orders"), read_table(spark, data_dir("sf0.001"), "order_lines")
    late = F.col("creation_ts") >= F.lit(datetime(2026, 10, 5, 3)).cast("timestamp_ntz")  # midnight in the shop's zone
    cut = orders.filter(~late | F.col("creation_ts").isNull())
    both = [{(r.sku_id, r.week): r.forecast_units for r in demand.forecast_units(demand.weekly_units(o, lines)).collect()} for o in (orders, cut)]
    assert both[0] == both[1]


def test_no_sales_give_no_forecast(spark):
    assert demand.forecast_units(spark.createDataFrame([], "sku_id string, week date, units long")).count() == 0
