"""Tables kept beside the orders: documents, daily figures and the summary of returning customers."""

import random
import tempfile
from datetime import date, datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F
from orderlens.plans import activity, figures, loads, originals, reference_sql, store_loads
from orderlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import run_sql, same_rows

NOW = datetime(2027, 1, 1)

DAILY_FIGURES = """
WITH o AS (
    SELECT *, timezone('America/Sao_Paulo', timezone('UTC', creation_ts))::DATE AS day
    FROM read_parquet('{folder}/**/*.parquet') WHERE sales_channel = '1' AND creation_ts IS NOT NULL
), firsts AS (
    SELECT min(day) AS day, customer_id FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id
), new AS (
    SELECT day, count(*) AS n FROM firsts GROUP BY day
)
SELECT day, count(*), coalesce(sum(total_value), 0)::BIGINT, count(DISTINCT customer_id), coalesce(any_value(n), 0)
FROM o LEFT JOIN new USING (day) GROUP BY day
"""


def assert_figures_are_whole(store):
    kept = store.read(figures.FIGURES).collect()
    folder = tempfile.mkdtemp(prefix="orders-") + "/orders"
    store.read("shop_orders").write.parquet(folder)
    assert all(tuple(r[1:]) == (0, 0, 0, 0) for r in kept if not r["orders"])
    assert same_rows([tuple(r) for r in kept if r["orders"]], duckdb.sql(DAILY_FIGURES.format(folder=folder)).fetchall())


def test_figures_equal_a_full_count_after_load_reload_and_purge(spark):
    root = data_dir("odd")
    feed, profiles = read_table(spark, root, "order_feed"), read_table(spark, root, "profile_directory")
    store = loads.store_from_tables(spark, root)
    figures.refresh_figures(store)
    assert_figures_are_whole(store)
    for part in (F.col("landing_id") % 3 == 0, F.lit(True)):
        store_loads.load_feed(store, feed.filter(part), profiles, NOW)
        figures.refresh_figures(store)
        assert_figures_are_whole(store)
    same = figures.refresh_figures(store)
    assert same == store.version()
    store_loads.purge_store(store, "2")
    figures.refresh_figures(store)
    assert_figures_are_whole(store)


@pytest.fixture(scope="module")
def visits(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["1", "1", "1", "2", None]), rng.choice([None, *map(str, range(30))]),
             datetime(2026, 1, 1) + timedelta(hours=rng.randrange(24 * 60))) for _ in range(500)]
    return spark.createDataFrame(rows, "sales_channel string, customer_id string, creation_ts timestamp_ntz")


def test_summary_counts_any_period(spark, visits):
    summary = activity.returning_days(visits, tz="UTC").cache()
    bought = {(r.customer_id, r.creation_ts.date()) for r in visits.collect() if r.sales_channel == "1" and r.customer_id}
    rng = random.Random(8)
    for _ in range(15):
        start = date(2025, 12, 25) + timedelta(rng.randrange(70))
        end = start + timedelta(rng.randrange(40))
        expected = len({c for c, day in bought if start <= day <= end})
        assert activity.active_customers(summary, start, end).first()[0] == expected
    days = activity.rolling_active(summary, date(2026, 1, 10), date(2026, 3, 20), (3, 20)).collect()
    assert len(days) == 70
    for row in days:
        for n in (3, 20):
            assert row[f"active_{n}"] == len({c for c, day in bought if row.day - timedelta(n) < day <= row.day})


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [activity.rolling_active_customers, originals.fill_columns_from_originals])
def test_jobs_match_sql(spark, sf, job):
    actual = [tuple(r) for r in job(spark, data_dir(sf)).collect()]
    assert actual and same_rows(actual, run_sql(reference_sql(job.__name__), data_dir(sf)))
