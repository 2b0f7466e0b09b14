"""Documents are parsed once a row, and shuffled only where their text is needed."""

from orderlens.operators.documents import parse_landings, valid_landings
from orderlens.operators.normalize import order_rows
from orderlens.plans import jobs
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_landings_are_parsed_once(spark):
    landings = spark.createDataFrame([], "landing_id long, order_id string, fetched_at timestamp_ntz, body string")
    assert plan(order_rows(valid_landings(parse_landings(landings)))).count("from_json(") == 1


def test_streamed_orders_are_found_without_shuffling_documents(spark):
    assert "first(body" not in plan(jobs.stream_order_feed(spark, data_dir("sf0.001")))
