"""Live listing and document fetches against an in-memory fake API (no network)."""

from datetime import date

from orderlens.sources import headers as hd
from orderlens.sources.live import fetch_documents, read_live_pages
from tests.fake_api import ORDERS


def test_listing_splits_full_slices_and_misses_no_order(spark):
    pages = read_live_pages(spark, date(2026, 1, 1), date(2026, 1, 3), "tests.fake_api:list_orders",
                            sales_channel="1", max_pages=3, per_page=10)
    listed = {r.order_id for r in hd.read_order_headers(pages).collect()}
    assert listed == {o["orderId"] for o in ORDERS}


def test_documents_land_bodies_and_errors_per_order(spark):
    ids = spark.createDataFrame([("01-0001",), ("01-0007",), ("01-0001",)], "order_id string")
    rows = {r.order_id: (r.body is not None, r.error) for r in fetch_documents(ids, "tests.fake_api:get_document").collect()}
    assert rows["01-0001"] == (True, None)
    assert rows["01-0007"][0] is False and "timed out" in rows["01-0007"][1]
