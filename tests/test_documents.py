"""Hand-made order documents through parsing, version choice and the normalizers.

Every document here is made up for the test.
"""

import json
from datetime import datetime

import pytest

from orderlens.functions.times import iso_to_utc_ms
from orderlens.operators import documents as docs
from orderlens.operators import normalize as nz
from orderlens.sources.schemas import schema_of

T0 = datetime(2026, 1, 1)


def feed(spark, *bodies, order_id="o1"):
    rows = []
    for i, body in enumerate(bodies):
        text = body if isinstance(body, str) else json.dumps({"orderId": order_id, **body})
        rows.append((i, order_id, T0.replace(minute=i), text))
    return spark.createDataFrame(rows, schema_of("order_feed"))


def parsed(spark, *bodies, **kw):
    return docs.parse_landings(docs.distinct_landings(feed(spark, *bodies, **kw)))


def totals(spark, body):
    (row,) = nz.derive_order_totals(parsed(spark, body)).collect()
    return row


def test_total_zero_is_kept(spark):
    assert totals(spark, {"totalValue": 0, "value": 900}).total_value == 0


def test_totals_list_fills_missing_money(spark):
    row = totals(spark, {"totals": [{"id": "Items", "value": 1000}, {"id": "Shipping", "value": 200},
                                    {"id": "Discounts", "value": -100}]})
    assert (row.total_value, row.tax_value) == (1300, None)


def test_last_integer_totals_entry_wins(spark):
    row = totals(spark, {"totals": [{"id": "Items", "value": 1}, {"id": "Items", "value": 2},
                                    {"id": "Items", "value": None}]})
    assert row.items_value == 2


def test_no_money_gives_nulls(spark):
    row = totals(spark, {"status": "x"})
    assert [row.total_value, row.items_value, row.shipping_value, row.discounts_value, row.tax_value] == [None] * 5


def test_text_money_is_null_not_an_error(spark):
    report = docs.parse_report(parsed(spark, {"totalValue": "R$ 12,50", "items": []})).collect()
    assert report[0].total_value is None and report[0].error is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "America/Sao_Paulo"])
def test_iso_times_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2024-01-31T23:30:00.1234567-03:00",), ("junk",), ("",),
                                    ("2026-03-08T02:30:00-05:00",), ("2026-12-06T02:02-03:00",)], "s string")
        got = [r[0] for r in df.select(iso_to_utc_ms("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime(2024, 2, 1, 2, 30, 0, 123000), None, None, datetime(2026, 3, 8, 7, 30),
                   datetime(2026, 12, 6, 5, 2)]


def test_coordinates_split_only_for_pairs(spark):
    latest = parsed(spark, {"shippingData": {"address": {"city": "A", "geoCoordinates": [-46.6, -23.5]}},
                            "paymentData": {"transactions": [{"payments": [
                                {"value": 1}, {"value": 2, "billingAddress": {"city": "B", "geoCoordinates": [1]}}]}]}})
    rows = nz.order_addresses(latest).collect()
    assert [(r.role, r.geo_lat, r.geo_lng) for r in rows] == [("shipping", -23.5, -46.6)]


def test_price_tags_sum_and_null_when_zero(spark):
    latest = parsed(spark, {"items": [
        {"uniqueId": "a", "priceTags": [{"value": -50}, {"value": 50}]},
        {"uniqueId": "b", "priceTags": [{"value": -50}, {"value": -20}]},
        {"id": "310", "name": "no sku"}]})
    rows = nz.order_lines(latest).orderBy("pos").collect()
    assert [r.total_discount for r in rows] == [None, -70, None]
    assert (rows[2].unique_item_id, rows[2].sku_id, rows[2].quantity) == ("310", None, 0)


def test_item_without_any_key_gets_a_positional_key(spark):
    rows = nz.order_lines(parsed(spark, {"items": [{"name": "x"}]})).collect()
    assert rows[0].unique_item_id == "o1-0"


@pytest.mark.parametrize("body,reason", [
    ('{"orderId": "o1", "items": [', "invalid_json"),
    ("[1, 2]", "invalid_json"),
    ({"orderId": ""}, "missing_order_id"),
    ({"orderId": "other"}, "order_id_mismatch"),
    ({"items": [{"uniqueId": "u"}, {"uniqueId": "u"}]}, "repeated_item_key"),
    ({"items": [{"id": "1"}, {"uniqueId": "1"}]}, "repeated_item_key"),
])
def test_rejection_reasons(spark, body, reason):
    if isinstance(body, dict) and "orderId" in body:
        rows = [(0, "o1", T0, json.dumps(body))]
        frame = docs.parse_landings(spark.createDataFrame(rows, schema_of("order_feed")))
    else:
        frame = parsed(spark, body)
    assert [r.reason for r in docs.quarantine(frame).collect()] == [reason]


def test_items_without_keys_never_clash(spark):
    assert docs.quarantine(parsed(spark, {"items": [{"name": "a"}, {"name": "b"}]})).count() == 0


def test_payments_of_all_transactions(spark):
    latest = parsed(spark, {"paymentData": {"transactions": [
        {"payments": [{"group": "card"}, {"group": "pix"}]}, {"payments": []}, {"payments": [{"group": ""}]}]}})
    rows = nz.order_payments(latest).orderBy("transaction_pos", "pos").collect()
    assert [(r.transaction_pos, r.pos, r.payment_group) for r in rows] == [(0, 0, "card"), (0, 1, "pix"), (2, 0, None)]


def test_first_listed_sla(spark):
    latest = parsed(spark, {"status": "delivered", "shippingData": {"logisticsInfo": [
        {"slas": []}, {"slas": [{"name": "A"}, {"name": "B"}]}]}})
    rows = nz.order_shipments(latest).orderBy("pos").collect()
    assert [(r.shipping_sla, r.is_delivered) for r in rows] == [(None, True), ("A", True)]


def test_coupon_resolution(spark):
    latest = parsed(spark, {"marketingData": {"coupon": "M"}, "ratesAndBenefitsData": {
        "benefits": [{"name": "b1", "couponCode": "B"}, {"name": "b2"}],
        "rateAndBenefitsIdentifiers": [{"matchedParameters": {"couponCode@Marketing": ""}},
                                       {"matchedParameters": {"couponCode@Marketing": "I"}}]}})
    rows = nz.order_benefits(latest).orderBy("pos").collect()
    assert [r.coupon_code for r in rows] == ["B", "I"]


def test_marketing_coupon_without_benefits(spark):
    latest = parsed(spark, {"marketingData": {"coupon": "M"}})
    assert nz.order_benefits(latest).count() == 0
    assert nz.order_rows(latest).collect()[0].coupon == "M"


def test_latest_version_and_tie_breaks(spark):
    frame = parsed(spark,
                   {"lastChange": "2026-01-02T00:00:00Z", "status": "new"},
                   {"lastChange": "2026-01-01T00:00:00Z", "status": "older, landed later"},
                   {"status": "no version"})
    (row,) = docs.latest_versions(docs.valid_landings(frame)).collect()
    assert (row.landing_id, row.versions) == (0, 3)
    late = docs.late_landings(docs.valid_landings(frame)).collect()
    assert [r.landing_id for r in late] == [1]


def test_repeated_landing_counts_once(spark):
    rows = [(0, "o1", T0, '{"orderId": "o1"}'), (0, "o1", T0, '{"orderId": "o1"}')]
    frame = docs.parse_landings(docs.distinct_landings(spark.createDataFrame(rows, schema_of("order_feed"))))
    assert frame.count() == 1


def test_products_take_latest_occurrence_and_skus_keep_links(spark):
    frame = docs.valid_landings(parsed(
        spark,
        {"lastChange": "2026-01-01T00:00:00Z",
         "items": [{"uniqueId": "a", "productId": "p", "name": "Old", "brandName": "B", "skuId": "s"}]},
        {"lastChange": "2026-01-02T00:00:00Z",
         "items": [{"uniqueId": "a", "productId": "", "name": "New", "skuId": "s", "skuName": "Sku new"},
                   {"uniqueId": "b", "productId": "p", "name": "Newest", "brandName": None}]}))
    products = {r.product_id: (r.name, r.brand) for r in nz.products(frame).collect()}
    assert products == {"p": ("Newest", None)}
    skus = {r.sku_id: (r.product_id, r.name) for r in nz.skus(frame).collect()}
    assert skus == {"s": ("p", "Sku new")}


def test_parse_keeps_invalid_rows_with_error(spark):
    report = docs.parse_report(parsed(spark, "not json", {"items": None})).orderBy("landing_id").collect()
    assert [(r.error, r.item_count) for r in report] == [("invalid_json", None), (None, 0)]
