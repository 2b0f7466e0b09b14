"""Erasing inactive customers: the report, what is gone from the written tables, and what must stay."""

import json

import pytest
from pyspark.sql import functions as F

from orderlens.operators import documents as docs
from orderlens.operators.erasure import PERSONAL_COLUMNS, clean_document
from orderlens.operators.scope import REPORT_SCOPE
from orderlens.plans import erasure, insights, metrics, reference_sql
from orderlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import run_sql, same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def erased(request, spark, tmp_path_factory):
    root, folder = data_dir(request.param), str(tmp_path_factory.mktemp("erased"))
    report = erasure.erase_customers(spark, {t: read_table(spark, root, t) for t in erasure.TABLES}, folder)
    return root, folder, [tuple(r) for r in report.collect()]


def test_report_matches_sql(erased):
    root, _, report = erased
    assert any(row[1] for row in report) and any(not row[1] for row in report)
    assert same_rows(report, run_sql(reference_sql("erase_inactive_customers"), root))


def test_nothing_written_names_an_erased_customer(spark, erased):
    root, folder, report = erased
    gone = {row[0] for row in report if row[1]}
    before = [r for r in read_table(spark, root, "shoppers").collect() if r.customer_id in gone]
    names = {v for r in before for v in (r.customer_id, r.profile_id, r.email) if v}
    orders = {r.order_id for r in read_table(spark, root, "shop_orders").collect() if r.customer_id in gone}
    for table in ("shoppers", "shop_orders"):
        for row in read_table(spark, folder, table).collect():
            assert not names & {v for v in row if isinstance(v, str)}
    for row in read_table(spark, folder, "shoppers").filter("customer_id like 'erased:%'").collect():
        assert not any(row[c] for c in PERSONAL_COLUMNS["shoppers"])
    for row in read_table(spark, folder, "order_payments").collect():
        assert row.order_id not in orders or not any(row[c] for c in PERSONAL_COLUMNS["order_payments"])
    for row in read_table(spark, folder, "profile_directory").collect():
        assert not names & {row.id, row.user_id}
    for table in ("order_originals", "order_feed"):
        for row in read_table(spark, folder, table).filter("body <> ''").collect():
            client = json.loads(row.body).get("clientProfileData") or {}
            assert not names & {client.get("userProfileId"), client.get("email")}
            if row.order_id in orders:
                assert set(client) <= {"isCorporate"}


def test_sales_and_other_customers_stay(spark, erased):
    root, folder, report = erased
    gone = [row[0] for row in report if row[1]]
    for figures in (insights.sales_by_region, lambda s, r: metrics.sales_summary(read_table(s, r, "shop_orders"), REPORT_SCOPE)):
        assert same_rows(figures(spark, folder).collect(), figures(spark, root).collect())
    for table in erasure.TABLES[:2]:
        old, new = read_table(spark, root, table), read_table(spark, folder, table)
        assert old.count() == new.count()
        kept = old.filter(~F.coalesce(F.col("customer_id").isin(gone), F.lit(False)))
        assert kept.exceptAll(new.select(*old.columns)).isEmpty()
    for table in ("order_feed", "order_originals"):  # a load rejects and totals documents as before
        key = "landing_id" if table == "order_feed" else "order_id"
        read = [docs.parse_landings(read_table(spark, r, table)).select(
            key, "reason", "version_ts", *(F.to_json(f"doc.{f}") for f in ("items", "totals", "ratesAndBenefitsData")), "doc.totalValue") for r in (root, folder)]
        assert read[0].exceptAll(read[1]).isEmpty() and read[1].exceptAll(read[0]).isEmpty()


def test_a_cleaned_document_keeps_values_as_written(spark):
    body = {  # a made-up buyer
        "orderId": "1", "totalValue": "R$ 4,20", "marketingData": None, "surprise": "Ana Lima",
        "clientProfileData": {"email": "ana@example.org", "isCorporate": False, "nickname": "Ana"},
        "shippingData": {"address": {"street": "Rua A", "state": "SP ", "receiverName": "Ana"}, "logisticsInfo": [{"carrier": "X", "slas": []}]},
        "paymentData": {"transactions": [{"transactionId": "t", "payments": [{"value": 420, "cardHolder": "ANA", "billingAddress": {"street": "Rua A"}}]}]},
    }
    row = spark.createDataFrame([(json.dumps(body),)], "body string").select(clean_document(F.col("body"))).first()
    assert json.loads(row[0]) == {
        "orderId": "1", "totalValue": "R$ 4,20", "clientProfileData": {"isCorporate": False},
        "shippingData": {"address": {"state": "SP "}, "logisticsInfo": [{"carrier": "X", "slas": []}]},
        "paymentData": {"transactions": [{"transactionId": "t", "payments": [{"value": 420}]}]},
    }
