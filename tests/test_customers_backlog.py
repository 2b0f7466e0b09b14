"""Hand-made customers, directory records and backlog rows.

Names, emails and ids here are made up for the test.
"""

from datetime import datetime

from pyspark.sql import functions as F

from orderlens.operators import customers as cu
from orderlens.operators import maintain as mt
from orderlens.plans.identity import resolve_identities
from orderlens.sources import headers as hd
from orderlens.sources.schemas import schema_of

T0 = datetime(2026, 1, 1)


def profiles(spark):
    return spark.createDataFrame([("d1", "u1", "one@example.com"), ("u2", None, "two@example.com"),
                                  ("d3", "u3", "one@example.com")], schema_of("profile_directory"))


def shoppers(spark, rows):
    full = []
    for i, (cid, pid, email) in enumerate(rows):
        full.append((cid, pid, email) + (None,) * 5 + (False,) + (None,) * 5
                    + (T0, T0, T0.replace(day=1 + i)))
    return spark.createDataFrame(full, schema_of("shoppers"))


def test_directory_lookup_order(spark):
    keys = spark.createDataFrame([("u1",), ("u2",), ("u9",)], "profile_id string")
    found = {r.profile_id: (r.found_email, r.found_by)
             for r in cu.with_directory_email(keys, profiles(spark)).collect()}
    assert found == {"u1": ("one@example.com", "user_id"), "u2": ("two@example.com", "id"), "u9": (None, None)}


def test_masked_candidates(spark):
    rows = shoppers(spark, [("c1", None, "sam@shop.example-123b.ct.maskrelay.example"),
                            ("c2", None, "bo@my-shop.example-9.ct.maskrelay.example"),
                            ("c3", None, "x@y.ct.maskrelay.example"),
                            ("c4", None, "abc@ct.maskrelay.example")])
    got = {r.customer_id: r.candidate_email for r in cu.export_masked_emails(rows).collect()}
    assert got == {"c1": "sam@shop.example", "c2": "bo@my", "c3": None}


def test_sync_outcomes(spark):
    # u1 and u3 both resolve to one@example.com; u3 was updated last, so it is judged first and wins.
    rows = shoppers(spark, [("u:u1", "u1", "a-1b.ct.maskrelay.example"),
                            ("u:u3", "u3", "c-3b.ct.maskrelay.example"),
                            ("u:u9", "u9", "z-9b.ct.maskrelay.example")])
    outcomes, updated = cu.sync_masked_emails(rows, profiles(spark))
    got = {r.customer_id: r.outcome for r in outcomes.collect()}
    assert got == {"u:u3": "updated", "u:u1": "failed", "u:u9": "skipped"}
    emails = {r.customer_id: r.email for r in updated.collect()}
    assert emails["u:u3"] == "one@example.com" and emails["u:u1"].endswith(".ct.maskrelay.example")


def test_sync_fails_when_email_already_held(spark):
    rows = shoppers(spark, [("u:u2", "u2", "m-2b.ct.maskrelay.example"), ("e:x", None, "two@example.com")])
    outcomes, _ = cu.sync_masked_emails(rows, profiles(spark))
    assert [r.outcome for r in outcomes.collect()] == ["failed"]


def test_unique_emails_keep_the_previous_holder(spark):
    stored = shoppers(spark, [("e:b", None, "x@example.com")])
    merged = shoppers(spark, [("a", None, "x@example.com"), ("e:b", None, "x@example.com"), ("c", None, None)])
    rows, clashes = cu.unique_emails(merged, stored)
    assert {r.customer_id: r.email for r in rows.collect()} == {"a": None, "e:b": "x@example.com", "c": None}
    assert [(r.customer_id, r.kept_by) for r in clashes.collect()] == [("a", "e:b")]


def test_identity_components_are_transitive(spark, tmp_path):
    rows = shoppers(spark, [("a", "u1", "A@Example.com "), ("b", None, "a@example.com"),
                            ("c", "u2", "other@example.com"), ("d", None, "two@example.com"),
                            ("e", None, "two@example.com-77b.ct.maskrelay.example"), ("f", None, None)])
    got = {r.customer_id: (r.identity_id, r.component_size)
           for r in resolve_identities(rows, profiles(spark)).collect()}
    assert got["a"] == got["b"] == ("a", 2)
    assert got["c"] == got["d"] == got["e"] == ("c", 3)
    assert got["f"] == ("f", 1)


def backlog(spark):
    rows = [("q1", "failed", 3, datetime(2026, 1, 1)), ("q2", "failed", 1, datetime(2026, 1, 2)),
            ("q3", "pending", 0, datetime(2026, 1, 3)), ("q4", "pending", 0, datetime(2026, 1, 4))]
    return spark.createDataFrame(
        [(o, None, None, None, None, s, a, None, c, c) for o, s, a, c in rows], schema_of("order_queue"))


def test_enqueue_adds_unseen_ids_once(spark):
    headers = spark.createDataFrame([("q3", "1", "x", None, None, "1"), ("q5", "2", "y", None, None, "1")],
                                    "order_id string, sequence string, status string, creation_ts timestamp_ntz, "
                                    "last_change_ts timestamp_ntz, sales_channel string")
    added = mt.new_backlog_rows(headers, backlog(spark), T0).collect()
    assert [(r.order_id, r.processing_status, r.attempts) for r in added] == [("q5", "pending", 0)]


def test_settle_pending_only(spark):
    b = backlog(spark)
    loadable = spark.createDataFrame([("q1",), ("q2",), ("q4",)], "order_id string")
    outcomes, after = mt.settle(b, mt.pick_backlog(b), loadable, T0)
    assert {r.order_id: (r.outcome, r.attempts) for r in outcomes.collect()} == {
        "q3": ("failed", 1), "q4": ("loaded", 0)}
    left = {r.order_id: (r.processing_status, r.attempts) for r in after.collect()}
    assert left == {"q1": ("failed", 3), "q2": ("failed", 1), "q3": ("failed", 1)}
    assert after.filter(F.col("order_id") == "q3").first().last_error is not None


def test_settle_with_failed_skips_exhausted_rows(spark):
    b = backlog(spark)
    picked = mt.pick_backlog(b, include_failed=True, limit=1).collect()
    assert [r.order_id for r in picked] == ["q2"]


def test_ingest_windows(spark):
    now = datetime(2024, 3, 31)
    headers = spark.createDataFrame(
        [(f"h{d}", datetime(2024, 1, 1) + (datetime(2024, 1, 2) - datetime(2024, 1, 1)) * d) for d in range(100)],
        "order_id string, creation_ts timestamp_ntz")
    orders = spark.createDataFrame([("s", datetime(2024, 2, 10))], "order_id string, creation_ts timestamp_ntz")

    def span(mode):
        rows = hd.ingest_window(headers, orders, mode, now, days=10).agg(F.min("creation_ts"), F.max("creation_ts"))
        return tuple(d.date().isoformat() for d in rows.first())

    assert span("recent") == ("2024-03-21", "2024-03-31")
    assert span("rescan") == ("2024-02-10", "2024-03-31")
    assert span("backfill") == ("2024-01-31", "2024-02-10")


def test_unique_emails_limited_to_touched_addresses(spark):
    stored = shoppers(spark, [("e:b", None, "x@example.com"), ("d", None, "y@example.com")])
    merged = shoppers(spark, [("a", None, "x@example.com"), ("e:b", None, "x@example.com"),
                              ("d", None, "y@example.com"), ("c", None, None)])
    touched = spark.createDataFrame([("x@example.com",)], "email string")
    rows, clashes = cu.unique_emails(merged, stored, touched)
    assert {r.customer_id: r.email for r in rows.collect()} == {
        "a": None, "e:b": "x@example.com", "d": "y@example.com", "c": None}
    assert [(r.customer_id, r.kept_by) for r in clashes.collect()] == [("a", "e:b")]
