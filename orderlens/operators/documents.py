"""Landed order documents: parse, validate, and pick the version a load uses.

A landing is one fetched document (``landing_id``); the same landing can
arrive twice as identical rows, and an order can have many landings: newer
versions, older versions that land late, and retry loops repeating one body.

The version of a landing is its ``lastChange`` (UTC, milliseconds; missing
counts as oldest), then ``fetched_at``, then ``landing_id``. Choosing the
latest landing per order is a ``row_number() == 1`` window, which Spark runs
as a partial group limit before the shuffle: a hot order contributes at most
one row per map partition, however many times it was landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import with_value
from orderlens.functions.text import blank_to_null
from orderlens.functions.times import iso_to_utc_ms
from orderlens.sources.schemas import order_document_schema

INVALID_JSON = "invalid_json"
MISSING_ORDER_ID = "missing_order_id"
ORDER_ID_MISMATCH = "order_id_mismatch"
REPEATED_ITEM_KEY = "repeated_item_key"


def distinct_landings(feed: DataFrame) -> DataFrame:
    """One row per landing_id; rows sharing a landing_id are identical copies."""
    return feed.dropDuplicates(["landing_id"])


def item_key(item: Column) -> Column:
    """An item's key: uniqueId, else id ('' counts as missing)."""
    return F.coalesce(blank_to_null(item["uniqueId"]), blank_to_null(item["id"]))


def has_repeated_item_key(items: Column) -> Column:
    keys = F.filter(F.transform(items, item_key), lambda k: k.isNotNull())
    return F.coalesce(F.size(F.array_distinct(keys)) < F.size(keys), F.lit(False))


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; keys may repeat.

    The text must be the only element of an array and the only value of an
    object around it, so anything after its last brace breaks one of the two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.size(F.json_object_keys(F.concat(F.lit('{"body":'), text, F.lit("}")))) == 1
    return F.coalesce(text.rlike(r"^\s*\{") & alone & closed, F.lit(False))


def parse_landings(feed: DataFrame) -> DataFrame:
    """Parse each body against the declared document schema, keeping a reason instead of failing.

    Adds ``doc`` (NULL unless the body is a JSON object), ``doc_order_id``,
    ``version_ts`` and ``reason``: the first of invalid_json, missing_order_id,
    order_id_mismatch, repeated_item_key that applies, or NULL for a valid
    landing. A mistyped field (text in a money field) only nulls that field.
    """
    body = F.col("body")
    doc = F.when(is_json_object(body), F.from_json(body, order_document_schema()))
    parsed = with_value(feed, "doc", doc)
    doc_order_id = blank_to_null(F.col("doc.orderId"))
    reason = (
        F.when(F.col("doc").isNull(), F.lit(INVALID_JSON))
        .when(doc_order_id.isNull(), F.lit(MISSING_ORDER_ID))
        .when(doc_order_id != F.col("order_id"), F.lit(ORDER_ID_MISMATCH))
        .when(has_repeated_item_key(F.col("doc.items")), F.lit(REPEATED_ITEM_KEY))
    )
    return (parsed
            .withColumn("doc_order_id", doc_order_id)
            .withColumn("version_ts", iso_to_utc_ms(F.col("doc.lastChange")))
            .withColumn("reason", reason))


def valid_landings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def version_order() -> list[Column]:
    """Newest version first."""
    return [F.col("version_ts").desc_nulls_last(), F.col("fetched_at").desc_nulls_last(),
            F.col("landing_id").desc_nulls_last()]


def latest_per_order(valid: DataFrame) -> DataFrame:
    """Each order's newest valid landing."""
    w = Window.partitionBy("order_id").orderBy(*version_order())
    return valid.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def parse_report(parsed: DataFrame) -> DataFrame:
    """The parse result per landing: header fields, total and item count, or the JSON error."""
    d = F.col("doc")
    return parsed.select(
        "landing_id", "order_id", "doc_order_id",
        blank_to_null(d["status"]).alias("status"),
        iso_to_utc_ms(d["creationDate"]).alias("creation_ts"),
        F.col("version_ts").alias("last_change_ts"),
        d["totalValue"].alias("total_value"),
        F.when(d.isNotNull(), F.when(d["items"].isNull(), F.lit(0)).otherwise(F.size(d["items"])))
        .cast("int").alias("item_count"),
        F.when(d.isNull(), F.lit(INVALID_JSON)).alias("error"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected landings with their reason and body."""
    return parsed.filter(F.col("reason").isNotNull()).select("landing_id", "order_id", "fetched_at", "reason", "body")


def latest_versions(valid: DataFrame) -> DataFrame:
    """Per order: the chosen landing, its version and how many valid landings it has."""
    per_order = valid.groupBy("order_id").agg(
        F.max(F.struct(
            F.col("version_ts").isNotNull().alias("has_version"), "version_ts", "fetched_at", "landing_id",
        )).alias("best"),
        F.count_distinct("landing_id").alias("versions"),
    )
    return per_order.select("order_id", F.col("best.landing_id").alias("landing_id"),
                            F.col("best.version_ts").alias("version_ts"), "versions")


def late_landings(valid: DataFrame) -> DataFrame:
    """Valid landings fetched after a newer version of the same order had been fetched.

    ``newer_version_ts`` is the greatest version fetched strictly before the
    landing. Only the first fetch of each distinct version is put in order, so
    an order landed over and over brings few rows to the window. Each landing
    then meets the one period, between two such fetches, that it falls in.
    """
    v = valid.filter(F.col("version_ts").isNotNull()).select(
        "landing_id", "order_id", "version_ts", "fetched_at").dropDuplicates(["landing_id"])
    fetches = (v.groupBy("order_id", "version_ts").agg(F.min("fetched_at").alias("since"))
               .groupBy("order_id", "since").agg(F.max("version_ts").alias("version_ts"), F.min("version_ts").alias("oldest")))
    in_time = Window.partitionBy("order_id").orderBy("since")
    newest = fetches.select(
        "order_id", "since", F.max("version_ts").over(in_time).alias("newer_version_ts"),
        F.lead("since").over(in_time).alias("until"), F.min("oldest").over(Window.partitionBy("order_id")).alias("oldest"))
    periods = newest.filter(F.col("newer_version_ts") > F.col("oldest")).drop("oldest")
    within = (F.col("fetched_at") > F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") <= F.col("until")))
    return (v.join(periods, "order_id").filter(within & (F.col("newer_version_ts") > F.col("version_ts")))
            .select("landing_id", "order_id", "version_ts", "newer_version_ts"))
