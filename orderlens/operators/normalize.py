"""From parsed order documents to the rows of the stored tables.

Every function takes parsed landings (``documents.parse_landings``) and is a
narrow projection: struct field access, ``posexplode`` of one array and
higher-order array functions, all of it inside whole-stage code generation.
No function shuffles except ``products`` and ``skus``, which aggregate item
occurrences per catalog id.

Text takes the loader's falsy default ('' becomes NULL), money and counts
keep 0, and times are ISO-8601 with an offset, converted to UTC milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import blank_to_null
from orderlens.functions.times import iso_to_utc_ms
from orderlens.operators.documents import item_key

# Statuses that count an order as completed.
COMPLETED_STATUSES = ("invoiced", "delivered")

# Ids of the ``totals[]`` entries that stand in for missing top-level money fields.
TOTALS_IDS = {"items_value": "Items", "shipping_value": "Shipping",
              "discounts_value": "Discounts", "tax_value": "Tax"}

# The identifier parameter that carries a coupon code.
COUPON_PARAMETER = "couponCode@Marketing"



def _doc() -> Column:
    return F.col("doc")


def _text(c: Column) -> Column:
    return blank_to_null(c)


def _from_totals(totals_id: str) -> Column:
    """Value of the last ``totals[]`` entry with this id and an integer value."""
    matches = F.filter(_doc()["totals"], lambda t: (t["id"] == F.lit(totals_id)) & t["value"].isNotNull())
    return F.try_element_at(matches, F.lit(-1))["value"]


def money_columns() -> dict[str, Column]:
    """Order money: top-level fields, else ``totals[]``; the total is derived last."""
    parts = {
        "items_value": F.coalesce(_doc()["itemsValue"], _from_totals(TOTALS_IDS["items_value"])),
        "shipping_value": F.coalesce(_doc()["shippingValue"], _from_totals(TOTALS_IDS["shipping_value"])),
        "discounts_value": F.coalesce(_doc()["discountsValue"], _from_totals(TOTALS_IDS["discounts_value"])),
        "tax_value": F.coalesce(_doc()["taxValue"], _from_totals(TOTALS_IDS["tax_value"])),
    }
    any_part = F.coalesce(*parts.values()).isNotNull()
    z = F.lit(0).cast("bigint")
    derived = (F.coalesce(parts["items_value"], z) + F.coalesce(parts["shipping_value"], z)
               - F.coalesce(parts["discounts_value"], z) + F.coalesce(parts["tax_value"], z))
    total = F.coalesce(_doc()["totalValue"], _doc()["value"], F.when(any_part, derived))
    return {"total_value": total, **parts}


def derive_order_totals(parsed: DataFrame) -> DataFrame:
    """Per landing with a JSON object body: the five money values of the order."""
    return parsed.filter(_doc().isNotNull()).select(
        "landing_id", *[c.alias(n) for n, c in money_columns().items()])


def order_rows(docs: DataFrame, *keep: str) -> DataFrame:
    """One stored-order row per document (without customer link and audit times).

    ``docs`` holds ``order_id``, ``doc`` and ``version_ts``; the columns named
    in ``keep`` are carried through in front.
    """
    status = _text(_doc()["status"])
    mk = _doc()["marketingData"]
    money = money_columns()
    return docs.select(
        *keep,
        "order_id",
        _text(_doc()["sequence"]).alias("sequence"),
        _text(_doc()["marketplaceOrderId"]).alias("marketplace_order_id"),
        status.alias("status"),
        _text(_doc()["statusDescription"]).alias("status_description"),
        F.coalesce(status.isin(*COMPLETED_STATUSES), F.lit(False)).alias("is_completed"),
        iso_to_utc_ms(_doc()["creationDate"]).alias("creation_ts"),
        F.col("version_ts").alias("last_change_ts"),
        money["total_value"].alias("total_value"),
        money["items_value"].alias("items_value"),
        money["shipping_value"].alias("shipping_value"),
        money["discounts_value"].alias("discounts_value"),
        money["tax_value"].alias("tax_value"),
        _doc()["roundingValue"].alias("rounding_value"),
        _text(_doc()["salesChannel"]).alias("sales_channel"),
        _text(_doc()["seller"]).alias("seller"),
        _text(_doc()["affiliateId"]).alias("affiliate_id"),
        _text(_doc()["affiliateName"]).alias("affiliate_name"),
        _text(_doc()["origin"]).alias("origin"),
        _text(_doc()["source"]).alias("source"),
        _text(_doc()["device"]).alias("device"),
        _text(_doc()["userAgent"]).alias("user_agent"),
        _text(mk["utmSource"]).alias("utm_source"),
        _text(mk["utmMedium"]).alias("utm_medium"),
        _text(mk["utmCampaign"]).alias("utm_campaign"),
        _text(mk["utmTerm"]).alias("utm_term"),
        _text(mk["utmContent"]).alias("utm_content"),
        _text(mk["utmiCp"]).alias("utmi_cp"),
        _text(mk["utmiPart"]).alias("utmi_part"),
        _text(mk["coupon"]).alias("coupon"),
        _text(_doc()["currencyCode"]).alias("currency"),
        _text(_doc()["shippingData"]["address"]["city"]).alias("delivery_city"),
        _text(_doc()["shippingData"]["address"]["state"]).alias("delivery_state"),
    )


def normalize_orders(valid: DataFrame) -> DataFrame:
    """The order row of every valid landing, keyed by landing."""
    return order_rows(valid, "landing_id").select(
        "landing_id", "order_id", "sequence", "status", "is_completed", "creation_ts", "last_change_ts", "sales_channel",
        "utm_source", "utm_medium", "utm_campaign", "coupon", "currency",
    )


def order_lines(latest: DataFrame) -> DataFrame:
    """One line per item of each order's chosen document, ``pos`` from 0."""
    exploded = latest.select("order_id", F.posexplode(_doc()["items"]).alias("pos", "it"))
    it = F.col("it")
    tag_values = F.transform(F.coalesce(it["priceTags"], F.array()), lambda t: t["value"])
    tag_sum = F.aggregate(tag_values, F.lit(0).cast("bigint"),
                          lambda acc, v: acc + F.coalesce(v, F.lit(0).cast("bigint")))
    return exploded.select(
        "order_id",
        F.col("pos").cast("int").alias("pos"),
        F.coalesce(item_key(it), F.concat(F.col("order_id"), F.lit("-"), F.col("pos").cast("string")))
        .alias("unique_item_id"),
        it["productId"].alias("product_id"),
        _text(it["skuId"]).alias("sku_id"),
        _text(it["seller"]).alias("seller"),
        F.coalesce(it["quantity"], F.lit(0)).alias("quantity"),
        it["price"].alias("price"),
        it["listPrice"].alias("list_price"),
        it["sellingPrice"].alias("selling_price"),
        it["manualPrice"].alias("manual_price"),
        F.coalesce(it["sellingPrice"], it["price"]).alias("total_price"),
        F.nullif(tag_sum, F.lit(0).cast("bigint")).alias("total_discount"),
        it["tax"].alias("tax"),
        _text(it["measurementUnit"]).alias("measurement_unit"),
        F.nullif(it["unitMultiplier"], F.lit(0.0)).alias("unit_multiplier"),
        F.coalesce(it["isGift"], F.lit(False)).alias("is_gift"),
        F.lit(False).alias("is_customized"),
        _text(it["refId"]).alias("ref_id"),
        _text(it["skuId"]).alias("sku_ref_id"),
    )


def order_payments(latest: DataFrame) -> DataFrame:
    """One row per payment of each transaction; transactions without payments give none."""
    tx = latest.select("order_id", F.posexplode(_doc()["paymentData"]["transactions"]).alias("transaction_pos", "tx"))
    pay = tx.select("order_id", "transaction_pos", F.col("tx.transactionId").alias("transaction_id"),
                    F.posexplode(F.col("tx.payments")).alias("pos", "p"))
    p = F.col("p")
    return pay.select(
        "order_id",
        F.col("transaction_pos").cast("int").alias("transaction_pos"),
        F.col("pos").cast("int").alias("pos"),
        _text(F.col("transaction_id")).alias("transaction_id"),
        _text(p["id"]).alias("payment_id"),
        _text(p["paymentSystem"]).alias("payment_system"),
        _text(p["group"]).alias("payment_group"),
        _text(p["paymentSystemName"]).alias("payment_name"),
        p["installments"].alias("installments"),
        p["value"].alias("value"),
        _text(p["status"]).alias("status"),
        _text(p["authorizationId"]).alias("authorization_id"),
        _text(p["tid"]).alias("tid"),
        _text(p["nsu"]).alias("nsu"),
        _text(p["acquirer"]).alias("gateway"),
        _text(p["firstDigits"]).alias("card_bin"),
        _text(p["lastDigits"]).alias("card_last4"),
        _text(p["cardHolder"]).alias("card_holder"),
    )


def order_shipments(latest: DataFrame) -> DataFrame:
    """One row per logistics entry, with the first listed SLA and the order's delivery state."""
    delivered = F.coalesce(_text(_doc()["status"]) == F.lit("delivered"), F.lit(False))
    ex = latest.select("order_id", delivered.alias("is_delivered"),
                       F.posexplode(_doc()["shippingData"]["logisticsInfo"]).alias("pos", "li"))
    li = F.col("li")
    return ex.select(
        "order_id",
        F.col("pos").cast("int").alias("pos"),
        _text(li["deliveryChannel"]).alias("delivery_channel"),
        _text(F.get(li["slas"], 0)["name"]).alias("shipping_sla"),
        _text(li["carrier"]).alias("carrier"),
        _text(li["shippingEstimate"]).alias("shipping_estimate"),
        iso_to_utc_ms(li["shippingEstimateDate"]).alias("shipping_estimate_ts"),
        li["shippingPrice"].alias("shipping_value"),
        _text(li["deliveryWindow"]).alias("delivery_window"),
        _text(li["pickupPointId"]).alias("pickup_point_id"),
        _text(li["pickupFriendlyName"]).alias("pickup_friendly_name"),
        "is_delivered",
    )


def order_benefits(latest: DataFrame) -> DataFrame:
    """One row per benefit; the coupon comes from the benefit, the identifiers or the marketing data."""
    rb = _doc()["ratesAndBenefitsData"]
    identifier_codes = F.filter(
        F.transform(rb["rateAndBenefitsIdentifiers"],
                    lambda i: _text(i["matchedParameters"][F.lit(COUPON_PARAMETER)])),
        lambda c: c.isNotNull())
    order_coupon = F.coalesce(F.get(identifier_codes, 0), _text(_doc()["marketingData"]["coupon"]))
    ex = latest.select("order_id", order_coupon.alias("order_coupon"),
                       F.posexplode(rb["benefits"]).alias("pos", "b"))
    b = F.col("b")
    return ex.select(
        "order_id",
        F.col("pos").cast("int").alias("pos"),
        _text(b["id"]).alias("promotion_id"),
        _text(b["name"]).alias("name"),
        _text(b["description"]).alias("description"),
        b["discount"].alias("value"),
        b["isCumulative"].alias("is_cumulative"),
        _text(b["type"]).alias("type"),
        F.coalesce(_text(b["couponCode"]), F.col("order_coupon")).alias("coupon_code"),
    )


def _address(addr: Column, role: str) -> Column:
    geo = addr["geoCoordinates"]
    pair = F.coalesce(F.size(geo) == 2, F.lit(False))
    return F.struct(
        F.lit(role).alias("role"),
        F.lit(role).alias("address_type"),
        _text(addr["street"]).alias("street"),
        _text(addr["number"]).alias("number"),
        _text(addr["complement"]).alias("complement"),
        _text(addr["neighborhood"]).alias("neighborhood"),
        _text(addr["city"]).alias("city"),
        _text(addr["state"]).alias("state"),
        _text(addr["postalCode"]).alias("postal_code"),
        _text(addr["country"]).alias("country"),
        F.when(pair, F.get(geo, 1)).alias("geo_lat"),
        F.when(pair, F.get(geo, 0)).alias("geo_lng"),
    ).alias(role)


def order_addresses(latest: DataFrame) -> DataFrame:
    """The shipping address and the first payment's billing address of each order."""
    first_payment = F.get(F.get(_doc()["paymentData"]["transactions"], 0)["payments"], 0)
    both = F.array(
        F.when(_doc()["shippingData"]["address"].isNotNull(), _address(_doc()["shippingData"]["address"], "shipping")),
        F.when(first_payment["billingAddress"].isNotNull(), _address(first_payment["billingAddress"], "billing")),
    )
    return (latest.select("order_id", F.explode(F.filter(both, lambda a: a.isNotNull())).alias("a"))
            .select("order_id", "a.*"))


def _item_occurrences(valid: DataFrame) -> DataFrame:
    """Every item of every valid landing with the landing's version, for catalog upserts."""
    return valid.select(
        "version_ts", "fetched_at", "landing_id",
        F.posexplode(_doc()["items"]).alias("item_pos", "it"),
    )


def _occurrence_order(pos_col: str | None = "item_pos") -> Column:
    """A sortable landing version (then item position); NULL versions sort lowest."""
    parts = [F.col("version_ts").isNotNull().alias("has_version"), "version_ts", "fetched_at", "landing_id"]
    return F.struct(*parts, *([pos_col] if pos_col else []))


def product_versions(valid: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The latest ``attrs`` of each non-empty productId and the version ``v`` they come from.

    ``earlier`` holds such rows of landings seen before. Partial aggregation makes a product on
    millions of items send one row per map task to the shuffle.
    """
    occ = _item_occurrences(valid).select(
        _text(F.col("it.productId")).alias("product_id"), _occurrence_order().alias("v"),
        F.struct(_text(F.col("it.name")).alias("name"), _text(F.col("it.brandName")).alias("brand")).alias("attrs"),
    ).filter(F.col("product_id").isNotNull())
    if earlier is not None:
        occ = occ.unionByName(earlier)
    return occ.groupBy("product_id").agg(F.max_by("attrs", "v").alias("attrs"), F.max("v").alias("v"))


def product_rows(versions: DataFrame) -> DataFrame:
    return versions.select("product_id", "attrs.name", "attrs.brand", F.col("v.version_ts").alias("source_change_ts"))


def products(valid: DataFrame) -> DataFrame:
    """One product per non-empty productId; the latest occurrence wins, NULLs included."""
    return product_rows(product_versions(valid))


def sku_versions(valid: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The latest ``attrs`` of each non-empty skuId and its latest product link, each with its version.

    ``earlier`` holds such rows of landings seen before.
    """
    it = F.col("it")
    occ = _item_occurrences(valid).select(
        _text(it["skuId"]).alias("sku_id"), _occurrence_order().alias("v"),
        F.struct(
            F.coalesce(_text(it["skuName"]), _text(it["name"])).alias("name"),
            _text(it["refId"]).alias("ref_id"),
            _text(it["ean"]).alias("ean"),
        ).alias("attrs"),
        _text(it["productId"]).alias("product_id"),
    ).filter(F.col("sku_id").isNotNull())
    occ = occ.withColumn("linked_v", F.when(F.col("product_id").isNotNull(), F.col("v")))
    if earlier is not None:
        occ = occ.unionByName(earlier)
    return occ.groupBy("sku_id").agg(
        F.max_by("attrs", "v").alias("attrs"), F.max("v").alias("v"),
        F.max_by("product_id", "linked_v").alias("product_id"), F.max("linked_v").alias("linked_v"))


def sku_rows(versions: DataFrame) -> DataFrame:
    return versions.select("sku_id", "product_id", "attrs.name", "attrs.ref_id", "attrs.ean",
                           F.col("v.version_ts").alias("source_change_ts"))


def skus(valid: DataFrame) -> DataFrame:
    """One SKU per non-empty skuId; the latest occurrence wins, but the product link is sticky."""
    return sku_rows(sku_versions(valid))
