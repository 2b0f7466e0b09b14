"""Erasing the personal data of customers who stopped buying, without changing any sales figure."""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import local_date
from orderlens.operators.documents import is_json_object
from orderlens.operators.erasure import clean_bodies, clear_columns
from orderlens.operators.scope import DEFAULT_ZONE
from orderlens.plans.loads import stage
from orderlens.session import new_run_dir
from orderlens.sources.store import read_stored, write_tables
from orderlens.sources.tables import read_table

CUTOFF = datetime(2026, 1, 1)
TABLES = ("shoppers", "shop_orders", "order_payments", "profile_directory", "order_originals", "order_feed")


class FiguresChanged(RuntimeError):
    """The tables written don't give the sales figures of those read; don't use them."""


def inactive_customers(orders: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """customer_id and number of orders of the customers with a dated order, but none since ``cutoff``."""
    return orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("creation_ts").alias("last"), F.count(F.lit(1)).alias("orders")).filter(
        F.col("last") < F.lit(cutoff).cast("timestamp_ntz")).drop("last")


def sales_figures(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders, customers and money per day, channel and customer type, and each type's customers over all days."""
    money = ("total_value", "items_value", "shipping_value", "discounts_value", "tax_value")
    typed = orders.join(shoppers.select("customer_id", "is_corporate"), "customer_id", "left")
    customers = typed.groupBy("is_corporate", "sales_channel", local_date("creation_ts", DEFAULT_ZONE).alias("day"), "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(m).alias(m) for m in money])
    daily = customers.groupBy("is_corporate", "sales_channel", "day").agg(
        F.count("customer_id").alias("customers"), *[F.sum(m).alias(m) for m in ("orders", *money)])
    ever = typed.select("is_corporate", "customer_id").distinct().groupBy("is_corporate").agg(F.count("customer_id").alias("customers"))
    return daily.unionByName(ever, allowMissingColumns=True)


def erase_customers(spark: SparkSession, tables: dict[str, DataFrame], folder: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Write ``tables`` anew under ``folder`` without the personal data of inactive customers.

    Returns one row per customer: customer_id, erased, and the orders, directory records and
    documents found of an erased one.

    Intermediate results are written too. They hold people only as hashes under a random secret that
    is never stored, and an erased customer's new id is such a hash. The secret is part of the query
    plans, so clear Spark's event log where one is kept.
    """
    secret = secrets.token_hex(32)

    def coded(value: str | Column) -> Column:
        return F.sha2(F.concat(F.lit(secret), value), 256)

    shoppers, orders, directory = tables["shoppers"], tables["shop_orders"], tables["profile_directory"]
    erased = stage(spark, shoppers.join(inactive_customers(orders, cutoff), "customer_id").select(
        coded("customer_id").alias("person"), coded("profile_id").alias("profile"), coded("email").alias("email"), "orders"),
        f"{folder}/_erased")
    people = erased.select("person")
    new_id = F.concat(F.lit("erased:"), F.substring("person", 1, 32))
    orders_gone = orders.withColumn("person", coded("customer_id")).join(people, "person", "left_semi").select("order_id")

    client = F.from_json("body", "clientProfileData STRUCT<userProfileId: STRING, email: STRING>")["clientProfileData"]

    def clients(name: str, key: str) -> DataFrame:
        named = tables[name].filter(is_json_object(F.col("body"))).select(
            *dict.fromkeys((key, "order_id")), coded(client["userProfileId"]).alias("profile"), coded(client["email"]).alias("email"))
        return stage(spark, named.distinct(), f"{folder}/_clients_{name}")

    originals, landings = clients("order_originals", "order_id"), clients("order_feed", "landing_id")

    def of_erased(found: DataFrame) -> DataFrame:
        """Documents that name an erased customer, or belong to an order of one."""
        by_person = [found.join(erased.select(k), k, "left_semi").select(*found.columns) for k in ("profile", "email")]
        return by_person[0].unionByName(by_person[1]).unionByName(found.join(orders_gone, "order_id", "left_semi").select(*found.columns))

    # Documents are counted per pair of profile and email first, so a busy account is one row from there on.
    pairs = originals.select("profile", "email").unionByName(landings.select("profile", "email")).groupBy("profile", "email").count()
    matches = [pairs.join(erased.select("person", k), k).select("person", "profile", "email", "count") for k in ("profile", "email")]
    documents = matches[0].unionByName(matches[1]).distinct().groupBy("person").agg(F.sum("count").alias("documents"))

    keys = F.array_distinct(F.array(coded("id"), coded("user_id")))
    records = directory.select("id", F.explode(keys).alias("profile")).join(erased.select("person", "profile"), "profile")
    in_directory = records.groupBy("person").agg(F.count(F.lit(1)).alias("directory_records"))

    # A record of nobody we know may still hold an erased customer's email.
    known = shoppers.select(F.col("profile_id").alias("profile")).filter(F.col("profile").isNotNull())
    owned = directory.select("id", F.explode(F.array("id", "user_id")).alias("profile")).join(known, "profile", "left_semi").select("id").distinct()
    stray = directory.withColumn("code", coded("email")).join(erased.select(F.col("email").alias("code")), "code", "left_semi").join(
        owned, "id", "left_anti").select("id", F.lit(True).alias("stray"))

    shopper_rows = shoppers.withColumn("person", coded("customer_id")).join(people.withColumn("gone", F.lit(True)), "person", "left")
    gone = F.coalesce("gone", F.lit(False))
    order_rows = orders.withColumn("person", coded("customer_id")).join(people.withColumn("gone", F.lit(True)), "person", "left")
    payment_rows = tables["order_payments"].join(orders_gone.withColumn("gone", F.lit(True)), "order_id", "left")
    renamed = F.when(gone, new_id).otherwise(F.col("customer_id"))
    write_tables(spark, {
        "shoppers": clear_columns(shopper_rows, "shoppers", gone).withColumn("customer_id", renamed),
        "shop_orders": order_rows.withColumn("customer_id", renamed),
        "order_payments": clear_columns(payment_rows, "order_payments", gone),
        "profile_directory": directory.join(records.select("id").distinct(), "id", "left_anti").join(stray, "id", "left").withColumn(
            "email", F.when(F.col("stray").isNull(), F.col("email"))),
        "order_originals": clean_bodies(tables["order_originals"], of_erased(originals), "order_id", F.lit(None).cast("string")),
        "order_feed": clean_bodies(tables["order_feed"], of_erased(landings), "landing_id", F.lit("")),
    }, folder)
    before = sales_figures(orders, shoppers)
    after = sales_figures(read_stored(spark, folder, "shop_orders"), read_stored(spark, folder, "shoppers"))
    if not before.exceptAll(after).unionByName(after.exceptAll(before)).isEmpty():
        raise FiguresChanged(folder)

    counts = erased.select("person", "orders").join(in_directory, "person", "left").join(documents, "person", "left")
    return shoppers.select("customer_id", coded("customer_id").alias("person")).join(counts, "person", "left").select(
        "customer_id", F.col("orders").isNotNull().alias("erased"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "directory_records", "documents")])


def erase_inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    """Who was erased, and how much was found of each, after writing all tables with personal data anew."""
    return erase_customers(spark, {name: read_table(spark, root, name) for name in TABLES}, new_run_dir(spark, "erase"))
