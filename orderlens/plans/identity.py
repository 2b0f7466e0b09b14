"""Customer identity: which stored customers are one person.

Customers are linked through normalized emails: their own (trimmed,
lower-cased, unmasked) and those the profile directory holds for their
profile id. The links form a bipartite graph between customers and email
keys; a key joins the graph only when at least one customer holds it as its
own email, so two customers that merely share a directory email are not
linked unless someone actually owns that address.

Identities are the connected components of that graph. The number of rounds
to find them grows with the logarithm of the longest chain of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.components import connected_components
from orderlens.operators.customers import normalized_email
from orderlens.sources.tables import read_table


def email_memberships(shoppers: DataFrame, profiles: DataFrame) -> DataFrame:
    """(customer_id, email_key) pairs: own emails, plus directory emails of owned keys."""
    own = shoppers.select("customer_id", normalized_email(F.col("email")).alias("email_key")).filter(
        F.col("email_key").isNotNull())
    directory = profiles.select("id", "user_id", normalized_email(F.col("email")).alias("email_key")).filter(
        F.col("email_key").isNotNull())
    with_profile = shoppers.filter(F.col("profile_id").isNotNull()).select("customer_id", "profile_id")
    by_id = with_profile.join(directory, F.col("profile_id") == F.col("id")).select("customer_id", "email_key")
    by_user = with_profile.join(directory, F.col("profile_id") == F.col("user_id")).select(
        "customer_id", "email_key")
    owned_keys = own.select("email_key").distinct()
    borrowed = by_id.unionByName(by_user).join(owned_keys, "email_key", "left_semi")
    return own.unionByName(borrowed).distinct()


def resolve_identities(shoppers: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per customer: its identity (smallest member id) and the identity's size."""
    # Prefixes keep ids and emails apart and let a customer, never an email, be the smallest node.
    edges = email_memberships(shoppers, profiles).select(
        F.concat(F.lit("c"), "customer_id").alias("customer"), F.concat(F.lit("e"), "email_key").alias("key"))
    found = connected_components(edges).where("node like 'c%'").select(
        F.substring("node", 2, 2 ** 30).alias("customer_id"), F.substring("component", 2, 2 ** 30).alias("found"))
    labels = shoppers.select("customer_id").join(found, "customer_id", "left").select(
        "customer_id", F.coalesce("found", "customer_id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("identity_id"), "component_size")


def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Groups the stored customers into identities across emails, masks and directory records."""
    return resolve_identities(read_table(spark, root, "shoppers"),
                              read_table(spark, root, "profile_directory"))
