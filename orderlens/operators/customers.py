"""Customers: who bought an order, their real email, and keeping emails unique.

A customer key is ``u:<profile id>``, else ``e:<email>`` (or the stored
customer already holding that email), else ``o:<order id>`` for an anonymous
buyer. Directory lookups are joins against pre-aggregated, one-row-per-key
frames, so a buyer who appears on millions of orders never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.text import blank_to_null
from orderlens.functions.times import iso_to_utc_ms
from orderlens.operators.normalize import _occurrence_order

# The relay domain that masks a buyer's real address.
MASK_SUFFIX = ".ct.maskrelay.example"



def _cp() -> Column:
    """The buyer block of a parsed document."""
    return F.col("doc.clientProfileData")


def _mask_pattern(suffix: str) -> str:
    """Whole-address pattern of a masked email; group 1 is the guessed real address."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in suffix)
    return r"(?i)^([^\s\-]+@[^\s\-]+)-.+" + escaped + "$"


def masked_candidate(email: Column, suffix: str = MASK_SUFFIX) -> Column:
    """The real address a masked email embeds (text before the first hyphen), else NULL."""
    return F.nullif(F.regexp_extract(email, _mask_pattern(suffix), 1), F.lit(""))


def is_masked(email: Column, suffix: str = MASK_SUFFIX) -> Column:
    return F.coalesce(email.endswith(F.lit(suffix)), F.lit(False))


def directory_emails(profiles: DataFrame) -> DataFrame:
    """The usable email of each directory ``key``, and whether it was ``found_by`` user_id or id.

    Records with a NULL or empty email are skipped. A match on ``user_id`` comes before one on the
    record's ``id``; among several records the lowest id wins.
    """
    usable = profiles.filter(blank_to_null(F.col("email")).isNotNull())
    names = F.explode(F.array(*[F.struct(F.col(c).alias("key"), F.lit(c).alias("found_by")) for c in ("user_id", "id")]))
    named = usable.select("id", "email", names.alias("name")).select("id", "email", "name.*").filter(F.col("key").isNotNull())
    best = F.min(F.struct(F.col("found_by") != "user_id", F.col("id").isNull(), "id", "email", "found_by"))
    return named.groupBy("key").agg(best.alias("best")).select(
        "key", F.col("best.email").alias("found_email"), F.col("best.found_by").alias("found_by"))


def with_directory_email(df: DataFrame, profiles: DataFrame, key: str = "profile_id") -> DataFrame:
    """Adds ``found_email`` and ``found_by`` ('user_id', 'id' or NULL) for the profile id in ``key``.

    Rows without a profile id get a key of their own that matches nothing, so they don't meet in
    one task. A single join lets adaptive execution split a profile with very many rows.
    """
    own = F.concat(F.lit("\0row "), F.xxhash64(*df.columns).cast("string"))
    keyed = df.withColumn("_key", F.coalesce(key, own))
    return keyed.join(directory_emails(profiles), F.col("_key") == F.col("key"), "left").drop("_key", "key")


def lookup_profile_email(valid: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per valid landing with a profile block: the buyer's real email and where it came from."""
    keys = valid.filter(_cp().isNotNull()).select(
        "landing_id",
        blank_to_null(_cp()["userProfileId"]).alias("profile_id"),
        blank_to_null(_cp()["email"]).alias("doc_email"),
    )
    found = with_directory_email(keys, profiles)
    return found.select(
        "landing_id", "profile_id",
        F.coalesce("found_email", "doc_email").alias("email"),
        F.coalesce("found_by", F.lit("document")).alias("source"),
    )


def email_owners(shoppers: DataFrame) -> DataFrame:
    """Stored customer per exact email (the lowest id if the table ever broke uniqueness)."""
    return (shoppers.filter(F.col("email").isNotNull())
            .groupBy(F.col("email").alias("owner_email"))
            .agg(F.min("customer_id").alias("email_owner")))


def resolve_buyers(latest: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Adds ``customer_id`` and ``is_corporate`` to each order's chosen document.

    Only email-only buyers need the stored email owner, so only their rows
    join on an email. Every other row gets a key of its own that no email equals,
    which spreads these rows over all tasks; a shared NULL would send them to one.
    """
    profile = blank_to_null(_cp()["userProfileId"])
    email = blank_to_null(_cp()["email"])
    lookup = F.when(_cp().isNotNull() & profile.isNull(), email)
    keyed = latest.withColumn("_lookup_email", F.coalesce(lookup, F.concat(F.lit("\0order "), "order_id")))
    joined = keyed.join(email_owners(shoppers), F.col("_lookup_email") == F.col("owner_email"), "left")
    customer_id = (
        F.when(_cp().isNull(), F.lit(None).cast("string"))
        .when(profile.isNotNull(), F.concat(F.lit("u:"), profile))
        .when(email.isNotNull(), F.coalesce(F.col("email_owner"), F.concat(F.lit("e:"), email)))
        .otherwise(F.concat(F.lit("o:"), F.col("order_id")))
    )
    is_corporate = F.when(_cp().isNotNull(), F.coalesce(_cp()["isCorporate"], F.lit(False)))
    return (joined.withColumn("customer_id", customer_id)
            .withColumn("is_corporate", is_corporate)
            .drop("_lookup_email", "owner_email", "email_owner"))


def customer_batch(buyers: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """One shopper row per resolved customer, from its newest document.

    With a profile directory, a profile customer's email is the directory's
    real address when one is found, else the document's.
    """
    rows = buyers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", _occurrence_order(None).alias("v"),
        blank_to_null(_cp()["userProfileId"]).alias("profile_id"),
        blank_to_null(_cp()["email"]).alias("email"),
        blank_to_null(_cp()["firstName"]).alias("first_name"),
        blank_to_null(_cp()["lastName"]).alias("last_name"),
        blank_to_null(_cp()["phone"]).alias("phone"),
        blank_to_null(_cp()["document"]).alias("document"),
        blank_to_null(_cp()["documentType"]).alias("document_type"),
        "is_corporate",
        blank_to_null(_cp()["corporateName"]).alias("corporate_name"),
        blank_to_null(_cp()["tradeName"]).alias("trade_name"),
        blank_to_null(_cp()["stateInscription"]).alias("state_inscription"),
        iso_to_utc_ms(_cp()["birthDate"]).alias("birth_ts"),
        blank_to_null(_cp()["gender"]).alias("gender"),
        F.col("version_ts").alias("source_change_ts"),
    )
    attrs = [c for c in rows.columns if c not in ("customer_id", "v")]
    newest = rows.groupBy("customer_id").agg(F.max_by(F.struct(*attrs), "v").alias("a")).select(
        "customer_id", "a.*")
    if profiles is None:
        return newest
    found = with_directory_email(newest, profiles)
    return found.withColumn("email", F.coalesce("found_email", "email")).drop("found_email", "found_by")


def unique_emails(rows: DataFrame, stored: DataFrame,
                  touched: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Withhold emails that two customers would share; returns (rows, clashes).

    The customer that held the email in ``stored`` keeps it, else the lowest
    customer id. Rows with a NULL email skip the ranking entirely, so the
    window only ever partitions real addresses. ``touched`` (one ``email``
    column) limits the ranking to the addresses a batch wrote: with stored
    emails unique, no other address can clash, and the rest of the table
    passes through an anti-join instead of a shuffle.
    """
    candidates = rows.filter(F.col("email").isNotNull())
    passthrough = rows.filter(F.col("email").isNull())
    if touched is not None:
        emails = touched.filter(F.col("email").isNotNull()).select("email").distinct()
        passthrough = passthrough.unionByName(candidates.join(emails, "email", "left_anti"))
        candidates = candidates.join(emails, "email", "left_semi")
    held = stored.filter(F.col("email").isNotNull()).select(
        F.col("customer_id").alias("_holder_id"), F.col("email").alias("_held_email"))
    ranked = (candidates
              .join(held, (F.col("customer_id") == F.col("_holder_id")) & (F.col("email") == F.col("_held_email")),
                    "left")
              .withColumn("_held", F.col("_holder_id").isNotNull())
              .drop("_holder_id", "_held_email"))
    w = Window.partitionBy("email").orderBy(F.col("_held").desc(), F.col("customer_id").asc())
    ranked = ranked.withColumn("_rank", F.row_number().over(w)).withColumn("_keeper", F.first("customer_id").over(w))
    clashes = ranked.filter(F.col("_rank") > 1).select(
        "customer_id", F.col("email").alias("withheld_email"), F.col("_keeper").alias("kept_by"))
    kept = ranked.withColumn("email", F.when(F.col("_rank") == 1, F.col("email"))).drop("_held", "_rank", "_keeper")
    return kept.unionByName(passthrough.select(*kept.columns)), clashes


def export_masked_emails(shoppers: DataFrame, suffix: str = MASK_SUFFIX) -> DataFrame:
    """Customers with a masked relay email, with the real address guessed from the mask."""
    return shoppers.filter(is_masked(F.col("email"), suffix)).select(
        "customer_id", F.col("email").alias("masked_email"),
        masked_candidate(F.col("email"), suffix).alias("candidate_email"))


def sync_masked_emails(shoppers: DataFrame, profiles: DataFrame,
                       suffix: str = MASK_SUFFIX) -> tuple[DataFrame, DataFrame]:
    """Outcome per masked profile customer, and shoppers with the updated emails.

    Candidates are processed newest ``updated_at`` first, then lowest id; a
    found email is 'failed' when another customer held it before the sync or
    an earlier candidate takes it. Both are set operations: an anti-join
    against stored owners and a rank within each found email.
    """
    cands = shoppers.filter(F.col("profile_id").isNotNull() & is_masked(F.col("email"), suffix)).select(
        "customer_id", "profile_id", "email", "updated_at")
    found = with_directory_email(cands, profiles)
    owners = shoppers.filter(F.col("email").isNotNull()).select(
        F.col("email").alias("_owned"), F.col("customer_id").alias("_owner"))
    taken = (found.filter(F.col("found_email").isNotNull())
             .join(owners, (F.col("found_email") == F.col("_owned")) & (F.col("_owner") != F.col("customer_id")),
                   "left_semi")
             .select("customer_id").withColumn("_taken", F.lit(True)))
    judged = found.join(taken, "customer_id", "left")
    same = F.lower(F.col("found_email")) == F.lower(F.col("email"))
    skipped = F.col("found_email").isNull() | same
    contenders = judged.filter(~skipped & F.col("_taken").isNull())
    w = Window.partitionBy("found_email").orderBy(F.col("updated_at").desc_nulls_last(), F.col("customer_id"))
    first_wins = contenders.withColumn("_first", F.row_number().over(w) == 1).select("customer_id", "_first")
    outcome_rows = judged.join(first_wins, "customer_id", "left")
    outcome = (F.when(skipped, F.lit("skipped"))
               .when(F.col("_taken") | ~F.col("_first"), F.lit("failed"))
               .otherwise(F.lit("updated")))
    outcomes = outcome_rows.select(
        "customer_id", outcome.alias("outcome"),
        F.when(outcome == "updated", F.col("found_email")).alias("new_email"))
    updates = outcomes.filter(F.col("outcome") == "updated").select("customer_id", "new_email")
    updated = (shoppers.join(updates, "customer_id", "left")
               .withColumn("email", F.coalesce("new_email", "email")).drop("new_email")
               .select(*shoppers.columns))
    return outcomes, updated


def normalized_email(email: Column, suffix: str = MASK_SUFFIX) -> Column:
    """Trimmed, lower-cased email, unmasked when it embeds a real address."""
    e = F.nullif(F.lower(F.trim(email)), F.lit(""))
    return F.when(e.endswith(F.lit(suffix)) & masked_candidate(e, suffix).isNotNull(),
                  masked_candidate(e, suffix)).otherwise(e)
