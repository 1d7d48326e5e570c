"""Activity-feed jobs: dedupe, pseudonymize, summarize, protect, reveal and mask.

The feed is the largest table and one subject owns about a tenth of it, so
every job here either aggregates before it joins (partial aggregation absorbs
the hot subject) or joins one row per subject, letting adaptive execution
split the skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privara.functions.hashing import hmac_sha256_hex, sha256_hex
from privara.operators import keys as K
from privara.operators.history import latest_per_key, one_per_key
from privara.operators.linkage import link_identities
from privara.operators.notes import mask_notes
from privara.operators.profiling import approx_distinct_by, exact_sum, month_start
from privara.operators.protection import PSEUDONYM, decrypt_columns
from privara.plans.customers import ProtectedStore, new_store, protect_table
from privara.plans.inputs import resolve_secret, table
from privara.session import spread
from privara.sources.stores import Store

EVENT_PERSONAL_COLUMNS = ("ip_address", "device_id", "note")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "account_events")


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "person_records")


def subject_pseudonym(col: str | F.Column, secret: str) -> F.Column:
    """Keyed pseudonym of a subject ID: HMAC-SHA256 hex over its decimal text."""
    c = F.col(col) if isinstance(col, str) else col
    return hmac_sha256_hex(c.cast("bigint").cast("string"), secret)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id; repeated deliveries are identical copies."""
    return one_per_key(events, "event_id")


def pseudonymize_events(events: DataFrame, secret: str) -> DataFrame:
    """The feed with ID replaced by ``subject_pseudo_id`` and personal columns dropped."""
    return events.select(
        "event_id",
        subject_pseudonym("ID", secret).alias("subject_pseudo_id"),
        "event_ts",
        "ingested_at",
        "event_type",
        "amount",
        "channel",
    )


# ---------------------------------------------------------------- jobs


def dedupe_account_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity feed with each event once."""
    return dedupe_events(_events(spark, tables_dir))


def latest_record_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each customer record: latest UPDATED_AT, then greatest source_file."""
    return latest_per_key(_people(spark, tables_dir), "ID", ["UPDATED_AT", "source_file"])


def pseudonymize_event_subjects(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The feed keyed by a keyed pseudonym of the subject instead of its ID."""
    return pseudonymize_events(spread(_events(spark, tables_dir)), resolve_secret(spark, secret))


def pseudonymous_activity_summary(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Per pseudonymous subject and event type: events, amount, first and last time.

    Aggregates by the real ID first and hashes once per group, not per row:
    the pseudonym is a one-to-one function of the ID, so the groups are the same.
    """
    s = resolve_secret(spark, secret)
    events = dedupe_events(_events(spark, tables_dir).select("event_id", "ID", "event_type", "amount", "event_ts"))
    grouped = events.where(F.col("ID").isNotNull()).groupBy("ID", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        exact_sum("amount").alias("total_amount"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return grouped.select(
        subject_pseudonym("ID", s).alias("subject_pseudo_id"), "event_type", "n_events", "total_amount", "first_ts", "last_ts"
    )


def segment_activity_on_protected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly activity per customer segment, joining on ID only; nothing is decrypted.

    Events are reduced to (ID, month) before the join, so the join sees at most
    one row per subject and month however active the subject is.
    """
    current = latest_per_key(_people(spark, tables_dir).select("ID", "UPDATED_AT", "source_file", "SEGMENT"), "ID",
                             ["UPDATED_AT", "source_file"]).select("ID", "SEGMENT")
    events = dedupe_events(_events(spark, tables_dir).select("event_id", "ID", "event_ts", "amount"))
    per_month = events.where(F.col("ID").isNotNull()).groupBy("ID", month_start("event_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_events"), exact_sum("amount").alias("total_amount")
    )
    joined = per_month.join(current, "ID", "inner")
    return joined.groupBy("SEGMENT", "month").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.sum("n_events").alias("n_events"),
        F.sum("total_amount").cast("double").alias("total_amount"),
    )


def approx_distinct_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active subjects per month, with the exact row count."""
    events = _events(spark, tables_dir).select("ID", month_start("event_ts").alias("month"))
    return approx_distinct_by(events, "month", "ID", "approx_subjects")


def approx_distinct_pseudonyms_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct email pseudonyms per export file, with the exact row count."""
    people = _people(spark, tables_dir).select("source_file", sha256_hex("EMAIL").alias(PSEUDONYM))
    return approx_distinct_by(people, "source_file", PSEUDONYM, "approx_pseudonyms")


def pseudonym_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pseudonyms each subject has carried, first and last seen, and how often."""
    people = _people(spark, tables_dir).where(F.col("ID").isNotNull() & F.col("EMAIL").isNotNull())
    return people.groupBy("ID", sha256_hex("EMAIL").alias(PSEUDONYM)).agg(
        F.min("UPDATED_AT").alias("first_seen"), F.max("UPDATED_AT").alias("last_seen"), F.count(F.lit(1)).alias("n_rows")
    )


def shared_identifier_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudonyms held by two or more subjects: where "one email, one customer" fails."""
    people = _people(spark, tables_dir).where(F.col("ID").isNotNull() & F.col("EMAIL").isNotNull())
    grouped = people.groupBy(sha256_hex("EMAIL").alias(PSEUDONYM)).agg(
        F.countDistinct("ID").alias("n_subjects"), F.count(F.lit(1)).alias("n_rows"), F.min("ID").alias("min_id")
    )
    return grouped.where(F.col("n_subjects") >= 2)


def link_subject_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customer IDs that share an email, national ID or phone (transitively)."""
    return link_identities(_people(spark, tables_dir))


def mask_identifiers_in_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity notes with the subject's own emails and phone numbers masked."""
    return mask_notes(_events(spark, tables_dir), _people(spark, tables_dir))


def protect_event_store(spark: SparkSession, tables_dir: str, label: str = "protect_account_events",
                        keys: Store | None = None, base: str | None = None) -> ProtectedStore:
    """Encrypt the feed's personal columns under subject keys into a fresh store.

    Without ``keys`` a key table is started from ``key_store``; with ``keys`` an
    existing key table (for example the customers') is used and extended.
    """
    store = new_store(spark, label, "protected_events", base=base, keys=keys)
    if keys is None:
        K.seed_key_table(table(spark, tables_dir, "key_store"), store.keys)
    protect_table(
        spark, _events(spark, tables_dir), store.keys, store.protected, store.quarantine,
        columns=EVENT_PERSONAL_COLUMNS, pseudonym_of=None,
    )
    return store


def protect_account_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored protected feed: IP address, device and note as ciphertext."""
    return protect_event_store(spark, tables_dir).read_protected(spark)


def reveal_account_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear IP address, device and note of protected events whose subject still has a key."""
    store = protect_event_store(spark, tables_dir, "reveal_account_events")
    clear = decrypt_columns(store.read_protected(spark), store.read_keys(spark), EVENT_PERSONAL_COLUMNS, hot_values=store.hot_subjects(spark))
    return clear.select("event_id", "ID", *EVENT_PERSONAL_COLUMNS)


def third_party_mentions_in_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes that quote an email address of other customers only, to be cleared before the subject gets a copy.

    Addresses are looked up in a table of owners counted per address, and once
    more with the event's own subject, so no list of owners is ever expanded.
    """
    events = dedupe_events(_events(spark, tables_dir).select("event_id", "ID", "note").where("ID is not null and contains(note, '@')"))
    quoted = F.regexp_extract_all("note", F.lit(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]++"), F.lit(0))
    quoted = F.array_distinct(F.transform(quoted, lambda a: F.lower(F.regexp_replace(a, r"\.+$", ""))))
    mentions = events.select("event_id", "ID", F.explode(quoted).alias("address"))
    people = _people(spark, tables_dir).where("ID is not null and EMAIL is not null")
    owned = people.select("ID", F.lower(F.trim("EMAIL")).alias("address")).distinct()
    owners = owned.groupBy("address").agg(F.count(F.lit(1)).alias("n_owners"))
    others = mentions.join(owned, ["ID", "address"], "left_anti")
    return others.join(owners, "address").select("event_id", "address", "ID", "n_owners")
