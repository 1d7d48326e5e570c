"""Data-subject requests: erasure by key deletion, its proof, and access exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privara.functions.text import national_phone_digits
from privara.operators import keys as K
from privara.operators.protection import decrypt_columns
from privara.plans.customers import ProtectedStore, protect_customer_store, reveal
from privara.plans.events import protect_event_store
from privara.plans.inputs import table
from privara.session import new_run_dir, new_table_name, ntz_literal, run_timestamp
from privara.sources.stores import Store, as_store, bucketed, discard


def erasure_requests(requests: DataFrame) -> DataFrame:
    """Erasure requests to honour: type ``erasure``, not rejected, with a subject."""
    return requests.where(
        (F.col("request_type") == "erasure") & (F.col("status") != "rejected") & F.col("ID").isNotNull()
    ).select("request_id", "ID")


def erase(spark: SparkSession, key_path: str | Store, requests: DataFrame, out_key_path: str | Store,
          log_path: str) -> None:
    """Write the key table without erased subjects' keys, and a log of which request erased which ID.

    Deleting a subject's key makes every copy of its ciphertext unreadable at
    once ("crypto-shredding"). Running it again finds nothing more to delete.
    """
    keys = K.read_key_table(spark, key_path)
    todo = erasure_requests(requests)
    log = todo.join(keys.select("ID", F.lit(True).alias("key_present")), "ID", "left").select(
        "request_id", "ID", F.coalesce("key_present", F.lit(False)).alias("key_deleted"),
        ntz_literal(run_timestamp()).alias("erased_at"),
    )
    log.write.mode("append").parquet(log_path)
    as_store(out_key_path).write(K.erase_keys(keys, todo))


def erase_subjects_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key table after honouring erasure requests by deleting the subjects' keys."""
    base = new_run_dir(spark, "erase_subjects_by_key")
    K.seed_key_table(table(spark, tables_dir, "key_store"), f"{base}/keys")
    erase(spark, f"{base}/keys", table(spark, tables_dir, "subject_requests"), f"{base}/keys_after", f"{base}/erasure_log")
    discard(spark, Store(f"{base}/keys"))
    return K.read_key_table(spark, f"{base}/keys_after")


def erasure_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per erasure request: protected rows still stored, key gone, and none readable."""
    store = protect_customer_store(spark, tables_dir, "erasure_verification")
    base = store.base
    requests = table(spark, tables_dir, "subject_requests")
    keys_after = bucketed(spark, f"{base}/keys_after", new_table_name("keys_after"))
    erase(spark, store.keys, requests, keys_after, f"{base}/erasure_log")
    discard(spark, store.keys)
    after = ProtectedStore(store.protected, keys_after, store.quarantine, base)
    todo = erasure_requests(requests)
    wanted = todo.select("ID").distinct()
    stored = store.read_protected(spark).select("ID").join(wanted, "ID", "left_semi").groupBy("ID").agg(
        F.count(F.lit(1)).alias("protected_rows")
    )
    readable = reveal(spark, after).select("ID").join(wanted, "ID", "left_semi").groupBy("ID").agg(
        F.count(F.lit(1)).alias("readable_rows")
    )
    present = after.read_keys(spark).select("ID").join(wanted, "ID", "left_semi").distinct().withColumn("kp", F.lit(True))
    out = todo.join(stored, "ID", "left").join(readable, "ID", "left").join(present, "ID", "left")
    return out.select(
        "request_id",
        "ID",
        F.coalesce("protected_rows", F.lit(0)).cast("bigint").alias("protected_rows"),
        F.coalesce("kp", F.lit(False)).alias("key_present"),
        F.coalesce("readable_rows", F.lit(0)).cast("bigint").alias("readable_rows"),
    )


def subject_access_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per access request: the subject's stored records and events, and its emails in clear.

    Requested subjects are semi-joined into both protected tables first, so
    only their rows are counted or decrypted.
    """
    customers = protect_customer_store(spark, tables_dir, "subject_access_export")
    events = protect_event_store(spark, tables_dir, keys=customers.keys, base=customers.base)
    requests = table(spark, tables_dir, "subject_requests").where(
        (F.col("request_type") == "access") & F.col("ID").isNotNull()
    ).select("request_id", "ID")
    wanted = requests.select("ID").distinct()
    records = customers.read_protected(spark).join(wanted, "ID", "left_semi")
    n_records = records.groupBy("ID").agg(F.count(F.lit(1)).alias("n_records"))
    n_events = (
        events.read_protected(spark).select("ID").join(wanted, "ID", "left_semi")
        .groupBy("ID").agg(F.count(F.lit(1)).alias("n_events"))
    )
    clear = decrypt_columns(records.select("ID", "EMAIL"), customers.read_keys(spark), ["EMAIL"])
    emails = clear.where(F.col("EMAIL").isNotNull()).groupBy("ID").agg(F.array_sort(F.collect_set("EMAIL")).alias("emails"))
    out = requests.join(n_records, "ID", "left").join(n_events, "ID", "left").join(emails, "ID", "left")
    return out.select(
        "request_id",
        "ID",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("emails", F.array().cast("array<string>")).alias("emails"),
    )


def match_requests_to_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with the number of customers who carry its contact, the customer if there is one, and whether it is theirs.

    Identifies requests that name no subject, and catches those made for somebody
    else. Owners are counted once per contact, and a request is looked up among
    them by contact and ID, so a placeholder address with very many owners is
    never expanded.
    """
    requests = table(spark, tables_dir, "subject_requests").select("request_id", "ID", "contact")
    people = table(spark, tables_dir, "person_records").where(F.col("ID").isNotNull())
    email = lambda c: F.lower(F.trim(c))
    carried = F.array(
        F.struct(F.lit("email").alias("kind"), email(F.col("EMAIL")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), national_phone_digits(F.col("TELNR")).alias("value")),
    )
    owned = people.select(F.col("ID").alias("owner"), F.inline(carried)).where("value != ''")
    kind = F.when(F.contains("contact", F.lit("@")), "email").when(F.col("contact").isNotNull(), "phone")
    value = F.when(F.col("contact_kind") == "email", email(F.col("contact"))).otherwise(national_phone_digits(F.col("contact")))
    asked = requests.withColumn("contact_kind", kind).withColumn("value", value).withColumnRenamed("contact_kind", "kind")
    # Only contacts that some request gives take part from here on.
    owned = owned.join(asked.select("kind", "value").distinct(), ["kind", "value"], "left_semi").distinct()
    owners = owned.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"), F.min("owner").alias("first"))
    own = owned.select("kind", "value", F.col("owner").alias("ID"), F.lit(True).alias("own"))
    out = asked.join(owners, ["kind", "value"], "left").join(own, ["kind", "value", "ID"], "left")
    return out.select(
        "request_id",
        "ID",
        F.col("kind").alias("contact_kind"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_owners"),
        F.when(F.col("n") == 1, F.col("first")).alias("matched_id"),
        F.when(F.col("ID").isNotNull() & F.col("kind").isNotNull(), F.coalesce("own", F.lit(False))).alias("verified"),
    )
