"""Jobs on one key table that several protected tables share."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privara.functions.crypto import normalized_key
from privara.functions.hashing import sha256_hex
from privara.operators import keys as K
from privara.operators.protection import PSEUDONYM, SUBJECT, join_keys
from privara.plans.customers import new_store, protect_customer_store, rotate_stores
from privara.plans.events import EVENT_PERSONAL_COLUMNS, protect_event_store
from privara.operators.retention import expired_subjects, without
from privara.operators.wrapped_keys import change_master, wrap_keys
from privara.plans.inputs import resolve_secret, table
from privara.session import new_run_dir, new_table_name, ntz_literal
from privara.sources.stores import Store, discard
from privara.sources.tables import rewrite_table_in_place, write_table_replace


def _opened(cipher: str, key: str) -> F.Column:
    return F.try_aes_decrypt(F.col(cipher), F.col(key), F.lit("GCM"))


def rotate_keys_across_stores(
    spark: SparkSession, tables_dir: str, rotate_before: _dt.datetime = _dt.datetime(2025, 1, 1)
) -> DataFrame:
    """Rotate old keys of customers and activity together; per rotated ID, the values that its new and old key open.

    The old tables and the old keys are deleted only after these counts are stored.
    """
    customers = protect_customer_store(spark, tables_dir, "rotate_keys_across_stores")
    events = protect_event_store(spark, tables_dir, keys=customers.keys, base=customers.base)
    new_customers, new_events = rotate_stores(spark, [customers, events], rotate_before, usable_only=True)
    old = customers.read_keys(spark).where(F.col("created_at") < ntz_literal(rotate_before))
    old = old.select("ID", normalized_key("encryption_key").alias("old_key")).where("old_key is not null")
    rotated = old.join(new_customers.read_keys(spark).select("ID", F.col("encryption_key").alias("new_key")), "ID")
    keys = rotated.withColumnRenamed("ID", SUBJECT)

    def opened_values(data: DataFrame, columns: tuple, intact, name: str) -> DataFrame:
        rows = join_keys(data, keys, "ID", "inner")
        total = lambda tests: F.sum(sum((F.coalesce(t, F.lit(False)).cast("bigint") for t in tests), F.lit(0)))
        return rows.groupBy("ID").agg(
            total([intact(_opened(c, "new_key")) for c in columns]).alias(name),
            total([_opened(c, "old_key").isNotNull() for c in columns]).alias(f"{name}_old"),
        )

    emails = opened_values(new_customers.read_protected(spark).select("ID", "EMAIL", PSEUDONYM), ("EMAIL",),
                           lambda clear: sha256_hex(clear) == F.col(PSEUDONYM), "customer_values")
    activity = opened_values(new_events.read_protected(spark).select("ID", *EVENT_PERSONAL_COLUMNS), EVENT_PERSONAL_COLUMNS,
                             lambda clear: clear.isNotNull(), "event_values")
    counted = rotated.select("ID").join(emails, "ID", "left").join(activity, "ID", "left")
    n = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    report = Store(f"{customers.base}/rotation_report")
    report.write(counted.select(
        "ID", n("customer_values").alias("customer_values"), n("event_values").alias("event_values"),
        (n("customer_values_old") + n("event_values_old")).alias("old_key_values"),
    ))
    for replaced in (customers.keys, customers.protected, events.protected):
        discard(spark, replaced)
    return report.read(spark)


def protect_stores_concurrently(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protect customers and activity at the same time on one key table; per subject, its keys and the values they open.

    Neither job waits for the other. If one fails, what the other wrote stays
    readable, and the failed one can be run again on the same keys.
    """
    store = new_store(spark, "protect_stores_concurrently", "protected_customers")
    K.seed_key_table(table(spark, tables_dir, "key_store"), store.keys)
    with ThreadPoolExecutor(2) as jobs:
        running = [jobs.submit(protect, spark, tables_dir, keys=store.keys, base=store.base) for protect in (protect_customer_store, protect_event_store)]
    customers, activity = (job.result() for job in running)
    keys = store.read_keys(spark)
    usable = K.usable_keys(keys).withColumnRenamed("ID", SUBJECT)

    def opened_values(protected, columns: tuple, name: str) -> DataFrame:
        rows = join_keys(protected.read_protected(spark).select("ID", *columns), usable, "ID", "inner", protected.hot_subjects(spark))
        # A cipher opens only with its own key and unaltered, so what opens is the original.
        return rows.groupBy("ID").agg(F.sum(sum(_opened(c, "key").isNotNull().cast("bigint") for c in columns)).alias(name))

    out = keys.groupBy("ID").agg(F.count(F.lit(1)).alias("n_keys"))
    out = out.join(opened_values(customers, ("EMAIL",), "customer_values"), "ID", "left")
    out = out.join(opened_values(activity, EVENT_PERSONAL_COLUMNS, "event_values"), "ID", "left")
    return out.select("ID", "n_keys", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("customer_values", "event_values")])


def wrap_key_store(spark: SparkSession, tables_dir: str, master: bytes | None = None, new_master: bytes | None = None) -> DataFrame:
    """Store all usable keys under a master key, then change it; per subject, its wrapped key and a digest of the key itself.

    Master keys not given are read as hex digits from the settings of the purposes
    ``master`` and ``new_master``.
    """
    old = master or bytes.fromhex(resolve_secret(spark, None, "master"))
    new = new_master or bytes.fromhex(resolve_secret(spark, None, "new_master"))
    if old == new:
        raise ValueError("the new master key is the old one")
    keys, base, name = table(spark, tables_dir, "key_store"), new_run_dir(spark, "wrap_key_store"), new_table_name("wrapped_keys")
    unusable = keys.where(normalized_key("encryption_key").isNull())
    Store(f"{base}/quarantine").write(unusable.select("ID", "created_at", F.length("encryption_key").alias("key_bytes")))
    write_table_replace(wrap_keys(keys, old), name, f"{base}/under_first")
    replaced = change_master(spark, name, old, new, f"{base}/under_second")
    discard(spark, Store(f"{base}/under_first", replaced))
    opens = lambda key: F.try_aes_decrypt("wrapped_key", F.lit(key), F.lit("GCM"))
    digest = F.sha2(F.aes_decrypt("wrapped_key", F.lit(new), F.lit("GCM")), 256)
    return spark.table(name).select("ID", "wrapped_key", "created_at", digest.alias("key_fingerprint"), opens(old).isNotNull().alias("old_master_opens"))


def expire_inactive_subjects(spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = _dt.datetime(2025, 1, 1)) -> DataFrame:
    """Delete records, activity and keys of subjects not heard of since ``cutoff``; per subject, what was deleted.

    Keys go first. So after a stop, whoever still has rows is found again by the next run.
    """
    base, names = new_run_dir(spark, "expire_inactive_subjects"), {}
    for name in ("key_store", "person_records", "account_events"):
        names[name] = new_table_name(name)
        write_table_replace(table(spark, tables_dir, name), names[name], f"{base}/{name}")
    expired = expired_subjects(spark.table(names["person_records"]), spark.table(names["account_events"]), table(spark, tables_dir, "subject_requests"), cutoff)
    keyed = spark.table(names["key_store"]).select("ID").distinct().withColumn("had_key", F.lit(True))
    report = Store(f"{base}/expired")
    report.write(expired.join(keyed, "ID", "left").select("ID", "last_seen", "n_records", "n_events", F.coalesce("had_key", F.lit(False)).alias("had_key")))
    for name, stored in names.items():
        replaced = rewrite_table_in_place(spark, stored, lambda rows: without(rows, report.read(spark)), f"{base}/{name}_kept")
        discard(spark, Store(f"{base}/{name}", replaced))
    return report.read(spark)
