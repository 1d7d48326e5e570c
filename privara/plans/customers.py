"""Customer-table jobs: pseudonymize, key, encrypt, store, reveal and inspect.

The protection flow stores keys for new subjects first, then writes the
protected table with the email only as ciphertext, so clear email never
reaches storage. Reading back decrypts through one join to the key table,
either with the DataFrame API or from SQL.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privara.functions.crypto import decrypt, encrypt, register_sql_functions
from privara.operators import keys as K
from privara.operators.protection import (
    PSEUDONYM,
    SUBJECT,
    decrypt_columns,
    encrypt_columns,
    MAX_HOT_SUBJECTS,
    REFUSED,
    hot_from_counts,
    is_encrypted,
    join_keys,
    protect_or_refuse,
    pseudonymize as add_pseudonym,
    split_protectable,
)
from privara.plans.inputs import resolve_secret, table
from privara.session import new_run_dir, new_table_name, run_timestamp, spread
from privara.sources.stores import Store, as_store, bucketed, discard, move_folder

PERSONAL_COLUMNS = ("NAME_", "EMAIL", "TCNUMBER", "TELNR")


@dataclasses.dataclass(frozen=True)
class ProtectedStore:
    """Where one protection run left its tables (all under ``base``)."""

    protected: Store
    keys: Store
    quarantine: Store
    base: str

    def read_protected(self, spark: SparkSession) -> DataFrame:
        return self.protected.read(spark)

    def read_keys(self, spark: SparkSession) -> DataFrame:
        return K.read_key_table(spark, self.keys)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return self.quarantine.read(spark)

    def hot_subjects(self, spark: SparkSession) -> list | None:
        """Subjects with so many protected rows that joins must spread them; None if the table has no summary."""
        return hot_from_summary(spark, self.protected)


def new_store(spark: SparkSession, label: str, data_name: str, base: str | None = None,
              keys: Store | None = None) -> ProtectedStore:
    """A fresh protected store: the key table bucketed by subject, data and quarantine as files.

    Only the key table (one row per subject) is bucketed: bucketing the data by
    subject would put all rows of a very active subject into one bucket.
    """
    base = base or new_run_dir(spark, label)
    tag = new_table_name(label)
    return ProtectedStore(
        protected=Store(f"{base}/{data_name}"),
        keys=keys or bucketed(spark, f"{base}/keys", f"{tag}_keys"),
        quarantine=Store(f"{base}/{data_name}_quarantine"),
        base=base,
    )


# Lies in a protected table's folder, where readers of the table pass over it.
SUMMARY = "_frequent_subjects"


def hot_from_summary(spark: SparkSession, protected: Store) -> list | None:
    """The hot subjects by the summary that :func:`protect_table` stored with the table, or None.

    A summary has every subject with over one in ``MAX_HOT_SUBJECTS`` of the rows, and
    so at most that many subjects. Summaries of several parts of a table add up: what
    a subject has in parts that don't list it is at most that share of them.
    """
    summary = Store(f"{protected.location}/{SUMMARY}")
    if not summary.exists(spark):
        return None
    return hot_from_counts(summary.read(spark).groupBy("ID").agg(F.sum("n").alias("n")), "ID")


def protect_table(
    spark: SparkSession,
    data: DataFrame,
    keys: str | Store,
    protected: str | Store,
    quarantine: str | Store,
    columns=("EMAIL",),
    subject: str = "ID",
    pseudonym_of: str | None = "EMAIL",
    created_at: _dt.datetime | None = None,
    secret: str | None = None,
) -> None:
    """Store ``data`` in the new folder ``protected`` with ``columns`` encrypted, using and extending the key table ``keys``.

    1. One scan of the subjects counts their rows. Subjects without a stored key get
       one, added to the key table before any use.
    2. One scan of the rows takes the pseudonym from clear text and encrypts
       ``columns``; the key never reaches the output. With a ``secret`` the pseudonym
       is a keyed one, which nobody can confirm by hashing a guess.
    3. Rows with a NULL subject or an unusable stored key leave that same pass for the
       quarantine table, with the pseudonym but without ``columns``: no clear value is stored.

    The protected table appears at once when it is complete.
    """
    protected, pass_dir = as_store(protected), f"{as_store(protected).location}-{uuid.uuid4().hex[:8]}"
    counts = Store(f"{pass_dir}/subjects")
    counts.write(data.groupBy(F.col(subject).alias("ID")).agg(F.count(F.lit(1)).alias("n")))
    per_subject = counts.read(spark).where("ID is not null")
    K.issue_keys(spark, per_subject, keys, "ID", created_at)
    total, n_rows = (df.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] for df in (per_subject, counts.read(spark)))
    summary = Store(f"{pass_dir}/rows/refused=false/{SUMMARY}")
    frequent = per_subject.where(F.col("n") * MAX_HOT_SUBJECTS > total)
    hot = hot_from_counts(frequent, "ID")
    rows = protect_or_refuse(data, K.read_key_table(spark, keys), columns, subject, pseudonym_of, secret, hot, rows=n_rows)
    rows.write.partitionBy(REFUSED).parquet(f"{pass_dir}/rows")
    schema = rows.drop(REFUSED).schema
    kept, refused = (Store(f"{pass_dir}/rows/{REFUSED}={which}") for which in ("false", "true"))
    if not kept.exists(spark):
        kept.write(spark.createDataFrame([], schema))
    frequent.write.parquet(summary.location)
    set_aside = refused.read(spark, schema) if refused.exists(spark) else spark.createDataFrame([], schema)
    reason = F.when(F.col(subject).isNull(), F.lit("null_id")).otherwise(F.lit("invalid_key"))
    as_store(quarantine).write(set_aside.drop(*columns).withColumn("reason", reason), mode="overwrite")
    if not move_folder(spark, kept.location, protected.location):
        raise FileExistsError(f"{protected.location} exists; protect into a new folder")
    discard(spark, Store(pass_dir))


def protect_customer_store(spark: SparkSession, tables_dir: str, label: str = "protect_customers", keys: Store | None = None,
                           base: str | None = None) -> ProtectedStore:
    """Run the customer protection flow into a fresh store; keys start from ``key_store`` unless ``keys`` are given."""
    store = new_store(spark, label, "protected_customers", base=base, keys=keys)
    if keys is None:
        K.seed_key_table(table(spark, tables_dir, "key_store"), store.keys)
    protect_table(spark, table(spark, tables_dir, "person_records"), store.keys, store.protected, store.quarantine)
    return store


def reveal(spark: SparkSession, store: ProtectedStore) -> DataFrame:
    """ID, clear email and pseudonym of every protected row whose subject has a key."""
    protected = store.read_protected(spark)
    clear = decrypt_columns(protected, store.read_keys(spark), ["EMAIL"], hot_values=store.hot_subjects(spark))
    return clear.select("ID", F.col("EMAIL").alias("email"), PSEUDONYM)


def rotate_stores(spark: SparkSession, stores: list[ProtectedStore], rotate_before: _dt.datetime,
                  usable_only: bool = False) -> list[ProtectedStore]:
    """Replace keys created before ``rotate_before`` in all ``stores`` that share one key table.

    Every column marked as encrypted is encrypted anew where its subject's key
    changes. New keys are stored before any data is written, and the given
    stores stay as they are, so all rows can be read if a step fails. The new
    stores are returned; whoever owns the old ones deletes them, with the old keys.
    With ``usable_only``, stored keys that no cipher takes are left as they are.
    """
    keys, tag = stores[0].read_keys(spark), uuid.uuid4().hex[:8]
    plan = Store(f"{stores[0].base}/rotation-{tag}")
    due = K.rotation_plan(keys, rotate_before, run_timestamp())
    plan.write(due.where(F.col("old_key").isNotNull()) if usable_only else due)
    rotation = plan.read(spark)
    new_keys = bucketed(spark, f"{stores[0].base}/keys-{tag}", new_table_name("rotated_keys"))
    kept = keys.join(rotation.select("ID"), "ID", "left_anti")
    new_keys.write(kept.unionByName(rotation.select("ID", "encryption_key", "created_at")))
    side = rotation.select(F.col("ID").alias(SUBJECT), "old_key", F.col("encryption_key").alias("new_key"))
    after = []
    for store in stores:
        data = store.read_protected(spark)
        anew = lambda c: F.when(F.col("new_key").isNull(), F.col(c)).otherwise(encrypt(decrypt(F.col(c), F.col("old_key")), F.col("new_key")))
        columns = [anew(f.name).alias(f.name, metadata=f.metadata) if is_encrypted(data, f.name) else F.col(f.name) for f in data.schema]
        moved = dataclasses.replace(store, protected=Store(f"{store.protected.location}-{tag}"), keys=new_keys)
        moved.protected.write(join_keys(data, side, "ID", "left", store.hot_subjects(spark)).select(*columns))
        after.append(moved)
    discard(spark, plan)  # it holds the old keys
    return after


# ---------------------------------------------------------------- jobs


def pseudonymize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer row plus ``customer_pseudo_id``, the SHA-256 hex of its email."""
    return add_pseudonym(table(spark, tables_dir, "person_records"), "EMAIL")


def pseudonymize_keyed(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Every customer row plus an HMAC-SHA256 pseudonym of its email under a secret."""
    people = spread(table(spark, tables_dir, "person_records"))
    return add_pseudonym(people, "EMAIL", secret=resolve_secret(spark, secret))


def distinct_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-NULL customer ID once: the unit that owns a key."""
    return K.distinct_subjects(table(spark, tables_dir, "person_records"))


def preview_limit(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` pseudonymized rows by ID then pseudonym (NULLs last): a top-k, no full sort."""
    people = add_pseudonym(table(spark, tables_dir, "person_records").select("ID", "EMAIL"), "EMAIL")
    ordered = people.select("ID", PSEUDONYM).orderBy(
        F.col("ID").asc_nulls_last(), F.col(PSEUDONYM).asc_nulls_last()
    )
    return ordered.limit(n)


def subject_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new key table (no earlier store): one stored random key per subject, read back."""
    path = f"{new_run_dir(spark, 'subject_keys')}/keys"
    K.issue_keys(spark, table(spark, tables_dir, "person_records"), path)
    return K.read_key_table(spark, path)


def issue_subject_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key table after adding keys only for customers who lack one in ``key_store``."""
    path = f"{new_run_dir(spark, 'issue_subject_keys')}/keys"
    K.seed_key_table(table(spark, tables_dir, "key_store"), path)
    K.issue_keys(spark, table(spark, tables_dir, "person_records"), path)
    return K.read_key_table(spark, path)


def sql_generate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys issued from SQL through the registered ``generate_key`` function, stored then read back."""
    register_sql_functions(spark)
    view = f"people_{uuid.uuid4().hex[:10]}"
    table(spark, tables_dir, "person_records").createOrReplaceTempView(view)
    issued = spark.sql(
        f"SELECT ID, generate_key(ID) AS encryption_key "
        f"FROM (SELECT DISTINCT ID FROM {view} WHERE ID IS NOT NULL)"
    )
    path = f"{new_run_dir(spark, 'sql_generate_key')}/keys"
    issued.write.parquet(path)
    spark.catalog.dropTempView(view)
    return spark.read.parquet(path)


def encrypt_customer_columns(spark: SparkSession, tables_dir: str, label: str = "encrypt_columns") -> str:
    """Encrypt the four personal columns of keyed customers; return the stored table's path."""
    people = table(spark, tables_dir, "person_records")
    keys = table(spark, tables_dir, "key_store")
    keyed = people.join(K.usable_keys(keys).select("ID"), "ID", "left_semi")
    path = f"{new_run_dir(spark, label)}/encrypted_customers"
    encrypt_columns(keyed, keys, PERSONAL_COLUMNS).write.parquet(path)
    return path


def encrypt_customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose key_store key is usable, with name, email, ID number and phone encrypted."""
    return spark.read.parquet(encrypt_customer_columns(spark, tables_dir))


def decrypt_customer_table(spark: SparkSession, encrypted: DataFrame, keys: DataFrame) -> DataFrame:
    """Clear customer rows for subjects whose key is in ``keys``; others drop out."""
    return decrypt_columns(encrypted, keys, PERSONAL_COLUMNS)


def protect_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored protected customer table: email as ciphertext plus its pseudonym."""
    return protect_customer_store(spark, tables_dir).read_protected(spark)


def quarantine_unkeyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows protection must refuse (NULL ID or unusable stored key), with the reason."""
    store = new_store(spark, "quarantine", "protected_customers")
    K.seed_key_table(table(spark, tables_dir, "key_store"), store.keys)
    _, refused = split_protectable(table(spark, tables_dir, "person_records"), K.read_key_table(spark, store.keys), "ID")
    store.quarantine.write(refused)
    return store.read_quarantine(spark)


def protected_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a reader without keys sees: ID, ciphertext and pseudonym."""
    store = protect_customer_store(spark, tables_dir, "protected_view")
    return store.read_protected(spark).select("ID", "EMAIL", PSEUDONYM)


def reveal_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID, clear email and pseudonym, decrypted from a store that holds email only encrypted."""
    return reveal(spark, protect_customer_store(spark, tables_dir, "reveal_customers"))


def sql_decrypt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers revealed from SQL with the registered ``decrypt_val`` function.

    The statement reads a view that pairs every row with its subject's key, made
    by the same join as elsewhere, which spreads the rows of very active subjects.
    """
    store = protect_customer_store(spark, tables_dir, "sql_decrypt")
    register_sql_functions(spark)
    keys = K.usable_keys(store.read_keys(spark)).withColumnRenamed("ID", SUBJECT)
    view = f"customers_with_keys_{uuid.uuid4().hex[:10]}"
    join_keys(store.read_protected(spark), keys, "ID", "inner", store.hot_subjects(spark)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT ID, decrypt_val(EMAIL, key) AS email, {PSEUDONYM} FROM {view}")


def rotate_subject_keys(
    spark: SparkSession, tables_dir: str, rotate_before: _dt.datetime = _dt.datetime(2025, 1, 1)
) -> DataFrame:
    """The key table after keys created before ``rotate_before`` were replaced and their rows encrypted anew."""
    store = protect_customer_store(spark, tables_dir, "rotate_subject_keys")
    (after,) = rotate_stores(spark, [store], rotate_before)
    discard(spark, store.keys)
    return after.read_keys(spark)


def join_subject_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity row with its subject's key length (never the key): many rows to one key."""
    events = table(spark, tables_dir, "account_events").select("event_id", "ID", "event_type")
    keys = table(spark, tables_dir, "key_store")
    k = keys.select("ID", K.key_length_column(keys).alias("key_bytes"))
    return events.join(k, "ID", "inner").select("event_id", "ID", "event_type", "key_bytes")


def validate_key_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-store issues: invalid or legacy keys, duplicates, orphans and subjects without a key."""
    return K.key_issues(table(spark, tables_dir, "key_store"), table(spark, tables_dir, "person_records"))
