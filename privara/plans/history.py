"""The history of customer records, kept for audits and rectification with personal columns encrypted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from privara.operators import keys as K
from privara.operators.protection import decrypt_columns, hot_subjects, protect_rows
from privara.operators.versions import record_versions
from privara.plans.customers import PERSONAL_COLUMNS, ProtectedStore, new_store
from privara.plans.inputs import table

VERSIONED = ("NAME_", "EMAIL", "TCNUMBER", "TELNR", "SEGMENT", "BALANCE", "CITY", "BIRTH_DATE", "REMARKS")
ENCRYPTED = (*PERSONAL_COLUMNS, "REMARKS")


def protect_history(spark: SparkSession, people: DataFrame, keys: DataFrame, label: str = "customer_history") -> ProtectedStore:
    """Store every version of ``people`` with its personal columns encrypted; the key table starts from ``keys``.

    Keys for subjects without one are stored before anything is encrypted. Subjects
    whose stored key is unusable, and rows without a subject, are left out.
    """
    store = new_store(spark, label, "customer_history")
    K.seed_key_table(keys, store.keys)
    K.issue_keys(spark, people, store.keys)
    versions = record_versions(people, VERSIONED)
    # No subject has more versions than records.
    store.protected.write(protect_rows(versions, store.read_keys(spark), ENCRYPTED, pseudonym_of=None, hot_values=hot_subjects(people, "ID"), rows=people.count()))
    return store


def protected_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All past versions of every customer record with their periods of validity, personal columns as ciphertext."""
    return protect_history(spark, table(spark, tables_dir, "person_records"), table(spark, tables_dir, "key_store")).read_protected(spark)


def reveal_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history in clear text, for an audit or a request for rectification."""
    store = protect_history(spark, table(spark, tables_dir, "person_records"), table(spark, tables_dir, "key_store"))
    return decrypt_columns(store.read_protected(spark), store.read_keys(spark), ENCRYPTED)
