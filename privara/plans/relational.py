"""The plain relational steps of the protection flow, each as a job over the customer table.

These are the catalog scan, projection, column derivation and key-column drop
that the protection and reveal flows are built from, kept as jobs of their
own so each step can be run and checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privara.functions.crypto import decrypt, encrypt
from privara.operators import keys as K
from privara.operators.protection import PSEUDONYM, pseudonymize
from privara.plans.inputs import table
from privara.session import new_run_dir, new_table_name
from privara.sources.tables import write_table_replace


def _stored_customers(spark: SparkSession, tables_dir: str, label: str) -> str:
    """Store the pseudonymized customers as a catalog table; return its name."""
    name = new_table_name("raw_customer_data")
    people = pseudonymize(table(spark, tables_dir, "person_records"), "EMAIL")
    write_table_replace(people, name, f"{new_run_dir(spark, label)}/raw_customer_data")
    return name


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a stored catalog table by qualified name with SQL text."""
    name = _stored_customers(spark, tables_dir, "scan_table")
    return spark.sql(f"SELECT * FROM default.{name}")


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID, email and pseudonym of the stored table; column names resolve case-insensitively."""
    name = _stored_customers(spark, tables_dir, "project_columns")
    return spark.sql(f"SELECT a.ID, a.Email, a.customer_pseudo_id FROM default.{name} AS a")


def _keyed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = table(spark, tables_dir, "person_records")
    keys = K.usable_keys(table(spark, tables_dir, "key_store")).withColumnRenamed("key", "encryption_key")
    return people.join(keys, "ID", "inner")


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the pseudonym, then replace EMAIL in place by ciphertext and back by its clear text.

    The round trip through the subject's key leaves every value as it was and
    every column where it was; only the pseudonym is added at the end.
    """
    keyed = _keyed_customers(spark, tables_dir)
    derived = (
        keyed.withColumn(PSEUDONYM, F.sha2(F.col("EMAIL"), 256))
        .withColumn("EMAIL", encrypt("EMAIL", "encryption_key"))
        .withColumn("EMAIL", decrypt("EMAIL", "encryption_key"))
    )
    return derived.drop("encryption_key")


def drop_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows joined to their subject's key, with the key column dropped from the result."""
    return _keyed_customers(spark, tables_dir).drop("encryption_key")
