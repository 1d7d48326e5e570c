"""Catalog-table jobs: replace a table, and rewrite a table from itself safely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from privara.operators.protection import pseudonymize
from privara.plans.inputs import table
from privara.session import new_run_dir, new_table_name
from privara.sources.tables import rewrite_table_in_place as _rewrite, write_table_replace as _replace


def write_table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a customer table, then replace its rows and schema with the pseudonymized customers."""
    base = new_run_dir(spark, "write_table_replace")
    name = new_table_name("raw_customer_data")
    people = table(spark, tables_dir, "person_records")
    _replace(people, name, f"{base}/v1")
    _replace(pseudonymize(people, "EMAIL"), name, f"{base}/v2")
    return spark.table(name)


def rewrite_table_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a customer table and replace it by itself plus the email pseudonym, never partially."""
    base = new_run_dir(spark, "rewrite_table_in_place")
    name = new_table_name("raw_customer_data")
    _replace(table(spark, tables_dir, "person_records"), name, f"{base}/v1")
    _rewrite(spark, name, lambda t: pseudonymize(t, "EMAIL"), f"{base}/v2")
    return spark.table(name)
