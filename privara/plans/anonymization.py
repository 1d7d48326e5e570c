"""Anonymization jobs over the customer table: fakes, audit copies, checks and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privara.operators.anonymize import (
    DEFAULT_KINDS,
    anonymize,
    compare,
    fake_collisions as _collisions,
    rare_groups,
    synthetic_values,
)
from privara.plans.inputs import resolve_secret, table
from privara.session import new_run_dir, spread
from privara.sources.files import PERSON_RECORDS_SCHEMA, read_source, write_csv


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "person_records")


def _people_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Faking is hashing per row before any shuffle: use every core even for a one-split input.
    return spread(_people(spark, tables_dir))


def synthetic_name(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Each distinct customer name with its consistent fake name."""
    return synthetic_values(_people(spark, tables_dir), "NAME_", "name", resolve_secret(spark, secret))


def synthetic_email(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Each distinct customer email with its consistent fake address."""
    return synthetic_values(_people(spark, tables_dir), "EMAIL", "email", resolve_secret(spark, secret))


def synthetic_national_id(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Each distinct national ID number with its consistent fake number."""
    return synthetic_values(_people(spark, tables_dir), "TCNUMBER", "national_id", resolve_secret(spark, secret))


def synthetic_phone(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Each distinct phone number with its consistent fake number."""
    return synthetic_values(_people(spark, tables_dir), "TELNR", "phone", resolve_secret(spark, secret))


def anonymize_table(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The customer table with names, emails, national IDs and phones replaced by fakes."""
    return anonymize(_people_spread(spark, tables_dir), resolve_secret(spark, secret))


def anonymize_keep_originals(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """As :func:`anonymize_table`, plus ``Original_*`` audit copies of the replaced values."""
    return anonymize(_people_spread(spark, tables_dir), resolve_secret(spark, secret), keep_originals=True)


def fake_value_collisions(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Fakes shared by several distinct real values, per kind: why fakes are not join keys."""
    return _collisions(_people(spark, tables_dir), resolve_secret(spark, secret))


def compare_anonymized_customers(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Original and fake values side by side, joined on ID."""
    people = _people_spread(spark, tables_dir).select("ID", *DEFAULT_KINDS)
    return compare(people, anonymize(people, resolve_secret(spark, secret)))


def reidentification_risk(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Groups rarer than ``k`` subjects on city, birth year and segment (unchanged by anonymization)."""
    people = _people(spark, tables_dir).select(
        "ID", "CITY", F.year("BIRTH_DATE").alias("birth_year"), "SEGMENT"
    )
    return rare_groups(people, ["CITY", "birth_year", "SEGMENT"], "ID", k)


def export_anonymized_files(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write the anonymized customer table as CSV files with a header; read the folder back."""
    folder = f"{new_run_dir(spark, 'export_anonymized_files')}/customers_csv"
    write_csv(anonymize(_people_spread(spark, tables_dir), resolve_secret(spark, secret)), folder)
    return read_source(spark, folder, "csv", schema=PERSON_RECORDS_SCHEMA, **CSV_READ_OPTIONS)


CSV_READ_OPTIONS = {"multiLine": "true"}
