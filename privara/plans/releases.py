"""Data handed on: reports, releases, exports and test copies that name nobody.

Every recipient gets pseudonyms and fakes under a secret of its own purpose
(see ``resolve_secret``), so two recipients cannot match their tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privara.functions.synthetic import fake_email, fake_phone
from privara.operators import keys as K
from privara.operators.anonymize import anonymize
from privara.operators.generalize import generalization_levels, same_values
from privara.operators.history import latest_per_key
from privara.operators.inventory import PERSONAL_KINDS, find_personal_columns
from privara.operators.profiling import exact_sum, month_start
from privara.operators.protection import PSEUDONYM, ciphertext_as_text
from privara.plans.anonymization import CSV_READ_OPTIONS
from privara.plans.customers import PERSONAL_COLUMNS, new_store, protect_table
from privara.plans.events import EVENT_PERSONAL_COLUMNS, dedupe_events, subject_pseudonym
from privara.plans.inputs import resolve_secret, table
from privara.session import new_run_dir, spread
from privara.sources.files import PERSON_RECORDS_SCHEMA, read_source, write_csv

_log = logging.getLogger(__name__)

EXPORTED_AS_CIPHERTEXT = (*PERSONAL_COLUMNS, "REMARKS")
INVENTORIED_TABLES = ("person_records", "landing_lines", "account_events", "subject_requests")


def protected_segment_report_by_pseudonym(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Monthly activity of each subject with its segment, subjects named by keyed pseudonym only.

    Analysts get two tables, segments and monthly activity, that hold neither IDs
    nor personal columns; the report joins just these. Events are summed per
    subject and month before anything is hashed or joined.
    """
    s = resolve_secret(spark, secret, "report")
    base = new_run_dir(spark, "segment_report")
    people = table(spark, tables_dir, "person_records").select("ID", "UPDATED_AT", "source_file", "SEGMENT")
    current = latest_per_key(people, "ID", ["UPDATED_AT", "source_file", "SEGMENT"])
    events = dedupe_events(table(spark, tables_dir, "account_events").select("event_id", "ID", "event_ts", "amount"))
    monthly = events.where(F.col("ID").isNotNull()).groupBy("ID", month_start("event_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_events"), exact_sum("amount").alias("total_amount")
    )
    name = subject_pseudonym("ID", s).alias("subject_pseudo_id")
    current.select(name, "SEGMENT").write.parquet(f"{base}/segments")
    monthly.select(name, "month", "n_events", "total_amount").write.parquet(f"{base}/activity")
    report = spark.read.parquet(f"{base}/activity").join(spark.read.parquet(f"{base}/segments"), "subject_pseudo_id")
    return report.select("SEGMENT", "month", "subject_pseudo_id", "n_events", "total_amount")


def release_k_anonymous_customers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Customers without identifiers, each in a group of at least ``k`` with the same city, birth period and segment.

    Detail is given up step by step: birth year, then decade, then the city too.
    Subjects who stay in a smaller group are withheld; ``withheld`` beside the
    released table holds their number.
    """
    base = new_run_dir(spark, "k_anonymous_release")
    columns = ["UPDATED_AT", "source_file", "CITY", "BIRTH_DATE", "SEGMENT", "BALANCE"]
    current = latest_per_key(table(spark, tables_dir, "person_records").select("ID", *columns), "ID", columns)
    current.select("CITY", F.year("BIRTH_DATE").alias("birth_year"), "SEGMENT", "BALANCE").write.parquet(f"{base}/subjects")
    subjects = spark.read.parquet(f"{base}/subjects")
    # From here on groups are counted on one row for each combination, not on subjects.
    detail = ["CITY", "birth_year", "SEGMENT"]
    subjects.groupBy(*detail).agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{base}/groups")
    decade = F.floor(F.col("birth_year") / 10) * 10
    groups = spark.read.parquet(f"{base}/groups").withColumn("decade", decade)
    steps = [detail, ["CITY", "decade", "SEGMENT"], ["decade", "SEGMENT"]]
    generalization_levels(groups, steps, k).write.parquet(f"{base}/levels")
    levels = spark.read.parquet(f"{base}/levels")
    withheld = levels.where("level is null").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("subjects_withheld"))
    withheld.write.parquet(f"{base}/withheld")
    _log.info("release of groups of %d or more: %d subjects withheld", k, spark.read.parquet(f"{base}/withheld").first()[0])
    placed = levels.where("level is not null").select("level", "decade", *[F.col(c).alias(f"_{c}") for c in detail])
    out = subjects.join(placed, same_values(subjects, placed, {c: f"_{c}" for c in detail}))
    return out.select(
        "level",
        F.when(F.col("level") == 3, F.lit("*")).otherwise(F.col("CITY")).alias("CITY"),
        F.when(F.col("level") == 1, F.col("birth_year").cast("string"))
        .otherwise(F.concat(F.col("decade").cast("string"), F.lit("s"))).alias("birth_period"),
        "SEGMENT",
        "BALANCE",
    )


def personal_data_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which text columns hold emails, phone numbers, national IDs or IP addresses, and how often."""
    found = None
    for name in INVENTORIED_TABLES:
        part = find_personal_columns(spread(table(spark, tables_dir, name)), PERSONAL_KINDS)
        part = part.select(F.lit(name).alias("table_name"), "*")
        found = part if found is None else found.unionByName(part)
    return found


def anonymized_test_copy(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write copies of customers, activity and requests that name nobody but still join; return the customers with counts.

    IDs become keyed references and identifiers become fakes, the same ones in
    all three copies. Free text and device data are left out.
    """
    s = resolve_secret(spark, secret, "test_copy")
    base = new_run_dir(spark, "anonymized_test_copy")
    ref = subject_pseudonym("ID", s).alias("subject_ref")

    def copy(name: str, leave_out: tuple, change=lambda df: df) -> DataFrame:
        rows = spread(table(spark, tables_dir, name).drop(*leave_out))
        change(rows).select(ref, *[c for c in rows.columns if c != "ID"]).write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    contact = F.when(F.contains("contact", F.lit("@")), fake_email("contact", s)).otherwise(fake_phone("contact", s))
    people = copy("person_records", ("REMARKS",), lambda df: anonymize(df, s))
    events = copy("account_events", EVENT_PERSONAL_COLUMNS)
    requests = copy("subject_requests", (), lambda df: df.withColumn("contact", contact))
    per_subject = lambda df, n: df.where("subject_ref is not null").groupBy("subject_ref").agg(F.count(F.lit(1)).alias(n))
    out = people.join(per_subject(events, "n_events"), "subject_ref", "left").join(per_subject(requests, "n_requests"), "subject_ref", "left")
    return out.select(*people.columns, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_events", "n_requests")])


def export_protected_customers(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write the customers as CSV with personal columns as text ciphertext and a keyed pseudonym; read the folder back."""
    store = new_store(spark, "export_protected_customers", "customers_csv")
    K.seed_key_table(table(spark, tables_dir, "key_store"), store.keys)
    protect_table(
        spark, table(spark, tables_dir, "person_records"), store.keys, store.protected, store.quarantine,
        columns=EXPORTED_AS_CIPHERTEXT, secret=resolve_secret(spark, secret, "export"),
    )
    folder = f"{store.base}/csv"
    write_csv(ciphertext_as_text(store.read_protected(spark)), folder)
    schema = T.StructType([*PERSON_RECORDS_SCHEMA.fields, T.StructField(PSEUDONYM, T.StringType())])
    return read_source(spark, folder, "csv", schema=schema, **CSV_READ_OPTIONS)
