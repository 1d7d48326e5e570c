"""Whom a company may write to, and whom it has to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privara.operators.history import latest_per_key
from privara.plans.inputs import table
from privara.session import new_run_dir, spread
from privara.sources import landing as L

#: Columns of the landing files that tell something about a person.
EXPOSABLE = [c for c in L.LANDING_COLUMNS if c != "ID"]
STOPS = ("objection", "restriction", "erasure")


def _address(column: str):
    return F.lower(F.trim(column))


def marketing_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that may receive marketing, with the number of subjects behind each.

    A subject's latest landed row decides on its consent. An address is left out if
    anyone who has it withheld consent or objected, or if a request to stop came from
    it, so nobody who refuses is written to through someone else's record.
    """
    parsed = L.parse_first_deliveries(spread(table(spark, tables_dir, "landing_lines")))
    rows = parsed.where("reason is null and ID is not null and CONSENT is not null")
    current = latest_per_key(rows.select("ID", "EMAIL", "CONSENT", "arrived_at", "file_name", "line_no"), "ID", ["arrived_at", "file_name", "line_no"])
    stops = table(spark, tables_dir, "subject_requests").where(F.col("request_type").isin(*STOPS) & (F.col("status") != "rejected"))
    stopped = stops.where("ID is not null").select("ID").distinct().withColumn("stopped", F.lit(True))
    refuses = (F.col("CONSENT") == "N") | F.col("stopped").isNotNull()
    per_address = current.join(stopped, "ID", "left").groupBy(_address("EMAIL").alias("address")).agg(F.count(F.lit(1)).alias("n_subjects"), F.bool_or(refuses).alias("refused"))
    open_to_all = per_address.where(F.contains("address", F.lit("@")) & ~F.col("refused"))
    senders = stops.where("contact is not null").select(_address("contact").alias("address")).distinct()
    return open_to_all.join(senders, "address", "left_anti").select("address", "n_subjects")


def breach_notification_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a leak of the landing files: every affected subject, the kinds of data exposed and the address to notify.

    Leaked lines that name no subject, malformed ones included, are stored by
    position beside the result, as their subjects have to be found by hand. Subjects
    without a usable address have to be told by other means.
    """
    parsed = L.parse_first_deliveries(spread(table(spark, tables_dir, "landing_lines")))
    nameless = parsed.where("reason is not null or ID is null").select("file_name", "arrived_at", "line_no", "reason")
    nameless.write.parquet(f"{new_run_dir(spark, 'breach_notification_list')}/lines_without_subject")
    leaked = parsed.where("reason is null and ID is not null")
    address = F.trim("EMAIL")
    usable = address.rlike(r"^[^@ ,;]*@[^@ ,;]*\z") & ~F.lower(address).endswith(".invalid")
    newest = lambda at: F.max(F.when(usable, F.struct(F.col(at).alias("at"), address.alias("address")))).alias("newest")
    has = [F.count(c).alias(f"has_{c}") for c in EXPOSABLE]
    # Each side is reduced to one row per subject before they meet.
    subjects = leaked.groupBy("ID").agg(F.count_distinct("file_name").alias("n_files"), *has, newest("arrived_at"))
    known = table(spark, tables_dir, "person_records").where("ID is not null").groupBy("ID").agg(newest("UPDATED_AT")).withColumnRenamed("newest", "known")
    exposed = F.filter(F.array(*[F.when(F.col(f"has_{c}") > 0, F.lit(c)) for c in EXPOSABLE]), lambda c: c.isNotNull())
    return subjects.join(known, "ID", "left").select("ID", exposed.alias("exposed"), "n_files", F.greatest("newest", "known")["address"].alias("notify_email"))
