"""Every past version of a record, with the time it was valid.

A row is compared with the one before it, which takes the rows of a subject in
order. So that no task has to hold all rows of a very active subject, they are
cut into days: rows are compared within their day, and days are linked by their
first and last rows, of which a subject has at most one pair a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed(row: str, before: str, compared: Sequence[str]) -> Column:
    """Names of the columns in which two structs differ; NULL equals NULL."""
    differs = [F.when(~F.col(f"{row}.{c}").eqNullSafe(F.col(f"{before}.{c}")), F.lit(c)) for c in compared]
    return F.array_compact(F.array(*differs))


def record_versions(records: DataFrame, compared: Sequence[str], subject: str = "ID", at: str = "UPDATED_AT", source: str = "source_file") -> DataFrame:
    """One row per version: ``subject``, ``version``, ``valid_from``, ``valid_to``, ``changed``, ``compared`` and ``source``.

    A row starts a new version if a column of ``compared`` differs from the
    subject's row before it, also if an earlier value returns. Values are those of
    the version's first row. ``version`` counts from 1, ``valid_to`` is the next
    version's ``valid_from`` (NULL for the last), ``changed`` lists what differs.
    Of rows with the same subject and time, the one with the greatest ``source``
    counts, then the greatest values. A row without a time comes first. Rows
    without a subject are left out.
    """
    day = F.coalesce(F.to_date(at), F.lit("0001-01-01").cast("date"))
    rows = records.where(F.col(subject).isNotNull()).select(subject, F.col(at).alias("_at"), day.alias("_day"), F.struct(source, *compared).alias("_row"))
    # All steps on rows need those of a subject's day together: one shuffle serves them all.
    rows = rows.repartition(subject, "_day").groupBy(subject, "_day", "_at").agg(F.max("_row").alias("_row"))
    within = Window.partitionBy(subject, "_day").orderBy("_at")
    rows = rows.withColumn("_before", F.lag("_row").over(within))

    inner_start = F.col("_before").isNotNull() & (F.size(_changed("_row", "_before", compared)) > 0)
    ends = F.struct("_at", "_row")
    days = rows.groupBy(subject, "_day").agg(
        F.min(ends).alias("_first"), F.max(ends).alias("_last"),
        F.count(F.when(inner_start, 1)).alias("_n"), F.min(F.when(inner_start, F.col("_at"))).alias("_start"),
    )
    forward, backward = Window.partitionBy(subject).orderBy("_day"), Window.partitionBy(subject).orderBy(F.desc("_day"))
    earlier = (Window.unboundedPreceding, -1)
    days = days.withColumn("_first_row", F.col("_first._row")).withColumn("_carried", F.lag("_last._row").over(forward))
    opens = F.col("_carried").isNull() | (F.size(_changed("_first_row", "_carried", compared)) > 0)
    days = days.withColumn("_n", F.col("_n") + opens.cast("int")).withColumn("_start", F.when(opens, F.col("_first._at")).otherwise(F.col("_start")))
    days = days.select(
        subject, "_day", "_carried",
        F.coalesce(F.sum("_n").over(forward.rowsBetween(*earlier)), F.lit(0)).alias("_earlier"),
        F.last("_start", ignorenulls=True).over(backward.rowsBetween(*earlier)).alias("_next"),
    )

    rows = rows.join(days, [subject, "_day"]).withColumn("_before", F.coalesce("_before", "_carried"))
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(_changed("_row", "_before", compared))
    starts = rows.withColumn("changed", changed).where(F.col("_before").isNull() | (F.size("changed") > 0))
    return starts.select(
        subject,
        (F.col("_earlier") + F.row_number().over(within)).cast("int").alias("version"),
        F.col("_at").alias("valid_from"),
        F.coalesce(F.lead("_at").over(within), F.col("_next")).alias("valid_to"),
        "changed",
        *[F.col(f"_row.{c}").alias(c) for c in (*compared, source)],
    )
