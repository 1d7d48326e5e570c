"""Subjects that nothing was heard of for so long that their data has to go."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privara.session import ntz_literal


def expired_subjects(records: DataFrame, events: DataFrame, requests: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """``ID``, ``last_seen``, ``n_records`` and ``n_events`` of subjects last seen before ``cutoff``.

    Subjects are those with a row in ``records`` or ``events``; a request also counts
    as being heard of. Rows are counted where they lie, before anything is joined.
    """

    def seen(rows: DataFrame, at: str, count: str) -> DataFrame:
        return rows.where("ID is not null").groupBy("ID").agg(F.max(at).alias("last_seen"), F.count(F.lit(1)).alias(count))

    parts = [seen(records, "UPDATED_AT", "n_records"), seen(events, "event_ts", "n_events"), seen(requests, "received_at", "n_requests")]
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    subjects = every.groupBy("ID").agg(F.max("last_seen").alias("last_seen"), total("n_records"), total("n_events"))
    return subjects.where((F.col("n_records") + F.col("n_events") > 0) & (F.col("last_seen") < ntz_literal(cutoff)))


def without(rows: DataFrame, subjects: DataFrame) -> DataFrame:
    """``rows`` but for those of ``subjects`` (column ``ID``); rows without a subject stay."""
    return rows.join(subjects.select("ID"), "ID", "left_anti").select(rows.columns)
