"""Merging landed rows into the protected table: latest wins, and a second merge changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from privara.operators import keys as K
from privara.operators.protection import decrypt_columns
from privara.plans import customers as C
from privara.plans import landing as LP
from privara.sources import landing as L
from privara.sources.files import PERSON_RECORDS_SCHEMA


def _rows(df):
    return sorted(
        (tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect()), key=repr
    )


def test_merge_is_idempotent_and_latest_wins(spark, sf0001):
    store = C.protect_customer_store(spark, sf0001, "test_merge")
    lines = spark.read.parquet(os.path.join(sf0001, "landing_lines.parquet"))
    LP.merge_landing_into_protected(spark, store.read_protected(spark), lines, store.keys, store.base + "/merged_once", store.base + "/refused_once")
    first = spark.read.parquet(store.base + "/merged_once")
    LP.merge_landing_into_protected(spark, first, lines, store.keys, store.base + "/merged_twice", store.base + "/refused_twice")
    again = spark.read.parquet(store.base + "/merged_twice")
    assert _rows(first) == _rows(again)
    assert first.groupBy("ID").count().where("count > 1").count() == 0
    assert first.where(F.col("ID").isNull()).count() == 0
    people = spark.read.parquet(os.path.join(sf0001, "person_records.parquet"))
    expected_ids = {r["ID"] for r in people.select("ID").collect() if r["ID"] is not None}
    clear = decrypt_columns(first, K.read_key_table(spark, store.keys), ["EMAIL"])
    assert {r["ID"] for r in first.select("ID").collect()} >= expected_ids
    pseudo_ok = clear.where(
        ~F.coalesce(F.sha2(F.col("EMAIL"), 256) == F.col("customer_pseudo_id"), F.col("EMAIL").isNull())
    ).count()
    assert pseudo_ok == 0


def test_merge_picks_the_latest_version_and_quarantines_unusable_keys(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    store = C.new_store(spark, "test_merge_small", "protected")
    # Made-up keys: subject 2 has one of a length that no cipher takes.
    K.seed_key_table(spark.createDataFrame([(1, b"k" * 32, early), (2, b"short", early)], K.KEY_SCHEMA), store.keys)
    person = dict.fromkeys(PERSON_RECORDS_SCHEMA.names) | {"ID": 1, "EMAIL": "old@example.com", "UPDATED_AT": early, "source_file": "x"}
    people = spark.createDataFrame([tuple(person.values())], PERSON_RECORDS_SCHEMA)
    C.protect_table(spark, people, store.keys, store.protected, store.quarantine)
    rows = [(f, late, n, line) for f in ("a.csv", "b.csv") for n, line in enumerate(("ID,EMAIL", f"1,{f}@example.com", "2,two@example.com"), 1)]
    lines = spark.createDataFrame(rows, L.LINE_SCHEMA)
    LP.merge_landing_into_protected(spark, store.read_protected(spark), lines, store.keys, f"{store.base}/merged", f"{store.base}/refused")
    clear = decrypt_columns(spark.read.parquet(f"{store.base}/merged"), store.read_keys(spark), ["EMAIL"])
    assert [(r["ID"], r["EMAIL"]) for r in clear.collect()] == [(1, "b.csv@example.com")]
    refused = spark.read.parquet(f"{store.base}/refused")
    assert "EMAIL" not in refused.columns
    assert [(r["ID"], r["reason"]) for r in refused.collect()] == [(2, "invalid_key")]
