"""Plan shape: projections stay shuffle-free and JVM-only; filters and columns reach the scan."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from privara.operators.anonymize import anonymize
from privara.operators.protection import pseudonymize
from privara.plans import customers, events
from tests.conftest import TEST_SECRET


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_anonymize_is_one_projection(spark, sf001):
    people = spark.read.parquet(os.path.join(sf001, "person_records.parquet"))
    plan = _plan(anonymize(people, TEST_SECRET, keep_originals=True))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_pseudonymize_is_one_projection(spark, sf001):
    people = spark.read.parquet(os.path.join(sf001, "person_records.parquet"))
    plan = _plan(pseudonymize(people, "EMAIL", secret=TEST_SECRET))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_column_pruning_and_pushdown(spark, sf001):
    df = events.segment_activity_on_protected(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    scans = [line for line in df._jdf.queryExecution().sparkPlan().toString().split("\n") if "FileScan" in line]
    for line in scans:
        assert "NAME_" not in line and "EMAIL" not in line and "note" not in line


def test_reveal_has_no_python_stage(spark, sf0001):
    df = customers.reveal_customers(spark, sf0001)
    plan = _plan(df)
    assert "EvalPython" not in plan and "aesdecrypt" in plan.lower()


def test_anonymize_matches_columns_case_insensitively_and_skips_absent(spark):
    # Made-up rows: header spelled Email, no TELNR column.
    df = spark.createDataFrame([(1, "Ann", "a@example.com", "123")], "ID long, NAME_ string, Email string, TCNUMBER string")
    out = anonymize(df, TEST_SECRET)
    assert out.columns == df.columns
    row = out.first()
    assert row["Email"] != "a@example.com" and row["Email"].endswith(("example.com", "example.org", "example.net"))
    assert row["ID"] == 1
    kept = anonymize(df, TEST_SECRET, keep_originals=True)
    assert kept.columns[-3:] == ["Original_NAME_", "Original_EMAIL", "Original_TCNUMBER"]
    assert kept.first()["Original_EMAIL"] == "a@example.com"


def test_fakes_do_not_depend_on_partitioning(spark, sf001):
    people = spark.read.parquet(os.path.join(sf001, "person_records.parquet")).select("ID", "NAME_", "EMAIL")
    a = anonymize(people, TEST_SECRET).withColumn("k", F.monotonically_increasing_id())
    b = anonymize(people.repartition(7, "EMAIL"), TEST_SECRET)
    left = sorted((tuple(r) for r in a.drop("k").collect()), key=repr)
    right = sorted((tuple(r) for r in b.collect()), key=repr)
    assert left == right


def test_key_table_is_not_shuffled_in_reveal(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = customers.protect_customer_store(spark, sf0001, "plan_reveal")
        df = customers.reveal(spark, store)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        key_scans = [line for line in plan.split("\n") if "FileScan" in line and "_keys" in line]
        assert key_scans and all("Bucketed: true" in line for line in key_scans)
        assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_only_widens_narrow_inputs(spark):
    from privara.session import spread

    narrow = spark.range(100).coalesce(1)
    cores = spark.sparkContext.defaultParallelism
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, 1, cores * 2)
    assert "Exchange" not in _plan(spread(wide))
