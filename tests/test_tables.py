"""Catalog writes: replace, schema-keeping overwrite and safe in-place rewrite."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from privara.session import new_run_dir, new_table_name
from privara.sources.files import PERSON_RECORDS_SCHEMA, read_source, write_csv
from privara.sources.tables import (
    SchemaMismatchError,
    rewrite_table_in_place,
    write_table_keep_schema,
    write_table_replace,
)


def test_keep_schema_accepts_reordered_and_rejects_changes(spark):
    name = new_table_name("keys")
    df = spark.createDataFrame([(1, b"k" * 32, "x")], "ID long, encryption_key binary, note string")
    write_table_keep_schema(spark, df, name, f"{new_run_dir(spark, 'keep')}/t")
    write_table_keep_schema(spark, df.select("note", "ID", "encryption_key").withColumn("ID", F.lit(2).cast("long")), name)
    assert [r["ID"] for r in spark.table(name).collect()] == [2]
    with pytest.raises(SchemaMismatchError):
        write_table_keep_schema(spark, df.withColumn("encryption_key", F.lit("text")), name)
    with pytest.raises(SchemaMismatchError):
        write_table_keep_schema(spark, df.drop("note"), name)
    assert [r["ID"] for r in spark.table(name).collect()] == [2]
    assert spark.table(name).schema == df.schema


def test_replace_changes_schema(spark):
    name = new_table_name("t")
    base = new_run_dir(spark, "replace")
    write_table_replace(spark.createDataFrame([(1,)], "a long"), name, f"{base}/v1")
    write_table_replace(spark.createDataFrame([("x", 2)], "b string, c int"), name, f"{base}/v2")
    assert spark.table(name).columns == ["b", "c"] and spark.table(name).count() == 1


def test_failed_overwrite_keeps_rows(spark):
    base = new_run_dir(spark, "failed")
    bad = spark.range(2).select(F.when(F.col("id") == 1, F.raise_error(F.lit("boom")).cast("long")).otherwise(F.col("id")).alias("a"))
    for k, write in enumerate((lambda n: write_table_replace(bad, n, f"{base}/new"), lambda n: write_table_keep_schema(spark, bad, n))):
        name = new_table_name("t")
        write_table_replace(spark.createDataFrame([(1,), (2,)], "a long"), name, f"{base}/v{k}")
        with pytest.raises(Exception, match="boom"):
            write(name)
        assert sorted(r["a"] for r in spark.table(name).collect()) == [1, 2]


def test_rewrite_failure_keeps_table(spark):
    name = new_table_name("t")
    base = new_run_dir(spark, "rewrite")
    write_table_replace(spark.createDataFrame([(1,), (2,)], "a long"), name, f"{base}/v1")

    def broken(df):
        return df.withColumn("b", F.when(F.col("a") == 2, F.raise_error(F.lit("boom"))).otherwise(F.lit(1)))

    with pytest.raises(Exception):
        rewrite_table_in_place(spark, name, broken, f"{base}/v2")
    assert sorted(r["a"] for r in spark.table(name).collect()) == [1, 2]
    rewrite_table_in_place(spark, name, lambda df: df.withColumn("b", F.col("a") * 10), f"{base}/v3")
    assert sorted((r["a"], r["b"]) for r in spark.table(name).collect()) == [(1, 10), (2, 20)]


def test_readers_never_fail_while_a_table_is_replaced(spark):
    name, base = new_table_name("t"), new_run_dir(spark, "poll")
    version = lambda k: spark.range(1000).select(F.lit(k).alias("v"))
    version(0).write.option("path", f"{base}/v0").saveAsTable(name)  # a plain table, made elsewhere
    write_table_replace(version(1), name, f"{base}/v1")
    done, seen = threading.Event(), []

    def poll():
        while not done.is_set():
            seen.append([tuple(r) for r in spark.table(name).groupBy("v").count().collect()])

    with ThreadPoolExecutor(3) as readers:
        polls = [readers.submit(poll) for _ in range(3)]
        try:
            for k in range(2, 9):
                write = (lambda d, *a: write_table_keep_schema(spark, d, *a), write_table_replace)[k % 2]
                write(version(k), name, f"{base}/v{k}")
                rewrite_table_in_place(spark, name, lambda df: df.repartition(3), f"{base}/w{k}")
        finally:
            done.set()
        for p in polls:
            p.result()
    assert all(len(rows) == 1 and rows[0][1] == 1000 for rows in seen), "each read sees one whole version"
    assert len({rows[0][0] for rows in seen}) > 2


def test_csv_round_trip_keeps_empty_null_and_quotes(spark):
    # Made-up rows with quotes, delimiters, newlines, empty strings and NULLs.
    rows = [
        (1, 'Say "hi", ok', "", "0555", None, None, None, None, None, "line1\nline2", None, "f.csv"),
        (2, None, None, None, None, None, -1.5, "Ağrı", None, None, None, "f.csv"),
    ]
    df = spark.createDataFrame(rows, PERSON_RECORDS_SCHEMA)
    folder = f"{new_run_dir(spark, 'csv')}/out"
    write_csv(df, folder)
    back = read_source(spark, folder, "csv", schema=PERSON_RECORDS_SCHEMA, multiLine="true")
    assert sorted(back.collect(), key=lambda r: r["ID"]) == sorted(df.collect(), key=lambda r: r["ID"])


def test_missing_path_names_path(spark):
    with pytest.raises(IOError, match="no/such/folder"):
        read_source(spark, "/no/such/folder", "parquet")
