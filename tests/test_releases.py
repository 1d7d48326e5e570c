"""Exports and rebuilt tables can be opened with the keys only, and leave out whom they must."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from privara.functions.crypto import decrypt
from privara.functions.hashing import hmac_sha256_hex
from privara.operators import keys as K
from privara.operators.generalize import generalization_levels
from privara.operators.inventory import PERSONAL_KINDS, find_personal_columns
from privara.plans import landing, releases
from privara.session import checkpoint_root
from privara.sources import landing as L
from privara.sources.csv_folder import number_lines, read_files
from privara.sources.stores import bucketed


def _newest(spark, label: str) -> str:
    """The folder that the latest run of a job used."""
    root = checkpoint_root(spark).removeprefix("file:")
    return max(glob.glob(f"{root}/privara/{label}-*"), key=os.path.getmtime)


def test_export_restores_with_stored_keys(spark, odd):
    out = releases.export_protected_customers(spark, odd, secret="export-test")
    people = spark.read.parquet(f"{odd}/person_records.parquet")
    base = _newest(spark, "export_protected_customers")
    keys = K.usable_keys(K.read_key_table(spark, f"{base}/keys"))
    opened = out.join(keys, "ID")
    for c in releases.EXPORTED_AS_CIPHERTEXT:
        cipher = F.unbase64(F.translate(c, "-_", "+/"))
        opened = opened.withColumn(c, decrypt(cipher, "key"))
    same = people.join(keys.select("ID"), "ID").select(*people.columns, hmac_sha256_hex("EMAIL", "export-test").alias("customer_pseudo_id"))
    got = opened.select(same.columns)
    assert got.count() == out.count() > 0
    assert got.exceptAll(same).count() == 0 and same.exceptAll(got).count() == 0
    refused = spark.read.parquet(f"{base}/customers_csv_quarantine")
    assert not set(releases.EXPORTED_AS_CIPHERTEXT) & set(refused.columns)


def test_rebuilt_table_leaves_out_erased_subjects(spark, odd):
    out = landing.rebuild_protected_from_files(spark, odd)
    base = _newest(spark, "rebuild_protected_from_files")
    erased = spark.read.parquet(f"{odd}/subject_requests.parquet").where("request_type = 'erasure' and status <> 'rejected' and ID is not null")
    rows, malformed = L.ingest(spark.read.parquet(f"{odd}/landing_lines.parquet"))
    keys = K.read_key_table(spark, f"{base}/keys")
    assert keys.join(erased, "ID", "left_semi").count() == 0
    want = rows.join(erased, "ID", "left_anti").join(K.usable_keys(keys).select("ID"), "ID").select(rows.columns)
    clear = out.join(K.usable_keys(keys), "ID").withColumn("EMAIL", decrypt("EMAIL", "key")).select(rows.columns)
    assert clear.exceptAll(want).count() == 0 and want.exceptAll(clear).count() == 0
    assert out.columns == [*rows.columns, "customer_pseudo_id"]
    set_aside = spark.read.parquet(f"{base}/set_aside")
    assert set_aside.select("source_file", "line_no").distinct().count() == rows.join(erased, "ID", "left_semi").count()
    assert spark.read.parquet(f"{base}/malformed_lines").count() == malformed.count()


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    # Made-up lines; the blocks are far smaller than the files. One value holds a carriage return.
    texts = {"a.csv": ["ID,EMAIL", "", *[f"{i},x{'y' * (i % 37)}" for i in range(3000)]], "b c+1.csv": ["ID", "1\r2", "3\r"], "empty.csv": []}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(f"{x}\n" for x in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = number_lines(read_files(spark, str(tmp_path), by_delivery=False)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["file_name"], r["line_no"], r["line"]) for r in rows) == sorted(
        (name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)
    )


def test_compaction_keeps_every_key_under_the_same_name(spark, tmp_path):
    # Made-up keys, one of a length that no cipher takes.
    store = bucketed(spark, f"{tmp_path}/keys", "grown_keys_test", buckets=2)
    rows = [(i, bytes([i]) * (5 if i == 3 else 32), dt.datetime(2024, i, 1)) for i in range(1, 7)]
    for row in rows:
        store.write(spark.createDataFrame([row], K.KEY_SCHEMA), mode="append")
    current, replaced = K.compact_in_place(spark, store)
    files = lambda s: len(glob.glob(f"{s.location}/part-*"))
    read = lambda s: sorted((r[0], bytes(r[1]), r[2]) for r in s.read(spark).collect())
    assert current.table == store.table and files(current) < files(replaced) == 6
    assert read(current) == read(replaced) == rows
    late = (9, b"k" * 32, dt.datetime(2025, 1, 1))
    current.write(spark.createDataFrame([late], K.KEY_SCHEMA), mode="append")
    assert read(K.compact_in_place(spark, current)[0]) == [*rows, late]


def test_detail_is_given_up_step_by_step(spark):
    groups = spark.createDataFrame([("A", 1, 5), ("A", 2, 2), (None, 1, 3), (None, 2, 2), ("B", 9, 1)], "city string, year int, n long")
    levels = generalization_levels(groups, [["city", "year"], ["city"]], 5)
    assert {(r["city"], r["year"]): r["level"] for r in levels.collect()} == {
        ("A", 1): 1, ("A", 2): None, (None, 1): 2, (None, 2): 2, ("B", 9): None}


def test_inventory_edges(spark):
    # Made-up identifiers, at the edge of each pattern.
    texts = ["a@b.c", "a@b", "255.1.1.001", "256.1.1.1", "1.2.3.4567", "+90 (512) 345-6789 0", "0512 345 67 89", "12345678901", "02345678901", None]
    found = find_personal_columns(spark.createDataFrame([(t, 1) for t in texts], T.StructType([T.StructField("a b", T.StringType()), T.StructField("n", T.IntegerType())])), PERSONAL_KINDS)
    assert {(r["column_name"], r["kind"], r["n_values"], r["n_hits"]) for r in found.collect()} == {
        ("a b", "email", 9, 1), ("a b", "ip_address", 9, 1), ("a b", "phone", 9, 1), ("a b", "national_id", 9, 1)}
