"""Keys under a master key, and data that outlived its retention period."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from privara.operators.protection import decrypt_columns, encrypt_columns
from privara.operators.keys import KEY_SCHEMA, usable_keys
from privara.operators.retention import expired_subjects, without
from privara.operators.wrapped_keys import change_master, opened_keys, wrap_keys
from privara.plans import keystore
from privara.session import new_run_dir, new_table_name
from privara.sources.tables import write_table_replace

FIRST, SECOND = b"1" * 32, b"2" * 32  # made-up master keys


def test_every_usable_key_is_wrapped(spark, odd):
    rows = keystore.wrap_key_store(spark, odd, FIRST, SECOND).collect()
    keys = spark.read.parquet(f"{odd}/key_store.parquet")
    want = {r["ID"]: hashlib.sha256(r["key"]).hexdigest() for r in usable_keys(keys).collect()}
    assert {r["ID"]: r["key_fingerprint"] for r in rows} == want and len(rows) == len(want)
    assert not any(r["old_master_opens"] for r in rows)
    assert len({bytes(r["wrapped_key"]) for r in rows}) == len(rows)


def test_data_opens_through_wrapped_keys_only_with_the_right_master(spark):
    name, base = new_table_name("wrapped"), new_run_dir(spark, "test_wrapped")
    keys = spark.createDataFrame([(i, bytes([i]) * 32, dt.datetime(2024, 1, i)) for i in (1, 2, 3)], KEY_SCHEMA)
    data = encrypt_columns(spark.createDataFrame([(i, f"v{i}") for i in (1, 2, 3)], "ID long, v string"), keys, ["v"])
    write_table_replace(wrap_keys(keys, FIRST), name, f"{base}/a")
    change_master(spark, name, FIRST, SECOND, f"{base}/b")
    clear = decrypt_columns(data, opened_keys(spark.table(name), SECOND), ["v"])
    assert sorted(map(tuple, clear.collect())) == [(1, "v1"), (2, "v2"), (3, "v3")]
    with pytest.raises(Exception, match="(?i)aes|tag"):
        opened_keys(spark.table(name), FIRST).collect()
    with pytest.raises(Exception, match="(?i)aes|tag"):
        change_master(spark, name, FIRST, SECOND, f"{base}/c")
    assert opened_keys(spark.table(name), SECOND).exceptAll(keys).count() == 0, "a failed change leaves the keys as they were"
    with pytest.raises(ValueError, match="32 bytes"):
        wrap_keys(keys, b"short")


def test_nobody_expires_twice(spark, odd):
    read = lambda name: spark.read.parquet(f"{odd}/{name}.parquet")
    people, events, requests = read("person_records"), read("account_events"), read("subject_requests")
    gone = expired_subjects(people, events, requests, dt.datetime(2025, 1, 1)).cache()
    kept = [without(x, gone) for x in (people, events)]
    assert gone.count() > 0 and expired_subjects(*kept, requests, dt.datetime(2025, 1, 1)).count() == 0
    assert people.count() - kept[0].count() == gone.agg(F.sum("n_records")).first()[0]
    assert kept[0].where("ID is null").count() == people.where("ID is null").count()
