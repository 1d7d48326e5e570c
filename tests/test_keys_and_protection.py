"""Key issuing, encryption, quarantine, refusal of double encryption and rotation."""

from __future__ import annotations

import datetime as dt
import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from privara.operators import keys as K
from privara.operators.protection import (
    AlreadyEncryptedError,
    decrypt_columns,
    encrypt_columns,
    protect_rows,
    split_protectable,
)
from privara.plans import customers as C
from privara.session import new_run_dir, new_table_name
from privara.sources.stores import Store, bucketed

PEOPLE_SCHEMA = "ID long, EMAIL string, NAME_ string"

# Made-up customer rows for the tests: repeated subject, shared email, NULLs.
PEOPLE = [
    (1, "a@example.com", "Ann"),
    (1, "a@example.com", "Ann"),
    (2, "a@example.com", "Bob"),
    (3, "", None),
    (4, None, "Dee"),
    (None, "nobody@example.com", "Nil"),
]


@pytest.fixture
def people(spark):
    return spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA)


def test_issue_keys_once_per_subject_and_restart_safe(spark, people):
    path = f"{new_run_dir(spark, 'test_keys')}/keys"
    first = {r["ID"]: bytes(r["encryption_key"]) for r in K.issue_keys(spark, people, path).collect()}
    assert sorted(first) == [1, 2, 3, 4]
    assert all(len(k) == 32 for k in first.values()) and len(set(first.values())) == 4
    more = people.unionByName(spark.createDataFrame([(5, "e@example.com", "Eve")], PEOPLE_SCHEMA))
    second = {r["ID"]: bytes(r["encryption_key"]) for r in K.issue_keys(spark, more, path).collect()}
    assert sorted(second) == [1, 2, 3, 4, 5]
    assert all(second[i] == first[i] for i in first)
    third = K.issue_keys(spark, more, path)
    assert third.count() == 5


def test_encrypt_fails_on_missing_key_instead_of_dropping(spark, people):
    path = f"{new_run_dir(spark, 'test_missing')}/keys"
    K.issue_keys(spark, people.where("ID <> 4"), path)
    keys = K.read_key_table(spark, path)
    with pytest.raises(Exception, match="no usable key"):
        encrypt_columns(people.where(F.col("ID").isNotNull()), keys, ["EMAIL"]).collect()


def test_protect_round_trip_and_quarantine(spark, people):
    base = new_run_dir(spark, "test_protect")
    bad_key = spark.createDataFrame([(3, b"short", dt.datetime(2024, 1, 1))], K.KEY_SCHEMA)
    K.seed_key_table(bad_key, f"{base}/keys")
    C.protect_table(spark, people, f"{base}/keys", f"{base}/p", f"{base}/q")
    protected = spark.read.parquet(f"{base}/p")
    quarantined = {(r["ID"], r["reason"]) for r in spark.read.parquet(f"{base}/q").collect()}
    assert quarantined == {(None, "null_id"), (3, "invalid_key")}
    assert protected.count() == 4
    assert dict(protected.schema["EMAIL"].metadata)
    ciphers = [bytes(r["EMAIL"]) for r in protected.where("ID = 1").collect()]
    assert ciphers[0] != ciphers[1]
    back = decrypt_columns(protected, K.read_key_table(spark, f"{base}/keys"), ["EMAIL"])
    got = sorted((r["ID"], r["EMAIL"], r["NAME_"]) for r in back.collect())
    assert got == [(1, "a@example.com", "Ann"), (1, "a@example.com", "Ann"), (2, "a@example.com", "Bob"), (4, None, "Dee")]
    pseudo = {r["ID"]: r["customer_pseudo_id"] for r in protected.collect()}
    assert pseudo[1] == pseudo[2] and pseudo[4] is None
    with pytest.raises(AlreadyEncryptedError, match="EMAIL"):
        encrypt_columns(protected, K.read_key_table(spark, f"{base}/keys"), ["email"])


def test_decrypt_drops_subjects_without_key(spark, people):
    path = f"{new_run_dir(spark, 'test_drop')}/keys"
    K.issue_keys(spark, people, path)
    keys = K.read_key_table(spark, path)
    enc = encrypt_columns(people.where(F.col("ID").isNotNull()), keys, ["EMAIL", "NAME_"])
    back = decrypt_columns(enc, keys.where("ID <> 1"), ["EMAIL", "NAME_"])
    assert sorted(r["ID"] for r in back.collect()) == [2, 3, 4]


def test_split_keeps_every_row(spark, people):
    keys = spark.createDataFrame([(2, b"x" * 10, dt.datetime(2024, 1, 1))], K.KEY_SCHEMA)
    ok, bad = split_protectable(people, keys)
    assert ok.count() + bad.count() == people.count()


def test_encryption_plan_has_no_python(spark, people):
    keys = spark.createDataFrame([(i, bytes(32), dt.datetime(2024, 1, 1)) for i in range(1, 5)], K.KEY_SCHEMA)
    plan = protect_rows(people, keys, ["EMAIL"])._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "aesencrypt" in plan.lower()


def test_reveal_and_sql_agree(spark, sf0001):
    a = C.reveal_customers(spark, sf0001)
    b = C.sql_decrypt(spark, sf0001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rotation_replaces_old_keys_only(spark, sf0001):
    keys = C.rotate_subject_keys(spark, sf0001)
    before = spark.read.parquet(os.path.join(sf0001, "key_store.parquet"))
    cutoff = dt.datetime(2025, 1, 1)
    old = {r["ID"]: bytes(r["encryption_key"]) for r in before.collect()}
    new = {r["ID"]: (bytes(r["encryption_key"]), r["created_at"]) for r in keys.collect()}
    for r in before.collect():
        if r["created_at"] >= cutoff:
            assert new[r["ID"]] == (bytes(r["encryption_key"]), r["created_at"])
        else:
            assert new[r["ID"]][0] != old[r["ID"]] and new[r["ID"]][1] >= cutoff


def test_rotation_keeps_customers_and_events_readable(spark, sf0001):
    from privara.plans import events as E

    people = C.protect_customer_store(spark, sf0001, "test_rotation")
    feed = E.protect_event_store(spark, sf0001, keys=people.keys, base=people.base)
    cutoff = dt.datetime(2025, 1, 1)
    after = C.rotate_stores(spark, [people, feed], cutoff)
    old_keys = K.usable_keys(people.read_keys(spark).where(F.col("created_at") < cutoff))
    for before, now, columns in ((people, after[0], ["EMAIL"]), (feed, after[1], list(E.EVENT_PERSONAL_COLUMNS))):
        was = decrypt_columns(before.read_protected(spark), before.read_keys(spark), columns)
        reads = decrypt_columns(now.read_protected(spark), now.read_keys(spark), columns)
        assert was.count() == reads.count() > 0
        assert was.exceptAll(reads).count() == 0
        rotated = now.read_protected(spark).join(old_keys, "ID")
        assert rotated.count() > 0
        assert rotated.where(F.coalesce(*[F.try_aes_decrypt(c, "key", F.lit("GCM")) for c in columns]).isNotNull()).count() == 0


def test_hot_subjects_split_gives_same_rows(spark, sf001):
    from privara.operators.protection import HOT_ROWS_CONF, hot_subjects
    from privara.plans import events as E
    from privara.plans.reference_sql import reference_sql
    from tests.oracle import assert_same

    events = spark.read.parquet(os.path.join(sf001, "account_events.parquet"))
    spark.conf.set(HOT_ROWS_CONF, "500")
    try:
        hot = set(hot_subjects(events, "ID"))
        assert 7000000001 in hot
        assert_same(E.reveal_account_events(spark, sf001), reference_sql("reveal_account_events"), sf001)
    finally:
        spark.conf.unset(HOT_ROWS_CONF)


def test_tasks_of_a_key_join_grow_with_the_rows(spark, monkeypatch):
    from privara.operators import protection
    from privara.session import new_table_name
    from privara.sources.stores import bucketed

    monkeypatch.setattr(protection, "ROWS_PER_TASK", 100)
    base = new_run_dir(spark, "test_tasks")
    keys = bucketed(spark, f"{base}/keys", new_table_name("task_keys"), buckets=2)
    note = F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("note")
    subject = F.when(F.col("id") % 10 == 0, 1).when(F.col("id") % 10 > 1, F.col("id") % 1000)
    rows = spark.range(10_000).select(F.col("id").alias("event"), subject.alias("subject"), note)
    spark.conf.set(protection.HOT_ROWS_CONF, "100")
    try:
        C.protect_table(spark, rows, keys, f"{base}/rows", f"{base}/refused", ["note"], "subject", None)
        protected = spark.read.parquet(f"{base}/rows")
        clear = decrypt_columns(protected, K.read_key_table(spark, keys), ["note"], "subject")
        for table in (protected, clear.withColumn("part", F.spark_partition_id())):
            part = "part" if "part" in table.columns else F.input_file_name()
            sizes = [r["count"] for r in table.groupBy(part).count().collect()]
            assert sum(sizes) == 9000 and len(sizes) > 50 and max(sizes) < 400
        kept = rows.where("subject is not null")
        assert clear.count() == 9000 and clear.exceptAll(kept).count() == 0
    finally:
        spark.conf.unset(protection.HOT_ROWS_CONF)


@pytest.mark.parametrize("name", ["subject_access_export", "rotate_keys_across_stores", "protect_stores_concurrently"])
def test_jobs_give_the_same_rows_on_many_tasks(spark, sf0001, monkeypatch, name):
    from privara.operators import protection
    from privara.plans import keystore, requests
    from privara.plans.reference_sql import reference_sql
    from tests.oracle import assert_same

    monkeypatch.setattr(protection, "ROWS_PER_TASK", 150)
    job = getattr(requests if name == "subject_access_export" else keystore, name)
    assert_same(job(spark, sf0001), reference_sql(name), sf0001)


def test_compact_key_table_keeps_every_key(spark, people):
    from privara.sources.stores import bucketed
    from privara.session import new_table_name

    base = new_run_dir(spark, "test_compact")
    source = bucketed(spark, f"{base}/keys", new_table_name("keys"), buckets=4)
    K.issue_keys(spark, people.where("ID <= 2"), source)
    K.issue_keys(spark, people, source)
    target = K.compact_key_table(spark, source, bucketed(spark, f"{base}/keys2", new_table_name("keys2"), buckets=4))
    before = sorted((r["ID"], bytes(r["encryption_key"])) for r in K.read_key_table(spark, source).collect())
    after = sorted((r["ID"], bytes(r["encryption_key"])) for r in K.read_key_table(spark, target).collect())
    assert before == after and len(after) == 4


@pytest.mark.parametrize("in_catalog", [False, True])
def test_jobs_that_issue_keys_at_once_agree(spark, monkeypatch, in_catalog):
    """Two jobs both look for subjects without a key before either has stored one."""
    base = new_run_dir(spark, "test_two_writers")
    store = bucketed(spark, f"{base}/keys", new_table_name("two_writers"), buckets=3) if in_catalog else Store(f"{base}/keys")
    K.seed_key_table(spark.createDataFrame([(0, b"k" * 32, dt.datetime(2024, 1, 1))], K.KEY_SCHEMA), store)
    both, add_part = threading.Barrier(2), Store.add_part
    arrived = threading.local()

    def meet_first(self, *args):
        if not getattr(arrived, "once", False):
            arrived.once = True
            both.wait(timeout=120)
        return add_part(self, *args)

    monkeypatch.setattr(Store, "add_part", meet_first)
    with ThreadPoolExecutor(2) as jobs:
        found = [jobs.submit(lambda ids=ids: {r["ID"]: bytes(r["encryption_key"]) for r in K.issue_keys(spark, ids, store).collect()})
                 for ids in (spark.range(0, 60).toDF("ID"), spark.range(40, 100).toDF("ID"))]
        seen = [f.result() for f in found]
    rows = [(r["ID"], bytes(r["encryption_key"])) for r in K.read_key_table(spark, store).collect()]
    assert sorted(i for i, _ in rows) == list(range(100)), "one key for each subject"
    assert all(keys.items() <= dict(rows).items() for keys in seen), "keys that a job was given stay"
    assert K.issue_keys(spark, spark.range(100).toDF("ID"), store).count() == 100
