"""Per-subject key table: issue, read, validate, rotate and erase keys.

The key table has one row per subject: ``ID BIGINT, encryption_key BINARY,
created_at TIMESTAMP_NTZ``. It lives at a path of its own so that it can be
kept apart from the data it protects.

Keys are random and a random column changes between evaluations, so new keys
are always added to the table first and read back before any use. Only
subjects without a stored key get one (anti-join), which makes issuing
restart-safe: a rerun after a stop adds nothing twice.

Any number of jobs may issue keys for one table at the same time. Each writes its
new keys aside and then adds them as the table's next numbered part, in one step
that only one job can win. The others look at the parts that came before theirs,
leave out the subjects that have a key by now, and try the next number.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privara.functions.crypto import (
    is_legacy_text_key,
    key_length_after_decoding,
    new_key,
    normalized_key,
)
from privara.session import ntz_literal, run_timestamp
from privara.sources.stores import Store, as_store, discard
from privara.sources.tables import swap_in

KEY_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType(), True),
        T.StructField("encryption_key", T.BinaryType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists at ``path`` (any Hadoop file system)."""
    return as_store(path).exists(spark)


def read_key_table(spark: SparkSession, where: str | Store) -> DataFrame:
    """The stored keys, or an empty key table when nothing was stored yet."""
    store = as_store(where)
    if not store.exists(spark):
        return spark.createDataFrame([], KEY_SCHEMA)
    return store.read(spark, KEY_SCHEMA)


def seed_key_table(keys: DataFrame, where: str | Store) -> None:
    """Start a key table from existing keys (fails if one is there)."""
    as_store(where).write(
        keys.select("ID", "encryption_key", F.col("created_at").cast("timestamp_ntz").alias("created_at"))
    )


def distinct_subjects(df: DataFrame, subject: str = "ID") -> DataFrame:
    """Every non-NULL subject once; a partial and a final hash aggregate."""
    return df.select(F.col(subject).alias("ID")).where(F.col("ID").isNotNull()).distinct()


def new_keys_for(subjects: DataFrame, created_at: _dt.datetime | None = None) -> DataFrame:
    """A fresh random key for each row of ``subjects`` (column ``ID``). Not yet stored."""
    ts = created_at or run_timestamp()
    return subjects.select(
        "ID",
        new_key(F.col("ID")).alias("encryption_key"),
        ntz_literal(ts).alias("created_at"),
    )


# A set of subjects up to this size may be broadcast to filter a large key table.
BROADCAST_MAX_SUBJECTS = 1_000_000


def keys_for_subjects(keys: DataFrame, subjects: DataFrame) -> DataFrame:
    """Only the key rows of ``subjects`` (column ``ID``), for small subject sets.

    The subject set is counted first; when it is small (a micro-batch) it is
    broadcast into a semi-join, so the key table is scanned but never shuffled.
    Larger sets use a shuffle join.
    """
    ids = subjects.select("ID").where(F.col("ID").isNotNull()).distinct()
    if ids.count() <= BROADCAST_MAX_SUBJECTS:
        ids = F.broadcast(ids)
    return keys.join(ids, "ID", "left_semi")


def issue_keys(
    spark: SparkSession,
    data: DataFrame,
    key_path: str | Store,
    subject: str = "ID",
    created_at: _dt.datetime | None = None,
    small_batch: bool = False,
) -> DataFrame:
    """Add a key for every subject of ``data`` that has none; return the stored table.

    Existing rows are never rewritten, and a subject gets one key even if several
    jobs issue keys at once. For whole tables the subjects and the
    stored IDs are both hash-partitioned on ID, so the anti-join reuses the
    aggregation's shuffle. For a ``small_batch`` (a streaming micro-batch) the
    stored IDs are first narrowed to the batch's subjects with a broadcast
    semi-join, so a large key table is not shuffled for every batch.
    """
    store = as_store(key_path)
    if store.table and not store.exists(spark):
        store.write(spark.createDataFrame([], KEY_SCHEMA), mode="ignore")
    place = store.next_part(spark)
    stored = read_key_table(spark, store).select("ID")
    subjects = distinct_subjects(data, subject)
    if small_batch:
        stored = keys_for_subjects(stored, subjects)
    issued = _set_aside(spark, store, new_keys_for(subjects.join(stored, "ID", "left_anti"), created_at))
    while not (empty := issued.read(spark, KEY_SCHEMA).isEmpty()) and not store.add_part(spark, issued, place):
        place = store.next_part(spark)
        ours, theirs = issued.read(spark, KEY_SCHEMA), read_key_table(spark, store).select("ID")
        rest = _set_aside(spark, store, ours.join(theirs, "ID", "left_anti"))
        discard(spark, issued)
        issued = rest
    if empty:
        discard(spark, issued)
    return read_key_table(spark, store)


def _set_aside(spark: SparkSession, store: Store, keys: DataFrame) -> Store:
    """``keys`` written in the layout of ``store``, in a folder within it that readers pass over."""
    tag = uuid.uuid4().hex[:12]
    aside = dataclasses.replace(store, location=f"{store.location}/_issued-{tag}", table=store.table and f"issued_{tag}")
    aside.write(keys)
    if aside.table:
        spark.sql(f"DROP TABLE {aside.table}")  # its files stay
    return Store(aside.location)


def usable_keys(keys: DataFrame) -> DataFrame:
    """``ID`` and the 32 usable key bytes as ``key``, for keys that are valid."""
    return keys.select("ID", normalized_key("encryption_key").alias("key")).where(F.col("key").isNotNull())


def invalid_key_subjects(keys: DataFrame) -> DataFrame:
    """IDs whose stored key cannot be used (wrong length or undecodable text)."""
    return keys.where(normalized_key("encryption_key").isNull()).select("ID").distinct()


def key_issues(keys: DataFrame, data: DataFrame, subject: str = "ID") -> DataFrame:
    """One row per (ID, issue) found when checking a key table against the data.

    Issues: ``invalid_length``, ``legacy_text``, ``duplicate_id``,
    ``orphan_key`` (no such subject in the data) and ``missing_key`` (a subject
    without a key). ``key_bytes`` is the raw key length, the smallest one for a
    duplicated ID, and NULL for ``missing_key``.
    """
    per_id = keys.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.min(F.length("encryption_key")).cast("int").alias("key_bytes"),
        F.max(normalized_key("encryption_key").isNull().cast("int")).alias("any_invalid"),
        F.max(is_legacy_text_key("encryption_key").cast("int")).alias("any_legacy"),
    )
    subjects = distinct_subjects(data, subject).withColumn("in_data", F.lit(True))
    both = per_id.join(subjects, "ID", "full_outer")
    issue = F.explode(
        F.filter(
            F.array(
                F.when(F.col("any_invalid") == 1, F.lit("invalid_length")),
                F.when(F.col("any_legacy") == 1, F.lit("legacy_text")),
                F.when(F.col("n_keys") > 1, F.lit("duplicate_id")),
                F.when(F.col("n_keys").isNotNull() & F.col("in_data").isNull(), F.lit("orphan_key")),
                F.when(F.col("n_keys").isNull(), F.lit("missing_key")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return both.where(F.col("ID").isNotNull()).select("ID", issue.alias("issue"), "key_bytes")


def key_length_column(keys: DataFrame) -> Column:
    """Length of each key after a 44-byte text key is decoded."""
    return key_length_after_decoding(keys["encryption_key"])


def erase_keys(keys: DataFrame, subjects: DataFrame) -> DataFrame:
    """The key table without the keys of ``subjects`` (column ``ID``)."""
    return keys.join(subjects.select("ID").where(F.col("ID").isNotNull()).distinct(), "ID", "left_anti")


def rotation_plan(keys: DataFrame, rotate_before: _dt.datetime, created_at: _dt.datetime | None = None) -> DataFrame:
    """Old and new key for each subject whose key was created before ``rotate_before``.

    Columns: ``ID``, ``old_key`` (usable bytes, NULL if invalid), ``encryption_key``
    (new), ``created_at`` (the run time).
    """
    ts = created_at or run_timestamp()
    due = keys.where(F.col("created_at") < ntz_literal(rotate_before))
    return due.select(
        "ID",
        normalized_key("encryption_key").alias("old_key"),
        new_key(F.col("ID")).alias("encryption_key"),
        ntz_literal(ts).alias("created_at"),
    )


def compact_key_table(spark: SparkSession, source: str | Store, target: Store) -> Store:
    """Rewrite a key table that grew by many appends into ``target``, one file per bucket.

    Every row is copied byte for byte; the row count is checked before the
    new table is handed back. The source is left in place for its owner to
    retire once readers have moved to the target. No keys may be issued meanwhile.
    """
    # Read as plain files: rows of a bucketed table would not be moved, and so stay in as many files.
    keys = read_key_table(spark, as_store(source).location)
    expected = keys.count()
    target.write(keys)
    written = read_key_table(spark, target).count()
    if written != expected:
        raise RuntimeError(f"compacted key table has {written} rows, expected {expected}")
    return target


def compact_in_place(spark: SparkSession, store: Store) -> tuple[Store, Store]:
    """Compact the catalog key table of ``store`` under its own name; return the new and the replaced store.

    The compacted copy is complete before it takes the name, so every key can be
    read if a step fails. The owner of the table discards the replaced store: a
    key deleted later would live on in its files.
    """
    tag = uuid.uuid4().hex[:10]
    target = dataclasses.replace(store, location=f"{store.location}-{tag}", table=f"{store.table}__compacted_{tag}")
    retired = swap_in(spark, store.table, compact_key_table(spark, store, target).table, tag)
    return dataclasses.replace(target, table=store.table), dataclasses.replace(store, table=retired)
