"""Pseudonymize, encrypt and decrypt personal columns under per-subject keys.

Encryption attaches each row's subject key with one equi-join (many rows to
one key; adaptive execution broadcasts a small key side or splits a skewed
subject) and calls ``aes_encrypt`` in the JVM. The key column is dropped in
the same projection, so it never reaches an output. Encrypted columns carry
a field-metadata mark that Parquet tables keep; encrypting a marked column
again is refused.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privara.functions.crypto import (
    CIPHER_NAME,
    ENCRYPTED_MARK,
    ORIGINAL_TYPE_MARK,
    decrypt,
    encrypt,
    normalized_key,
)
from privara.functions.hashing import hmac_sha256_hex, sha256_hex
from privara.sources.stores import default_buckets

PSEUDONYM = "customer_pseudo_id"
_KEY = "__privara_key"
_HAS_KEY_ROW = "__privara_key_row"
SUBJECT = "__privara_subject"
REFUSED = "refused"


class AlreadyEncryptedError(ValueError):
    """Raised when asked to encrypt a column that already holds ciphertext."""


def resolve_column(df: DataFrame, name: str) -> str:
    """The DataFrame's own spelling of ``name``, matched case-insensitively."""
    for field in df.schema.fields:
        if field.name.lower() == name.lower():
            return field.name
    raise ValueError(f"column {name!r} not found; available: {df.columns}")


def is_encrypted(df: DataFrame, column: str) -> bool:
    """True if ``column`` carries the encrypted-column mark."""
    field = df.schema[resolve_column(df, column)]
    return bool(field.metadata.get(ENCRYPTED_MARK))


def pseudonymize(df: DataFrame, column: str = "EMAIL", output: str = PSEUDONYM, secret: str | None = None) -> DataFrame:
    """Append a pseudonym of ``column``: SHA-256 hex, or HMAC-SHA256 hex when a secret is given.

    The source column is kept. NULL gives NULL; the empty string is hashed.
    """
    src = F.col(resolve_column(df, column))
    value = sha256_hex(src) if secret is None else hmac_sha256_hex(src, secret)
    return df.withColumn(output, value)


def _key_side(keys: DataFrame) -> DataFrame:
    return keys.select(
        F.col("ID").alias(SUBJECT),
        normalized_key("encryption_key").alias(_KEY),
        F.lit(True).alias(_HAS_KEY_ROW),
    )


# Rows that one task of a key join takes. A large table gets as many tasks as it needs,
# whatever the bucket count of the key table.
ROWS_PER_TASK = 200_000
# A subject with more rows than this gets its key by broadcast, and its rows are
# spread over all tasks of the join, so that no single one receives them all.
HOT_ROWS_CONF = "spark.privara.hotSubjectRows"
DEFAULT_HOT_ROWS = ROWS_PER_TASK
# At most this many subjects, those with the most rows, count as hot. Any other has less than
# one in that many of all rows, which the ordinary join can take.
MAX_HOT_SUBJECTS = 100_000
_HOT = "__privara_hot"
_AT = "__privara_at"


def hot_threshold(spark) -> int:
    """Rows above which a subject counts as hot (``spark.privara.hotSubjectRows``)."""
    return int(spark.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


def hot_from_counts(counts: DataFrame, subject: str, n: str = "n") -> list:
    """The hottest subjects, from per-subject row counts: at most ``MAX_HOT_SUBJECTS`` reach the driver."""
    over = counts.where(F.col(n) > hot_threshold(counts.sparkSession))
    return [r[0] for r in over.orderBy(F.desc(n)).limit(MAX_HOT_SUBJECTS).select(subject).collect()]


def hot_subjects(df: DataFrame, subject: str) -> list:
    """Subjects of ``df`` with more rows than the hot threshold.

    The per-subject counts are an aggregation with map-side combine, so the
    hot subject itself never gathers in one task here. Only the list of hot
    subject values, of bounded length, reaches the driver.
    """
    counts = df.where(F.col(subject).isNotNull()).groupBy(F.col(subject).alias(_HOT)).agg(F.count(F.lit(1)).alias("n"))
    return hot_from_counts(counts, _HOT)


def _in_tasks(df: DataFrame, at: str, key_side: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of a key join dealt over enough tasks for ``rows``; as they are if the key table's buckets do."""
    tasks = math.ceil(rows / ROWS_PER_TASK)
    if tasks <= default_buckets(df.sparkSession):
        return df, key_side
    return df.repartition(tasks, at), key_side.repartition(tasks, SUBJECT)


def join_keys(
    df: DataFrame, key_side: DataFrame, subject: str, how: str, hot_values: list | None = None, rows: int | None = None
) -> DataFrame:
    """Join rows to their subject's key row (``__privara_subject``) in one scan, whatever a subject's share of the rows.

    Rows of hot subjects (see :func:`hot_subjects`) take their key from a broadcast
    of just those subjects' keys. They and rows without a subject then go through
    the shuffle join under values that no subject has, so they are spread evenly.
    The number of tasks grows with the rows. ``how`` is ``left`` or ``inner``. Callers
    that know the hot subjects pass ``hot_values``, and those that know about how many
    rows there are ``rows``; else they are counted, which for a stored table is quick.
    """
    if hot_values is None:
        hot_values = hot_subjects(df, subject)
    if rows is None:
        rows = df.count()
    kind = df.schema[subject].dataType
    if not hot_values and how == "inner":
        df, key_side = _in_tasks(df.where(F.col(subject).isNotNull()), subject, key_side, rows)
        return df.join(key_side, df[subject] == key_side[SUBJECT], how)
    columns, of_hot = key_side.columns, "{}__of_hot".format
    # Subjects are not expected to be negative; if one is, its key is not used for these rows.
    nobody = (-1 - F.monotonically_increasing_id()).try_cast(kind)
    if hot_values:
        schema = T.StructType([T.StructField(_HOT, kind)])
        hot = F.broadcast(df.sparkSession.createDataFrame([(v,) for v in hot_values], schema))
        hot_keys = hot.join(key_side, hot[_HOT] == key_side[SUBJECT], "left").select(_HOT, *[F.col(c).alias(of_hot(c)) for c in columns])
        df = df.join(F.broadcast(hot_keys), df[subject] == hot_keys[_HOT], "left")
    else:
        df = df.select("*", F.lit(None).cast(kind).alias(_HOT), *[F.lit(None).cast(key_side.schema[c].dataType).alias(of_hot(c)) for c in columns])
    apart = F.col(subject).isNull() | F.col(_HOT).isNotNull()
    df = df.withColumn(_AT, F.when(apart, nobody).otherwise(F.col(subject)))
    df, key_side = _in_tasks(df, _AT, key_side, rows)
    joined = df.join(key_side, df[_AT] == key_side[SUBJECT], "left")
    own = [F.when(F.col(_HOT).isNotNull(), F.col(of_hot(c))).when(F.col(subject).isNotNull(), F.col(c)).alias(c) for c in columns]
    kept = [F.col(f"`{c}`") for c in df.columns if c not in (_HOT, _AT, *map(of_hot, columns))]
    joined = joined.select(*kept, *own)
    return joined if how == "left" else joined.where(F.col(SUBJECT).isNotNull())


def _attach_keys(df: DataFrame, keys: DataFrame, subject: str, hot_values: list | None = None, rows: int | None = None) -> DataFrame:
    return join_keys(df, _key_side(keys), subject, "left", hot_values, rows)


def _refuse_encrypted(df: DataFrame, targets: Sequence[str]) -> None:
    for c in targets:
        if is_encrypted(df, c):
            raise AlreadyEncryptedError(f"column {c} is already encrypted; refusing to encrypt it again")


def _encrypted_projection(df: DataFrame, targets: Sequence[str], subject: str, refused: Column | None = None) -> list[Column]:
    """Columns of ``df`` in place, ``targets`` replaced by marked ciphertext under the joined key.

    A missing key raises instead of yielding NULL (``aes_encrypt`` would return
    NULL silently), so no row is ever lost or left in clear without notice. Only
    ``refused`` rows get NULLs.
    """
    refused = F.lit(False) if refused is None else refused
    no_key = F.raise_error(
        F.concat(F.lit("no usable key for subject "), F.coalesce(F.col(subject).cast("string"), F.lit("NULL")))
    )
    out = []
    for field in df.schema.fields:
        if field.name in targets:
            cipher = F.when(refused, F.lit(None)).when(F.col(_KEY).isNull(), no_key).otherwise(encrypt(F.col(field.name), F.col(_KEY)))
            meta = {ENCRYPTED_MARK: CIPHER_NAME, ORIGINAL_TYPE_MARK: field.dataType.simpleString()}
            out.append(cipher.cast("binary").alias(field.name, metadata=meta))
        else:
            out.append(F.col(f"`{field.name}`"))
    return out


def encrypt_columns(
    df: DataFrame,
    keys: DataFrame,
    columns: Sequence[str],
    subject: str = "ID",
) -> DataFrame:
    """Replace ``columns`` with AES-256-GCM ciphertext under each row's subject key.

    ``keys`` is a key table (``ID``, ``encryption_key``). Every other column is
    kept in place. A row whose subject is NULL or has no usable key fails the
    job instead of being dropped; filter or quarantine such rows first.
    """
    subject = resolve_column(df, subject)
    targets = [resolve_column(df, c) for c in columns]
    _refuse_encrypted(df, targets)
    return _attach_keys(df, keys, subject).select(*_encrypted_projection(df, targets, subject))


def decrypt_columns(
    df: DataFrame,
    keys: DataFrame,
    columns: Sequence[str],
    subject: str = "ID",
    hot_values: list | None = None,
) -> DataFrame:
    """Restore clear values of encrypted ``columns`` for subjects that still have a key.

    Rows whose subject has no usable key drop out. Without ``hot_values``, the rows
    of each subject are counted first (see :func:`hot_subjects`).
    A wrong key or altered ciphertext fails the job. Each column gets back the
    type recorded when it was encrypted (STRING if none was recorded).
    """
    subject = resolve_column(df, subject)
    targets = [resolve_column(df, c) for c in columns]
    k = _key_side(keys).where(F.col(_KEY).isNotNull())
    joined = join_keys(df, k, subject, "inner", hot_values)
    out = []
    for field in df.schema.fields:
        if field.name in targets:
            original = field.metadata.get(ORIGINAL_TYPE_MARK, "string")
            clear = decrypt(F.col(field.name), F.col(_KEY))
            if original != "string":
                clear = clear.cast(original)
            out.append(clear.alias(field.name, metadata={}))
        else:
            out.append(F.col(f"`{field.name}`"))
    return joined.select(*out)


def ciphertext_as_text(df: DataFrame) -> DataFrame:
    """``df`` with its encrypted columns as URL-safe base64 text without line breaks, for text formats."""
    text = lambda c: F.translate(F.base64(c), "+/\r\n", "-_")
    return df.select(*[text(F.col(f"`{c}`")).alias(c) if is_encrypted(df, c) else F.col(f"`{c}`") for c in df.columns])


def split_protectable(df: DataFrame, keys: DataFrame, subject: str = "ID") -> tuple[DataFrame, DataFrame]:
    """Split rows into (protectable, quarantined-with-reason).

    Quarantined are rows with a NULL subject (``null_id``) and rows whose
    subject's stored key is unusable (``invalid_key``). Subjects without any
    stored key are protectable: they get a key issued. The quarantine side only
    scans the NULL-subject rows and semi-joins the (few) invalid-key subjects.
    """
    subject = resolve_column(df, subject)
    invalid = keys.where(normalized_key("encryption_key").isNull()).select(F.col("ID").alias(SUBJECT)).distinct()
    null_rows = df.where(F.col(subject).isNull()).withColumn("reason", F.lit("null_id"))
    bad_rows = df.join(invalid, df[subject] == invalid[SUBJECT], "left_semi").withColumn("reason", F.lit("invalid_key"))
    quarantined = null_rows.unionByName(bad_rows)
    protectable = df.where(F.col(subject).isNotNull()).join(invalid, df[subject] == invalid[SUBJECT], "left_anti")
    return protectable, quarantined


def protect_or_refuse(
    df: DataFrame, keys: DataFrame, columns: Sequence[str], subject: str = "ID", pseudonym_of: str | None = "EMAIL",
    secret: str | None = None, hot_values: list | None = None, rows: int | None = None,
) -> DataFrame:
    """All rows of ``df`` as :func:`protect_rows` returns them, and a last column :data:`REFUSED`.

    Rows without a subject and rows whose subject's stored key is unusable are
    refused: their ``columns`` are NULL.
    """
    subject = resolve_column(df, subject)
    if pseudonym_of is not None:
        df = pseudonymize(df, pseudonym_of, PSEUDONYM, secret)
    targets = [resolve_column(df, c) for c in columns]
    _refuse_encrypted(df, targets)
    refused = F.col(subject).isNull() | (F.col(_HAS_KEY_ROW).isNotNull() & F.col(_KEY).isNull())
    return _attach_keys(df, keys, subject, hot_values, rows).select(*_encrypted_projection(df, targets, subject, refused), refused.alias(REFUSED))


def protect_rows(
    df: DataFrame,
    keys: DataFrame,
    columns: Sequence[str] = ("EMAIL",),
    subject: str = "ID",
    pseudonym_of: str | None = "EMAIL",
    pseudonym: str = PSEUDONYM,
    secret: str | None = None,
    hot_values: list | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Pseudonymize (from clear text) and then encrypt ``columns``; one join to the keys.

    Rows whose stored key is unusable are skipped here (see
    :func:`split_protectable`); a row without any key fails the job.
    """
    subject = resolve_column(df, subject)
    if pseudonym_of is not None:
        df = pseudonymize(df, pseudonym_of, pseudonym, secret)
    targets = [resolve_column(df, c) for c in columns]
    _refuse_encrypted(df, targets)
    joined = _attach_keys(df.where(F.col(subject).isNotNull()), keys, subject, hot_values, rows)
    # A stored but unusable key: the row belongs in quarantine, not in the output.
    joined = joined.where(~(F.col(_HAS_KEY_ROW).isNotNull() & F.col(_KEY).isNull()))
    return joined.select(*_encrypted_projection(df, targets, subject))
