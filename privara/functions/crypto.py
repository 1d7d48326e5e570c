"""Per-subject column encryption with Spark's built-in AES-GCM.

``aes_encrypt(value, key, 'GCM')`` draws a fresh 12-byte IV per value and
appends a 16-byte tag, so equal inputs give different ciphertext, a wrong key
or altered byte fails with an error, and NULL stays NULL. Keys are 32 bytes
(AES-256). Key stores written by older tools may hold a key as 44 bytes of
URL-safe base64 text; those are decoded to their 32 bytes.

Only key generation runs in Python: Spark's ``rand``/``uuid`` are seeded,
non-cryptographic generators and must not produce keys.
"""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_BYTES = 32
LEGACY_TEXT_KEY_BYTES = 44
GCM_OVERHEAD_BYTES = 28  # 12-byte IV + 16-byte tag

# Field-metadata marker written on encrypted columns; Parquet tables keep it.
ENCRYPTED_MARK = "privara.encrypted"
ORIGINAL_TYPE_MARK = "privara.original_type"
CIPHER_NAME = "AES-256-GCM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decoded_legacy_key(key: Column | str) -> Column:
    """URL-safe base64 text of a 44-byte key decoded to bytes; NULL if it is not valid base64."""
    k = _col(key)
    text = F.translate(k.cast("string"), "-_", "+/")
    return F.try_to_binary(text, F.lit("base64"))


def normalized_key(key: Column | str) -> Column:
    """The 32 usable key bytes, or NULL when the stored key is not a valid key.

    Valid stored keys are 32 raw bytes, or 44 bytes of URL-safe base64 text that
    decode to 32 bytes.
    """
    k = _col(key)
    decoded = decoded_legacy_key(k)
    return (
        F.when(F.length(k) == KEY_BYTES, k)
        .when((F.length(k) == LEGACY_TEXT_KEY_BYTES) & (F.length(decoded) == KEY_BYTES), decoded)
    )


def key_length_after_decoding(key: Column | str) -> Column:
    """Key length in bytes once a 44-byte text key is decoded; raw length otherwise."""
    k = _col(key)
    decoded = decoded_legacy_key(k)
    return (
        F.when((F.length(k) == LEGACY_TEXT_KEY_BYTES) & decoded.isNotNull(), F.length(decoded))
        .otherwise(F.length(k))
        .cast("int")
    )


def is_legacy_text_key(key: Column | str) -> Column:
    """True for a valid 44-byte URL-safe base64 text key."""
    k = _col(key)
    return (F.length(k) == LEGACY_TEXT_KEY_BYTES) & (F.length(decoded_legacy_key(k)) == KEY_BYTES)


def encrypt(value: Column | str, key: Column | str) -> Column:
    """Randomized authenticated ciphertext (BINARY) of the value's UTF-8 text."""
    return F.aes_encrypt(_col(value).cast("string").cast("binary"), _col(key), F.lit("GCM"))


def decrypt(cipher: Column | str, key: Column | str) -> Column:
    """Clear text (STRING) of ciphertext made by :func:`encrypt`; fails on a wrong key."""
    return F.aes_decrypt(_col(cipher), _col(key), F.lit("GCM")).cast("string")


def _random_keys(anchor: pd.Series) -> pd.Series:
    # One read from the OS random source per Arrow batch, cut into 32-byte keys.
    n = len(anchor)
    pool = secrets.token_bytes(KEY_BYTES * n)
    return pd.Series([pool[i * KEY_BYTES:(i + 1) * KEY_BYTES] for i in range(n)], dtype=object)


# Vectorized, non-deterministic key generator: one fresh 32-byte key per input row.
# The argument only sizes the Arrow batch; it is typically the subject column.
new_key = F.pandas_udf(_random_keys, T.BinaryType()).asNondeterministic()


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``generate_key(x)`` and ``decrypt_val(cipher, key)`` callable from SQL.

    ``generate_key`` returns a new random 32-byte key on every call. Because
    the result changes between evaluations, keys must be stored and read back
    before any use. ``decrypt_val`` is a SQL function over ``aes_decrypt`` and
    runs without Python. ``encrypt_val(value, key)`` is registered alongside.
    """
    spark.udf.register("generate_key", new_key)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION decrypt_val(cipher BINARY, key BINARY) "
        "RETURNS STRING RETURN CAST(aes_decrypt(cipher, key, 'GCM') AS STRING)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION encrypt_val(value STRING, key BINARY) "
        "RETURNS BINARY RETURN aes_encrypt(CAST(value AS BINARY), key, 'GCM')"
    )
