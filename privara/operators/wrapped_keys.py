"""Subject keys stored only as ciphertext under a master key.

Whoever reads the stored table without the master key opens nothing. A new master
key takes one pass over the keys and none over the data they protect, as the
subjects' own keys stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privara.functions.crypto import KEY_BYTES, normalized_key
from privara.sources.tables import rewrite_table_in_place


def _checked(master: bytes):
    if len(master) != KEY_BYTES:
        raise ValueError(f"a master key has {KEY_BYTES} bytes, not {len(master)}")
    return F.lit(master)


def wrap_keys(keys: DataFrame, master: bytes) -> DataFrame:
    """``ID``, ``wrapped_key`` and ``created_at`` of every usable key of a key table; other keys are left out.

    ``wrapped_key`` is randomized, so the result has to be stored before it is used.
    """
    key = normalized_key("encryption_key")
    return keys.where(key.isNotNull()).select("ID", F.aes_encrypt(key, _checked(master), F.lit("GCM")).alias("wrapped_key"), "created_at")


def opened_keys(wrapped: DataFrame, master: bytes) -> DataFrame:
    """A key table, as decryption takes it, from the stored wrapped keys. Never store it.

    A wrong master key or an altered byte fails the job.
    """
    return wrapped.select("ID", F.aes_decrypt("wrapped_key", _checked(master), F.lit("GCM")).alias("encryption_key"), "created_at")


def change_master(spark: SparkSession, name: str, old: bytes, new: bytes, location: str | None = None) -> str:
    """Wrap all keys of the stored table ``name`` under ``new`` instead of ``old``; return the replaced version.

    The table's name stands for the old version until the new one is complete, so
    every key can be opened at any moment. The old master key still opens the old
    version: drop it and its files once no reader needs it.
    """
    return rewrite_table_in_place(spark, name, lambda wrapped: wrap_keys(opened_keys(wrapped, old), new), location)
