"""Versions and repeats: latest record per key, one row per event.

Both are aggregations, not window functions, so Spark combines map-side
before the shuffle: a key with a third of all rows costs one partial row per
input partition instead of one giant sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """One row per non-NULL ``key``: the row whose ``order`` tuple is greatest.

    Ties on the whole ``order`` tuple are broken by the remaining columns, so
    the pick is deterministic. Rows with a NULL key are dropped.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    others = [F.col(c) for c in df.columns]
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], F.struct(*others).alias("_row"))
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(rank).alias("_best"))
    )
    return picked.select(*[F.col(f"_best._row.{c}").alias(c) for c in df.columns])


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key`` for tables whose rows sharing a key are identical copies."""
    return df.dropDuplicates([key])
