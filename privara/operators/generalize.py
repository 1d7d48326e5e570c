"""Give up detail until every combination of values fits enough subjects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_values(left: DataFrame, right: DataFrame, columns: Mapping[str, str]) -> Column:
    """Join condition on columns ``{left name: right name}`` in which NULL equals NULL."""
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in columns.items()])


def generalization_levels(groups: DataFrame, steps: Sequence[Sequence[str]], k: int) -> DataFrame:
    """``groups`` (one row per combination, with its count ``n``) plus ``level``, the first step that places it.

    At each step the groups not yet placed are added up by that step's columns,
    and those of ``k`` or more subjects together are placed. NULL is a value like
    any other. ``level`` counts from 1 and is NULL for groups never placed.
    """
    out = groups.withColumn("level", F.lit(None).cast("int"))
    for level, columns in enumerate(steps, 1):
        together = out.where("level is null").groupBy(*[F.col(c).alias(f"_{c}") for c in columns]).agg(F.sum("n").alias("_n"))
        together = together.where(F.col("_n") >= k)
        out = out.join(together, same_values(out, together, {c: f"_{c}" for c in columns}), "left").select(
            *groups.columns, F.coalesce("level", F.when(F.col("_n").isNotNull(), F.lit(level))).alias("level")
        )
    return out
