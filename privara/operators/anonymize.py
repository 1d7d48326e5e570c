"""Anonymization: replace personal columns by consistent fakes, audit and compare.

Replacement is a single projection over the input (no shuffle, no collect):
the fake of each value is computed from the value itself, so it does not
depend on files, partitions or the order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privara.functions.synthetic import KINDS, fake

# Which synthetic kind replaces which customer column.
DEFAULT_KINDS = {"NAME_": "name", "EMAIL": "email", "TCNUMBER": "national_id", "TELNR": "phone"}


def _resolve(df: DataFrame, kinds: Mapping[str, str] | None) -> dict[str, tuple[str, str]]:
    """Map the DataFrame's actual column name -> (canonical name, kind)."""
    explicit = kinds is not None
    kinds = dict(DEFAULT_KINDS if kinds is None else kinds)
    by_lower = {c.lower(): c for c in df.columns}
    out = {}
    for canonical, kind in kinds.items():
        if kind not in KINDS:
            raise ValueError(f"unknown synthetic kind {kind!r} for column {canonical}")
        actual = by_lower.get(canonical.lower())
        if actual is None:
            if explicit:
                raise ValueError(f"column {canonical!r} not found; available: {df.columns}")
            continue
        out[actual] = (canonical, kind)
    return out


def anonymize(
    df: DataFrame,
    secret: str,
    kinds: Mapping[str, str] | None = None,
    keep_originals: bool = False,
) -> DataFrame:
    """Replace personal columns with consistent fakes, keeping rows, order and other columns.

    ``kinds`` maps column names (matched case-insensitively) to a synthetic kind;
    by default NAME_, EMAIL, TCNUMBER and TELNR, each skipped when absent.
    Replaced columns become STRING; NULL stays NULL. With ``keep_originals``,
    ``Original_<column>`` copies of the clear values are appended: that output
    is audit data, not anonymous data.
    """
    mapping = _resolve(df, kinds)
    cols = [
        fake(mapping[c][1], F.col(c), secret).alias(c) if c in mapping else F.col(c)
        for c in df.columns
    ]
    if keep_originals:
        cols += [F.col(c).cast("string").alias(f"Original_{canonical}") for c, (canonical, _) in mapping.items()]
    return df.select(*cols)


def synthetic_values(df: DataFrame, column: str, kind: str, secret: str) -> DataFrame:
    """Each distinct non-NULL value of ``column`` with its fake: ``value``, ``fake``."""
    values = df.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.select("value", fake(kind, F.col("value"), secret).alias("fake"))


def fake_collisions(df: DataFrame, secret: str, kinds: Mapping[str, str] | None = None) -> DataFrame:
    """Fakes reached by two or more distinct values: ``kind``, ``fake``, ``n_values``.

    The distinct values of all columns are stacked into one (kind, value)
    relation first, so one aggregation serves every kind.
    """
    mapping = _resolve(df, kinds)
    stacked = None
    for column, (_, kind) in mapping.items():
        part = df.select(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    if stacked is None:
        raise ValueError("no personal column to check")
    distinct_values = stacked.where(F.col("value").isNotNull()).distinct()
    faked = distinct_values.select(
        "kind",
        F.when(F.col("kind") == "name", fake("name", F.col("value"), secret))
        .when(F.col("kind") == "email", fake("email", F.col("value"), secret))
        .when(F.col("kind") == "national_id", fake("national_id", F.col("value"), secret))
        .otherwise(fake("phone", F.col("value"), secret))
        .alias("fake"),
    )
    counted = faked.groupBy("kind", "fake").agg(F.count(F.lit(1)).alias("n_values"))
    return counted.where(F.col("n_values") >= 2)


def compare(original: DataFrame, anonymized: DataFrame, id_column: str = "ID", columns=tuple(DEFAULT_KINDS)) -> DataFrame:
    """ID, then ``Original_X`` and ``Anonymized_X`` per column: inner join of both versions on ID.

    Rows with a NULL ID drop out and an ID with n rows on each side gives n*n
    rows; for tables whose ID is not unique prefer
    ``anonymize(..., keep_originals=True)``, which pairs each row with itself.
    """
    o = original.alias("original")
    a = anonymized.alias("anonymized")
    out = [F.col(f"original.{id_column}").alias(id_column)]
    for c in columns:
        out += [F.col(f"original.{c}").alias(f"Original_{c}"), F.col(f"anonymized.{c}").alias(f"Anonymized_{c}")]
    return o.join(a, F.col(f"original.{id_column}") == F.col(f"anonymized.{id_column}"), "inner").select(*out)


def rare_groups(df: DataFrame, quasi_identifiers, subject: str = "ID", k: int = 5) -> DataFrame:
    """Groups of the quasi-identifiers with fewer than ``k`` distinct subjects.

    NULL is a group value like any other. ``n_subjects`` counts distinct
    subjects and ``n_rows`` all rows. Rows with a NULL subject are ignored.
    """
    grouped = df.where(F.col(subject).isNotNull()).groupBy(*quasi_identifiers).agg(
        F.countDistinct(subject).alias("n_subjects"), F.count(F.lit(1)).alias("n_rows")
    )
    return grouped.where(F.col("n_subjects") < k)
