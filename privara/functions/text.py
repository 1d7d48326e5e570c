"""Identifier normalization and regex helpers for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_only(value: Column) -> Column:
    """The value with every non-digit removed."""
    return F.regexp_replace(value, r"[^0-9]", "")


def national_phone_digits(value: Column) -> Column:
    """Digits of a phone number with a leading country code 90 replaced by 0."""
    d = digits_only(value)
    return F.when(d.startswith("90"), F.concat(F.lit("0"), F.substr(d, F.lit(3)))).otherwise(d)


def regex_literal(value: Column) -> Column:
    """A regex matching ``value`` literally (``\\Q...\\E`` quoting, safe for ``\\E`` inside)."""
    return F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
