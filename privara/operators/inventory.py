"""Find text columns that hold personal identifiers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BYTE = "(?:[01]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])"


def _joined_digits(value: Column) -> Column:
    # Phone and ID numbers are written with spaces, brackets and signs between their digits.
    return F.translate(value, " ()-+", "")


# A test of a text value for each kind of identifier.
PERSONAL_KINDS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: v.rlike(r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]"),
    "ip_address": lambda v: v.rlike(rf"(?<![0-9]){_BYTE}(?:\.{_BYTE}){{3}}(?![0-9])"),
    "phone": lambda v: _joined_digits(v).rlike("(?<![0-9])(?:0|90)?5[0-9]{9}(?![0-9])"),
    "national_id": lambda v: _joined_digits(v).rlike("(?<![0-9])[1-9][0-9]{10}(?![0-9])"),
}


def find_personal_columns(df: DataFrame, kinds: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """``column_name``, ``kind``, ``n_values`` and ``n_hits`` for each text column and kind with a hit.

    All columns and kinds are counted in one scan that shuffles one row per task.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    value = lambda name: F.col(f"`{name}`")
    counts = [F.count(value(n)).alias(f"n{i}") for i, n in enumerate(names)]
    counts += [F.count_if(test(value(n))).alias(f"{kind}{i}") for i, n in enumerate(names) for kind, test in kinds.items()]
    rows = [
        F.struct(F.lit(n).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"n{i}").alias("n_values"), F.col(f"{kind}{i}").alias("n_hits"))
        for i, n in enumerate(names) for kind in kinds
    ]
    return df.agg(*counts).select(F.inline(F.array(*rows))).where("n_hits > 0")
