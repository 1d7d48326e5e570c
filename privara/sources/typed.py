"""Delimited files of differing layouts as one table, with one inferred type per column that fits every file.

Types are not guessed from a sample or file by file: a column gets the first type
that all of its values have, in whatever file they lie. So a number that one file
writes with a leading zero stays text everywhere, and nothing is lost or changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privara.session import new_run_dir
from privara.sources.landing import field_value, header_info, once, split_lines
from privara.sources.stores import Store, discard

_WHOLE = r"^-?(0|[1-9][0-9]*)"


def _fits_bigint(v: Column) -> Column:
    return v.rlike(_WHOLE + r"\z") & v.try_cast("bigint").isNotNull()


def _fits_double(v: Column) -> Column:
    """A decimal number after a point or comma, whose whole part would be a BIGINT."""
    return v.rlike(_WHOLE + r"([.,][0-9]+)?\z") & F.regexp_extract(v, _WHOLE, 0).try_cast("bigint").isNotNull()


def _fits_date(v: Column) -> Column:
    return v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & v.try_cast("date").isNotNull()


#: In order of preference: the type, whether a text is a value of it, and its value.
TYPES: dict[str, tuple[Callable[[Column], Column], Callable[[Column], Column]]] = {
    "BIGINT": (_fits_bigint, lambda v: v.try_cast("bigint")),
    "DOUBLE": (_fits_double, lambda v: F.replace(v, F.lit(","), F.lit(".")).try_cast("double")),
    "DATE": (_fits_date, lambda v: v.try_cast("date")),
}
#: Where each row came from, after the columns of the files.
PROVENANCE = {"_file_name": "file_name", "_arrived_at": "arrived_at", "_line_no": "line_no"}


def infer_types(texts: DataFrame, columns: list[str]) -> dict[str, tuple[str, int]]:
    """For each text column its type and number of non-NULL values, from one scan of all rows."""
    tests = []
    for k, name in enumerate(columns):
        value = F.col(f"`{name}`")
        tests.append(F.count(value).alias(f"n{k}"))
        tests += [F.bool_and(F.when(value.isNotNull(), fits(value))).alias(f"{kind}{k}") for kind, (fits, _) in TYPES.items()]
    found = texts.agg(*tests).first() if columns else None
    return {name: (next((kind for kind in TYPES if found[f"{kind}{k}"]), "STRING"), found[f"n{k}"]) for k, name in enumerate(columns)}


def load_typed(lines: DataFrame, table: Store, quarantine: Store) -> dict[str, tuple[str, int]]:
    """Write all files of ``lines`` as one typed table; return each column's type and number of values.

    ``lines`` has ``file_name``, ``arrived_at``, ``line_no`` (1 is the header) and
    ``line``. Columns are the union of the upper-cased header names, in alphabetical
    order, then :data:`PROVENANCE`; empty fields are NULL. Blank lines, comment lines,
    wrong field counts and broken quotes go to ``quarantine`` with the reason.
    """
    spark, headers = lines.sparkSession, header_info(lines)
    names = sorted(r[0] for r in headers.select(F.explode("columns").alias("c")).where("c <> ''").distinct().collect())
    split = split_lines(lines, headers)
    # Numbered names can't clash with those of the line's own columns.
    values = {f"_value{k}": F.when(F.col("_structural").isNull(), field_value(F.col("_fields"), F.col("columns"), n)) for k, n in enumerate(names)}
    text = F.when(F.col("_structural").isNotNull(), F.col("line"))
    parsed = once(split, [*PROVENANCE.values(), F.col("_structural").alias("reason"), text.alias("line")], values) if values else (
        split.select(*PROVENANCE.values(), F.col("_structural").alias("reason"), text.alias("line")))
    texts = Store(f"{new_run_dir(spark, 'typed')}/texts")
    parsed.withColumn("malformed", F.col("reason").isNotNull()).write.partitionBy("malformed").parquet(texts.location)
    # Both kinds of line have the columns of ``parsed``; a folder may be missing.
    stored = spark.read.schema(parsed.withColumn("malformed", F.lit(True)).schema).parquet(texts.location)
    bad, rows = (stored.where(F.col("malformed") == which) for which in (True, False))
    quarantine.write(bad.select(*PROVENANCE.values(), "reason", "line"))
    types = infer_types(rows, list(values))
    typed = [(TYPES[types[v][0]][1](F.col(v)) if types[v][0] in TYPES else F.col(v)).alias(n) for v, n in zip(values, names, strict=True)]
    table.write(rows.select(*typed, *[F.col(c).alias(n) for n, c in PROVENANCE.items()]))
    discard(spark, texts)
    return {n: types[v] for v, n in zip(values, names, strict=True)}
