"""Catalog table writes: replace, schema-keeping overwrite and in-place rewrite.

A table's name is a view of its current version, which is a table of its own. A
write makes a new version in full and then points the view to it, in one catalog
call. So a reader finds the old rows or the new ones at any moment, never an error
or a part. Versions are Parquet datasource tables. A caller may give each table a
location (for example under the shared checkpoint folder); otherwise the
warehouse decides.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_log = logging.getLogger(__name__)
_POINTER = "SELECT * FROM "


class SchemaMismatchError(ValueError):
    """Raised when a write would change a table's column names or types."""


def _writer(df: DataFrame, fmt: str, location: str | None):
    w = df.write.format(fmt)
    if location:
        w = w.option("path", location)
    return w


def swap_in(spark: SparkSession, name: str, staged: str, suffix: str) -> str:
    """Give ``staged`` the name of table ``name``; the old table stays under the returned name."""
    retired = f"{name}__previous_{suffix}"
    spark.sql(f"ALTER TABLE {name} RENAME TO {retired}")
    try:
        spark.sql(f"ALTER TABLE {staged} RENAME TO {name}")
    except Exception:
        spark.sql(f"ALTER TABLE {retired} RENAME TO {name}")
        raise
    spark.catalog.refreshTable(name)
    return retired


def current_version(spark: SparkSession, name: str) -> str | None:
    """The table that ``name`` points to; None if ``name`` is a plain table, made elsewhere."""
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if described.get("Type") != "VIEW":
        return None
    return described["View Text"].removeprefix(_POINTER)


def _point(spark: SparkSession, name: str, version: str) -> str | None:
    """Let ``name`` stand for the table ``version``; return the table it stood for before."""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW {name} AS {_POINTER}{version}")
        return None
    before = current_version(spark, name)
    if before is None:
        # Once, for a table made elsewhere, the name has to move from the table to the view.
        before = f"{name}__before_{uuid.uuid4().hex[:10]}"
        spark.sql(f"ALTER TABLE {name} RENAME TO {before}")
        try:
            spark.sql(f"CREATE VIEW {name} AS {_POINTER}{version}")
        except Exception:
            spark.sql(f"ALTER TABLE {before} RENAME TO {name}")
            raise
    else:
        spark.sql(f"ALTER VIEW {name} AS {_POINTER}{version}")
    return before


def _new_version(df: DataFrame, name: str, location: str | None, fmt: str) -> str:
    version = f"{name}__version_{uuid.uuid4().hex[:10]}"
    _writer(df, fmt, location).mode("errorifexists").saveAsTable(version)
    return version


def write_table_replace(df: DataFrame, name: str, location: str | None = None, fmt: str = "parquet") -> str | None:
    """Overwrite table ``name`` with ``df``: rows and schema both replaced.

    Creates the table if it does not exist. ``df`` is written in full to a new
    version first, so a job that fails leaves the old rows in place. The previous
    version stays registered under the returned name for its owner to drop.
    ``location`` must not be the old version's.
    """
    return _point(df.sparkSession, name, _new_version(df, name, location, fmt))


def _comparable(dtype: T.DataType) -> str:
    return dtype.simpleString()


def write_table_keep_schema(spark: SparkSession, df: DataFrame, name: str, location: str | None = None,
                            fmt: str = "parquet") -> str | None:
    """Overwrite the rows of table ``name`` but never its schema.

    Columns are matched by name (case-insensitively), whatever their order in
    ``df``. A write whose column names or types differ from the table's is
    rejected before anything is written, leaving the table as it was. If the
    table does not exist, the write creates it. Rows go to a new version of the
    same layout first, so a job that fails part way leaves the old rows in
    place; the previous version stays registered under the returned name.
    """
    if not spark.catalog.tableExists(name):
        return write_table_replace(df, name, location, fmt)
    target = spark.table(name).schema
    given = {f.name.lower(): f for f in df.schema.fields}
    wanted = {f.name.lower(): f for f in target.fields}
    if set(given) != set(wanted):
        missing = sorted(set(wanted) - set(given))
        extra = sorted(set(given) - set(wanted))
        raise SchemaMismatchError(f"table {name}: columns differ (missing {missing}, unexpected {extra})")
    wrong = [
        f"{f.name} is {_comparable(given[f.name.lower()].dataType)}, table has {_comparable(f.dataType)}"
        for f in target.fields
        if _comparable(given[f.name.lower()].dataType) != _comparable(f.dataType)
    ]
    if wrong:
        raise SchemaMismatchError(f"table {name}: column types differ: {'; '.join(wrong)}")
    ordered = df.select(*[df[given[f.name.lower()].name].alias(f.name) for f in target.fields])
    suffix = uuid.uuid4().hex[:10]
    version, current = f"{name}__version_{suffix}", current_version(spark, name) or name
    place = location or table_location(spark, current)
    where = f" LOCATION '{place.rstrip('/')}-{suffix}'" if place else ""
    spark.sql(f"CREATE TABLE {version} LIKE {current}{where}")
    ordered.write.insertInto(version)
    return _point(spark, name, version)


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of a catalog table, if it has one."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def rewrite_table_in_place(
    spark: SparkSession,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    location: str | None = None,
    fmt: str = "parquet",
) -> str:
    """Replace table ``name`` by ``transform(table)`` without ever exposing a partial table.

    The transform's result is written in full to a new version first; if that
    job fails, ``name`` still holds its original rows. The previous version stays registered under the
    returned name, so it can be checked and then dropped (or restored) by its
    owner; nothing is deleted here.
    """
    if not spark.catalog.tableExists(name):
        raise ValueError(f"table {name} does not exist")
    return _point(spark, name, _new_version(transform(spark.table(name)), name, location, fmt))
