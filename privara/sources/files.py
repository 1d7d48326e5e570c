"""File readers and writers: any format by path, CSV with RFC 4180 quoting.

Readers forward every option to Spark and re-raise failures with the path in
the message. CSV is written so that it reads back exactly: a header, ``"``
quoting with doubled quotes inside fields, NULL as an empty field, the empty
string as ``""`` and timestamps with microseconds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_log = logging.getLogger(__name__)

# Column layout of the customer table (catalog copy of the customer files).
PERSON_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("NAME_", T.StringType()),
        T.StructField("EMAIL", T.StringType()),
        T.StructField("TCNUMBER", T.StringType()),
        T.StructField("TELNR", T.StringType()),
        T.StructField("SEGMENT", T.StringType()),
        T.StructField("BALANCE", T.DoubleType()),
        T.StructField("CITY", T.StringType()),
        T.StructField("BIRTH_DATE", T.DateType()),
        T.StructField("REMARKS", T.StringType()),
        T.StructField("UPDATED_AT", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Options that make Spark's CSV writer and reader follow RFC 4180 and round-trip values.
RFC4180_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Spark's CSV reader turns both an empty field and "" into NULL when nullValue is empty.
# Reading "" as this marker first lets the two be told apart.
_EMPTY_MARK = "\u0000privara-empty\u0000"


class SourceReadError(IOError):
    """A source could not be read; the message names the path."""


def read_source(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "csv",
    schema: T.StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read ``path`` in format ``fmt``, header on for CSV, every option passed through.

    Reading is lazy in Spark, so the files are listed (and, for a given schema,
    validated) here: a missing path or unreadable file fails with the path in
    the error instead of later in some action.
    """
    reader = spark.read.format(fmt)
    marks_empty = fmt == "csv" and "emptyValue" not in options
    if fmt == "csv":
        opts = {**RFC4180_OPTIONS, **{k: str(v) for k, v in options.items()}}
        if marks_empty:
            opts["emptyValue"] = _EMPTY_MARK
        reader = reader.options(**opts)
    else:
        reader = reader.options(**{k: str(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
    except Exception as exc:
        _log.error("error reading %s as %s", path, fmt)
        raise SourceReadError(f"cannot read {fmt} source at {path}: {exc}") from exc
    if not marks_empty:
        return df
    # A quoted empty field ("") is the empty string; an unquoted empty field is NULL.
    return df.select(
        *[
            F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def read_csv_inferred(
    spark: SparkSession, path: str | list[str], delimiter: str = ",", infer_schema: bool = True, **options
) -> DataFrame:
    """Read CSV with a header, a delimiter and type inference, binding columns by header name.

    ``enforceSchema=false`` makes Spark check every file's header against the
    schema, so files whose columns are in a different order fail instead of
    being bound by position.
    """
    opts = {"header": "true", "sep": delimiter, "inferSchema": str(bool(infer_schema)).lower(),
            "enforceSchema": "false", **{k: str(v) for k, v in options.items()}}
    try:
        return spark.read.options(**opts).csv(path)
    except Exception as exc:
        raise SourceReadError(f"cannot read csv source at {path}: {exc}") from exc


def write_csv(df: DataFrame, folder: str, mode: str = "errorifexists", **options) -> None:
    """Write ``df`` as a folder of UTF-8 CSV files with a header and RFC 4180 quoting."""
    df.write.mode(mode).options(**{**RFC4180_OPTIONS, "emptyValue": '""', **options}).csv(folder)
