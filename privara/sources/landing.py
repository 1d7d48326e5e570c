"""Landing CSV files, parsed inside Spark from their raw lines.

The landing area delivers customer CSV files. Each delivery is kept as raw
lines (``file_name``, ``arrived_at``, ``line_no``, ``line``). Every file has its
own header and delimiter (``,`` or ``;``), so files cannot be bound by
position: each data line is joined to its delivery's header (one row per
delivery; adaptive execution broadcasts it when small) and its fields are
bound to header names, case-insensitively.

Fields follow RFC 4180 strictly. A line is well formed when it matches

    field (delimiter field)*   with   field = "(?:[^"]|"")*"  |  [^"delimiter]*

Fields are then cut with a regular expression and unquoted with ``""`` ->
``"``, all with Spark SQL functions (no Python per row). Blank lines, ``#``
comment lines, broken quoting, a wrong field count and (when converting) a
value the typed conversion rejects make a line malformed; malformed lines are
kept with a reason so they can be quarantined instead of silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the raw customer table loaded from landing files, in output order.
LANDING_COLUMNS = ["ID", "NAME_", "EMAIL", "TCNUMBER", "TELNR", "SEGMENT", "BALANCE", "CITY", "BIRTH_DATE", "CONSENT"]
# The customer columns in their usual file order (CONSENT is optional and last).
CUSTOMER_FILE_ORDER = ["ID", "NAME_", "EMAIL", "TCNUMBER", "TELNR", "SEGMENT", "BALANCE", "CITY", "BIRTH_DATE"]
PERSONAL_FILE_COLUMNS = ["NAME_", "EMAIL", "TCNUMBER", "TELNR"]
DELIMITERS = (",", ";")

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

_QUOTED = '"(?:[^"]++|"")*+"'


def _field(delim: str) -> str:
    return f'(?:{_QUOTED}|[^"{delim}]*+)'


def record_pattern(delim: str) -> str:
    """Regular expression of a strictly RFC 4180 record with delimiter ``delim``."""
    f = _field(delim)
    return f"^{f}(?:{delim}{f})*+$"


def field_pattern(delim: str) -> str:
    """Regular expression of one field preceded by its delimiter (group 1 is the field)."""
    return f"{delim}({_field(delim)})"


def _by_delimiter(delim: Column, build) -> Column:
    # One branch per delimiter keeps every pattern a literal, compiled once per task.
    return F.when(delim == F.lit(";"), build(";")).otherwise(build(","))


def unquote(field: Column) -> Column:
    """Text of one CSV field: outer quotes removed and ``""`` turned into ``"``."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(text: Column, delim: Column) -> Column:
    """Array of unquoted fields of a well-formed line."""
    raw = _by_delimiter(
        delim, lambda d: F.regexp_extract_all(F.concat(F.lit(d), text), F.lit(field_pattern(d)), 1)
    )
    return F.transform(raw, unquote)


def is_well_quoted(text: Column, delim: Column) -> Column:
    """True when the line is a strictly RFC 4180 record for its delimiter."""
    return _by_delimiter(delim, lambda d: text.rlike(record_pattern(d)))


def strip_line(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def header_info(lines: DataFrame) -> DataFrame:
    """One row per delivery with its parsed header.

    Columns: ``file_name``, ``arrived_at``, ``raw_header``, ``delimiter``,
    ``columns`` (upper-cased, trimmed names in file order), ``n_columns``,
    ``has_bom``, ``crlf``.
    """
    head = lines.where(F.col("line_no") == 1).select("file_name", "arrived_at", F.col("line").alias("raw_header"))
    text = F.regexp_replace(strip_line(F.col("raw_header")), "^\ufeff", "")
    delim = F.when(F.instr(text, ";") > 0, F.lit(";")).otherwise(F.lit(","))
    return (
        head.withColumn("_text", text)
        .withColumn("delimiter", delim)
        .withColumn("columns", F.transform(split_fields(F.col("_text"), F.col("delimiter")), lambda x: F.upper(F.trim(x))))
        .withColumn("n_columns", F.size("columns"))
        .withColumn("has_bom", F.col("raw_header").startswith("\ufeff"))
        .withColumn("crlf", F.col("raw_header").endswith("\r"))
        .drop("_text")
    )


# Deliveries up to this count have their headers broadcast to the line scan
# (about 200 bytes each); beyond it the join shuffles both sides by delivery.
BROADCAST_MAX_DELIVERIES = 200_000


def with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines joined to their delivery's header, by (file_name, arrived_at).

    The header table has one row per delivery. It is counted first; when it is
    small enough it is broadcast so that the (large) line table is never
    shuffled, otherwise the planner's shuffle join is used (adaptive execution
    splits a very large file). Counting reads only the header lines.
    """
    h = headers.select("file_name", "arrived_at", "delimiter", "columns", "n_columns")
    if h.count() <= BROADCAST_MAX_DELIVERIES:
        h = F.broadcast(h)
    return lines.where(F.col("line_no") > 1).join(h, ["file_name", "arrived_at"], "inner")


def first_deliveries(headers: DataFrame) -> DataFrame:
    """The earliest delivery of each file name (a re-delivered file is loaded once)."""
    first = headers.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return headers.join(first, ["file_name", "arrived_at"], "left_semi")


def field_value(fields: Column, columns: Column, name: str) -> Column:
    pos = F.array_position(columns, F.lit(name))
    v = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
    return F.when(v != "", v)


def _convert(name: str, v: Column) -> Column:
    if name == "ID":
        return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("bigint"))
    if name == "BALANCE":
        return F.when(
            v.rlike(r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$"), F.replace(v, F.lit(","), F.lit(".")).try_cast("double")
        )
    if name == "BIRTH_DATE":
        return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), v.try_cast("date"))
    if name == "CONSENT":
        return F.when(v.isin("Y", "N"), v)
    return v


def once(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """Add ``computed`` columns so that they are evaluated once per row.

    Catalyst inlines projected expressions into filters pushed below them, so
    a filter on a parsed field would re-run the regex work for each reference.
    Producing the columns from a generator (one struct per row) keeps later
    filters and projections above it, reading the values instead.
    """
    packed = F.array(F.struct(*[e.alias(n) for n, e in computed.items()]))
    return df.select(*keep, F.inline(packed))


def split_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every data line of the given deliveries cut into fields, once per line.

    Output: ``file_name``, ``arrived_at``, ``line_no``, ``line``, the header's
    ``columns``, ``_fields`` and ``_structural``: why the line is malformed, or NULL.
    """
    data = with_headers(lines, headers)
    text = strip_line(F.col("line"))
    structural = (
        F.when(F.trim(text) == "", F.lit("blank_line"))
        .when(text.startswith("#"), F.lit("comment_line"))
        .when(~is_well_quoted(text, F.col("delimiter")), F.lit("broken_quotes"))
    )
    keys = ["file_name", "arrived_at", "line_no", "line"]
    data = once(
        data.withColumn("_structural", structural),
        [*keys, "columns", "n_columns", "_structural"],
        {"_fields": F.when(F.col("_structural").isNull(), split_fields(text, F.col("delimiter")))},
    )
    return data.withColumn(
        "_structural",
        F.when(
            F.col("_structural").isNull() & (F.size("_fields") != F.col("n_columns")), F.lit("field_count")
        ).otherwise(F.col("_structural")),
    )


def parse_lines(lines: DataFrame, headers: DataFrame, convert: bool = True) -> DataFrame:
    """Every data line of the given deliveries, with values bound by header name.

    Output: ``file_name``, ``arrived_at``, ``line_no``, the landing columns (typed
    when ``convert``, else exact field text), extra header columns are ignored,
    and ``reason`` (NULL for a well-formed line; otherwise ``blank_line``,
    ``comment_line``, ``broken_quotes``, ``field_count`` or ``bad_value:<column>``).
    """
    data = split_lines(lines, headers)
    keys = ["file_name", "arrived_at", "line_no", "line"]
    raw = {c: F.when(F.col("_structural").isNull(), field_value(F.col("_fields"), F.col("columns"), c)) for c in LANDING_COLUMNS}
    if not convert:
        return once(data, keys, {**raw, "reason": F.col("_structural")})
    data = data.select(*keys, "_structural", *[raw[c].alias(c) for c in LANDING_COLUMNS])
    typed = {c: _convert(c, F.col(c)) for c in LANDING_COLUMNS}
    rejected = F.coalesce(
        *[
            F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(f"bad_value:{c}"))
            for c in ("ID", "BALANCE", "BIRTH_DATE", "CONSENT")
        ]
    )
    return once(data, keys, {**typed, "reason": F.coalesce(F.col("_structural"), rejected)})


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Well-formed parsed lines in the raw customer table layout (with provenance)."""
    return parsed.where(F.col("reason").isNull()).select(
        *LANDING_COLUMNS, F.col("file_name").alias("source_file"), "line_no"
    )


def parse_first_deliveries(lines: DataFrame) -> DataFrame:
    """Parsed, typed data lines of the first delivery of every file name, with ``reason``."""
    return parse_lines(lines, first_deliveries(header_info(lines)), convert=True)


def quarantined_lines(parsed: DataFrame, keep_text: bool = True) -> DataFrame:
    """Malformed lines with file, delivery, line number, reason and (optionally) the raw text.

    The raw text travels with each parsed line, so no second pass over the
    landing lines is needed. Jobs that must never write clear personal values
    (anonymization, protection) record lines by position and reason only.
    """
    cols = ["file_name", "arrived_at", "line_no", "reason"] + (["line"] if keep_text else [])
    return parsed.where(F.col("reason").isNotNull()).select(*cols)


# Parsed lines as write_parsed stores them.
PARSED_SCHEMA = (
    "file_name string, arrived_at timestamp_ntz, line_no int, ID bigint, NAME_ string, EMAIL string, TCNUMBER string, "
    "TELNR string, SEGMENT string, BALANCE double, CITY string, BIRTH_DATE date, CONSENT string, reason string, line string, "
    "malformed boolean"
)


def write_parsed(parsed: DataFrame, folder: str, keep_text: bool = True) -> None:
    """Store rows and malformed lines in one pass, in folders of their own under ``folder``.

    Rows are kept without their text, and malformed lines without values, and also
    without text unless ``keep_text``. Read the folder with :data:`PARSED_SCHEMA`.
    """
    ok = F.col("reason").isNull()
    text = F.when(~ok & F.lit(keep_text), F.col("line"))
    parsed.select(
        "file_name", "arrived_at", "line_no", *[F.when(ok, F.col(c)).alias(c) for c in LANDING_COLUMNS], "reason",
        text.alias("line"), (~ok).alias("malformed"),
    ).write.partitionBy("malformed").parquet(folder)


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, quarantined lines) of the first delivery of every file name."""
    parsed = parse_first_deliveries(lines)
    return loaded_rows(parsed), quarantined_lines(parsed)


def read_directory(lines: DataFrame, header_names: list[str] | None = None) -> DataFrame:
    """All deliveries in one pass, fields as exact text (NULL when empty), bound by header name.

    Columns are the given header names (default: the usual landing columns),
    then ``source_file`` and ``line_no``. A re-delivered file appears twice.
    """
    names = header_names or LANDING_COLUMNS
    data = with_headers(lines, header_info(lines))
    data = data.withColumn("_text", strip_line(F.col("line")))
    ok = (
        (F.trim(F.col("_text")) != "")
        & ~F.col("_text").startswith("#")
        & is_well_quoted(F.col("_text"), F.col("delimiter"))
    )
    data = data.where(ok).withColumn("_fields", split_fields(F.col("_text"), F.col("delimiter")))
    data = data.where(F.size("_fields") == F.col("n_columns"))
    return data.select(
        *[field_value(F.col("_fields"), F.col("columns"), c).alias(c) for c in names],
        F.col("file_name").alias("source_file"),
        "line_no",
    )


def lines_about(lines: DataFrame, subjects: DataFrame) -> DataFrame:
    """Keys (``file_name``, ``arrived_at``, ``line_no``) of the data lines that hold data of ``subjects`` (column ``ID``).

    A well-formed line is about the subject of its ID. Any other line, also one of a
    delivery without a header, counts if a subject's ID stands in it as a whole run of
    digits, since broken lines hold personal data too.
    """
    keys, headers = ["file_name", "arrived_at", "line_no"], header_info(lines)
    digits = F.array_distinct(F.regexp_extract_all("line", F.lit("[0-9]+"), F.lit(0)))
    named = F.when(F.col("reason").isNull(), F.array(F.col("ID").cast("string"))).otherwise(digits)
    bound = parse_lines(lines, headers).select(*keys, F.explode(named).alias("_id"))
    unbound = lines.where("line_no > 1").join(headers, ["file_name", "arrived_at"], "left_anti").select(*keys, F.explode(digits).alias("_id"))
    wanted = subjects.select(F.col("ID").cast("string").alias("_id")).distinct()
    return bound.unionByName(unbound).join(wanted, "_id", "left_semi").select(*keys).distinct()


def header_audit(lines: DataFrame) -> DataFrame:
    """Each file's layout from its earliest delivery, to catch files that cannot be bound safely."""
    headers = first_deliveries(header_info(lines))
    canon = F.array(*[F.lit(c) for c in CUSTOMER_FILE_ORDER])
    personal = F.array(*[F.lit(c) for c in PERSONAL_FILE_COLUMNS])
    cols = F.col("columns")
    in_file_order = F.filter(cols, lambda x: F.array_contains(canon, x))
    in_canon_order = F.filter(canon, lambda x: F.array_contains(cols, x))
    return headers.select(
        "file_name",
        "delimiter",
        "columns",
        F.col("n_columns").cast("int").alias("n_columns"),
        "has_bom",
        "crlf",
        F.filter(personal, lambda x: ~F.array_contains(cols, x)).alias("missing_personal"),
        (in_file_order != in_canon_order).alias("reordered"),
    )


def delivery_stats(lines: DataFrame) -> DataFrame:
    """Per delivery: data lines, loaded rows, malformed lines, rows without ID, distinct IDs."""
    headers = header_info(lines)
    parsed = parse_lines(lines, headers, convert=True)
    ok = F.col("reason").isNull()
    counts = parsed.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(ok, 1)).alias("loaded_rows"),
        F.count(F.when(~ok, 1)).alias("malformed_lines"),
        F.count(F.when(ok & F.col("ID").isNull(), 1)).alias("null_id_rows"),
        F.countDistinct(F.when(ok, F.col("ID"))).alias("distinct_ids"),
    )
    # A delivery holding only its header still gets a row, with zero counts.
    names = ["data_lines", "loaded_rows", "malformed_lines", "null_id_rows", "distinct_ids"]
    joined = headers.select("file_name", "arrived_at").join(counts, ["file_name", "arrived_at"], "left")
    return joined.select("file_name", "arrived_at", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
