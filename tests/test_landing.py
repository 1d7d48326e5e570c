"""Landing files parsed in Spark agree with a character-by-character Python reading."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from privara.operators.linkage import assign_owners
from privara.plans import landing as LP
from privara.session import new_run_dir, new_table_name
from privara.sources import landing as L
from privara.sources.tables import write_table_replace
from tests import landing_reference as R

LANDING_CASES_COLUMNS = ["file_name", "arrived_at", "line_no", "line"]

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)
T1 = dt.datetime(2025, 1, 2, 8, 0, 0)

# Made-up landing deliveries for the test, covering odd layouts and broken lines.
CASES = [
    ("landing/a.csv", T0, 1, "\ufeffID;NAME_;Email;TELNR;BALANCE;BIRTH_DATE;CONSENT\r"),
    ("landing/a.csv", T0, 2, '7;"Doe; Jane";j@example.com;05321234567;12,50;1990-01-31;Y\r'),
    ("landing/a.csv", T0, 3, '8;"Say ""Hi""";;0555;1.5;1980-02-30;N'),
    ("landing/a.csv", T0, 4, ""),
    ("landing/a.csv", T0, 5, "# exported 3 rows"),
    ("landing/a.csv", T0, 6, '9;"unclosed;x@example.com;1;2;1990-01-01;Y'),
    ("landing/a.csv", T0, 7, "10;too;few"),
    ("landing/a.csv", T0, 8, ';"";"";;;;'),
    ("landing/a.csv", T0, 9, "11;A;a@example.com;1;x;1990-01-01;Y"),
    ("landing/a.csv", T0, 10, "12;B;b@example.com;1;1;1990-01-01;maybe"),
    ("landing/a.csv", T1, 1, "\ufeffID;NAME_;Email;TELNR;BALANCE;BIRTH_DATE;CONSENT\r"),
    ("landing/a.csv", T1, 2, '7;"Doe; Jane";j@example.com;05321234567;12,50;1990-01-31;Y\r'),
    ("landing/b.csv", T1, 1, "BIRTH_DATE,EMAIL,ID,NAME_"),
    ("landing/b.csv", T1, 2, '2001-12-01,  Padded@Example.COM ,00042,"x""y"'),
    ("landing/b.csv", T1, 3, '2001-12-01,a"b@example.com,43,z'),
    ("landing/b.csv", T1, 4, '2001-12-01,"c@example.com"x,44,z'),
    ("landing/c.csv", T0, 1, "ID,NAME_,EMAIL,TCNUMBER,TELNR,SEGMENT,BALANCE,CITY,BIRTH_DATE"),
]


def _spark_rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _py_rows(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame(CASES, L.LINE_SCHEMA)


def test_ingest_cases(spark, cases):
    loaded, bad = L.ingest(cases)
    cols = R.COLUMNS + ["source_file", "line_no"]
    expected = R.ingest([dict(zip(LANDING_CASES_COLUMNS, c)) for c in CASES])
    assert _spark_rows(loaded, cols) == _py_rows(expected, cols)
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in bad.collect()}
    assert got[("landing/a.csv", 4)] == "blank_line"
    assert got[("landing/a.csv", 5)] == "comment_line"
    assert got[("landing/a.csv", 6)] == "broken_quotes"
    assert got[("landing/a.csv", 7)] == "field_count"
    assert got[("landing/a.csv", 3)] == "bad_value:BIRTH_DATE"
    assert got[("landing/a.csv", 9)] == "bad_value:BALANCE"
    assert got[("landing/a.csv", 10)] == "bad_value:CONSENT"
    assert got[("landing/b.csv", 3)] == "broken_quotes"
    assert got[("landing/b.csv", 4)] == "broken_quotes"
    first = {(r["source_file"], r["line_no"]): r for r in loaded.collect()}
    row = first[("landing/a.csv", 2)]
    assert row["NAME_"] == "Doe; Jane" and row["EMAIL"] == "j@example.com" and row["BALANCE"] == 12.5
    assert row["TELNR"] == "05321234567" and row["TCNUMBER"] is None
    assert first[("landing/b.csv", 2)]["EMAIL"] == "  Padded@Example.COM "
    assert first[("landing/b.csv", 2)]["ID"] == 42
    assert first[("landing/b.csv", 2)]["NAME_"] == 'x"y'
    empty = first[("landing/a.csv", 8)]
    assert empty["ID"] is None and empty["NAME_"] is None and empty["EMAIL"] is None


def test_redelivery_loaded_once(spark, cases):
    loaded, _ = L.ingest(cases)
    assert loaded.where((F.col("source_file") == "landing/a.csv") & (F.col("line_no") == 2)).count() == 1
    everything = L.read_directory(cases)
    assert everything.where((F.col("source_file") == "landing/a.csv") & (F.col("line_no") == 2)).count() == 2


def test_header_audit_cases(spark, cases):
    audit = {r["file_name"]: r for r in L.header_audit(cases).collect()}
    a = audit["landing/a.csv"]
    assert a["delimiter"] == ";" and a["has_bom"] and a["crlf"]
    assert a["columns"] == ["ID", "NAME_", "EMAIL", "TELNR", "BALANCE", "BIRTH_DATE", "CONSENT"]
    assert a["missing_personal"] == ["TCNUMBER"] and a["reordered"] is False
    b = audit["landing/b.csv"]
    assert b["reordered"] is True and b["missing_personal"] == ["TCNUMBER", "TELNR"]
    assert b["n_columns"] == 4 and not b["has_bom"] and not b["crlf"]


def test_header_only_delivery_has_stats(spark, cases):
    stats = {(r["file_name"], r["arrived_at"]): r for r in L.delivery_stats(cases).collect()}
    c = stats[("landing/c.csv", T0)]
    assert (c["data_lines"], c["loaded_rows"], c["malformed_lines"]) == (0, 0, 0)
    a0 = stats[("landing/a.csv", T0)]
    assert a0["data_lines"] == 9 and a0["loaded_rows"] + a0["malformed_lines"] == 9


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_python_reading(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    lines = spark.read.parquet(os.path.join(tables_dir, "landing_lines.parquet"))
    rows = [r.asDict() for r in lines.collect()]
    cols = R.COLUMNS + ["source_file", "line_no"]
    loaded, bad = L.ingest(lines)
    assert _spark_rows(loaded, cols) == _py_rows(R.ingest(rows), cols)
    raw = L.read_directory(lines)
    assert _spark_rows(raw, cols) == _py_rows(R.ingest(rows, first_only=False, convert=False), cols)
    stats = L.delivery_stats(lines).collect()
    per_delivery = {}
    for r in R.ingest(rows, first_only=False):
        k = (r["source_file"], r["_arrived_at"])
        per_delivery[k] = per_delivery.get(k, 0) + 1
    for s in stats:
        assert s["loaded_rows"] == per_delivery.get((s["file_name"], s["arrived_at"]), 0)
        assert s["loaded_rows"] + s["malformed_lines"] == s["data_lines"]


@pytest.mark.parametrize("stop", ["header_info", "_finish"])
def test_stopped_load_is_repeated_once(spark, cases, monkeypatch, stop):
    base = new_run_dir(spark, "test_ingest_rerun")
    paths = f"{base}/raw", f"{base}/log"

    def fail(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        parsed = L.parse_first_deliveries(cases)
        m.setattr(L, "parse_first_deliveries", lambda lines: parsed)
        m.setattr(LP if stop == "_finish" else L, stop, fail)
        with pytest.raises(RuntimeError, match="stopped"):
            LP.ingest_lines(spark, cases, *paths)
    for _ in range(2):
        LP.ingest_lines(spark, cases, *paths)
    loaded, bad = L.ingest(cases)
    for got, expected in ((LP.ingested(spark, *paths), loaded), (LP.quarantined(spark, *paths), bad)):
        assert got.columns == expected.columns
        assert _spark_rows(got, expected.columns) == _spark_rows(expected, expected.columns)


def test_load_without_any_line(spark, cases):
    paths = [f"{new_run_dir(spark, 'test_empty_ingest')}/{name}" for name in ("raw", "log")]
    LP.ingest_lines(spark, cases.limit(0), *paths)
    assert LP.ingested(spark, *paths).count() == LP.quarantined(spark, *paths).count() == 0


def test_purge_removes_lines_about_erased_subjects_only(spark):
    # Made-up deliveries; subject 7 asked for erasure. The last one lacks its header.
    rows = [
        ("a.csv", T0, 1, "ID,NAME_,CITY7"), ("a.csv", T0, 2, "7,Ann,x"), ("a.csv", T0, 3, "8,7,x"), ("a.csv", T0, 4, '7,"cut'), ("a.csv", T0, 5, "8,77"),
        ("a.csv", T0, 6, "# made for 7"), ("a.csv", T0, 7, ""), ("a.csv", T0, 8, "+07,Ann,x"), ("a.csv", T1, 1, "ID,NAME_"), ("a.csv", T1, 2, "7,Ann"),
        ("b.csv", T1, 2, "x;7;y"), ("b.csv", T1, 3, "x;70;y"),
    ]
    base, name = new_run_dir(spark, "test_purge"), new_table_name("lines")
    write_table_replace(spark.createDataFrame(rows, L.LINE_SCHEMA), name, f"{base}/0")
    requests = spark.createDataFrame([(1, 7, "erasure", "done"), (2, 8, "erasure", "rejected"), (3, None, "erasure", "open")], "request_id int, ID bigint, request_type string, status string")
    for run in (1, 2):
        LP.purge_lines(spark, name, requests, f"{base}/{run}")
        left = sorted((r["file_name"], r["arrived_at"], r["line_no"]) for r in spark.table(name).collect())
        assert left == [("a.csv", T0, n) for n in (1, 3, 5, 7)] + [("a.csv", T1, 1), ("b.csv", T1, 3)]


def test_rows_without_id_find_their_owner(spark):
    # Made-up customers: 1 and 2 share an email, so it shows nothing.
    columns = "ID bigint, EMAIL string, TCNUMBER string, TELNR string"
    known = spark.createDataFrame([(1, "s@example.com", "11", "+90 5 1"), (2, " S@example.com", "22", "05 2"), (1, None, "1-1", ""), (None, "n@example.com", None, None)], columns)
    cases = [
        (("s@example.com", "11", None), (1, ["national_id"])),
        (("s@example.com", None, "051"), (1, ["phone"])),
        ((None, "11", "052"), (None, ["national_id", "phone"])),
        (("n@example.com", "", "-"), (None, [])),
        ((None, None, None), (None, [])),
    ]
    orphans = spark.createDataFrame([c[0] for c in cases] * 2, columns.split(", ", 1)[1])
    got = [(tuple(r)[2:], tuple(r)[:2]) for r in assign_owners(orphans, known).collect()]
    assert sorted(got, key=repr) == sorted(cases * 2, key=repr)
