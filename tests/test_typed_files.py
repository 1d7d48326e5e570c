"""One typed table from files of differing layouts."""

from __future__ import annotations

import datetime as dt

from privara.session import new_run_dir
from privara.sources.stores import Store
from privara.sources.typed import load_typed

# Made-up files: other delimiters and column order, a leading zero in one of them, malformed lines.
FILES = {
    "a.csv": ["ID,phone,day,amount,line", "1,5551234,2024-02-29,1,x", "2,,2024-01-01,,", "# note", "3,1,2"],
    "b.csv": ["\ufeffamount;Id;PHONE\r", "2,5;3;05551234\r", '"-7";9223372036854775807;""\r', '1;2;"x'],
    "c.csv": ["day;big;empty", "2023-02-28;9223372036854775808;", " "],
    "d.csv": ["id"],
}


def _load(spark, files):
    rows = [(name, dt.datetime(2024, 1, 1), k, line) for name, lines in files.items() for k, line in enumerate(lines, 1)]
    base = new_run_dir(spark, "test_typed")
    table, quarantine = Store(f"{base}/t"), Store(f"{base}/q")
    types = load_typed(spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz, line_no int, line string"), table, quarantine)
    return types, table.read(spark), quarantine.read(spark)


def test_types_fit_every_file(spark):
    types, table, quarantine = _load(spark, FILES)
    assert types == {"AMOUNT": ("DOUBLE", 3), "BIG": ("STRING", 1), "DAY": ("DATE", 3), "EMPTY": ("STRING", 0), "ID": ("BIGINT", 4), "LINE": ("STRING", 1), "PHONE": ("STRING", 2)}
    rows = {(r["_file_name"], r["_line_no"]): r for r in table.collect()}
    assert rows["b.csv", 2]["PHONE"] == "05551234" and rows["a.csv", 2]["PHONE"] == "5551234"
    assert rows["b.csv", 2]["AMOUNT"] == 2.5 and rows["a.csv", 2]["DAY"] == dt.date(2024, 2, 29)
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in quarantine.collect()) == [
        ("a.csv", 4, "comment_line"), ("a.csv", 5, "field_count"), ("b.csv", 4, "broken_quotes"), ("c.csv", 3, "blank_line")]


def test_no_files(spark):
    types, table, quarantine = _load(spark, {"x.csv": ["a,b"]})
    assert types == {"A": ("STRING", 0), "B": ("STRING", 0)} and table.count() == quarantine.count() == 0
