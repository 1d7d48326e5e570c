"""A plain-Python, character-by-character reading of landing files, for comparison."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

COLUMNS = ["ID", "NAME_", "EMAIL", "TCNUMBER", "TELNR", "SEGMENT", "BALANCE", "CITY", "BIRTH_DATE", "CONSENT"]


def parse_record(text: str, d: str):
    """Fields of a strict RFC 4180 record, or None if the quoting is broken."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                c = text[i]
                if c == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                    else:
                        i += 1
                        break
                else:
                    buf.append(c)
                    i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if text[i] != d:
                return None
            i += 1
        else:
            j = i
            while j < n and text[j] != d:
                if text[j] == '"':
                    return None
                j += 1
            fields.append(text[i:j])
            if j == n:
                return fields
            i = j + 1


def header(line: str):
    text = line[:-1] if line.endswith("\r") else line
    text = text[1:] if text.startswith("\ufeff") else text
    d = ";" if ";" in text else ","
    cols = [c.strip(" ").upper() for c in parse_record(text, d)]
    return d, cols


def _convert(name, v):
    if v is None:
        return None, True
    if name == "ID":
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return None, False
        x = int(v)
        return (x, True) if -(2**63) <= x < 2**63 else (None, False)
    if name == "BALANCE":
        if not re.fullmatch(r"[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)", v):
            return None, False
        return float(v.replace(",", ".")), True
    if name == "BIRTH_DATE":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return None, False
        try:
            return dt.date.fromisoformat(v), True
        except ValueError:
            return None, False
    if name == "CONSENT":
        return (v, True) if v in ("Y", "N") else (None, False)
    return v, True


def parse_line(text: str, d: str, cols: list[str], convert: bool):
    """(values by column, reason) of one data line."""
    if text.endswith("\r"):
        text = text[:-1]
    if text.strip(" ") == "":
        return None, "blank_line"
    if text.startswith("#"):
        return None, "comment_line"
    fields = parse_record(text, d)
    if fields is None:
        return None, "broken_quotes"
    if len(fields) != len(cols):
        return None, "field_count"
    raw = {}
    for c in COLUMNS:
        v = fields[cols.index(c)] if c in cols else None
        raw[c] = v if v != "" else None
    if not convert:
        return raw, None
    out = {}
    for c in COLUMNS:
        out[c], ok = _convert(c, raw[c])
        if not ok:
            return None, f"bad_value:{c}"
    return out, None


def deliveries(rows):
    """{(file_name, arrived_at): [(line_no, line), ...]} from landing_lines rows."""
    out = defaultdict(list)
    for r in rows:
        out[(r["file_name"], r["arrived_at"])].append((r["line_no"], r["line"]))
    return {k: sorted(v) for k, v in out.items()}


def ingest(rows, first_only=True, convert=True):
    """Loaded rows as dicts with source_file and line_no."""
    dels = deliveries(rows)
    if first_only:
        first = {}
        for (f, a) in dels:
            if f not in first or a < first[f]:
                first[f] = a
        dels = {(f, a): v for (f, a), v in dels.items() if first[f] == a}
    loaded = []
    for (f, a), lines in dels.items():
        hdr = dict(lines).get(1)
        if hdr is None:
            continue
        d, cols = header(hdr)
        for no, line in lines:
            if no == 1:
                continue
            vals, reason = parse_line(line, d, cols, convert)
            if reason is None:
                loaded.append({**vals, "source_file": f, "line_no": no, "_arrived_at": a})
    return loaded
