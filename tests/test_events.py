"""Activity-feed jobs checked against brute-force Python: note masking, identity groups, estimates."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from privara.operators.linkage import link_identities
from privara.operators.notes import mask_notes
from privara.plans import events as E


def _phone_variants(telnr):
    if telnr is None:
        return []
    d = re.sub(r"[^0-9]", "", telnr)
    if d.startswith("90"):
        d = "0" + d[2:]
    if len(d) < 7:
        return []
    return [d, d[1:]] if d.startswith("0") else [d]


def _brute_mask(note, emails, phones):
    """Scan left to right; at each position try identifiers longest first."""
    idents = [(e, "[email]") for e in emails] + [(p, "[phone]") for p in phones]
    idents.sort(key=lambda x: -len(x[0]))
    out, i, n = [], 0, 0
    low = note.lower()
    while i < len(note):
        for ident, tag in idents:
            hit = low.startswith(ident.lower(), i) if tag == "[email]" else note.startswith(ident, i)
            if ident and hit:
                out.append(tag)
                i += len(ident)
                n += 1
                break
        else:
            out.append(note[i])
            i += 1
    return "".join(out), n


def _expected_masks(people_rows, event_rows):
    emails, phones = {}, {}
    for r in people_rows:
        if r["ID"] is None:
            continue
        if r["EMAIL"] is not None and "@" in r["EMAIL"].strip(" "):
            emails.setdefault(r["ID"], set()).add(r["EMAIL"].strip(" "))
        phones.setdefault(r["ID"], set()).update(_phone_variants(r["TELNR"]))
    out = []
    for r in event_rows:
        if r["note"] is None:
            continue
        note, n = _brute_mask(r["note"], emails.get(r["ID"], set()), phones.get(r["ID"], set()))
        out.append((r["event_id"], r["ID"], note, n))
    return sorted(out, key=repr)


def test_mask_small_cases(spark):
    # Made-up people and notes for the test.
    people = spark.createDataFrame(
        [(1, " Ann@Example.com ", "+90 532 123 45 67"), (1, "ann@example.com", None), (2, None, "0555 111 2233"),
         (3, "no-at-sign", "123")],
        "ID long, EMAIL string, TELNR string",
    )
    events = spark.createDataFrame(
        [(10, 1, "mail ANN@example.COM or call 05321234567 / 5321234567"), (11, 2, "ring 05551112233 now"),
         (12, None, "ann@example.com"), (13, 9, "x"), (14, 1, ""), (15, 3, "no-at-sign 123"), (16, 1, None)],
        "event_id long, ID long, note string",
    )
    got = sorted((tuple(r) for r in mask_notes(events, people).collect()), key=repr)
    assert got == _expected_masks([r.asDict() for r in people.collect()], [r.asDict() for r in events.collect()])
    by_id = {g[0]: g for g in got}
    assert by_id[10][2] == "mail [email] or call [phone] / [phone]" and by_id[10][3] == 3
    assert by_id[12][2] == "ann@example.com" and by_id[12][3] == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_mask_matches_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    people = spark.read.parquet(os.path.join(d, "person_records.parquet"))
    events = spark.read.parquet(os.path.join(d, "account_events.parquet"))
    got = sorted((tuple(r) for r in E.mask_identifiers_in_notes(spark, d).collect()), key=repr)
    expected = _expected_masks([r.asDict() for r in people.collect()], [r.asDict() for r in events.collect()])
    assert got == expected


def _identifiers(r):
    out = []
    if r["EMAIL"] is not None and r["EMAIL"].strip(" ") != "":
        out.append(("email", r["EMAIL"].strip(" ").lower()))
    if r["TCNUMBER"] is not None:
        d = re.sub(r"[^0-9]", "", r["TCNUMBER"])
        if d:
            out.append(("national_id", d))
    if r["TELNR"] is not None:
        d = re.sub(r"[^0-9]", "", r["TELNR"])
        d = "0" + d[2:] if d.startswith("90") else d
        if d:
            out.append(("phone", d))
    return out


def _union_find_groups(rows, limit=100):
    ids = {r["ID"] for r in rows if r["ID"] is not None}
    carriers = {}
    for r in rows:
        if r["ID"] is None:
            continue
        for ident in _identifiers(r):
            carriers.setdefault(ident, set()).add(r["ID"])
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in carriers.values():
        if 2 <= len(members) <= limit:
            m = sorted(members)
            for other in m[1:]:
                a, b = find(m[0]), find(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_linkage_matches_union_find(spark, request, which):
    d = request.getfixturevalue(which)
    people = spark.read.parquet(os.path.join(d, "person_records.parquet"))
    got = {r["ID"]: (r["group_id"], r["group_size"]) for r in link_identities(people).collect()}
    assert got == _union_find_groups([r.asDict() for r in people.collect()])


def test_linkage_chain_and_placeholder(spark):
    # Made-up chain 1-2-3 through different identifier kinds, plus a placeholder shared by many.
    rows = [(1, "a@x.example", None, None), (2, "A@X.example ", "123", None), (3, None, "1-2-3", "+90 555"),
            (4, None, None, "0555")]
    rows += [(100 + i, "shared@x.example", None, None) for i in range(101)]
    people = spark.createDataFrame(rows, "ID long, EMAIL string, TCNUMBER string, TELNR string")
    got = {r["ID"]: (r["group_id"], r["group_size"]) for r in link_identities(people).collect()}
    assert got[1] == got[2] == got[3] == got[4] == (1, 4)
    assert got[100] == (100, 1)


def test_approx_distinct_within_bound(spark, sf001):
    est = {r["month"]: (r["approx_subjects"], r["n_rows"]) for r in E.approx_distinct_subjects(spark, sf001).collect()}
    events = spark.read.parquet(os.path.join(sf001, "account_events.parquet"))
    exact = events.groupBy(F.trunc("event_ts", "month").alias("m")).agg(
        F.countDistinct("ID").alias("n"), F.count(F.lit(1)).alias("rows")
    )
    for r in exact.collect():
        approx, rows = est[r["m"]]
        assert rows == r["rows"]
        assert abs(approx - r["n"]) <= 0.05 * r["n"]


def test_approx_pseudonyms_within_bound(spark, sf001):
    est = {r["source_file"]: r for r in E.approx_distinct_pseudonyms_per_file(spark, sf001).collect()}
    people = spark.read.parquet(os.path.join(sf001, "person_records.parquet"))
    exact = people.groupBy("source_file").agg(F.countDistinct("EMAIL").alias("n"), F.count(F.lit(1)).alias("rows"))
    for r in exact.collect():
        assert est[r["source_file"]]["n_rows"] == r["rows"]
        assert abs(est[r["source_file"]]["approx_pseudonyms"] - r["n"]) <= 0.05 * r["n"]
