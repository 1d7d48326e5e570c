"""Versions of records equal those of a plain walk through each subject's rows."""

from __future__ import annotations

import datetime as dt
import random

from privara.operators.versions import record_versions

COMPARED = ("name", "city")


def _walk(rows):
    """The same by going through each subject's rows one by one."""
    low = lambda v: (v is not None, v or "")
    best = {}
    for r in rows:
        if r[0] is not None:
            key, rank = (r[0], r[1]), tuple(map(low, (r[4], r[2], r[3])))
            if key not in best or rank > best[key][0]:
                best[key] = (rank, r)
    out = []
    for subject in {s for s, _ in best}:
        mine = sorted((r for _, r in (v for k, v in best.items() if k[0] == subject)), key=lambda r: (r[1] is not None, r[1] or dt.datetime.min))
        versions, before = [], None
        for r in mine:
            changed = [c for c, a, b in zip(COMPARED, r[2:4], before[2:4], strict=True) if a != b] if before else []
            if not before or changed:
                versions.append((r, changed))
            before = r
        for n, (r, changed) in enumerate(versions):
            until = versions[n + 1][0][1] if n + 1 < len(versions) else None
            out.append((subject, n + 1, r[1], until, changed, r[2], r[3], r[4]))
    return out


def test_versions_within_and_across_days(spark):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    # Made-up rows: few values, so that many rows change nothing; subject 1 has a third of them.
    rows = [
        (rng.choice([1, 1, 1, 2, 3, 4, 5, None]), rng.choice([None, *[start + dt.timedelta(hours=7 * rng.randrange(90))] * 40]),
         rng.choice(["a", "b", None]), rng.choice(["x", "x", "x", "y"]), rng.choice(["f1", "f2", None]))
        for _ in range(500)
    ]
    df = spark.createDataFrame(rows, "ID bigint, UPDATED_AT timestamp_ntz, name string, city string, source_file string")
    got = [tuple(r) for r in record_versions(df, COMPARED).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(_walk(rows), key=lambda r: r[:2])
    assert record_versions(df.limit(0), COMPARED).count() == 0
