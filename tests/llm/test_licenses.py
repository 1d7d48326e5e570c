"""Licence notices against a plain search, and licence expressions against Python's own evaluation."""

from __future__ import annotations

import random
import re

from privara.llm import license_scan
from privara.llm.license_scan import PHRASES, evaluate, restriction

# Made-up texts.
TEXTS = [
    None, "", " \n", "Released under the MIT License.", "under the mit license under the MIT-license", "under the mit licenses", "é under\nthe  mit license é",
    "Apache License, Version 2.0; CC BY-NC 4.0; cc by nc", "cc by nc " * 20_000, "x" * 300_000, "# SPDX-License-Identifier: MIT OR CC-BY-NC-4.0",
    "SPDX-License-Identifier:", "spdx license identifier MIT", "All rights reserved.", "SPDX-License-Identifier: MIT\n" * 3000,
]


def test_notices_equal_a_plain_search(spark):
    rows = [(k % 7 or None, t, "own", 1.0) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string, score double")
    got = sorted(((r.doc_id or 0, r.n_words, sorted((n.start, n.label) for n in r.notices if n.phrase)) for r in license_scan.find_licenses(docs).collect()), key=str)
    want = []
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        want.append((doc or 0, len(words), sorted(places)))
    assert got == sorted(want, key=str)
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


def test_scores_follow_the_terms(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in license_scan.find_licenses(docs).collect()}
    assert score[1] == 0 and score[3] == restriction("mit") and score[13] == 1
    assert score[10] == restriction("mit"), "of two licences to choose from, the freer one counts"


def _random_expression(rng, depth=0):
    """An expression and its value by Python's min and max."""
    if depth > 3 or rng.random() < 0.3:
        name = rng.choice(["MIT", "GPL-2.0-only", "LGPL-3.0-or-later", "CC0-1.0", "CC-BY-NC-4.0", "Own-1.1"])
        value = restriction(license_scan.label_of(name))
        return (f"{name} WITH Some-exception-1.0", min(value, license_scan.EASED)) if rng.random() < 0.2 else (name, value)
    parts = [_random_expression(rng, depth + 1) for _ in range(rng.randint(2, 4))]
    # AND binds more tightly than OR, so only groups joined by OR need brackets inside AND.
    if rng.random() < 0.5:
        return " and ".join(f"({p})" for p, _ in parts), max(v for _, v in parts)
    return "(" + " OR ".join(p for p, _ in parts) + ")", min(v for _, v in parts)


def test_expressions_are_evaluated():
    rng = random.Random(5)
    for _ in range(500):
        text, value = _random_expression(rng)
        assert evaluate(f"{text} */".encode())[0] == value, text
    mit, gpl = restriction("mit"), restriction("gpl-2")
    for text, value, labels in [
        ("MIT OR GPL-2.0 AND GPL-2.0", mit, ["mit", "gpl-2", "gpl-2"]), ("MIT AND", mit, ["mit"]), ("((MIT", mit, ["mit"]), ("AND MIT", 0, []), (")", 0, []), ("", 0, []),
        ("GPL-2.0+) OR MIT", gpl, ["gpl-2"]), ("MIT and see below", mit, ["mit"]), ("(GPL-2.0 AND (", gpl, ["gpl-2"]), ("mit " * 9, mit, ["mit"]), ("a" * 500, 0, []),
    ]:
        assert evaluate(text.encode())[:2] == (value, labels), text
