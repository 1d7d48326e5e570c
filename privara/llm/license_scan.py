"""Licence notices in text, and what they ask of whoever reuses it.

One Aho-Corasick pass over the words of a text finds all notice phrases and all
tags that announce a licence expression, however many phrases there are. What
follows a tag, such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)``, is
read with a shunting-yard parser: of licences joined by OR the reader may take
the freest, of those joined by AND all bind, and WITH eases one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privara.llm.arrays import text_bytes, text_slices, words

#: Phrases that surely name a licence, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices, in lower case with single spaces.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "mit licensed": "mit",
    "apache 2 0 license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "3 clause bsd license": "bsd-3-clause",
    "2 clause bsd license": "bsd-2-clause",
    "mozilla public license version 2": "mpl-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "eclipse public license": "epl",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: Words that announce a licence expression.
TAGS = ("spdx license identifier", "license expression")
#: How far a licence restricts reuse, from 0 (not at all) to 1, by the first pattern that its label begins with.
RESTRICTIONS = (
    (r"public-domain|cc0|unlicense|0bsd|wtfpl", 0.1),
    (r"cc-by-n[cd]|cc-by-sa-n|all-rights|proprietary|commercial", 1.0),
    (r"lgpl|mpl|epl|cddl|cc-by-sa", 0.5),
    (r"a?gpl|sspl|eupl|osl", 0.8),
    (r"mit|apache|bsd|isc|zlib|cc-by|python|psf|artistic|bsl|x11|ncsa|postgresql", 0.2),
)
UNKNOWN = 0.9
EASED = 0.5  # what an exception leaves of a stricter licence

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_PLAIN = bytes(b if b in _KEPT else 32 for b in bytes(range(256)).lower())
_WORD = np.array([b != 32 for b in _PLAIN])
_PART = re.compile(rb"""[ \t"'`]*(?:([()])|([A-Za-z0-9][A-Za-z0-9.+:-]*))""")
_OPENING = re.compile(rb"""["'`]*\s*[:=]""")
_LONGEST = 100  # characters of a licence identifier
_BINDS = {"or": 1, "and": 2, "with": 3}

FOUND = "doc_id long, n_words long, notices array<struct<start:bigint,label:string,phrase:boolean>>, score double"


def label_of(identifier: str) -> str:
    """The label of a licence identifier: lower case, without "or later" and a version's zeros, for CC without a version."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower().rstrip(".:-"))
    return re.sub(r"(\.0)+$", "", re.sub(r"^(cc-[a-z-]*[a-z])-[0-9.]+(-[a-z]+)?$", r"\1", name))


def restriction(label: str) -> float:
    return next((value for start, value in RESTRICTIONS if re.match(start, label)), UNKNOWN)


def _names_license(label: str) -> bool:
    """Whether a word can be a licence: it is a known one, or has a digit or hyphen as names with a version do."""
    return restriction(label) != UNKNOWN or re.search(r"[0-9-]", label) is not None


def evaluate(text: bytes, at: int = 0) -> tuple[float, list[str], int]:
    """Restriction and labels (none: 0 and no label) of the licence expression that starts at ``at``, and where it ends.

    The expression ends where its grammar does, so a sentence or a comment's end
    may follow. An operator without a second licence is ignored, and missing
    closing brackets are added.
    """
    values: list[tuple[float, list[str]]] = []
    waiting: list[str] = []
    brackets, operand = 0, True  # whether a licence must come next

    def apply() -> None:
        operator, (b, right), (a, left) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((min(a, EASED), [f"{x} with {' '.join(right)}" for x in left]))
        else:
            left.extend(right)
            values.append((max(a, b) if operator == "and" else min(a, b), left))

    while part := _PART.match(text, at):
        bracket, name = (x.decode() if x else "" for x in part.groups())
        operator = _BINDS.get(name.lower())
        if operand:
            if bracket == "(":
                waiting.append("(")
                brackets += 1
            elif name and not operator and len(name) <= _LONGEST and _names_license(label := label_of(name)):
                values.append((restriction(label), [label]))
                operand = False
            else:
                break
        elif bracket == ")" and brackets:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
            brackets -= 1
        elif operator:
            while waiting and _BINDS.get(waiting[-1], 0) >= operator:
                apply()
            waiting.append(name.lower())
            operand = True
        else:
            break
        at = part.end()
    if operand:  # the licence after the last operator is missing
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return (*values[0], at) if values else (0.0, [], at)


def _automaton(phrases: Mapping[str, str], notices: Mapping[str, str]) -> ahocorasick.Automaton:
    """All phrases between spaces, with (number of words, label or None for a tag, whether it is one of ``phrases``)."""
    found = {**dict.fromkeys(TAGS), **notices, **phrases}
    machine = ahocorasick.Automaton()
    for phrase, label in found.items():
        machine.add_word(f" {phrase} ".encode().decode("latin-1"), (len(phrase.split()), label, phrase in phrases))
    machine.make_automaton()
    return machine


def _scan(raw: bytes, machine: ahocorasick.Automaton) -> tuple[int, list[dict], float]:
    """Number of words, notices and score of one text."""
    parts = raw.translate(_PLAIN).split()
    line = b" %s " % b" ".join(parts)
    notices, score, at, before, ends = [], 0.0, 0, -1, None
    read = 0  # words up to the end of the last expression: its licences don't count on their own
    for last, (size, label, phrase) in machine.iter(line.decode("latin-1")):
        before, at = before + line.count(b" ", at, last + 1), last + 1  # words up to here
        if label:
            notices.append({"start": before - size, "label": label, "phrase": phrase})
            score = max(score, restriction(label) if before - size >= read else 0.0)
            continue
        if before - size < read:
            continue
        if ends is None:
            ends = words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), _WORD)[1]
        opening = _OPENING.match(raw, int(ends[before - 1]))
        if opening:
            value, labels, end = evaluate(raw, opening.end())
            score, read = max(score, value), int(np.searchsorted(ends, end, "right"))
            notices += [{"start": before - size, "label": x, "phrase": False} for x in labels]
    return len(parts), notices, score


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words``, ``notices`` and ``score`` for every row of ``docs``.

    Words are runs of ASCII letters and digits and of any other characters beyond
    ASCII; case doesn't matter. A notice has the number of its first word
    (``start``, from 0), its ``label``, and whether one of ``phrases`` was found
    (``phrase``) rather than another notice or an expression. Overlapping phrases
    all count. ``score`` is how far the strictest notice restricts reuse: 0 without
    one, 1 where reuse is forbidden. NULL and empty texts have no words; repeated
    rows are scanned each; other columns of ``docs`` are left out, whatever their
    names; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _automaton(phrases, notices)
        kinds = pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string()), ("phrase", pa.bool_())]))
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                raw = data.tobytes()
                n_words, found, score = zip(*(_scan(raw[a:b], machine) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)), strict=True)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, kinds), pa.array(score, pa.float64())], names=["doc_id", "n_words", "notices", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, FOUND)
