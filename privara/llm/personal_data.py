"""Personal data in free text, also when it is written in disguise.

Four kinds of identifiers are found by their form: email addresses, IPv4
addresses, payment card numbers and international phone numbers. Disguised ones
are found on a plain copy of the text: letters of other scripts that look Latin,
full-width characters, spelled digits and "name (at) host (dot) org" are
rewritten, and a list of the rewritten places maps every hit back to the
characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privara.llm.arrays import text_slices

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("disguised", T.BooleanType())]))

_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters and the Latin letters that they look like.
_LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X", "Ѕ": "S", "І": "I",
    "α": "a", "ο": "o", "ν": "v", "ρ": "p", "ι": "i", "υ": "u", "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Χ": "X",
    "﹫": "@", "。": ".", "․": ".",
}
_INVISIBLE = "­​‌‍⁠﻿"
_FOREIGN = re.compile("[" + "".join(_LOOKALIKES) + _INVISIBLE + "！-～]")

_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(_DIGITS) + "|[0-9]+)"
_AT = r"(?:at|arroba)"
_DOT = r"(?:dot|punto|punkt|point)"
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_SOME_DOT = rf"(?:{_OPEN}(?:{_DOT}|\.){_CLOSE}|\s{{1,3}}{_DOT}\s{{1,3}})"
_NUMBER = re.compile(rf"\b(?:plus[ -]+)?{_DIGIT}(?:(?:{_SOME_DOT}|[ ().-]+){_DIGIT})+\b", re.I)
_NUMBER_PART = re.compile(rf"{_SOME_DOT}|plus *|[a-z]+", re.I)
# Four numbers with dots between them; those in words are read digit by digit.
_ONE = "(?:" + "|".join(_DIGITS) + "|(?<![0-9])[0-9](?![0-9]))"
_QUAD_PART = rf"(?:{_ONE}(?:[ -]{_ONE}){{0,2}}|[0-9]+)"
_QUAD = re.compile(rf"\b{_QUAD_PART}(?:(?:{_SOME_DOT}|\.){_QUAD_PART}){{3}}\b", re.I)
_QUAD_GAP = re.compile(rf"(?<=[a-z0-9])([ -])(?={_DIGIT}(?![a-z]))(?<!dot )(?<!punto )(?<!punkt )(?<!point )", re.I)
_LABEL = r"[A-Za-z0-9-]+"
_ARTICLE = r"(?:the|an?|this|that|my|your|our|his|her|its|their|which|what)\b"  # "look at the dot" is no address
_ADDRESS = re.compile(
    rf"(?<=[A-Za-z0-9._%+-])(?:{_OPEN}(?:{_AT}|@){_CLOSE}(?={_LABEL}(?:{_SOME_DOT}|\.){_LABEL})|\s{{1,3}}{_AT}\s{{1,3}}(?!{_ARTICLE})(?={_LABEL}(?:\.{_LABEL})*{_SOME_DOT}{_LABEL})|\s{{0,3}}@\s{{0,3}}(?={_LABEL}(?:\.{_LABEL})*{_SOME_DOT}{_LABEL}))"
    rf"(?:{_LABEL}(?:{_SOME_DOT}|\.))+",
    re.I,
)
_DOTTED_NAME = re.compile(rf"(?<![A-Za-z0-9_%+-])[A-Za-z0-9_%+-]++(?:{_OPEN}{_DOT}{_CLOSE}[A-Za-z0-9_%+-]++)+", re.I)
_NAME_DOT = re.compile(rf"{_OPEN}{_DOT}{_CLOSE}", re.I)
_PART = re.compile(rf"{_SOME_DOT}|\A{_OPEN}(?:{_AT}|@){_CLOSE}|\A\s{{1,3}}{_AT}\s{{1,3}}|\A\s{{0,3}}@\s{{0,3}}", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of identifiers written plainly: by kind, then start; those of one kind don't overlap."""
    out = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _NAME_CHARS:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            out.append(("email", start, done := host.end()))
        else:
            done = at + 1
        at = text.find("@", max(done, at + 1))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


class _Rewriter:
    """A text with some places replaced, and the way back to the source."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        """``edits``: (start, end, replacement) in order, not overlapping."""
        parts, self._to, self._source, self._copied = [], [0], [0], [True]
        size = at = 0
        for start, end, new in edits:
            for piece, source, copied in ((text[at:start], at, True), (new, start, False)):
                if piece:
                    parts.append(piece)
                    self._to.append(size), self._source.append(source), self._copied.append(copied)
                    size += len(piece)
            at = end
        parts.append(text[at:])
        self._to.append(size), self._source.append(at), self._copied.append(True)
        self._ends = {start: end for start, end, _ in edits}
        self.text = "".join(parts)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the source behind a span of the new text."""
        i, j = bisect_right(self._to, start) - 1, bisect_right(self._to, end - 1) - 1
        first = self._source[i] + (start - self._to[i] if self._copied[i] else 0)
        last = self._source[j] + end - self._to[j] if self._copied[j] else self._ends[self._source[j]]
        return first, last


def _foreign_edits(text: str) -> list[tuple[int, int, str]]:
    if text.isascii():
        return []
    new = lambda c: "" if c in _INVISIBLE else _LOOKALIKES.get(c) or chr(ord(c) - 0xFEE0)  # full-width forms follow ASCII's order
    return [(*m.span(), new(m[0])) for m in _FOREIGN.finditer(text)]


def _word_edits(text: str) -> list[tuple[int, int, str]]:
    """Edits for spelled digits and for at and dot written as words."""
    edits, low = [], text.lower() if text.isascii() else text.casefold()
    for run in _NUMBER.finditer(text):
        if not _NUMBER_PART.search(run[0]):
            continue
        start = run.start()
        for m in _NUMBER_PART.finditer(run[0]):
            word = m[0].lower()
            edits.append((start + m.start(), start + m.end(), "+" if word.startswith("plus") else _DIGITS.get(word, ".")))
        for quad in _QUAD.finditer(run[0]):
            # "one seven" is 17 there.
            edits += [(start + quad.start() + m.start(1), start + quad.start() + m.end(1), "") for m in _QUAD_GAP.finditer(quad[0])]
    if "@" in low or "at" in low or "arroba" in low:  # one of them is in every address
        names = None
        for run in _ADDRESS.finditer(text):
            start = run.start()
            # Dots written as words in the name before the at sign, such as "first (dot) last".
            names = {m.end(): m for m in _DOTTED_NAME.finditer(text)} if names is None else names
            if before := names.get(start):
                edits += [(before.start() + m.start(), before.start() + m.end(), ".") for m in _NAME_DOT.finditer(before[0])]
            edits += [(start + m.start(), start + m.end(), "@" if m.start() == 0 else ".") for m in _PART.finditer(run[0])]
    edits.sort()
    return [e for k, e in enumerate(edits) if not k or e[0] >= edits[k - 1][1]]


def identifiers(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all identifiers by kind as in ``KINDS``, then start; offsets count characters."""
    if not text:
        return []
    plain = plain_identifiers(text)
    found = {(k, s, e): False for k, s, e in plain}
    letters = _Rewriter(text, first) if (first := _foreign_edits(text)) else None
    clean = letters.text if letters else text
    spelled = _Rewriter(clean, second) if (second := _word_edits(clean)) else None
    if letters or spelled:
        last = spelled or letters
        hits = plain_identifiers(last.text)
        if spelled:  # a long number in words is a phone number even without its plus sign
            hits += [("phone", m.start(), m.end()) for m in _CARD.finditer(spelled.text) if 9 <= sum(map(str.isdigit, m[0])) <= 12 and len(m[0]) < 40 and "+" not in spelled.text[max(0, m.start() - 1) : m.start()]]
        for kind, start, end in hits:
            s, e = spelled.source(start, end) if spelled else (start, end)
            if letters:
                s, e = letters.source(s, e)
            if text[s:e] != last.text[start:end]:
                found.setdefault((kind, s, e), True)
    return sorted(((*k, v) for k, v in found.items()), key=lambda x: (KINDS.index(x[0]), x[1], x[2]))


def find_identifiers(docs: DataFrame, text_column: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with a column ``into``: an array of (kind, start, end, disguised) for each text.

    Offsets count characters from 0, ends are exclusive. NULL and empty texts
    have none. A column of ``docs`` that is already called ``into`` is replaced.
    """

    @F.pandas_udf(SPANS)
    def spans(texts):
        return texts.map(lambda t: [dict(zip(("kind", "start", "end", "disguised"), x, strict=True)) for x in identifiers(t)])

    return docs.withColumn(into, spans(F.col(text_column)))


def mask(text: str | None) -> str | None:
    """``text`` with each identifier replaced by its kind in angle brackets; where several overlap, by the first one's."""
    out, at = [], 0
    for kind, start, end, _ in sorted(identifiers(text), key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def mask_identifiers(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with all identifiers in ``text_column`` masked; rows, other columns and NULL texts stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index(text_column)
            for part in text_slices(batch, text_column):
                column = part.column(k)
                yield part.set_column(k, text_column, pa.array([mask(t) for t in column.to_pylist()], column.type))

    return docs.mapInArrow(run, docs.schema)
