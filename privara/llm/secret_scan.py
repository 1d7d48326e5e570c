"""Secrets in text: known forms, and random-looking strings of unknown form.

Everything is a column expression. Known forms are regular expressions. For the
rest, every long word with a digit is a candidate; a window slides over it while
the counts of its characters are kept up to date, which gives the window's Shannon
entropy at the cost of one character in and one out. What entropy counts as
random depends on the characters that the candidate uses: 20 hex digits can't be
as varied as 20 letters of either case. Strings on the allow list are passed over.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
_CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]*+[0-9][A-Za-z0-9+/_=-]*+"

#: Characters of a candidate or a part of it, and the entropy in bits from which a window of 20 of them looks random:
#: 99 % of random strings over those characters reach it. Paths in one case are no such strings and need more.
CLASSES = ((r"^[0-9]+$", 9.0), (r"^[0-9a-f-]+$|^[0-9A-F-]+$", 2.9), (r"^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.4), (r"[a-z].*[A-Z]|[A-Z].*[a-z]", 3.64), (r".", 3.9))
#: Strings that look random and are none: UUIDs, dates and times, stand-ins of documentation, and words and numbers joined by marks.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", r"(?i)example|placeholder|x{4}|0123456789|abcdefgh", r"^[+/_=-]*+(?:(?:[A-Za-z]++|[0-9]++)(?:[+/_=-]++|$))++$")

_LOW, _HIGH = ord("+"), ord("z")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """(start, end, value) of all matches: leftmost first, not overlapping; ``value`` is the ``group``."""
    empty = F.expr("cast(array() as array<struct<start:bigint,end:bigint,value:string>>)")

    def step(state: Column, hit: Column) -> Column:
        start = state["at"] + F.length(hit["before"])
        end = start + F.length(hit["whole"])
        return F.struct(end.cast("bigint").alias("at"), F.array_append(state["out"], F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"), hit["value"].alias("value"))).alias("out"))

    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    hits = F.arrays_zip(F.split(text, pattern, -1).alias("before"), whole.alias("whole"), value.alias("value"))
    found = F.aggregate(F.filter(hits, lambda h: h["whole"].isNotNull()), F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("out")), step, lambda s: s["out"])
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(empty)


def _most_entropy(value: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` (up to 127) consecutive characters of ``value`` (from + to z).

    Eight counts share a BIGINT, so moving the window by one character changes one
    or two numbers of a short array.
    """
    size = _HIGH - _LOW + 1
    logs = F.array([F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    ones = F.array([F.lit(1 << k % 8 * 8).cast("bigint") for k in range(size)])
    shift = lambda counts, code: F.call_function("shiftright", F.get(counts, F.floor(code / 8).cast("int")), code % 8 * 8)
    start = F.struct(F.array_repeat(F.lit(0).cast("bigint"), (size + 7) // 8).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))

    def entropy(codes: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            """Character ``at`` enters the window and the one ``window`` places before leaves it."""

            def moved(pair: Column) -> Column:
                new, old = pair[0], pair[1]
                had_new, had_old = (shift(state["counts"], code).bitwiseAND(F.lit(127)).cast("int") for code in (new, old))
                gain = F.get(logs, had_new + 1) - F.get(logs, had_new)
                loss = F.when(old >= 0, F.get(logs, had_old) - F.get(logs, had_old - 1)).otherwise(F.lit(0.0))
                total = state["sum"] + F.when(new == old, F.lit(0.0)).otherwise(gain - loss)
                here = lambda code, k: F.when(F.floor(code / 8) == k, F.get(ones, code)).otherwise(F.lit(0).cast("bigint"))
                counts = F.transform(state["counts"], lambda c, k: c + here(new, k) - here(old, k))
                return F.struct(counts.alias("counts"), total.alias("sum"), F.when(at >= window - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

            leaving = F.when(at >= window, F.get(codes, at - window)).otherwise(F.lit(-1))
            return _let(F.array(F.get(codes, at), leaving), moved)

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: F.lit(math.log2(window)) - s["least"] / window)

    # The characters are taken apart once: looking one up in a string means walking there from its start.
    characters = F.slice(F.split(value, ""), F.lit(1), F.length(value))
    return _let(F.transform(characters, lambda c: F.ascii(c) - _LOW), entropy)


def find_secrets(docs: DataFrame, text_column: str = "text", into: str = "secrets", window: int = 20, classes: tuple = CLASSES, allowed: tuple = ALLOWED) -> DataFrame:
    """``docs`` with an array ``into`` of (start, rank, kind, end) for each text, by start, then kind.

    Kinds: ``assign`` (a password or token given a value of 6 or more
    characters), ``access`` (a cloud access key id), ``hex`` (24 or more hex
    digits), ``entropy`` (a word with a digit that has a random-looking window
    and touches no other find). Offsets count characters from 0, ends are
    exclusive. NULL and empty texts have none; a column of ``docs`` called
    ``into`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    span = lambda kind, rank: lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end"))

    def random_looking(value: Column) -> Column:
        least = F.lit(99.0)
        for pattern, bits in reversed(classes):
            least = F.when(F.rlike(value, F.lit(pattern)), F.lit(bits)).otherwise(least)
        known = F.lit(False)
        for pattern in allowed:
            known = known | F.rlike(value, F.lit(pattern))
        return F.when((F.length(value) < window) | known, F.lit(False)).otherwise(_most_entropy(value, window) >= least)

    def any_random(m: Column) -> Column:
        """Whether the candidate looks random, or what stands between its = and / signs, such as a value after its name."""
        return F.exists(F.array_distinct(F.concat(F.array(m["value"]), F.split(m["value"], "[=/]"))), random_looking)

    base = F.concat(
        F.transform(F.filter(_matches(text, _ASSIGN, 2), lambda m: F.length(m["value"]) >= 6), span("assign", 0)),
        F.transform(_matches(text, _ACCESS), span("access", 1)),
        F.transform(_matches(text, _HEX), span("hex", 2)),
    )
    long_words = rf"(?=[A-Za-z0-9+/_=-]{{{window}}}){_CANDIDATE}"
    extra = F.transform(F.filter(_matches(text, long_words), any_random), span("entropy", 3))
    both = _let(F.struct(base.alias("base"), extra.alias("extra")), lambda s: F.concat(s["base"], F.filter(s["extra"], lambda e: ~F.exists(s["base"], lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"])))))
    return docs.withColumn(into, F.array_sort(both))
