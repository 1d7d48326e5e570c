"""Mask a subject's own emails and phone numbers in free-text notes.

Each subject's identifiers are gathered once (distinct, so a subject with many
rows costs nothing extra) and attached to its notes with one join; adaptive
execution splits a subject that owns a large share of the notes. The
replacement itself is Java regex work inside Spark: one alternation per
subject, longest identifier first, scanned left to right, with emails matched
case-insensitively. Matches and the text between them are taken with the same
pattern (``regexp_extract_all`` and ``split``), so each match can be tagged as
``[email]`` or ``[phone]`` and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privara.functions.text import national_phone_digits, regex_literal

MIN_PHONE_DIGITS = 7


def subject_identifiers(people: DataFrame, subject: str = "ID", email: str = "EMAIL", phone: str = "TELNR") -> DataFrame:
    """Distinct (subject, identifier) pairs: trimmed emails with ``@`` and phone digit strings.

    A phone of at least seven digits is included as is and, when it starts
    with 0, also without that 0.
    """
    base = people.where(F.col(subject).isNotNull()).select(F.col(subject).alias("ID"), email, phone)
    emails = base.select("ID", F.trim(F.col(email)).alias("ident")).where(F.col("ident").contains("@"))
    digits = base.select("ID", national_phone_digits(F.col(phone)).alias("p")).where(
        F.length("p") >= MIN_PHONE_DIGITS
    )
    phones = digits.select("ID", F.col("p").alias("ident"))
    short = digits.where(F.col("p").startswith("0")).select("ID", F.substr(F.col("p"), F.lit(2)).alias("ident"))
    return emails.unionByName(phones).unionByName(short).where(F.col("ident") != "").distinct()


def identifier_patterns(idents: DataFrame) -> DataFrame:
    """One row per subject: ``ID`` and ``pattern``, the longest-first, case-insensitive alternation."""
    grouped = idents.groupBy("ID").agg(
        F.sort_array(F.collect_list(F.struct((-F.length("ident")).alias("neg_len"), F.col("ident"))), True).alias("ids")
    )
    alternatives = F.transform(F.col("ids"), lambda s: regex_literal(s["ident"]))
    return grouped.select("ID", F.concat(F.lit("(?iu)"), F.array_join(alternatives, "|")).alias("pattern"))


def mask_notes(events: DataFrame, people: DataFrame, note: str = "note", subject: str = "ID") -> DataFrame:
    """``event_id``, ``ID``, masked ``note`` and ``n_masked`` for every event with a note."""
    patterns = identifier_patterns(subject_identifiers(people, subject))
    notes = events.where(F.col(note).isNotNull()).select("event_id", F.col(subject).alias("ID"), F.col(note).alias("note"))
    joined = notes.join(patterns, "ID", "left")
    # Every identifier has an @ or at least six digits in a row; other notes skip the search for the subject's own.
    may_match = F.col("note").contains("@") | F.col("note").rlike("[0-9]{6}")
    pat = F.when(may_match, F.col("pattern"))
    matches = F.regexp_extract_all(F.col("note"), pat, 0)
    pieces = F.split(F.col("note"), pat, -1)
    tagged = F.zip_with(
        matches,
        F.slice(pieces, 2, F.size(pieces)),
        lambda m, rest: F.concat(F.when(m.contains("@"), F.lit("[email]")).otherwise(F.lit("[phone]")), rest),
    )
    masked = F.concat(F.element_at(pieces, 1), F.array_join(tagged, ""))
    return joined.select(
        "event_id",
        "ID",
        F.when(pat.isNull(), F.col("note")).otherwise(masked).alias("note"),
        F.when(pat.isNull(), F.lit(0)).otherwise(F.size(matches)).cast("int").alias("n_masked"),
    )
