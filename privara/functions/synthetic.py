"""Consistent synthetic stand-ins for names, emails, national IDs and phones.

Each fake is a pure function of (kind, exact value, secret): the digest
``d = HMAC-SHA256(secret, kind + ":" + value)`` is sliced into four 60-bit
integers that pick words and digits. Equal inputs therefore get equal fakes
in every row, file, partition and run, different kinds are unrelated, and a
new secret unlinks everything. Nothing is stored and nothing is shuffled: a
fake is a projection. The mapping is not one-to-one, so fakes are not join
keys.

Shapes:
  name         "Given Family", two capitalized words from the lists below
  email        lower-case word + 4 digits + "@" + example.com/.org/.net
  national_id  9dd-dd-dddd (area numbers 9xx are never issued)
  phone        ddd-555-dddd
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from privara.functions.hashing import digest_slice, hmac_sha256_hex

# Invented given names used for fake names.
GIVEN_NAMES = [
    "Alvane", "Bexor", "Carilo", "Dovena", "Elmira", "Faxil", "Gorena", "Havik",
    "Ilsabe", "Jorvan", "Kelida", "Lurano", "Mavise", "Nestor", "Orlena", "Pavik",
    "Quilla", "Rodane", "Selvie", "Tarvo", "Ulmina", "Vastor", "Wenila", "Xandro",
    "Yselde", "Zorvan", "Amerin", "Belvo", "Cendra", "Darvik", "Evanor", "Filsa",
    "Garon", "Helvia", "Irvano", "Jessil", "Korina", "Lemvar", "Mirelo", "Nadia",
    "Osvaldo", "Perla", "Ravenna", "Solvin", "Tessaly", "Umbro", "Velina", "Worven",
]

# Invented family names used for fake names.
FAMILY_NAMES = [
    "Ardelmoor", "Brennvik", "Castrelle", "Dunmarrow", "Eskelund", "Fennimore",
    "Galtravin", "Holloway", "Isenbrook", "Jastrow", "Kelvanto", "Lorrimer",
    "Marvendel", "Norcastle", "Oakhollow", "Pendravin", "Quarrington", "Rostvale",
    "Selbourne", "Thornquist", "Ulverdal", "Varnholt", "Westerlin", "Yarborough",
    "Zellmont", "Ashcombe", "Brightwater", "Coldharbor", "Drummelin", "Elverton",
    "Farrowdale", "Greymantle", "Hartwick", "Ironside", "Juniperhill", "Kestrelton",
]

# Invented lower-case words used as the local part of fake emails.
EMAIL_WORDS = [
    "amber", "birch", "cobalt", "delta", "ember", "fjord", "grove", "harbor",
    "indigo", "juniper", "kelp", "lumen", "maple", "nimbus", "onyx", "pebble",
    "quartz", "raven", "sable", "tundra", "umber", "vesper", "willow", "xenon",
    "yarrow", "zephyr",
]

# Reserved documentation domains (RFC 2606); mail to them is never delivered.
EMAIL_DOMAINS = ["example.com", "example.org", "example.net"]

KINDS = ("name", "email", "national_id", "phone")


def _pick(words: list[str], index: Column) -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.pmod(index, F.lit(len(words))) + 1).cast("int"))


def _digits(index: Column, width: int) -> Column:
    return F.lpad(F.pmod(index, F.lit(10**width)).cast("string"), width, "0")


def _digest(kind: str, value: Column, secret: str) -> Column:
    return hmac_sha256_hex(F.concat(F.lit(kind + ":"), value.cast("string")), secret)


def fake_name(value: Column | str, secret: str) -> Column:
    """Consistent fake "Given Family" name for ``value``; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    d = _digest("name", v, secret)
    fake = F.concat(_pick(GIVEN_NAMES, digest_slice(d, 0)), F.lit(" "), _pick(FAMILY_NAMES, digest_slice(d, 1)))
    return F.when(v.isNotNull(), fake)


def fake_email(value: Column | str, secret: str) -> Column:
    """Consistent fake address at a reserved example domain; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    d = _digest("email", v, secret)
    fake = F.concat(
        _pick(EMAIL_WORDS, digest_slice(d, 0)),
        _digits(digest_slice(d, 1), 4),
        F.lit("@"),
        _pick(EMAIL_DOMAINS, digest_slice(d, 2)),
    )
    return F.when(v.isNotNull(), fake)


def fake_national_id(value: Column | str, secret: str) -> Column:
    """Consistent fake number shaped 9dd-dd-dddd; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    d = _digest("national_id", v, secret)
    fake = F.concat(
        F.lit("9"), _digits(digest_slice(d, 0), 2), F.lit("-"),
        _digits(digest_slice(d, 1), 2), F.lit("-"), _digits(digest_slice(d, 2), 4),
    )
    return F.when(v.isNotNull(), fake)


def fake_phone(value: Column | str, secret: str) -> Column:
    """Consistent fake number shaped ddd-555-dddd; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    d = _digest("phone", v, secret)
    fake = F.concat(_digits(digest_slice(d, 0), 3), F.lit("-555-"), _digits(digest_slice(d, 1), 4))
    return F.when(v.isNotNull(), fake)


FAKERS = {
    "name": fake_name,
    "email": fake_email,
    "national_id": fake_national_id,
    "phone": fake_phone,
}


def fake(kind: str, value: Column | str, secret: str) -> Column:
    """Fake of the given kind ('name', 'email', 'national_id' or 'phone')."""
    try:
        return FAKERS[kind](value, secret)
    except KeyError:
        raise ValueError(f"unknown synthetic kind {kind!r}; expected one of {KINDS}") from None
