"""Column functions: hashes, HMAC, AES-GCM round trips, key decoding and synthetic shapes."""

from __future__ import annotations

import base64
import hashlib
import hmac
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privara.functions import crypto, hashing, synthetic

KNOWN = {
    "a@example.com": "08168cd80dfd534ab0f10af10f1303fe00af2d43ab5c1432360d137f8197e17a",
    "Çağrı": "f54cea2edcd24fcc382b7110b32df311c55f58e6c6627f7f09ff5621aaf4fdcb",
    "": "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
}


def _strings(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_sha256_known_answers(spark):
    df = _strings(spark, [*KNOWN, None, "A@example.com"])
    got = {r["v"]: r["h"] for r in df.select("v", hashing.sha256_hex("v").alias("h")).collect()}
    for k, v in KNOWN.items():
        assert got[k] == v
    assert got[None] is None
    assert got["A@example.com"] != got["a@example.com"]


@pytest.mark.parametrize("secret", ["s", "a much longer secret " * 8, "çok gizli"])
def test_hmac_matches_python(spark, secret):
    values = ["a@example.com", "", "Çağrı Öztürk", " padded "]
    df = _strings(spark, values + [None])
    got = {r["v"]: r["h"] for r in df.select("v", hashing.hmac_sha256_hex("v", secret).alias("h")).collect()}
    for v in values:
        assert got[v] == hmac.new(secret.encode(), v.encode(), hashlib.sha256).hexdigest()
    assert got[None] is None


def test_hmac_needs_secret():
    with pytest.raises(ValueError):
        hashing.hmac_sha256_hex(F.col("v"), "")


def _keyed(spark, rows):
    schema = T.StructType([T.StructField("v", T.StringType()), T.StructField("k", T.BinaryType())])
    return spark.createDataFrame(rows, schema)


def test_encrypt_round_trip_randomized_and_null(spark):
    # Made-up key for the test.
    key = bytes(range(32))
    df = _keyed(spark, [("same", key), ("same", key), ("", key), ("Çağrı Öztürk 😀", key), (None, key)])
    enc = df.select("v", "k", crypto.encrypt("v", "k").alias("c"))
    rows = enc.select("v", "c", crypto.decrypt("c", "k").alias("back")).collect()
    for r in rows:
        assert r["back"] == r["v"]
        if r["v"] is None:
            assert r["c"] is None
        else:
            assert len(r["c"]) == len(r["v"].encode()) + crypto.GCM_OVERHEAD_BYTES
    same = [bytes(r["c"]) for r in rows if r["v"] == "same"]
    assert same[0] != same[1]


def test_wrong_key_or_altered_ciphertext_fails(spark):
    # Made-up keys and a deliberately altered ciphertext, for the test.
    key, other = bytes(32), bytes([1] * 32)
    enc = _keyed(spark, [("secret value", key)]).select(crypto.encrypt("v", "k").alias("c")).collect()[0]["c"]
    schema = T.StructType([T.StructField("c", T.BinaryType()), T.StructField("k", T.BinaryType())])
    with pytest.raises(Exception):
        spark.createDataFrame([(enc, other)], schema).select(crypto.decrypt("c", "k")).collect()
    altered = bytearray(enc)
    altered[-1] ^= 1
    with pytest.raises(Exception):
        spark.createDataFrame([(bytes(altered), key)], schema).select(crypto.decrypt("c", "k")).collect()


def test_key_normalization(spark):
    # Made-up stored keys for the test: raw, legacy text, and three malformed ones.
    raw = bytes(range(32))
    text = base64.urlsafe_b64encode(bytes(range(100, 132)))
    rows = [(1, raw), (2, text), (3, b"x" * 16), (4, b"!" * 44), (5, b"y" * 33)]
    df = spark.createDataFrame(rows, "ID long, encryption_key binary")
    got = {
        r["ID"]: (r["n"], r["len"], r["legacy"])
        for r in df.select(
            "ID",
            crypto.normalized_key("encryption_key").alias("n"),
            crypto.key_length_after_decoding("encryption_key").alias("len"),
            crypto.is_legacy_text_key("encryption_key").alias("legacy"),
        ).collect()
    }
    assert bytes(got[1][0]) == raw and got[1][1] == 32 and not got[1][2]
    assert bytes(got[2][0]) == bytes(range(100, 132)) and got[2][1] == 32 and got[2][2]
    assert got[3] == (None, 16, False)
    assert got[4][0] is None and got[4][1] == 44
    assert got[5][0] is None and got[5][1] == 33


def test_generated_keys_are_random_and_distinct(spark):
    df = spark.range(2000).select(crypto.new_key(F.col("id")).alias("a"), crypto.new_key(F.col("id")).alias("b"))
    rows = df.collect()
    keys = [bytes(r["a"]) for r in rows] + [bytes(r["b"]) for r in rows]
    assert all(len(k) == 32 for k in keys)
    assert len(set(keys)) == len(keys)


def test_sql_functions(spark):
    crypto.register_sql_functions(spark)
    row = spark.sql(
        "SELECT decrypt_val(encrypt_val('hello', k), k) AS back, generate_key(1) AS a, generate_key(1) AS b "
        "FROM (SELECT unhex(repeat('ab', 32)) AS k)"
    ).collect()[0]
    assert row["back"] == "hello" and row["a"] != row["b"] and len(row["a"]) == 32


SHAPES = {
    "name": re.compile(r"^[A-Z][a-z]+ [A-Z][a-z]+$"),
    "email": re.compile(r"^[a-z]+[0-9]+@example\.(com|org|net)$"),
    "national_id": re.compile(r"^9[0-9]{2}-[0-9]{2}-[0-9]{4}$"),
    "phone": re.compile(r"^[0-9]{3}-555-[0-9]{4}$"),
}


@pytest.mark.parametrize("kind", sorted(SHAPES))
def test_fake_shapes_and_consistency(spark, kind):
    values = ["Ayşe Yılmaz", "ayşe yılmaz", "", " x ", "05321234567", "a@example.com"]
    df = _strings(spark, values * 3 + [None]).repartition(4)
    rows = df.select("v", synthetic.fake(kind, F.col("v"), "s1").alias("f")).collect()
    by_value = {}
    for r in rows:
        if r["v"] is None:
            assert r["f"] is None
            continue
        assert SHAPES[kind].match(r["f"]), r["f"]
        assert by_value.setdefault(r["v"], r["f"]) == r["f"]
    other = {r["v"]: r["f"] for r in _strings(spark, values).select("v", synthetic.fake(kind, F.col("v"), "s2").alias("f")).collect()}
    assert sum(other[v] != by_value[v] for v in values) >= len(values) - 1


def test_kinds_are_independent(spark):
    df = _strings(spark, ["same input"])
    row = df.select(
        synthetic.fake("name", F.col("v"), "s").alias("n"), synthetic.fake("email", F.col("v"), "s").alias("e")
    ).collect()[0]
    d_name = hmac.new(b"s", b"name:same input", hashlib.sha256).hexdigest()
    d_email = hmac.new(b"s", b"email:same input", hashlib.sha256).hexdigest()
    assert d_name != d_email
    i = int(d_name[:15], 16) % len(synthetic.GIVEN_NAMES)
    assert row["n"].split(" ")[0] == synthetic.GIVEN_NAMES[i]
    j = int(d_email[:15], 16) % len(synthetic.EMAIL_WORDS)
    assert row["e"].startswith(synthetic.EMAIL_WORDS[j])


@settings(max_examples=25, deadline=None)
@given(st.text(max_size=40))
def test_any_text_round_trips(spark, text):
    key = bytes(range(32))
    df = _keyed(spark, [(text, key)])
    back = df.select(crypto.decrypt(crypto.encrypt("v", "k"), "k").alias("b")).collect()[0]["b"]
    assert back == text


def test_long_phone_digits_are_not_cut(spark):
    from privara.functions.text import national_phone_digits

    digits = "90" + "5" * 1_100_000
    df = spark.createDataFrame([(digits,)], "p string")
    assert df.select(F.length(national_phone_digits(F.col("p")))).first()[0] == len(digits) - 1
