"""Cleaning, tokenising and hashing of message text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parley.functions.text import join_tokens, token_bucket, tokenize

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a\nb c\n", ["a\nb", "c\n"]),
    ("a\tb", ["a\tb"]),
    ("Це ДОБРЕ", ["це"]),
    ("дуже добре кіно", ["дуже", "", "кіно"]),
    ("Поганий день", ["", "день"]),
    ("непогано", ["не"]),
    ("погана", ["погана"]),
    ("добре", [""]),
    ("погадобрено", [""]),
    ("доПОГАНОбре", ["добре"]),
]

BUCKET_CASES = [
    ("", 1372), ("a", 1170), ("good", 168), ("hello", 1048), ("день", 120), ("це", 1684),
    ("дуже", 632), ("фільм", 964), ("так", 1605), ("привіт!", 1683), ("гарний", 611), ("😀", 1379),
]


def test_tokens_follow_java_split_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "m string")
    got = {r.m: r.t for r in df.select("m", tokenize(F.col("m")).alias("t")).collect()}
    for text, expected in TOKEN_CASES:
        assert got[text] == expected, text


def test_null_text_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "m string")
    assert df.select(tokenize(F.col("m")).alias("t")).first().t is None


@pytest.mark.parametrize("token,bucket", BUCKET_CASES)
def test_bucket_is_signed_murmur3_mod_2000(spark, token, bucket):
    df = spark.createDataFrame([(token,)], "t string")
    assert df.select(token_bucket(F.col("t")).alias("b")).first().b == bucket


def test_join_tokens_rebuilds_clean_text(spark):
    df = spark.createDataFrame([("Дуже  ДОБРЕ кіно ",)], "m string")
    assert df.select(join_tokens(tokenize(F.col("m"))).alias("c")).first().c == "дуже   кіно"
