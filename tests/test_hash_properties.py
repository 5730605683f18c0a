"""Properties of the feature hash and term counts on generated text."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parley.functions.text import token_bucket, tokenize
from parley.operators.features import featurize
from parley.plans import sql_parts

TOKENS = st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None)
@given(TOKENS)
def test_spark_and_sql_buckets_agree(spark, tokens):
    got = {
        r.t: r.b
        for r in spark.createDataFrame([(t,) for t in tokens], "t string")
        .select("t", token_bucket(F.col("t")).alias("b"))
        .collect()
    }
    con = duckdb.connect()
    con.execute("CREATE TABLE tk (token VARCHAR)")
    con.executemany("INSERT INTO tk VALUES (?)", [(t,) for t in tokens])
    rows = con.sql(f"WITH {sql_parts.bucket_ctes('tk')} SELECT token, bucket FROM token_bucket").fetchall()
    assert {t: b for t, b in rows} == got


MESSAGES = st.lists(st.text(alphabet=" абвгдеїДОБРЕпогано\nab!", min_size=0, max_size=60), min_size=1, max_size=20)


@settings(max_examples=5, deadline=None)
@given(MESSAGES)
def test_term_counts_sum_to_token_counts(spark, messages):
    df = spark.createDataFrame(list(enumerate(messages)), "id long, message string")
    rows = featurize(df).select("id", "values", F.size(tokenize(F.col("message"))).alias("n")).collect()
    for r in rows:
        assert sum(r["values"]) == r.n
