"""Properties of jobs whose exact rows are open, checked on the stored tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parley.functions.messages import decoded_columns, with_fields
from parley.plans import chats
from parley.sources.tables import read_table

SCALES = ["mid_dir", "odd_dir"]


@pytest.fixture(params=SCALES)
def tables(request):
    return request.getfixturevalue(request.param)


def test_sender_estimates_are_close(spark, tables):
    est = {r.chat_id: (r.senders_estimate, r.n_messages) for r in chats.approx_distinct_senders_per_chat(spark, tables).collect()}
    updates = read_table(spark, tables, "chat_updates").filter(F.col("message").isNotNull())
    exact = updates.groupBy(F.col("message.chat.id").alias("chat_id")).agg(
        F.count_distinct("message.from.id").alias("senders"), F.count(F.lit(1)).alias("rows")
    )
    for r in exact.collect():
        estimate, rows = est[r.chat_id]
        assert rows == r.rows
        if r.senders == 0:
            assert estimate == 0
        else:
            assert abs(estimate - r.senders) <= 0.15 * r.senders


def test_length_quantiles_are_near_their_exact_ranks(spark, tables):
    got = {r.chat_type: r for r in chats.message_length_quantiles(spark, tables).collect()}
    rows = (
        read_table(spark, tables, "chat_updates")
        .filter(F.col("message.text").isNotNull())
        .dropDuplicates(["update_id"])
        .select(F.col("message.chat.type").alias("t"), F.char_length("message.text").alias("n"))
        .collect()
    )
    lengths = defaultdict(list)
    for r in rows:
        lengths[r.t].append(r.n)
    for chat_type, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[chat_type].n_messages == n
        for q, v in ((0.5, got[chat_type].p50), (0.9, got[chat_type].p90), (0.99, got[chat_type].p99)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_encoded_values_decode_to_the_flattened_fields(spark, tables):
    flat = chats.flatten_chat_updates(spark, tables)
    encoded = chats.encode_message_records(spark, tables)
    decoded = with_fields(encoded).select("update_id", *decoded_columns())
    want = flat.select(
        "update_id", "text", "user_full_name", "from_username", F.col("date").cast("string").alias("date"),
        "chat_title", "chat_name", F.col("chat_id").cast("string").alias("chat_id"),
    )
    assert decoded.exceptAll(want).count() == 0 and want.exceptAll(decoded).count() == 0


def test_published_keys_follow_update_ids(spark, tables):
    published = chats.publish_chat_updates(spark, tables)
    updates = read_table(spark, tables, "chat_updates").filter(F.col("message").isNotNull())
    assert published.count() == updates.count()
    assert published.filter(F.col("key").isNull()).count() == 0
    distinct_keys = published.select("key").distinct().count()
    assert distinct_keys == updates.select("update_id").distinct().count()
