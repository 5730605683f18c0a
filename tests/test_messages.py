"""Shaping chat updates into records, and decoding and validating records."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from parley.functions.messages import decoded_columns, text_field, with_fields
from parley.operators import messages as msg_ops
from parley.operators.chats import approx_senders
from parley.sources.tables import CHAT_UPDATES, TOPIC_RECORDS


def update(update_id, text, first, last, username, title, chat_name, chat_id=5, date=1704067200):
    sender = (77, False, first, last, username, None)
    chat = (chat_id, "group", title, chat_name, "chat_user")
    return (update_id, (update_id * 10, date, text, sender, chat), None)


def test_flatten_fills_title_and_chat_name(spark):
    # Made-up chat updates: full names, missing surname, empty titles, no text, no message.
    rows = [
        update(1, "hi", "Ann", "Lee", "ann", "Team", "team"),
        update(2, "hi", "Ann", "Lee", "ann", None, ""),
        update(3, "hi", "Ann", None, "ann", "", None),
        update(4, None, None, None, None, None, None),
        (5, None, update(5, "edit", "Bo", None, "bo", "T", "t")[1]),
    ]
    flat = {r.update_id: r for r in msg_ops.flatten_updates(spark.createDataFrame(rows, CHAT_UPDATES)).collect()}
    assert set(flat) == {1, 2, 3, 4}
    assert (flat[1].user_full_name, flat[1].chat_title, flat[1].chat_name) == ("Ann Lee", "Team", "team")
    assert (flat[2].chat_title, flat[2].chat_name) == ("Ann Lee", "ann")
    assert (flat[3].user_full_name, flat[3].chat_title, flat[3].chat_name) == ("Ann", "Ann", "ann")
    assert (flat[4].user_full_name, flat[4].chat_title, flat[4].chat_name) == ("", "", None)


def test_encode_then_decode_round_trips(spark):
    rows = [
        update(1, 'він сказав "так"\nі пішов 😀', "Ann", "Lee", "ann", "Team", None, chat_id=-1001873264519),
        update(2, None, "Ann", None, None, None, None),
    ]
    updates = spark.createDataFrame(rows, CHAT_UPDATES)
    flat = msg_ops.flatten_updates(updates)
    encoded = msg_ops.encode_messages(flat)
    values = {r.update_id: r.value for r in encoded.collect()}
    first = json.loads(values[1])
    assert list(first) == ["message", "user_full_name", "from_username", "date", "chat_title", "chat_name", "chat_id"]
    assert first["chat_id"] == -1001873264519 and first["date"] == 1704067200
    second = json.loads(values[2])
    assert list(second) == ["user_full_name", "date", "chat_title", "chat_id"]
    decoded = with_fields(encoded).select("update_id", *decoded_columns()).collect()
    back = {r.update_id: r for r in decoded}
    assert back[1].text == 'він сказав "так"\nі пішов 😀'
    assert back[1].chat_id == "-1001873264519" and back[1].date == "1704067200"
    assert back[2].text is None and back[2].from_username is None


def records(spark, values):
    rows = [
        (None if k is None else k.encode(), None if v is None else v.encode(), "messages", 0, i, None, 0)
        for i, (k, v) in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORDS).withColumn("timestamp", F.timestamp_seconds(F.col("offset")))


def test_bad_records_get_a_reason(spark):
    # Made-up record values, from good to broken.
    values = [
        ("k0", '{"message":"hi","date":1}'),
        ("k1", None),
        ("k2", ""),
        ("k3", '{"message":"a"'),
        ("k4", "plain words"),
        ("k5", '[{"message":"a"}]'),
        ("k6", '"text"'),
        ("k7", '{"date":1}'),
        ("k8", '{"message":null}'),
        ("k9", '{"message":{"a":1},"x":2}'),
    ]
    reasons = {r.offset: r.reason for r in msg_ops.quarantined(msg_ops.with_bad_reason(records(spark, values))).collect()}
    assert reasons == {1: "null", 2: "empty", 3: "not_json", 4: "not_json", 5: "not_object", 6: "not_object",
                       7: "no_message", 8: "no_message"}


def test_decode_keeps_nested_values_as_json_text(spark):
    values = [("k", '{"message":{"text":"a 🙂"},"date":1765294957,"chat_id":-1002000000098,"extra":1}'),
              ("k", "[1]"), ("k", None)]
    rows = msg_ops.decode_records(records(spark, values)).orderBy("offset").collect()
    assert rows[0].text == '{"text":"a 🙂"}' and rows[0].date == "1765294957" and rows[0].chat_id == "-1002000000098"
    assert all(getattr(rows[i], f) is None for i in (1, 2) for f in ("text", "date", "chat_id"))


def test_retries_keep_the_earliest_copy(spark):
    values = [("a", "1"), ("b", "2"), ("a", "1"), (None, "x"), (None, "x")]
    kept = msg_ops.dedupe_retries(records(spark, values)).orderBy("offset").collect()
    assert [(r.offset, r.key_text) for r in kept] == [(0, "a"), (1, "b"), (3, None), (4, None)]


def test_record_keys_are_stable_and_distinct(spark):
    updates = spark.createDataFrame([update(i, "t", "A", None, "a", "T", None) for i in (1, 2, 1)], CHAT_UPDATES)
    keys = [r.key for r in msg_ops.updates_to_records(updates).collect()]
    assert keys[0] == keys[2] != keys[1]
    assert all(len(k) == 36 for k in keys)


def test_hot_retried_key_keeps_its_earliest_copy(spark):
    # Made-up topic where one key is retried a thousand times.
    values = [("hot", "v")] * 1000 + [("cold", "w")]
    recs = records(spark, values).withColumn("timestamp", F.timestamp_seconds(F.lit(5000) - F.col("offset")))
    kept = msg_ops.dedupe_retries(recs.repartition(8)).collect()
    by_key = {r.key_text: r.offset for r in kept}
    assert by_key == {"hot": 999, "cold": 1000}


def test_decoding_and_quarantine_agree_on_what_is_json(spark):
    values = {  # deliberately corrupted values, made up for this test
        "{'message':'a'}": "not_json",
        '{"message":"a"} xyz': "not_json",
        '{"message":"a"},{"message":"b"}': "not_json",
        '{"message":"a"': "not_json",
        '["a"]': "not_object",
        '{"message":"a"}': None,
    }
    records = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    for row in with_fields(msg_ops.with_bad_reason(records)).select("value", "reason", text_field("message").alias("text")).collect():
        assert row["reason"] == values[bytes(row["value"]).decode()]
        assert row["text"] == ("a" if row["reason"] is None else None)


def test_sender_estimates_of_many_small_chats(spark):
    rows = spark.range(60_000).selectExpr(
        "id as update_id",
        "named_struct('chat', named_struct('id', id div 6), 'from', named_struct('id', if(id < 6, null, id % (2 + id div 6 % 5)))) as message",
    )
    estimates = {r["chat_id"]: r["senders_estimate"] for r in approx_senders(rows).collect()}
    assert estimates[0] == 0
    assert all(estimates[chat] == min(6, 2 + chat % 5) for chat in range(1, 10_000))
