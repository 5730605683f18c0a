"""Results that must not depend on the order in which records arrive, and tables updated in part."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from parley.functions.messages import decoded_columns, number_field, with_fields
from parley.operators import chats as chat_ops
from parley.operators import language as lang_ops
from parley.operators.messages import dedupe_retries, lower_medians
from parley.plans import streams
from parley.plans.chats import apply_updates, erase_senders, message_table
from parley.plans.common import saved_classifier
from parley.plans.language import shipped_weights
from parley.sources import buckets
from parley.sources.buckets import BucketTable
from parley.sources.tables import CHAT_UPDATES, TOPIC_RECORDS
from parley.sources.topic import TopicSource


def arrivals(spark, folder, records, seed):
    """Write records in three files, in random order, as a stream would bring them."""
    random.Random(seed).shuffle(records)
    for part in (records[::3], records[1::3], records[2::3]):
        spark.createDataFrame(part, TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(folder)
    return TopicSource(path=folder, options={"maxFilesPerTrigger": "1"})


@pytest.mark.parametrize("seed", range(2))
def test_retries_in_any_order_give_the_batch_result(spark, tmp_path, seed):
    import datetime as dt

    start = dt.datetime(2025, 1, 1)
    rows = [
        (None if i % 7 == 0 else f"k{i % 5}".encode(), f"v{i}".encode(), "t", i % 2, i, start + dt.timedelta(seconds=i % 4), 0)
        for i in range(40)
    ]
    source = arrivals(spark, f"{tmp_path}/topic", rows, seed)
    streamed = streams.dedupe_retries_stream(spark, source, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    batch = dedupe_retries(spark.createDataFrame(rows, TOPIC_RECORDS))
    assert streamed.columns == batch.columns
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_conversations_do_not_depend_on_arrival(spark, small_dir, tmp_path):
    # Made-up dates of two chats: pauses of exactly 1,800 seconds and of one more; 2 and 3 share a second.
    dates = [(1, 100), (1, 1900), (1, 3701), (1, 3701), (2, 50), (1, 5000), (None, 7)]
    rows = [
        (None, json.dumps({"message": None if i == 4 else "a", "date": d, "chat_id": c}).encode(), "t", 0, i, None, 0)
        for i, (c, d) in enumerate(dates)
    ]
    source = arrivals(spark, f"{tmp_path}/topic", rows, 1)
    classifier = saved_classifier(spark, small_dir)
    found = streams.run_conversations(spark, source, classifier, f"{tmp_path}/out", f"{tmp_path}/checkpoint").collect()
    assert {tuple(r)[:5] for r in found} == {(1, 100, 1900, 2, 2), (1, 3701, 5000, 3, 3), (2, 50, 50, 1, 0)}


def test_numbers_come_back_as_written(spark):
    # Deliberately odd JSON, made up for this test.
    values = {
        '{"date":1.50,"chat_id":1e3}': ("1.50", "1e3", None, 1000),
        '{"date":-0.0,"chat_id":-100123,"x":{"date":7}}': ("-0.0", "-100123", 0, -100123),
        '{"date":{"a":[1.0, "2"]},"chat_id":"5, 6"}': ('{"a":[1.0,"2"]}', "5, 6", None, None),
        '{"date":01}': (None, None, None, None),
        '{"date":12345678901234567890123,"chat_id":1.}': (None, None, None, None),
        '{"date":12345678901234567890123}': ("12345678901234567890123", None, None, None),
        '{"date":5,"chat_id":6}}': (None,) * 4,
        '{"message":"' + "\\\\u0430" * 50_000 + '","date":5}': ("5", None, 5, None),
    }
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    numbers = [number_field("date").alias("d"), number_field("chat_id").alias("c")]
    for r in with_fields(rows).select("value", *decoded_columns(), *numbers).collect():
        assert (r.date, r.chat_id, r.d, r.c) == values[r.value], r.value[:50]


def test_medians_of_ties_and_wide_ranges(spark):
    rng = random.Random(1)
    groups = {
        0: [5] * 999 + [6] * 1000,
        1: [rng.randrange(-(2**62), 2**62) for _ in range(501)],
        2: [3],
        3: [1, 2],
        4: list(range(5000)),
    }
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [(5, None)], "g int, v long")
    assert lower_medians(rows, "g", "v") == {g: sorted(v)[(len(v) - 1) // 2] for g, v in groups.items()}


def test_a_long_english_text_is_english(spark, small_dir):
    text = "The people of this town have been waiting for the weather to change since Sunday morning. "
    rows = spark.createDataFrame([(1, text * (3_000_000 // len(text)))], "id int, text string")
    found = lang_ops.detect(rows, shipped_weights(spark, small_dir), ["id"], "text", max_chars=None)
    assert found.first().lang == "en"


def test_large_profiles_deal_common_grams_over_many_tasks(spark):
    grams = spark.range(20_000).select("id", F.when(F.col("id") % 10 < 8, "e").when(F.col("id") % 10 == 8, F.col("id").cast("string")).alias("gram"))
    weights = spark.range(0, 20_000, 2).select(F.col("id").cast("string").alias("gram"), F.col("id").alias("w")).union(spark.createDataFrame([("e", 7)], "gram string, w long"))
    spread = lang_ops.join_weights(grams, ["id"], weights, max_rows=0)
    small = lang_ops.join_weights(grams, ["id"], weights)
    assert sorted(map(str, spread.select("id", "gram", "w").collect())) == sorted(map(str, small.select("id", "gram", "w").collect()))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        sizes = [r["count"] for r in lang_ops.join_weights(grams, ["id"], weights, max_rows=0).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(sizes) >= 6 and max(sizes) < 3 * sorted(sizes)[len(sizes) // 2]


def update(update_id, message_id, text, sender=2, edited=False):
    # Made-up messages of one chat.
    message = {"message_id": message_id, "date": update_id, "text": text, "chat": {"id": 1}, "from": {"id": sender}}
    return (update_id, None, message) if edited else (update_id, message, None)


def test_a_small_batch_rewrites_only_its_buckets(spark):
    name = "current_messages_test"
    table = message_table(spark, name)
    first = spark.createDataFrame([update(i, i, "old") for i in range(300)], CHAT_UPDATES)
    table.write(chat_ops.current_versions(chat_ops.message_versions(first)))
    before = table.folders()
    late = spark.createDataFrame([update(400, 7, "new", edited=True), update(-1, 8, "older"), update(401, 1000, "more")], CHAT_UPDATES)
    rows = {r.message_id: r.text for r in apply_updates(spark, late, name).collect()}
    assert rows == {**dict.fromkeys(range(300), "old"), 7: "new", 1000: "more"}
    after = table.folders()
    assert 1 <= sum(before.get(b) != folder for b, folder in after.items()) <= 3
    assert apply_updates(spark, late.filter("false"), name).count() == 301 and table.folders() == after


def test_buckets_grow_in_number_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 10)
    table = BucketTable(spark, "growing_test", ["id"])
    table.write(spark.range(1000))
    assert table.number() == 100 and len(table.folders()) > 64
    again = BucketTable(spark, "growing_test", ["id"])  # as another run would open it
    assert again.delete(spark.range(10)).count() == 990
    assert again.upsert(spark.range(5), lambda rows: rows.distinct()).count() == 995


def test_erasing_senders_twice_deletes_once(spark):
    updates = spark.createDataFrame(
        [update(1, 1, "a", 10), update(1, 1, "a", 10), update(2, 1, "b", 10, True), update(3, 2, "c", 11), update(4, 3, None, None)], CHAT_UPDATES
    )
    from parley.operators.messages import updates_to_records

    stores = [BucketTable(spark, f"erase_{n}", keys, 4) for n, keys in (("h", ["update_id"]), ("t", ["key"]), ("m", ["chat_id", "message_id"]))]
    contents = updates, updates_to_records(updates), chat_ops.current_versions(chat_ops.message_versions(updates))
    for store, rows in zip(stores, contents):
        store.write(rows)
    senders = spark.createDataFrame([(10,), (12,)], "sender_id long")
    assert set(map(tuple, erase_senders(senders, *stores).collect())) == {(10, 3, 2, 1), (12, 0, 0, 0)}
    assert [store.read().count() for store in stores] == [2, 2, 2]
    assert set(map(tuple, erase_senders(senders, *stores).collect())) == {(10, 0, 0, 0), (12, 0, 0, 0)}
