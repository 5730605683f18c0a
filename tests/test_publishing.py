"""Publishing to any sink, lost and edited messages, odd numbers and dates, and very long texts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from parley.functions.messages import message_date, number_field, with_fields
from parley.operators import chats as chat_ops
from parley.operators import language as lang_ops
from parley.operators.messages import updates_to_records
from parley.plans import chats
from parley.plans.common import saved_classifier
from parley.plans.language import shipped_weights
from parley.plans.streams import run_enriched_publishing, run_windowed_sentiment
from parley.sources.tables import CHAT_UPDATES, TOPIC_RECORDS, read_crawl, read_table
from parley.sources.topic import TopicSource, sink_options
from parley.streaming.runner import until_done


def update(update_id, message_id, text, edited=False):
    # Made-up messages of one chat.
    message = {"message_id": message_id, "date": update_id, "text": text, "chat": {"id": 1}, "from": {"id": 2}}
    return (update_id, None, message) if edited else (update_id, message, None)


def test_numbers_sent_as_text_and_impossible_dates_are_no_dates(spark):
    values = ['{"date":5}', '{"date":"5"}', '{"date":1739695215000000}', '{"date":1.5}', "{}", "5", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string").orderBy("i")
    found = with_fields(rows).orderBy("i").select(number_field("date").alias("n"), message_date().alias("d")).collect()
    assert [r.n for r in found] == [5, None, 1739695215000000, None, None, None, None]
    assert [r.d for r in found] == [5] + [None] * 6


def test_enriched_records_reach_a_sink_of_ones_own(spark, small_dir, tmp_path):
    published = []
    source = TopicSource(path=small_dir, file_pattern="topic_records.parquet")
    weights, classifier = shipped_weights(spark, small_dir), saved_classifier(spark, small_dir)

    def sink(batch, batch_id):
        published.extend(batch.collect())

    until_done(run_enriched_publishing(spark, source, sink, f"{tmp_path}/checkpoint", weights, classifier))
    records = read_table(spark, small_dir, "topic_records")
    assert len(published) == records.count()
    values = [json.loads(r.value) for r in published]
    assert {"lang": "unknown"} in values and all("lang" in v for v in values)
    assert {v["sentiment"] for v in values if "text" in v} == {0.0, 1.0}


def test_kafka_writers_share_their_options():
    options = sink_options("broker:9092", "messages")
    assert options["topic"] == "messages" and options["kafka.compression.type"] == "gzip"


def test_lost_messages_are_published_once(spark, tmp_path):
    updates = spark.createDataFrame([update(1, 1, "a"), update(2, 2, "a"), update(2, 2, "a"), update(3, 1, "b", True)], CHAT_UPDATES)
    topic = f"{tmp_path}/topic"
    updates_to_records(updates.filter("update_id = 1")).write.parquet(topic)

    def run():
        published = spark.read.parquet(topic)
        return chats.republish_lost_messages(updates, published, lambda lost, _: lost.write.mode("append").parquet(topic))

    assert [r.update_id for r in run().collect()] == [2]
    assert run().count() == 0


def test_current_messages_do_not_depend_on_arrival(spark):
    rows = [update(1, 1, "a"), update(4, 1, None, True), update(2, 1, "b", True), update(3, 2, "c", True)]
    first, second = (chat_ops.message_versions(spark.createDataFrame(part, CHAT_UPDATES)) for part in (rows[:2], rows[2:]))
    at_once = chat_ops.current_versions(first.union(second))
    stepwise = chat_ops.current_versions(chat_ops.current_versions(second).union(first).union(first))
    assert set(at_once.collect()) == set(stepwise.collect())
    assert {(r.message_id, r.update_id, r.text, r.is_edited) for r in at_once.collect()} == {(1, 4, None, True), (2, 3, "c", True)}


def test_coverage_counts_all_grams_of_a_very_long_text(spark, small_dir):
    weights = shipped_weights(spark, small_dir)
    texts = spark.createDataFrame([(1, "the " * 2000), (2, "the " * 8000), (3, None)], "id int, text string")
    found = {r.id: r for r in lang_ops.detect_with_coverage(texts, weights, ["id"]).collect()}
    assert found[2].n_grams == 4 * found[1].n_grams and found[2].n_matched == 4 * found[1].n_matched
    assert found[2].lang == found[1].lang != "unknown" and found[3].n_grams == 0


def test_malformed_lines_of_a_crawl_are_set_aside(spark, tmp_path):
    lines = ['{"id":1,"message":"","isPositive":true,"more":0}', '{"id":2,"message":"a"', "[]", '{"id":3} x', '{"isPositive":"True"}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{tmp_path}/crawl")
    rows = read_crawl(spark, f"{tmp_path}/crawl", f"{tmp_path}/quarantine").collect()
    assert {(r.id, r.message, r.isPositive) for r in rows} == {(1, "", "true"), (None, None, "True")}
    assert {r.value for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == set(lines[1:4])


def test_finished_hours_and_dropped_records_add_up(spark, small_dir, tmp_path):
    hour, classifier = 3600, saved_classifier(spark, small_dir)
    # Made-up dates: the second batch brings one record for a closed hour, the last hour is still open at the end.
    batches = [10 * hour, 14 * hour], [10 * hour + 1, 14 * hour + 1], [20 * hour, 20 * hour + 5]
    for i, dates in enumerate(batches):
        rows = [(None, json.dumps({"message": "a", "date": d}).encode(), "t", 0, 10 * i + k, None, 0) for k, d in enumerate(dates)]
        spark.createDataFrame(rows, TOPIC_RECORDS).write.mode("append").parquet(f"{tmp_path}/topic")
        hours = run_windowed_sentiment(spark, TopicSource(path=f"{tmp_path}/topic"), classifier, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    counts = {r.window_start.hour: r.n_messages for r in hours.collect()}
    assert counts == {10: 1, 14: 2, 20: 2}
    assert sum(counts.values()) + 1 == sum(map(len, batches))  # one was dropped
