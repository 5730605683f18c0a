"""The partitioned message log: offsets, replay, publishing and a copy keyed by chat."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from parley.operators.messages import updates_to_records
from parley.plans import topic
from parley.plans.streams import replay
from parley.sources.log import Log, Segment, Written
from parley.sources.tables import TOPIC_RECORDS, read_table
from parley.sources.topic import TopicSource, kafka_start, publish_to_log, read_batch, read_stream, write_log
from parley.streaming.runner import append_files, until_done


def test_records_keep_their_bytes_order_and_partition(spark, small_dir, tmp_path):
    path = f"{tmp_path}/messages"
    records = read_table(spark, small_dir, "topic_records").select("key", "value", "timestamp")
    write_log(records, path, partitions=4)
    write_log(records.limit(5), path, partitions=4)
    found = read_batch(spark, TopicSource(log=path))
    assert found.schema == TOPIC_RECORDS and found.select("topic").distinct().first()[0] == "messages"
    assert found.select("key", "value", "timestamp").exceptAll(records.unionAll(records.limit(5))).count() == 0
    ends = found.groupBy("partition").agg(F.count("*").alias("n"), F.count_distinct("offset").alias("d"), F.max("offset").alias("last"))
    assert all(r.n == r.d == r["last"] + 1 for r in ends.collect()) and found.count() == records.count() + 5
    assert found.filter("key is not null").groupBy("key").agg(F.count_distinct("partition").alias("n")).filter("n > 1").count() == 0
    write_log(records.limit(3), path, partitions=1, replace=True)
    assert sorted(r.offset for r in read_batch(spark, TopicSource(log=path)).collect()) == [0, 1, 2]


def test_replay_and_resumed_streams_read_by_offsets(spark, tmp_path):
    path = f"{tmp_path}/messages"
    rows = spark.range(100).select(F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value"), (F.col("id") % 3).cast("int").alias("partition"))
    write_log(rows, path)
    source, starts = TopicSource(log=path), {0: 30, 2: 5}
    found = replay(spark, source, starts, f"{tmp_path}/replay/out", f"{tmp_path}/replay/checkpoint")
    every = read_batch(spark, source).collect()
    wanted = {(r.partition, r.offset, r.value.decode()) for r in every if r.offset >= starts.get(r.partition, 0)}
    assert set(map(tuple, found.collect())) == wanted and found.count() == len(wanted) == 4 + 33 + 28

    def resume():
        until_done(append_files(read_stream(spark, source), f"{tmp_path}/all", f"{tmp_path}/checkpoint"))
        return spark.read.parquet(f"{tmp_path}/all").count()

    assert resume() == 100
    write_log(rows.limit(7), path)
    assert resume() == 107 and resume() == 107


def test_published_updates_arrive_once(spark, small_dir, tmp_path):
    updates = read_table(spark, small_dir, "chat_updates")
    for part in range(2):
        updates.filter(F.col("update_id") % 2 == part).write.mode("append").parquet(f"{tmp_path}/updates")
        stream = updates_to_records(spark.readStream.schema(updates.schema).parquet(f"{tmp_path}/updates"))
        until_done(publish_to_log(stream, f"{tmp_path}/log", f"{tmp_path}/checkpoint"))
    found = read_batch(spark, TopicSource(log=f"{tmp_path}/log")).select(F.col("key").cast("string"), F.col("value").cast("string"))
    wanted = updates_to_records(updates)
    assert found.exceptAll(wanted).count() == 0 and wanted.exceptAll(found).count() == 0


def test_a_repeated_batch_is_committed_once(tmp_path):
    log = Log(str(tmp_path))
    written = [None, Written(1, [Segment(0, "b", 2)]), Written(0, [Segment(0, "a", 3)])]
    for batch in (0, 0, 1):
        log.commit(written, writer="w", batch=batch)
    assert log.ends() == {"0": 10}
    assert sorted((s.file, s.start, s.end) for s in log.between({"0": 1}, {"0": 6})) == [("a", 1, 3), ("a", 5, 6), ("b", 3, 5)]


def test_kafka_replay_starts_at_the_given_offsets():
    source = TopicSource(servers="broker:9092", topic="messages", partitions=3)
    assert json.loads(kafka_start(source, {1: 7})) == {"messages": {"0": -2, "1": 7, "2": -2}}
    assert kafka_start(source, {}) == kafka_start(TopicSource(servers="b", topic="t"), {1: 7}) == "earliest"


def test_chats_stay_together_in_order_of_arrival(spark, small_dir, tmp_path):
    records = read_table(spark, small_dir, "topic_records")
    for _ in range(2):  # a rerun replaces the copy
        found = topic.rekey_by_chat(records, f"{tmp_path}/by_chat").collect()
    decoded = topic.decode_topic_records(spark, small_dir).select("partition", "offset", "chat_id")
    arrived = records.join(decoded, ["partition", "offset"]).orderBy("timestamp", "partition", "offset").collect()
    assert len(found) == len(arrived) == len({(r.partition, r.offset) for r in found})
    by_chat: dict = {}
    for r in arrived:
        by_chat.setdefault(r.chat_id, []).append(r.value)
    for chat, values in by_chat.items():
        own = sorted((r for r in found if r.key == chat), key=lambda r: (r.partition, r.offset))
        if chat is None:
            assert sorted(map(repr, values)) == sorted(repr(r.value) for r in own) and {r.position for r in own} == {None}
        else:
            assert len({r.partition for r in own}) == 1
            assert [r.value for r in own] == values and [r.position for r in own] == list(range(1, len(own) + 1))


def test_positions_go_on_over_stretches_of_offsets(spark):
    rows = spark.range(50).select((F.col("id") * 3).alias("offset"), F.when(F.col("id") % 5 < 4, "a").otherwise("b").alias("key"))
    found = topic.with_positions(rows, stretch=20).orderBy("offset").collect()
    for key in "ab":
        own = [r.position for r in found if r.key == key]
        assert own == list(range(1, len(own) + 1))
