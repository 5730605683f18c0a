"""Atomic table replacement and restartable streams."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from parley.operators import messages as msg_ops
from parley.plans.streams import replay, score_stream
from parley.plans.common import saved_classifier
from parley.sources.sinks import replace_table, table_location
from parley.sources.tables import read_table
from parley.sources.topic import TopicSource
from parley.streaming import runner
from parley.streaming.runner import append_files, per_batch, read_batches, until_done


def test_replace_table_switches_versions_atomically(spark, tmp_path):
    base = str(tmp_path / "tables")
    first = replace_table(spark, spark.range(3), "replace_check", base)
    first_location = table_location(spark, "replace_check")
    second = replace_table(spark, spark.range(5), "replace_check", base)
    assert second.count() == 5
    assert table_location(spark, "replace_check") != first_location
    assert spark.read.parquet(first_location).count() == 3


def split_topic(spark, tables_dir, folder, parts=4):
    """Write the stored topic as several files, so a stream sees several batches."""
    records = read_table(spark, tables_dir, "topic_records")
    records.repartition(parts, "partition").write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_stream_restart_neither_loses_nor_repeats(spark, small_dir, tmp_path):
    all_files = str(tmp_path / "all")
    names = split_topic(spark, small_dir, all_files)
    source_dir = str(tmp_path / "source")
    os.makedirs(source_dir)
    for name in names[:2]:
        shutil.copy(os.path.join(all_files, name), source_dir)
    source = TopicSource(path=source_dir)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    classifier = saved_classifier(spark, small_dir)

    def run():
        stream = spark.readStream.schema(read_table(spark, small_dir, "topic_records").schema).parquet(source_dir)
        until_done(append_files(score_stream(stream, classifier), out, checkpoint))

    run()
    first = spark.read.parquet(out).count()
    for name in names[2:]:
        shutil.copy(os.path.join(all_files, name), source_dir)
    run()
    result = spark.read.parquet(out)
    total = read_table(spark, small_dir, "topic_records").count()
    assert 0 < first < total
    assert result.count() == total
    assert result.select("partition", "offset").distinct().count() == total


def test_per_batch_output_survives_malformed_records(spark, tmp_path):
    rows = [(None, b"{broken", "t", 0, 0), (b"k", b'{"message":"hi"}', "t", 0, 1), (b"k", None, "t", 0, 2)]
    folder = str(tmp_path / "records")
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.current_timestamp()
    ).withColumn("timestampType", F.lit(0)).write.parquet(folder)
    stream = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    out = str(tmp_path / "out")
    until_done(per_batch(stream, msg_ops.decode_records, out, str(tmp_path / "checkpoint")))
    got = {r.offset: r.text for r in read_batches(spark, out).collect()}
    assert got == {0: None, 1: "hi", 2: None}


def test_replay_starts_at_given_offsets(spark, small_dir, tmp_path):
    source = TopicSource(path=small_dir, file_pattern="topic_records.parquet")
    starts = {0: 10, 3: 50}
    out = replay(spark, source, starts, str(tmp_path / "run" / "out"), str(tmp_path / "run" / "checkpoint"))
    records = read_table(spark, small_dir, "topic_records")
    expected = records.filter(
        ~((F.col("partition") == 0) & (F.col("offset") < 10)) & ~((F.col("partition") == 3) & (F.col("offset") < 50))
    )
    assert out.count() == expected.count()
    assert out.filter((F.col("partition") == 0) & (F.col("offset") < 10)).count() == 0


def test_hourly_counts_resume_from_their_state(spark, small_dir, tmp_path):
    from parley.plans.streams import hourly_counts
    from parley.sources.topic import read_stream
    from parley.streaming.runner import latest_rows, updated_state

    all_files = str(tmp_path / "all")
    names = split_topic(spark, small_dir, all_files)
    source_dir = str(tmp_path / "source")
    os.makedirs(source_dir)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run():
        stream = read_stream(spark, TopicSource(path=source_dir))
        until_done(updated_state(hourly_counts(stream), out, checkpoint))

    for name in names[:1]:
        shutil.copy(os.path.join(all_files, name), source_dir)
    run()
    for name in names[1:]:
        shutil.copy(os.path.join(all_files, name), source_dir)
    run()
    resumed = latest_rows(spark, out, ["window_start", "chat_id"]).groupBy("window_start").agg(F.sum("n").alias("n"))
    batch = hourly_counts(read_table(spark, small_dir, "topic_records")).groupBy("window_start").agg(
        F.sum("n").alias("n")
    )
    assert resumed.exceptAll(batch).count() == 0 and batch.exceptAll(resumed).count() == 0


def test_per_batch_enrichment_restart_neither_loses_nor_repeats(spark, small_dir, tmp_path):
    from parley.plans.common import saved_classifier
    from parley.plans.language import shipped_weights
    from parley.plans.streams import run_enrichment

    all_files = str(tmp_path / "all")
    names = split_topic(spark, small_dir, all_files)
    source_dir = str(tmp_path / "source")
    os.makedirs(source_dir)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    weights, classifier = shipped_weights(spark, small_dir), saved_classifier(spark, small_dir)
    for name in names[:2]:
        shutil.copy(os.path.join(all_files, name), source_dir)
    until_done(run_enrichment(spark, TopicSource(path=source_dir), out, checkpoint, weights, classifier))
    first = read_batches(spark, out).count()
    for name in names[2:]:
        shutil.copy(os.path.join(all_files, name), source_dir)
    until_done(run_enrichment(spark, TopicSource(path=source_dir), out, checkpoint, weights, classifier))
    result = read_batches(spark, out)
    total = read_table(spark, small_dir, "topic_records").count()
    assert 0 < first < total and result.count() == total
    assert set(result.columns) == {
        "text", "user_full_name", "from_username", "date", "chat_title", "chat_name", "chat_id", "lang", "sentiment"
    }


def test_streamed_retry_dedupe_equals_the_batch_result(spark, small_dir, tmp_path):
    from parley.operators.messages import dedupe_retries
    from parley.plans.streams import dedupe_retries_stream

    folder = str(tmp_path / "topic")
    records = read_table(spark, small_dir, "topic_records")
    # Append-time order, several files read one per trigger, as a topic is read over time.
    records.repartitionByRange(4, "timestamp").write.parquet(folder)
    source = TopicSource(path=folder, options={"maxFilesPerTrigger": "1"})
    run = str(tmp_path / "run")
    streamed = dedupe_retries_stream(spark, source, f"{run}/out", f"{run}/checkpoint")
    batch = dedupe_retries(records)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_batch_topic_reader_takes_matching_files(spark, small_dir):
    from parley.sources.topic import read_batch

    source = TopicSource(path=small_dir, file_pattern="topic_records.parquet")
    assert read_batch(spark, source).count() == read_table(spark, small_dir, "topic_records").count()


def test_a_replayed_batch_is_read_once(spark, tmp_path):
    from parley.streaming.runner import write_batch

    out = str(tmp_path / "out")
    write_batch(spark.range(3), out, 0)
    write_batch(spark.range(3), out, 0)  # the same batch again, as after a restart
    write_batch(spark.range(3, 5), out, 1)
    assert sorted(r.id for r in read_batches(spark, out).collect()) == [0, 1, 2, 3, 4]


def test_topic_is_named_by_session_settings(spark, tmp_path):
    import pytest

    from parley.sources.topic import MIN_PARTITIONS_CONF, PATH_CONF, SERVERS_CONF, TOPIC_CONF

    try:
        spark.conf.set(SERVERS_CONF, "broker-1:9092")
        spark.conf.set(TOPIC_CONF, "messages")
        spark.conf.set(MIN_PARTITIONS_CONF, "64")
        kafka = TopicSource.from_conf(spark, default_path=str(tmp_path))
        assert kafka.is_kafka and kafka.topic == "messages" and kafka.min_partitions == 64
        spark.conf.unset(SERVERS_CONF)
        spark.conf.unset(TOPIC_CONF)
        spark.conf.set(PATH_CONF, str(tmp_path))
        files = TopicSource.from_conf(spark)
        assert not files.is_kafka and files.path == str(tmp_path)
        spark.conf.unset(PATH_CONF)
        spark.conf.unset(MIN_PARTITIONS_CONF)
        with pytest.raises(ValueError):
            TopicSource.from_conf(spark)
    finally:
        for key in (SERVERS_CONF, TOPIC_CONF, PATH_CONF, MIN_PARTITIONS_CONF):
            spark.conf.unset(key)


def test_replace_table_refuses_odd_names(spark, tmp_path):
    import pytest

    with pytest.raises(ValueError):
        replace_table(spark, spark.range(1), "x; DROP TABLE y", str(tmp_path))


def test_batch_survives_a_crash_while_its_marker_is_written(spark, tmp_path):
    out = str(tmp_path / "out")
    (tmp_path / "out_commits" / "batch_id=0" / "_temporary").mkdir(parents=True)  # all that the crash left of a marker
    rows = spark.range(5)
    runner.write_batch(rows, out, 0)  # the replay
    runner.write_batch(rows, out, 0)  # another replay
    assert sorted(r["id"] for r in runner.read_batches(spark, out).collect()) == [0, 1, 2, 3, 4]
