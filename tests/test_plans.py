"""Physical plans of the central jobs: pruning, broadcast joins and shuffle counts."""

from __future__ import annotations

import contextlib
import io


from parley.operators import language as lang_ops
from parley.operators.messages import late_records, record_texts
from parley.plans import chats, topic
from parley.plans.common import saved_classifier, with_sentiment
from parley.plans.language import shipped_weights
from parley.plans.streams import hourly_counts
from parley.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def hash_shuffles(text: str) -> int:
    return text.count("Arguments: hashpartitioning(")


def test_decoding_reads_only_the_needed_columns(spark, small_dir):
    text = plan(topic.decode_topic_records(spark, small_dir))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in text
    assert "Exchange" not in text


def test_each_record_value_is_parsed_once(spark, small_dir):
    records = read_table(spark, small_dir, "topic_records")
    for rows in (topic.decode_topic_records(spark, small_dir), hourly_counts(records), late_records(records)):
        assert plan(rows).count("from_json(") == 1


def test_scoring_is_a_projection(spark, small_dir, tmp_path):
    # Many small files, so no spreading is needed and only the scoring remains.
    folder = str(tmp_path / "corpus")
    read_table(spark, small_dir, "labelled_messages").repartition(16).write.parquet(folder)
    rows = spark.read.parquet(folder).select("id", "message")
    text = plan(with_sentiment(rows, saved_classifier(spark, small_dir), "message", "prediction"))
    assert "Exchange" not in text and "Join" not in text


def test_detection_broadcasts_weights_and_shuffles_once(spark, small_dir):
    texts = record_texts(read_table(spark, small_dir, "topic_records"))
    text = plan(lang_ops.detect(texts, shipped_weights(spark, small_dir), ["partition", "offset"], "text"))
    assert "BroadcastHashJoin" in text
    # One shuffle of the records (by record key); the other pivots the small weight table.
    assert text.count("Arguments: hashpartitioning(partition#") == 1
    assert "SortAggregate" not in text


def test_chat_reports_aggregate_by_hash(spark, small_dir):
    text = plan(chats.approx_distinct_senders_per_chat(spark, small_dir))
    assert hash_shuffles(text) == 1 and "SortAggregate" not in text
    top = plan(chats.top_chats_by_volume(spark, small_dir))
    assert "TakeOrderedAndProject" in top


def test_update_reports_leave_texts_unread(spark, small_dir):
    scan = plan(chats.top_chats_by_volume(spark, small_dir)).split("ReadSchema:")[1].split("\n")[0]
    assert "text" not in scan
