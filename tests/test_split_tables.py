"""Streams over tables that are stored as a folder of several files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from parley.plans import chats, streams
from parley.sources.tables import read_table


@pytest.fixture(scope="module")
def split_dir(spark, small_dir, tmp_path_factory):
    """The small tables, with topic and updates in three files each."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("topic_records", "chat_updates"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for file in os.listdir(small_dir):
        if not (folder / file).exists():
            (folder / file).symlink_to(os.path.join(small_dir, file))
    return str(folder)


def replay(spark, tables_dir):
    return streams.replay_from_offsets(spark, tables_dir, {0: 5})


def same_rows(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        streams.conversation_sentiment_stream,
        streams.hourly_message_counts_stream,
        streams.enrich_message_stream,
        streams.language_counts_stream,
        chats.publish_chat_updates,
        streams.publish_enriched_stream,
        streams.read_topic_stream,
        replay,
        streams.score_sentiment_stream,
        streams.tag_stream_with_learned_profiles,
    ],
)
def test_files_of_a_table_do_not_matter(spark, small_dir, split_dir, job):
    found = job(spark, split_dir)
    assert not found.isEmpty()
    assert same_rows(found, job(spark, small_dir))


def test_stream_is_enriched_by_a_new_model(spark, small_dir, split_dir):
    found = streams.train_then_enrich_stream(spark, split_dir)
    assert found.count() == read_table(spark, small_dir, "topic_records").count()
    assert found.filter((F.col("text").isNull()) != F.col("sentiment").isNull()).isEmpty()
