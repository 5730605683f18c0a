"""Streaming jobs over the message topic.

Each job is an entry point taking the topic, an output folder and a
checkpoint folder, plus a ``(spark, base_dir)`` wrapper that runs it over the
stored topic until everything present has been processed, then returns what
the sink holds. Every job checkpoints, so a restart resumes where it stopped
without losing or repeating records.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.functions.messages import DECODED_FIELDS, message_date, number_field, text_field, value_text, with_fields
from parley.operators import chats as chat_ops
from parley.operators import language as lang_ops
from parley.operators import messages as msg_ops
from parley.operators.features import with_feature_vector
from parley.plans import language as language_sql
from parley.plans import sql_parts
from parley.plans import topic as topic_sql
from parley.plans.common import materialize, saved_classifier, table, with_sentiment
from parley.plans.language import shipped_weights
from parley.plans.topic import RECORD_KEY, enrich, enriched_records
from parley.session import run_dir
from parley.sources.tables import stream_path
from parley.sources.topic import TopicSource, read_stream
from parley.streaming.runner import (
    Sink,
    append_files,
    latest_rows,
    per_batch,
    read_batches,
    until_done,
    updated_state,
)

log = logging.getLogger(__name__)


def stored_topic(spark: SparkSession, base_dir: str) -> TopicSource:
    """The topic named by configuration, else the stored ``topic_records`` table."""
    return TopicSource.from_conf(spark, default_path=stream_path(base_dir, "topic_records"))


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    out = run_dir(spark, job)
    return f"{out}/output", f"{out}/checkpoint"


# Stateless streams ---------------------------------------------------------------


def read_topic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record once, with key and value as text."""
    stream = read_stream(spark, stored_topic(spark, base_dir)).select(
        "partition",
        "offset",
        value_text(F.col("key")).alias("key_text"),
        value_text(F.col("value")).alias("value_text"),
        "timestamp",
    )
    out, checkpoint = _folders(spark, "read_topic_stream")
    until_done(append_files(stream, out, checkpoint))
    return spark.read.parquet(out)


def replay(
    spark: SparkSession, source: TopicSource, starts: dict[int, int], out: str, checkpoint: str
) -> DataFrame:
    """Read the topic from the given per-partition offsets; records before them are skipped.

    The last offset read per partition is written beside the output.
    """
    stream = read_stream(spark, source, starting_offsets=starts).select(
        "partition", "offset", value_text(F.col("value")).alias("value_text")
    )
    until_done(append_files(stream, out, checkpoint))
    result = spark.read.parquet(out)
    last = result.groupBy("partition").agg(F.max("offset").alias("last_offset"))
    last_path = out.rstrip("/").rsplit("/", 1)[0] + "/last_offsets"
    last.write.parquet(last_path)
    for row in spark.read.parquet(last_path).collect():
        log.info("partition %s read up to offset %s", row.partition, row.last_offset)
    return result


def replay_from_offsets(spark: SparkSession, base_dir: str, starts: dict[int, int]) -> DataFrame:
    """Records of the stored topic at or after ``starts`` (partition to first offset)."""
    out, checkpoint = _folders(spark, "replay_from_offsets")
    return replay(spark, stored_topic(spark, base_dir), starts, out, checkpoint)


def score_stream(records: DataFrame, classifier: GBTClassificationModel) -> DataFrame:
    """Record key, decoded text and the tree model's sentiment; stateless."""
    texts = msg_ops.record_texts(records)
    return with_sentiment(texts, classifier, "text", "sentiment").select("partition", "offset", "text", "sentiment")


def score_sentiment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    stream = score_stream(read_stream(spark, stored_topic(spark, base_dir)), saved_classifier(spark, base_dir))
    out, checkpoint = _folders(spark, "score_sentiment_stream")
    until_done(append_files(stream, out, checkpoint))
    return spark.read.parquet(out)


# Enrichment: detection needs an aggregation per micro-batch ----------------------


def run_enrichment(
    spark: SparkSession,
    source: TopicSource,
    sink: str | Sink,
    checkpoint: str,
    weights: DataFrame,
    classifier: GBTClassificationModel,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode the topic and add language and sentiment, micro-batch by micro-batch.

    The profile weights and the model are loaded once, before the stream
    starts. Malformed records decode to null fields and are kept.
    """
    decoded = msg_ops.decode_records(read_stream(spark, source))
    return per_batch(decoded, lambda batch: enrich(batch, weights, classifier), sink, checkpoint, available_now)


def enrich_message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    weights = materialize(spark, shipped_weights(spark, base_dir), "enrich_message_stream")
    out, checkpoint = _folders(spark, "enrich_message_stream")
    until_done(run_enrichment(spark, stored_topic(spark, base_dir), out, checkpoint, weights, saved_classifier(spark, base_dir)))
    return read_batches(spark, out)


def run_enriched_publishing(
    spark: SparkSession,
    source: TopicSource,
    sink: str | Sink,
    checkpoint: str,
    weights: DataFrame,
    classifier: GBTClassificationModel,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish every record of the topic with its language and sentiment.

    ``sink`` is a folder, ``topic_sink(servers, topic)`` or ``show_batch``.
    """
    records = read_stream(spark, source)
    return per_batch(records, lambda b: enriched_records(b, weights, classifier), sink, checkpoint, available_now)


def publish_enriched_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched records of the stored topic, published to a folder."""
    weights = materialize(spark, shipped_weights(spark, base_dir), "publish_enriched_stream")
    out, checkpoint = _folders(spark, "publish_enriched_stream")
    classifier = saved_classifier(spark, base_dir)
    until_done(run_enriched_publishing(spark, stored_topic(spark, base_dir), out, checkpoint, weights, classifier))
    return read_batches(spark, out)


def train_then_enrich_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the sentiment model from the corpus, print its report, then enrich the stream with it."""
    from parley.plans.model import fit_model
    from parley.operators import training

    path, examples = fit_model(spark, table(spark, base_dir, "labelled_messages"))
    model, settings = training.load_model(spark, path)
    for row in training.evaluation_report(model.transform(examples)).collect():
        print(f"training report: {row.asDict()}")
    weights = materialize(spark, shipped_weights(spark, base_dir), "train_then_enrich_stream")

    def with_model(batch: DataFrame) -> DataFrame:
        langs = lang_ops.detect(batch.select(*RECORD_KEY, "text"), weights, RECORD_KEY, "text")
        rows = batch.join(langs, RECORD_KEY)
        feats = with_feature_vector(
            rows.withColumn("_text", F.coalesce(F.col("text"), F.lit(""))),
            "_text",
            settings.num_features,
            settings.label_words,
        )
        scored = model.transform(feats)
        return scored.select(
            *DECODED_FIELDS,
            "lang",
            F.when(F.col("text").isNull(), F.lit(None).cast("double")).otherwise(F.col("prediction")).alias(
                "sentiment"
            ),
        )

    decoded = msg_ops.decode_records(read_stream(spark, stored_topic(spark, base_dir)))
    out, checkpoint = _folders(spark, "train_then_enrich_stream")
    until_done(per_batch(decoded, with_model, out, checkpoint))
    return read_batches(spark, out)


def tag_stream_with_learned_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn profiles from the tagged samples first, then tag every streamed record."""
    learned = lang_ops.learn_profiles_flat(table(spark, base_dir, "lang_samples"))
    weights = materialize(spark, lang_ops.profile_weights(learned), "learned_profile_weights")
    texts = msg_ops.record_texts(read_stream(spark, stored_topic(spark, base_dir)))
    out, checkpoint = _folders(spark, "tag_stream_with_learned_profiles")
    until_done(per_batch(texts, lambda b: lang_ops.detect(b, weights, RECORD_KEY, "text"), out, checkpoint))
    return read_batches(spark, out)


# Running state -------------------------------------------------------------------


def dedupe_retries_stream(spark: SparkSession, source: TopicSource, out: str, checkpoint: str) -> DataFrame:
    """Drop producer retries from a topic stream: the first copy of each key is kept, as in the batch job.

    The state holds the earliest copy of each key so far (by timestamp, then
    partition, then offset). An earlier copy that arrives later replaces it, so
    the order of arrival doesn't matter. Records without a key are all kept.
    """
    alone = F.when(F.col("key").isNull(), F.struct("partition", "offset"))
    copies = read_stream(spark, source).select("key", alone.alias("alone"), F.struct("timestamp", "partition", "offset", "value").alias("r"))
    first = copies.groupBy("key", "alone").agg(F.min("r").alias("r"))
    until_done(updated_state(first, out, checkpoint))
    return latest_rows(spark, out, ["key", "alone"]).select(
        "r.partition", "r.offset", value_text(F.col("key")).alias("key_text"), value_text(F.col("r.value")).alias("value_text")
    )


def run_conversations(
    spark: SparkSession, source: TopicSource, classifier: GBTClassificationModel, out: str, checkpoint: str, silence: int = 1800
) -> DataFrame:
    """Conversations of every chat so far, those still open included.

    The state counts records for each chat and second of message time. Late
    records are counted where their date puts them, and conversations are cut
    from the counts when they are read, so one record can join two of them.
    """
    rows = with_fields(read_stream(spark, source)).select(
        number_field("chat_id").alias("chat_id"), number_field("date").alias("date"), text_field("message").alias("text")
    )
    scored = with_sentiment(rows.filter("chat_id is not null and date is not null"), classifier, "text", "sentiment")
    seconds = scored.groupBy("chat_id", "date").agg(
        F.count("*").alias("n_records"), F.count("sentiment").alias("n_scored"), F.count_if(F.col("sentiment") == 1.0).alias("n_positive")
    )
    until_done(updated_state(seconds, out, checkpoint))
    return chat_ops.conversations(latest_rows(spark, out, ["chat_id", "date"]), silence)


def conversation_sentiment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long, busy and positive each conversation in the stored topic was."""
    out, checkpoint = _folders(spark, "conversation_sentiment_stream")
    return run_conversations(spark, stored_topic(spark, base_dir), saved_classifier(spark, base_dir), out, checkpoint)


def language_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running message counts per detected language.

    Every micro-batch writes its own per-language counts to its own folder
    (replayed batches replace theirs), and the running totals are the sum over
    all batch folders.
    """
    weights = materialize(spark, shipped_weights(spark, base_dir), "language_counts_stream")
    texts = msg_ops.record_texts(read_stream(spark, stored_topic(spark, base_dir)))

    def batch_counts(batch: DataFrame) -> DataFrame:
        langs = lang_ops.detect(batch, weights, RECORD_KEY, "text")
        return langs.groupBy("lang").agg(F.count(F.lit(1)).alias("n_messages"))

    out, checkpoint = _folders(spark, "language_counts_stream")
    until_done(per_batch(texts, batch_counts, out, checkpoint))
    return read_batches(spark, out).groupBy("lang").agg(F.sum("n_messages").alias("n_messages"))


def hourly_counts(records: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming aggregation: records per (hour of message time, chat).

    With no ``lateness`` every record counts however late it arrives, and the
    state keeps every hour. A ``lateness`` such as ``"7 days"`` bounds the
    state: hours older than the watermark are closed and later records for
    them are dropped.
    """
    dated = with_fields(records).select(
        F.timestamp_seconds(message_date()).alias("ts"), number_field("chat_id").alias("chat_id")
    ).filter(F.col("ts").isNotNull())
    if lateness:
        dated = dated.withWatermark("ts", lateness)
    return dated.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "chat_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def hourly_message_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and exact distinct chats per hour of message time, late records included.

    The state (one count per hour and chat) lives in the checkpoint, so a
    restart resumes it. No watermark: a record is never dropped for lateness.
    """
    out, checkpoint = _folders(spark, "hourly_message_counts_stream")
    until_done(updated_state(hourly_counts(read_stream(spark, stored_topic(spark, base_dir))), out, checkpoint))
    state = latest_rows(spark, out, ["window_start", "chat_id"])
    return state.groupBy("window_start").agg(
        F.sum("n").alias("n_records"), F.count("chat_id").alias("n_chats")
    )


def windowed_sentiment(records: DataFrame, classifier: GBTClassificationModel, lateness: str = "10 minutes") -> DataFrame:
    """Hourly sentiment counts by message time; records later than ``lateness`` are dropped.

    An hour is final once the watermark has passed it, and its state is freed.
    """
    rows = with_fields(records).select(
        F.timestamp_seconds(message_date()).alias("ts"), text_field("message").alias("text")
    ).filter(F.col("ts").isNotNull())
    scored = with_sentiment(rows, classifier, "text", "sentiment")
    return (
        scored.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if(F.col("sentiment") == 1.0).alias("n_positive"),
            F.count_if(F.col("sentiment") == 0.0).alias("n_negative"),
        )
        .select(F.col("w.start").alias("window_start"), "n_messages", "n_positive", "n_negative")
    )


def run_windowed_sentiment(
    spark: SparkSession,
    source: TopicSource,
    classifier: GBTClassificationModel,
    out: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hours so far. The last ones, which the watermark hasn't passed, are included, so a finished stream is complete."""
    records = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    until_done(updated_state(windowed_sentiment(records, classifier, lateness), out, checkpoint))
    return latest_rows(spark, out, ["window_start"])


def windowed_sentiment_with_late_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "windowed_sentiment_with_late_drop")
    return run_windowed_sentiment(spark, stored_topic(spark, base_dir), saved_classifier(spark, base_dir), out, checkpoint)


# Reference SQL (DuckDB, over the tables as views under their names) -------------

READ_TOPIC_STREAM_SQL = """
SELECT "partition", "offset", CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key_text,
       CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value_text, "timestamp"
FROM topic_records
"""

SCORE_SENTIMENT_STREAM_SQL = f"""WITH RECURSIVE {topic_sql.RECORD_OBJECTS},
fields AS (SELECT "partition", "offset", json_extract_string(obj, '$.message') AS text FROM record_objects),
texts AS (SELECT DISTINCT text FROM fields WHERE text IS NOT NULL),
{sql_parts.tree_margin_ctes('texts', 'text')}
SELECT f."partition", f."offset", f.text, p.prediction AS sentiment FROM fields f LEFT JOIN predicted p USING (text)
"""

TAG_STREAM_WITH_LEARNED_PROFILES_SQL = f"""WITH {language_sql.learned_weights("true")},
{topic_sql.RECORD_OBJECTS},
texts AS (SELECT "partition", "offset", json_extract_string(obj, '$.message') AS text FROM record_objects),
{sql_parts.detect_ctes('texts', '"partition", "offset"')}
SELECT "partition", "offset", lang FROM detected
"""

LANGUAGE_COUNTS_STREAM_SQL = f"""WITH {sql_parts.PROFILE_WEIGHTS},
{topic_sql.RECORD_OBJECTS},
texts AS (SELECT "partition", "offset", json_extract_string(obj, '$.message') AS text FROM record_objects),
{sql_parts.detect_ctes('texts', '"partition", "offset"')}
SELECT lang, count(*) AS n_messages FROM detected GROUP BY lang
"""

HOURLY_MESSAGE_COUNTS_STREAM_SQL = f"""WITH {topic_sql.RECORD_OBJECTS},
dated AS (
  SELECT CASE WHEN json_type(obj, '$.date') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '$.date') AS BIGINT) END AS d,
         CASE WHEN json_type(obj, '$.chat_id') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '$.chat_id') AS BIGINT) END AS chat_id
  FROM record_objects
)
SELECT to_timestamp(floor(d / 3600) * 3600) AS window_start, count(*) AS n_records, count(DISTINCT chat_id) AS n_chats
FROM dated WHERE d IS NOT NULL GROUP BY 1
"""

CONVERSATION_SENTIMENT_STREAM_SQL = f"""WITH RECURSIVE {topic_sql.RECORD_OBJECTS},
fields AS (
  SELECT "partition" AS p, "offset" AS o, json_extract_string(obj, '$.message') AS text,
         CASE WHEN json_type(obj, '$.date') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '$.date') AS BIGINT) END AS d,
         CASE WHEN json_type(obj, '$.chat_id') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '$.chat_id') AS BIGINT) END AS chat_id
  FROM record_objects
),
texts AS (SELECT DISTINCT text FROM fields WHERE text IS NOT NULL),
{sql_parts.tree_margin_ctes('texts', 'text')},
starts AS (
  SELECT f.*, s.prediction, CASE WHEN d - lag(d) OVER w <= 1800 THEN 0 ELSE 1 END AS start
  FROM fields f LEFT JOIN predicted s USING (text) WHERE d IS NOT NULL AND chat_id IS NOT NULL
  WINDOW w AS (PARTITION BY chat_id ORDER BY d, p, o)
),
numbered AS (SELECT *, sum(start) OVER (PARTITION BY chat_id ORDER BY d, p, o) AS number FROM starts)
SELECT chat_id, min(d) AS started_at, max(d) AS ended_at, count(*) AS n_records, count(prediction) AS n_scored,
       count(*) FILTER (WHERE prediction = 1) AS n_positive
FROM numbered GROUP BY chat_id, number
"""
