"""Jobs over raw chat updates: shaping, publishing, reports and history backfill."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.messages import record_key, valid_seconds
from parley.operators import chats as chat_ops
from parley.operators import language as lang_ops
from parley.operators import messages as msg_ops
from parley.operators.util import spread
from parley.plans import sql_parts
from parley.plans.common import materialize, saved_classifier, table, with_sentiment
from parley.plans.language import shipped_weights
from parley.session import job_dir, run_dir
from parley.sources.buckets import BucketTable
from parley.sources.sinks import replace_table
from parley.sources.tables import CHAT_UPDATES, stream_path
from parley.streaming.runner import Sink, append_files, per_batch, until_done

log = logging.getLogger(__name__)


def updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "chat_updates")


def flatten_chat_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message updates shaped into the seven message fields, with name fallbacks."""
    return msg_ops.flatten_updates(updates(spark, base_dir))


def encode_message_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compact JSON topic value of every message update."""
    return msg_ops.encode_messages(msg_ops.flatten_updates(updates(spark, base_dir)))


def dedupe_chat_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per update id, whatever its kind."""
    return msg_ops.dedupe_updates(updates(spark, base_dir))


def top_chats_by_volume(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return chat_ops.top_chats(updates(spark, base_dir), k)


def approx_distinct_senders_per_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat_ops.approx_senders(updates(spark, base_dir))


def message_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat_ops.length_quantiles(updates(spark, base_dir))


def chat_update_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat_ops.update_quality_report(updates(spark, base_dir))


def score_chat_history(spark: SparkSession, base_dir: str, table_name: str = "chat_history_scores") -> DataFrame:
    """Language and sentiment of every distinct message update, written as a replaceable table.

    Redelivered copies are identical, so they need no separate dedupe: they
    score alike and collapse in the detection aggregation, keyed by update.
    """
    rows = spread(msg_ops.message_updates(updates(spark, base_dir))).select(
        "update_id",
        F.col("message.chat.id").alias("chat_id"),
        F.timestamp_seconds(valid_seconds(F.col("message.date"))).alias("date"),
        F.col("message.text").alias("text"),
    )
    scored = with_sentiment(rows, saved_classifier(spark, base_dir), "text", "sentiment")
    detected = lang_ops.detect(
        scored, shipped_weights(spark, base_dir), ["update_id", "chat_id", "date", "sentiment"], "text"
    )
    out = detected.select("update_id", "chat_id", "date", "lang", "sentiment")
    return replace_table(spark, out, table_name, job_dir(spark, "history_tables"))


def sentiment_by_sender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sender: distinct message updates, those with text, and the share the saved model scores positive.

    Redelivered copies are counted once through exact distinct counts of
    update ids, which Spark spreads over (sender, update) pairs before
    counting, so a very active sender does not land in one task.
    """
    rows = spread(msg_ops.message_updates(updates(spark, base_dir))).select(
        "update_id", F.col("message.from.id").alias("sender_id"), F.col("message.text").alias("text")
    )
    scored = with_sentiment(rows, saved_classifier(spark, base_dir), "text", "sentiment")
    per_sender = scored.groupBy("sender_id").agg(
        F.count_distinct("update_id").alias("n_messages"),
        F.count_distinct(F.when(F.col("sentiment").isNotNull(), F.col("update_id"))).alias("n_scored"),
        F.count_distinct(F.when(F.col("sentiment") == 1.0, F.col("update_id"))).alias("n_positive"),
    )
    return per_sender.withColumn(
        "positive_share", F.try_divide(F.col("n_positive").cast("double"), F.col("n_scored"))
    )


def publish_stream(updates_stream: DataFrame, sink: str | Sink, checkpoint: str, available_now: bool = True):
    """Publish a stream of raw updates as keyed JSON records, into a folder exactly once.

    ``sink`` may also be ``topic_sink(servers, topic)``, which gets every record at least once.

    The file sink's commit log and the checkpoint make a restart neither lose
    nor repeat records. Records that failed to encode (null value) are kept
    out and counted by the caller.
    """
    records = msg_ops.updates_to_records(updates_stream)
    if isinstance(sink, str):
        return append_files(records, sink, checkpoint, available_now)
    return per_batch(records, lambda batch: batch, sink, checkpoint, available_now)


def publish_chat_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read chat updates as a stream with their nested schema and publish them as records."""
    stream = spark.readStream.schema(CHAT_UPDATES).parquet(stream_path(base_dir, "chat_updates"))
    out = run_dir(spark, "publish_chat_updates")
    until_done(publish_stream(stream, f"{out}/records", f"{out}/checkpoint"))
    published = spark.read.parquet(f"{out}/records")
    failed = published.filter(F.col("value").isNull() | F.col("key").isNull()).count()
    if failed:
        log.warning("%d records could not be encoded", failed)
    return published


def republish_lost_messages(updates: DataFrame, published: DataFrame, sink: Sink) -> DataFrame:
    """Publish messages that never reached the topic; returns their ``update_id`` and ``value``.

    A record's key is stable for its update, so a message is lost when
    ``published`` lacks its key. Only keys are compared; texts are read for
    lost messages alone.
    """
    spark = updates.sparkSession
    lost = materialize(spark, msg_ops.lost_records(updates, published), "republish_lost_messages")
    sink(lost.select("key", "value"), 0)
    return lost.select("update_id", "value")


def message_table(spark: SparkSession, name: str = "current_messages") -> BucketTable:
    return BucketTable(spark, name, ["chat_id", "message_id"])


def current_messages(spark: SparkSession, base_dir: str, table_name: str = "current_messages") -> DataFrame:
    """Rebuild the table of every message's current version, edits applied."""
    current = chat_ops.current_versions(chat_ops.message_versions(updates(spark, base_dir)))
    return message_table(spark, table_name).write(current)


def apply_updates(spark: SparkSession, new: DataFrame, table_name: str = "current_messages") -> DataFrame:
    """Apply a later batch of raw updates to the table of current messages, rewriting only the buckets they fall in."""
    return message_table(spark, table_name).upsert(chat_ops.message_versions(new), chat_ops.current_versions)


def erase_senders(senders: DataFrame, history: BucketTable, topic: BucketTable, messages: BucketTable) -> DataFrame:
    """Delete all that some senders (sender_id) wrote; returns what was deleted for each.

    ``history`` holds raw updates by update_id, ``topic`` published records by
    key and ``messages`` current messages. The history tells which records and
    messages are a sender's, so it is rewritten last, and a stopped run can be
    repeated. Only buckets with rows to delete are rewritten.
    """
    spark = senders.sparkSession
    version = F.coalesce("message", "edited_message")
    wanted = senders.select("sender_id").filter("sender_id is not null").distinct()
    written = history.read().select("update_id", version["from"]["id"].alias("sender_id")).join(wanted, "sender_id")
    per_update = written.groupBy("sender_id", "update_id").agg(F.count("*").alias("n_history"))
    theirs = materialize(spark, per_update.withColumn("key", record_key(F.col("update_id"))), "erase_senders")
    records = topic.read().join(theirs, "key").groupBy("sender_id").agg(F.count("*").alias("n_records"))
    current = messages.read().join(theirs, "update_id").select("sender_id", "chat_id", "message_id")
    current = materialize(spark, current, "erase_senders")
    report = (
        wanted.join(theirs.groupBy("sender_id").agg(F.sum("n_history").alias("n_history")), "sender_id", "left")
        .join(records, "sender_id", "left")
        .join(current.groupBy("sender_id").agg(F.count("*").alias("n_current")), "sender_id", "left")
        .fillna(0, ["n_history", "n_records", "n_current"])
    )
    report = materialize(spark, report, "erase_senders")
    topic.delete(theirs)
    messages.delete(current)
    history.delete(theirs)
    return report


# Reference SQL (DuckDB, over the tables as views under their names) -------------

_FULL_NAME = "concat_ws(' ', message.\"from\".first_name, message.\"from\".last_name)"

FLATTEN_CHAT_UPDATES_SQL = f"""
SELECT update_id, message.text AS text, {_FULL_NAME} AS user_full_name,
       message."from".username AS from_username, message.date AS date,
       coalesce(nullif(message.chat.title, ''), {_FULL_NAME}) AS chat_title,
       coalesce(nullif(message.chat.chat_name, ''), message."from".username) AS chat_name,
       message.chat.id AS chat_id
FROM chat_updates WHERE message IS NOT NULL
"""

DEDUPE_CHAT_UPDATES_SQL = """
SELECT DISTINCT update_id,
       CASE WHEN message IS NOT NULL THEN message.message_id ELSE edited_message.message_id END AS message_id,
       CASE WHEN message IS NOT NULL THEN message.chat.id ELSE edited_message.chat.id END AS chat_id,
       message IS NOT NULL AS has_message
FROM chat_updates
"""

TOP_CHATS_BY_VOLUME_SQL = """
WITH m AS (
  SELECT DISTINCT update_id, message.chat.id AS chat_id, message."from".id AS sender
  FROM chat_updates WHERE message IS NOT NULL
),
per AS (SELECT chat_id, count(DISTINCT update_id) AS n_messages, count(DISTINCT sender) AS n_senders FROM m GROUP BY chat_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_messages DESC, chat_id ASC NULLS LAST)::INTEGER AS rank, chat_id, n_messages, n_senders
  FROM per
) WHERE rank <= 10
"""

CHAT_UPDATE_QUALITY_REPORT_SQL = """
WITH once AS (SELECT DISTINCT * FROM chat_updates),
late AS (
  SELECT count_if(d < prev - 60) AS n_late FROM (
    SELECT message.date AS d,
           max(message.date) OVER (ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM once WHERE message IS NOT NULL
  )
)
SELECT
  (SELECT count(*) FROM chat_updates) AS n_rows,
  (SELECT count(DISTINCT update_id) FROM chat_updates) AS n_updates,
  (SELECT count(*) FROM once WHERE message IS NULL) AS n_no_message,
  (SELECT count(*) FROM once WHERE message IS NULL AND edited_message IS NOT NULL) AS n_edits,
  (SELECT count(*) FROM once WHERE message IS NOT NULL AND message.text IS NULL) AS n_no_text,
  (SELECT count(*) FROM once WHERE message.text IS NOT NULL
     AND regexp_full_match(message.text, '[\\t\\n\\x{0B}\\f\\r\\x{85}\\p{Z}]*')) AS n_blank_text,
  (SELECT n_late FROM late) AS n_late
"""

SCORE_CHAT_HISTORY_SQL = f"""WITH RECURSIVE
once AS (SELECT DISTINCT * FROM chat_updates WHERE message IS NOT NULL),
rows AS (SELECT update_id, message.chat.id AS chat_id, to_timestamp(message.date) AS date, message.text AS text FROM once),
texts AS (SELECT DISTINCT text FROM rows WHERE text IS NOT NULL),
{sql_parts.tree_margin_ctes('texts', 'text')},
{sql_parts.PROFILE_WEIGHTS},
{sql_parts.detect_ctes('texts', 'text')}
SELECT r.update_id, r.chat_id, r.date, coalesce(d.lang, 'unknown') AS lang, p.prediction AS sentiment
FROM rows r LEFT JOIN detected d USING (text) LEFT JOIN predicted p USING (text)
"""

SENTIMENT_BY_SENDER_SQL = f"""WITH RECURSIVE
once AS (SELECT DISTINCT update_id, message."from".id AS sender_id, message.text AS text FROM chat_updates
         WHERE message IS NOT NULL),
texts AS (SELECT DISTINCT text FROM once WHERE text IS NOT NULL),
{sql_parts.tree_margin_ctes('texts', 'text')},
scored AS (SELECT o.*, p.prediction AS sentiment FROM once o LEFT JOIN predicted p USING (text))
SELECT sender_id, count(DISTINCT update_id) AS n_messages,
       count(DISTINCT update_id) FILTER (WHERE sentiment IS NOT NULL) AS n_scored,
       count(DISTINCT update_id) FILTER (WHERE sentiment = 1.0) AS n_positive,
       CASE WHEN count(DISTINCT update_id) FILTER (WHERE sentiment IS NOT NULL) = 0 THEN NULL
            ELSE (count(DISTINCT update_id) FILTER (WHERE sentiment = 1.0))
                 / (count(DISTINCT update_id) FILTER (WHERE sentiment IS NOT NULL)) END AS positive_share
FROM scored GROUP BY sender_id
"""

CURRENT_MESSAGES_SQL = """WITH versions AS (
  SELECT update_id, coalesce(message, edited_message) AS m, message IS NULL AS is_edited FROM chat_updates
)
SELECT m.chat.id AS chat_id, m.message_id AS message_id, update_id, m.text AS text, m.date AS date, is_edited
FROM versions WHERE m.chat.id IS NOT NULL AND m.message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.chat.id, m.message_id ORDER BY update_id DESC) = 1
"""
