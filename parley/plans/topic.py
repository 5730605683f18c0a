"""Jobs over the message topic as stored: decoding, validation, dedupe and backfills."""

from __future__ import annotations


from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.grams import MAX_CHARS
from parley.functions.messages import DECODED_FIELDS, message_date, number_field, text_field, value_text, with_fields
from parley.operators import language as lang_ops
from parley.operators import messages as msg_ops
from parley.operators.util import spread
from parley.plans import sql_parts
from parley.plans.common import saved_classifier, table, usable_labelled, with_sentiment
from parley.plans.language import shipped_weights
from parley.session import job_dir, run_dir
from parley.sources.sinks import replace_table
from parley.sources.topic import TopicSource, read_batch, write_log


RECORD_KEY = ["partition", "offset"]


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "topic_records")


def decode_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven message fields of every record, as the stream consumer decodes them."""
    return msg_ops.decode_records(records(spark, base_dir))


def quarantine_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write good and bad records to two folders side by side; return the bad ones with a reason."""
    marked = msg_ops.with_bad_reason(records(spark, base_dir))
    out = run_dir(spark, "quarantine_bad_records")
    marked.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/good")
    msg_ops.quarantined(marked).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def dedupe_retried_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """First copy of each record key; producer retries dropped."""
    return msg_ops.dedupe_retries(records(spark, base_dir))


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records appended more than a minute after their message was sent."""
    return msg_ops.late_records(records(spark, base_dir))


def topic_offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: counts, offset range, missing offsets and time range."""
    return msg_ops.offset_gaps(records(spark, base_dir))


def archive_topic_records(spark: SparkSession, base_dir: str, table_name: str = "topic_archive") -> DataFrame:
    """Copy key and value bytes of every record to a gzip-compressed table; reruns replace it."""
    copy = records(spark, base_dir).select("partition", "offset", "key", "value")
    return replace_table(
        spark, copy, table_name, job_dir(spark, "topic_archive"), options={"compression": "gzip"}
    )


def rekey_by_chat(records: DataFrame, path: str, partitions: int = 6) -> DataFrame:
    """Copy records to a log keyed by chat, in order of arrival, and read it back with each record's position in its chat.

    Every task writes one range of one partition, so a large partition is
    written by many. A rerun replaces the log.
    """
    arrival = ["timestamp", "source_partition", "source_offset"]
    keyed = with_fields(records).select(
        text_field("chat_id").alias("key"),
        "value",
        "timestamp",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    spread = F.when(F.col("key").isNull(), F.xxhash64("source_partition", "source_offset")).otherwise(F.xxhash64("key"))
    dealt = keyed.withColumn("partition", F.pmod(spread, F.lit(partitions)).cast("int"))
    in_order = dealt.repartitionByRange("partition", *arrival).sortWithinPartitions("partition", *arrival)
    write_log(in_order.select(F.col("key").cast("binary").alias("key"), "value", "partition", "timestamp"), path, partitions, replace=True)
    rows = read_batch(records.sparkSession, TopicSource(log=path))
    return with_positions(rows.select("partition", "offset", F.col("key").cast("string").alias("key"), "value"))


def with_positions(rows: DataFrame, stretch: int = 1_000_000) -> DataFrame:
    """Add ``position``: 1 for the first record of each key by offset, null without a key.

    Records are numbered within stretches of offsets, after those that the
    key has in earlier stretches, so a very common key is numbered by many tasks.
    """
    cut = rows.withColumn("_stretch", F.floor(F.col("offset") / stretch))
    earlier = Window.partitionBy("key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = cut.filter("key is not null").groupBy("key", "_stretch").agg(F.count("*").alias("_n"))
    before = counts.select("key", "_stretch", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("key", "_stretch").orderBy("offset")
    numbered = cut.filter("key is not null").withColumn("_row", F.row_number().over(within)).join(before, ["key", "_stretch"])
    placed = numbered.select(*rows.columns, (F.col("_before") + F.col("_row")).alias("position"))
    return placed.unionByName(rows.filter("key is null").withColumn("position", F.lit(None).cast("long")))


def rekey_topic_by_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored topic copied to one where each chat's messages stay together in order."""
    return rekey_by_chat(records(spark, base_dir), f"{job_dir(spark, 'rekeyed_topic')}/messages_by_chat")


def scored_records(spark: SparkSession, base_dir: str, classifier: GBTClassificationModel | None = None) -> DataFrame:
    """Records with decoded text, numeric date and chat id, and the saved model's sentiment."""
    rows = with_fields(spread(records(spark, base_dir))).select(
        "partition",
        "offset",
        text_field("message").alias("text"),
        message_date().alias("date"),
        number_field("chat_id").alias("chat_id"),
    )
    return with_sentiment(rows, classifier or saved_classifier(spark, base_dir), "text", "sentiment")


def sentiment_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative message counts per detected language."""
    scored = scored_records(spark, base_dir).filter(F.col("text").isNotNull())
    detected = lang_ops.detect(scored, shipped_weights(spark, base_dir), RECORD_KEY + ["sentiment"], "text")
    per = detected.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("sentiment") == 1.0).alias("n_positive"),
        F.count_if(F.col("sentiment") == 0.0).alias("n_negative"),
    )
    return per.withColumn("positive_share", F.col("n_positive") / F.col("n_messages"))


def sentiment_by_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chat: records, scored records and the share the saved model calls positive."""
    scored = scored_records(spark, base_dir).filter(F.col("chat_id").isNotNull())
    per = scored.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("sentiment").alias("n_scored"),
        F.count_if(F.col("sentiment") == 1.0).alias("n_positive"),
    )
    return per.withColumn("positive_share", F.try_divide(F.col("n_positive").cast("double"), F.col("n_scored")))


def daily_sentiment_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily positive share per language, by the UTC day the message was sent."""
    scored = scored_records(spark, base_dir).filter(F.col("date").isNotNull() & F.col("text").isNotNull())
    dated = scored.withColumn("day", F.date_from_unix_date(F.floor(F.col("date") / 86400).cast("int")))
    detected = lang_ops.detect(
        dated, shipped_weights(spark, base_dir), RECORD_KEY + ["day", "sentiment"], "text"
    )
    per = detected.groupBy("day", "lang").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("sentiment") == 1.0).alias("n_positive")
    )
    return per.withColumn("positive_share", F.col("n_positive") / F.col("n_messages"))


def model_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of message time, the saved model's positive share against the corpus's.

    A model scoring far more (or fewer) messages positive than the share of
    positive labels it was trained on is a sign that the messages have
    drifted from the corpus. The corpus share is one number, computed by one
    global aggregation.
    """
    usable = usable_labelled(table(spark, base_dir, "labelled_messages"))
    corpus_share = usable.agg(F.avg(F.col("label").cast("double")).alias("s")).first().s
    scored = scored_records(spark, base_dir).filter(F.col("date").isNotNull() & F.col("text").isNotNull())
    dated = scored.withColumn("day", F.date_from_unix_date(F.floor(F.col("date") / 86400).cast("int")))
    per_day = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("sentiment") == 1.0).alias("n_positive")
    )
    share = F.col("n_positive") / F.col("n_messages")
    corpus = F.lit(corpus_share).cast("double")
    return per_day.select(
        "day",
        "n_messages",
        "n_positive",
        share.alias("positive_share"),
        corpus.alias("corpus_positive_share"),
        (share - corpus).alias("drift"),
    )


def enrich(
    decoded: DataFrame,
    weights: DataFrame,
    classifier: GBTClassificationModel,
    keep: tuple[str, ...] = (),
    max_chars: int | None = MAX_CHARS,
) -> DataFrame:
    """Decoded records plus ``lang`` and ``sentiment``; works on a batch or a micro-batch.

    Language detection aggregates gram scores per record, then joins back to
    the decoded fields on the record key. Columns named by ``keep`` stay.
    """
    langs = lang_ops.detect(decoded.select(*RECORD_KEY, "text"), weights, RECORD_KEY, "text", max_chars=max_chars)
    scored = with_sentiment(decoded.join(langs, RECORD_KEY), classifier, "text", "sentiment")
    return scored.select(*keep, *DECODED_FIELDS, "lang", "sentiment")


def enriched_records(records: DataFrame, weights: DataFrame, classifier: GBTClassificationModel) -> DataFrame:
    """Topic records with their language and sentiment, as ``key, value`` records to publish.

    The value is a compact JSON object without null fields. The language is
    judged from the whole text, and a malformed record keeps only ``lang``.
    """
    decoded = msg_ops.decode_records(records, (*RECORD_KEY, "key"))
    enriched = enrich(decoded, weights, classifier, keep=("key",), max_chars=None)
    return enriched.select(
        value_text(F.col("key")).alias("key"), F.to_json(F.struct(*DECODED_FIELDS, "lang", "sentiment")).alias("value")
    )


def enrich_message_batch(spark: SparkSession, base_dir: str, table_name: str = "enriched_messages") -> DataFrame:
    """Backfill: every stored record decoded and enriched, written as a table that reruns replace."""
    decoded = msg_ops.decode_records(spread(records(spark, base_dir)))
    enriched = enrich(decoded, shipped_weights(spark, base_dir), saved_classifier(spark, base_dir))
    return replace_table(spark, enriched, table_name, job_dir(spark, "enriched_tables"))


# Reference SQL (DuckDB, over the tables as views under their names) -------------

RECORD_OBJECTS = """
record_values AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS vt FROM topic_records
),
record_objects AS (
  SELECT *, CASE WHEN json_valid(vt) AND json_type(vt) = 'OBJECT' THEN vt END AS obj FROM record_values
)"""

DECODE_TOPIC_RECORDS_SQL = f"""WITH {RECORD_OBJECTS}
SELECT "partition", "offset",
       json_extract_string(obj, '$.message') AS text,
       json_extract_string(obj, '$.user_full_name') AS user_full_name,
       json_extract_string(obj, '$.from_username') AS from_username,
       json_extract_string(obj, '$.date') AS date,
       json_extract_string(obj, '$.chat_title') AS chat_title,
       json_extract_string(obj, '$.chat_name') AS chat_name,
       json_extract_string(obj, '$.chat_id') AS chat_id
FROM record_objects
"""

QUARANTINE_BAD_RECORDS_SQL = f"""WITH {RECORD_OBJECTS},
reasons AS (
  SELECT "partition", "offset", vt,
         CASE WHEN value IS NULL THEN 'null'
              WHEN octet_length(value) = 0 THEN 'empty'
              WHEN NOT json_valid(vt) THEN 'not_json'
              WHEN json_type(vt) <> 'OBJECT' THEN 'not_object'
              WHEN json_extract(vt, '$.message') IS NULL OR json_type(json_extract(vt, '$.message')) = 'NULL'
                THEN 'no_message' END AS reason
  FROM record_values
)
SELECT "partition", "offset", reason, vt AS value_text FROM reasons WHERE reason IS NOT NULL
"""

DEDUPE_RETRIED_RECORDS_SQL = f"""WITH {RECORD_OBJECTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") AS r FROM record_values
)
SELECT "partition", "offset", CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key_text, vt AS value_text
FROM ranked WHERE key IS NULL OR r = 1
"""

LATE_RECORDS_SQL = f"""WITH {RECORD_OBJECTS},
dated AS (
  SELECT "partition", "offset", CASE WHEN json_type(obj, '$.chat_id') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '$.chat_id') AS BIGINT) END AS chat_id,
         floor(epoch("timestamp"))::BIGINT - CASE WHEN json_type(obj, '$.date') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '$.date') AS BIGINT) END AS delay_seconds
  FROM record_objects
)
SELECT * FROM dated WHERE delay_seconds > 60
"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_records GROUP BY "partition"
"""

ARCHIVE_TOPIC_RECORDS_SQL = """SELECT "partition", "offset", key, value FROM topic_records"""

_SCORED_RECORDS = f"""{RECORD_OBJECTS},
fields AS (
  SELECT "partition", "offset", json_extract_string(obj, '$.message') AS text,
         CASE WHEN json_type(obj, '$.date') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '$.date') AS BIGINT) END AS date,
         CASE WHEN json_type(obj, '$.chat_id') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '$.chat_id') AS BIGINT) END AS chat_id
  FROM record_objects
),
texts AS (SELECT DISTINCT text FROM fields WHERE text IS NOT NULL),
{sql_parts.tree_margin_ctes('texts', 'text')},
scored AS (SELECT f.*, p.prediction AS sentiment FROM fields f LEFT JOIN predicted p USING (text))"""

SENTIMENT_BY_CHAT_SQL = f"""WITH RECURSIVE {_SCORED_RECORDS}
SELECT chat_id, count(*) AS n_records, count(sentiment) AS n_scored,
       count(*) FILTER (WHERE sentiment = 1.0) AS n_positive,
       CASE WHEN count(sentiment) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE sentiment = 1.0)) / count(sentiment) END AS positive_share
FROM scored WHERE chat_id IS NOT NULL GROUP BY chat_id
"""

SENTIMENT_BY_LANGUAGE_SQL = f"""WITH RECURSIVE {_SCORED_RECORDS},
{sql_parts.PROFILE_WEIGHTS},
lang_texts AS (SELECT text FROM texts),
{sql_parts.detect_ctes('lang_texts', 'text')}
SELECT d.lang, count(*) AS n_messages, count_if(s.sentiment = 1.0) AS n_positive,
       count_if(s.sentiment = 0.0) AS n_negative, count_if(s.sentiment = 1.0) / count(*) AS positive_share
FROM scored s JOIN detected d USING (text) GROUP BY d.lang
"""

DAILY_SENTIMENT_BY_LANGUAGE_SQL = f"""WITH RECURSIVE {_SCORED_RECORDS},
{sql_parts.PROFILE_WEIGHTS},
lang_texts AS (SELECT text FROM texts),
{sql_parts.detect_ctes('lang_texts', 'text')}
SELECT (DATE '1970-01-01' + floor(s.date / 86400)::INTEGER) AS day, d.lang, count(*) AS n_messages,
       count_if(s.sentiment = 1.0) AS n_positive, count_if(s.sentiment = 1.0) / count(*) AS positive_share
FROM scored s JOIN detected d USING (text) WHERE s.date IS NOT NULL GROUP BY ALL
"""

ENRICH_MESSAGE_BATCH_SQL = f"""WITH RECURSIVE {RECORD_OBJECTS},
fields AS (
  SELECT "partition", "offset",
         json_extract_string(obj, '$.message') AS text,
         json_extract_string(obj, '$.user_full_name') AS user_full_name,
         json_extract_string(obj, '$.from_username') AS from_username,
         json_extract_string(obj, '$.date') AS date,
         json_extract_string(obj, '$.chat_title') AS chat_title,
         json_extract_string(obj, '$.chat_name') AS chat_name,
         json_extract_string(obj, '$.chat_id') AS chat_id
  FROM record_objects
),
texts AS (SELECT DISTINCT text FROM fields WHERE text IS NOT NULL),
{sql_parts.tree_margin_ctes('texts', 'text')},
{sql_parts.PROFILE_WEIGHTS},
{sql_parts.detect_ctes('texts', 'text')}
SELECT f.text, f.user_full_name, f.from_username, f.date, f.chat_title, f.chat_name, f.chat_id,
       coalesce(d.lang, 'unknown') AS lang, p.prediction AS sentiment
FROM fields f LEFT JOIN detected d USING (text) LEFT JOIN predicted p USING (text)
"""

MODEL_DRIFT_BY_DAY_SQL = f"""WITH RECURSIVE {_SCORED_RECORDS},
corpus AS (
  SELECT avg(CASE WHEN lower("isPositive") = 'true' THEN 1.0 ELSE 0.0 END) AS share FROM labelled_messages
  WHERE message IS NOT NULL
    AND (coalesce(contains("isPositive", 'true'), false) OR coalesce(contains("isPositive", 'false'), false))
),
per_day AS (
  SELECT (DATE '1970-01-01' + floor(date / 86400)::INTEGER) AS day, count(*) AS n_messages,
         count(*) FILTER (WHERE sentiment = 1.0) AS n_positive
  FROM scored WHERE date IS NOT NULL AND text IS NOT NULL GROUP BY 1
)
SELECT day, n_messages, n_positive, n_positive / n_messages AS positive_share, corpus.share AS corpus_positive_share,
       n_positive / n_messages - corpus.share AS drift
FROM per_day, corpus
"""
