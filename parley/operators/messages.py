"""Chat updates and topic records: shaping, decoding, validation and dedupe.

These are row-wise projections and filters, plus a few grouped reports. All
of them work the same on a batch DataFrame and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.messages import (
    decoded_columns,
    encode_value,
    fallback_if_blank,
    full_name,
    is_json,
    message_date,
    number_field,
    record_key,
    text_field,
    value_text,
    with_fields,
)

RECORD_ID: tuple[str, ...] = ("partition", "offset")


def message_updates(updates: DataFrame) -> DataFrame:
    """Updates that carry a new message; edits and other kinds drop out."""
    return updates.filter(F.col("message").isNotNull())


def flatten_updates(updates: DataFrame) -> DataFrame:
    """The seven message fields of each message update, plus its ``update_id``.

    The chat title falls back to the sender's full name, and the chat name to
    the sender's username, when they are null or empty.
    """
    m = F.col("message")
    name = full_name(m["from"]["first_name"], m["from"]["last_name"])
    return message_updates(updates).select(
        F.col("update_id"),
        m["text"].alias("text"),
        name.alias("user_full_name"),
        m["from"]["username"].alias("from_username"),
        m["date"].alias("date"),
        fallback_if_blank(m["chat"]["title"], name).alias("chat_title"),
        fallback_if_blank(m["chat"]["chat_name"], m["from"]["username"]).alias("chat_name"),
        m["chat"]["id"].alias("chat_id"),
    )


def encode_messages(flat: DataFrame) -> DataFrame:
    """``(update_id, value)``: the compact seven-field JSON of each flattened message."""
    return flat.select(
        "update_id",
        encode_value(
            F.col("text"),
            F.col("user_full_name"),
            F.col("from_username"),
            F.col("date"),
            F.col("chat_title"),
            F.col("chat_name"),
            F.col("chat_id"),
        ).alias("value"),
    )


def key_messages(encoded: DataFrame, id_col: str = "update_id") -> DataFrame:
    """``(key, value)`` topic records; the key is stable for an update id across replays."""
    return encoded.select(record_key(F.col(id_col)).alias("key"), F.col("value"))


def updates_to_records(updates: DataFrame) -> DataFrame:
    """Raw chat updates to keyed JSON message records, ready to publish."""
    return key_messages(encode_messages(flatten_updates(updates)))


def lost_records(updates: DataFrame, published: DataFrame) -> DataFrame:
    """``(update_id, key, value)`` of message updates whose key is not among ``published`` records."""
    ids = message_updates(updates).select("update_id").distinct().withColumn("key", record_key(F.col("update_id")))
    lost = ids.join(published.select(F.col("key").cast("string").alias("key")), "key", "left_anti")
    found = updates.join(lost.withColumnRenamed("update_id", "lost_id"), F.expr("update_id <=> lost_id"))
    encoded = encode_messages(flatten_updates(found)).dropDuplicates(["update_id"])
    return encoded.select("update_id", record_key(F.col("update_id")).alias("key"), "value")


def decode_records(records: DataFrame, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Record id columns plus the seven decoded fields (``message`` renamed ``text``)."""
    return with_fields(records).select(*keep, *decoded_columns())


def record_texts(records: DataFrame, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Record id columns plus the decoded ``text`` only."""
    return with_fields(records).select(*keep, text_field("message").alias("text"))


def with_bad_reason(records: DataFrame) -> DataFrame:
    """Add why a record's value is unusable as ``reason``, null for a good record.

    ``null``, ``empty`` (zero bytes), ``not_json`` (does not parse),
    ``not_object`` (parses to an array, string or number) and ``no_message``
    (an object without a non-null ``message``).
    """
    value = F.col("value")
    reason = (
        F.when(value.isNull(), F.lit("null"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(F.col("fields").isNull(), F.when(is_json(value), F.lit("not_object")).otherwise(F.lit("not_json")))
        .when(F.col("fields.message").isNull(), F.lit("no_message"))
    )
    return with_fields(records).withColumn("reason", reason).drop("fields")


def quarantined(marked: DataFrame) -> DataFrame:
    return marked.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", value_text(F.col("value")).alias("value_text")
    )


def dedupe_retries(records: DataFrame) -> DataFrame:
    """Keep the first copy of each non-null key: earliest timestamp, then partition, then offset.

    Null-key records are all kept. ``min`` over a struct per key is a plain
    aggregation with map-side partial results, so a key retried many times
    still costs one row per task before the shuffle.
    """
    keyed = records.filter(F.col("key").isNotNull())
    first = keyed.groupBy("key").agg(
        F.min(F.struct("timestamp", "partition", "offset", "value")).alias("r")
    ).select("key", "r.partition", "r.offset", "r.value")
    unkeyed = records.filter(F.col("key").isNull()).select("key", "partition", "offset", "value")
    return first.unionByName(unkeyed).select(
        "partition", "offset", value_text(F.col("key")).alias("key_text"), value_text(F.col("value")).alias("value_text")
    )


def late_records(records: DataFrame, min_delay_seconds: int = 60) -> DataFrame:
    """Records whose append time is more than ``min_delay_seconds`` after the message date."""
    with_dates = with_fields(records).select(
        "partition",
        "offset",
        number_field("chat_id").alias("chat_id"),
        (F.unix_timestamp(F.col("timestamp")) - message_date()).alias("delay_seconds"),
    )
    return with_dates.filter(F.col("delay_seconds") > min_delay_seconds)


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per partition: record count, offset range, missing offsets and time range.

    Offsets are unique within a partition, so the missing count is the range
    size minus the distinct offsets; one aggregation, no ordering needed.
    """
    per = records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("offset").alias("n_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per.select(
        "partition",
        "n_records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")).alias("n_missing"),
        "first_ts",
        "last_ts",
    )


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per update id with its message and chat ids (from the edit if no message)."""
    source = F.coalesce(F.col("message"), F.col("edited_message"))
    slim = updates.select(
        "update_id",
        source["message_id"].alias("message_id"),
        source["chat"]["id"].alias("chat_id"),
        F.col("message").isNotNull().alias("has_message"),
    )
    return slim.dropDuplicates(["update_id"])


def lower_medians(rows: DataFrame, group: str, value: str) -> dict[int, int]:
    """Per group, the whole number at 0-based position ``floor((n - 1) / 2)`` of its sorted values.

    Exact, without sorting: each pass counts the values between a lower and an
    upper bound in 1,024 equal steps, and the step that holds the median gives
    the next bounds. Only counts leave the tasks, so equal values are never
    brought together. There are few groups, such as a topic's partitions.
    """
    steps = 1024
    stats = rows.groupBy(group).agg(F.count(value).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
    bounds = {r[group]: (r["low"], r["high"], (r["n"] - 1) // 2) for r in stats.filter("n > 0").collect()}
    while any(low < high for low, high, _ in bounds.values()):
        wide = [(g, low, high, (high - low) // steps + 1) for g, (low, high, _) in bounds.items() if low < high]
        table = rows.sparkSession.createDataFrame(wide, f"`{group}` {dict(rows.dtypes)[group]}, _low long, _high long, _step long")
        within = rows.join(F.broadcast(table), group).filter(F.col(value).between(F.col("_low"), F.col("_high")))
        counts = within.groupBy(group, F.expr(f"(`{value}` - _low) div _step").alias("place")).count().orderBy(group, "place")
        found = set()
        for r in counts.collect():
            low, high, position = bounds[r[group]]
            if r[group] in found:
                continue
            if position >= r["count"]:
                bounds[r[group]] = (low, high, position - r["count"])
                continue
            step = (high - low) // steps + 1
            first = low + r["place"] * step
            bounds[r[group]] = (first, min(high, first + step - 1), position)
            found.add(r[group])
    return {g: low for g, (low, _, _) in bounds.items()}
