"""Reports over raw chat updates: volumes, senders, lengths and data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.messages import message_updates
from parley.operators.util import one_row
from parley.session import run_dir

# A text made only of Unicode white space (tab, line breaks, vertical tab, form
# feed, next line and the space, line and paragraph separators), or empty.
BLANK = r"^[\t\n\x{0B}\f\r\x{85}\p{Z}]*$"


def distinct_message_updates(updates: DataFrame, **values: Column) -> DataFrame:
    """Only ``values`` of the message updates, with each update id once (redelivered copies are identical).

    Values are taken before the shuffle, so texts never travel.
    """
    slim = message_updates(updates).select("update_id", *[value.alias(name) for name, value in values.items()])
    return slim.dropDuplicates(["update_id"])


def message_versions(updates: DataFrame) -> DataFrame:
    """The message version that each update carries; updates without a chat or message id are left out."""
    version = F.coalesce("message", "edited_message")
    return updates.select(
        version["chat"]["id"].alias("chat_id"),
        version["message_id"].alias("message_id"),
        "update_id",
        version["text"].alias("text"),
        version["date"].alias("date"),
        F.col("message").isNull().alias("is_edited"),
    ).filter("chat_id is not null and message_id is not null")


def current_versions(versions: DataFrame) -> DataFrame:
    """The version with the largest update id of every message, whatever order updates arrived in."""
    values = [c for c in versions.columns if c not in ("chat_id", "message_id")]
    newest = versions.groupBy("chat_id", "message_id").agg(F.max(F.struct(*values)).alias("v"))
    return newest.select("chat_id", "message_id", "v.*")


def top_chats(updates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` chats with most distinct message updates, with their distinct senders.

    Counting is grouped per chat with partial aggregation, so a hot chat costs
    one row per task before the shuffle; the top ``k`` is a bounded
    ``takeOrdered``, not a global sort.
    """
    per_chat = (
        distinct_message_updates(updates, chat_id=F.col("message.chat.id"), sender=F.col("message.from.id"))
        .groupBy("chat_id")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct("sender").alias("n_senders"))
    )
    top = per_chat.orderBy(F.desc("n_messages"), F.asc_nulls_last("chat_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_messages"), F.asc_nulls_last("chat_id")))
    return top.select(rank.cast("int").alias("rank"), "chat_id", "n_messages", "n_senders")


def approx_senders(updates: DataFrame, log_registers: int = 12) -> DataFrame:
    """Per chat, a HyperLogLog estimate of distinct senders and the exact row count.

    The sketch merges map-side, so a chat holding a large share of rows still
    ships one small sketch per task. Sketches of few senders list them, so
    that small chats are counted exactly, and grow only as senders are added.
    """
    rows = message_updates(updates).select(
        F.col("message.chat.id").alias("chat_id"), F.col("message.from.id").alias("sender")
    )
    return rows.groupBy("chat_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("sender", log_registers)), F.lit(0).cast("long")).alias(
            "senders_estimate"
        ),
        F.count(F.lit(1)).alias("n_messages"),
    )


def length_quantiles(updates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per chat type: message count and approximate 50th, 90th and 99th length percentiles."""
    rows = distinct_message_updates(
        updates.filter(F.col("message.text").isNotNull()),
        chat_type=F.col("message.chat.type"),
        length=F.char_length("message.text"),
    )
    per = rows.groupBy("chat_type").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return per.select(
        "chat_type",
        "n_messages",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def with_previous_max(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add the largest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be unique. Rows are stored in ranges of it, one for each
    task. Every range computes its own running maximum, and the largest value of
    all ranges before it (a table with one row for each range) is added.
    """
    ranges = df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id())
    path = run_dir(df.sparkSession, "previous_max") + "/ranges"
    ranges.write.parquet(path)  # so that all that follows sees the same ranges
    stored = df.sparkSession.read.parquet(path)
    largest = stored.groupBy("_range").agg(F.max(value_col).alias("_largest"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = largest.select("_range", F.max("_largest").over(earlier).alias("_before"))
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = stored.withColumn("_within", F.max(value_col).over(within)).join(F.broadcast(before), "_range")
    return out.withColumn(out_col, F.greatest("_before", "_within")).drop("_range", "_within", "_before")


def conversations(seconds: DataFrame, silence: int = 1800) -> DataFrame:
    """Split each chat's records into conversations, at silences of more than ``silence`` seconds.

    ``seconds`` has one row for each chat_id and date (Unix seconds) with the
    counts n_records, n_scored and n_positive. So a busy chat has at most as
    many rows as its history has seconds.
    """
    in_order = Window.partitionBy("chat_id").orderBy("date")
    starts = F.coalesce(F.col("date") - F.lag("date").over(in_order) > silence, F.lit(True))
    numbered = seconds.withColumn("_start", starts.cast("long")).withColumn("_number", F.sum("_start").over(in_order))
    return (
        numbered.groupBy("chat_id", "_number")
        .agg(
            F.min("date").alias("started_at"),
            F.max("date").alias("ended_at"),
            *[F.sum(c).alias(c) for c in ("n_records", "n_scored", "n_positive")],
        )
        .drop("_number")
    )


def update_quality_report(updates: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Row and update counts, non-message updates, missing or blank text, and late messages."""
    totals = updates.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("update_id").alias("n_updates")
    )
    text = F.col("message.text")
    once = updates.select(
        "update_id",
        F.col("message").isNotNull().alias("is_message"),
        F.col("edited_message").isNotNull().alias("is_edit"),
        text.isNotNull().alias("has_text"),
        F.coalesce(text.rlike(BLANK), F.lit(False)).alias("is_blank"),
        F.col("message.date").alias("date"),
    ).dropDuplicates(["update_id"])
    kinds = once.agg(
        F.count_if(~F.col("is_message")).alias("n_no_message"),
        F.count_if(~F.col("is_message") & F.col("is_edit")).alias("n_edits"),
        F.count_if(F.col("is_message") & ~F.col("has_text")).alias("n_no_text"),
        F.count_if("is_blank").alias("n_blank_text"),
    )
    dated = once.filter("is_message").select("update_id", "date")
    late = with_previous_max(dated, "update_id", "date", "previous_max").agg(
        F.count_if(F.col("date") < F.col("previous_max") - late_seconds).alias("n_late")
    )
    return one_row(totals, kinds, late)
