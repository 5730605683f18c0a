"""Explicit schemas and readers for the chat-analytics tables.

Tables are Parquet at rest. Reading with an explicit schema keeps jobs from
depending on inference and lets Catalyst prune columns and push filters into
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.messages import with_fields

_PERSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("language_code", T.StringType()),
    ]
)

_CHAT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("chat_name", T.StringType()),
        T.StructField("username", T.StringType()),
    ]
)

CHAT_MESSAGE = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("date", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("from", _PERSON),
        T.StructField("chat", _CHAT),
    ]
)

CHAT_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("message", CHAT_MESSAGE),
        T.StructField("edited_message", CHAT_MESSAGE),
    ]
)

# The record columns a topic reader exposes.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LABELLED_MESSAGES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("isPositive", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

LANG_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

LANG_PROFILES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("freq", T.MapType(T.StringType(), T.LongType())),
        T.StructField("n_words", T.ArrayType(T.LongType())),
    ]
)

_SPLIT = T.StructType(
    [
        T.StructField("featureIndex", T.IntegerType()),
        T.StructField("leftCategoriesOrThreshold", T.ArrayType(T.DoubleType())),
        T.StructField("numCategories", T.IntegerType()),
    ]
)

TREE_NODE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("impurity", T.DoubleType()),
        T.StructField("impurityStats", T.ArrayType(T.DoubleType())),
        T.StructField("rawCount", T.LongType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("leftChild", T.IntegerType()),
        T.StructField("rightChild", T.IntegerType()),
        T.StructField("split", _SPLIT),
    ]
)

GBT_NODES = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("tree_weight", T.DoubleType()),
        T.StructField("node", TREE_NODE),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "chat_updates": CHAT_UPDATES,
    "topic_records": TOPIC_RECORDS,
    "labelled_messages": LABELLED_MESSAGES,
    "lang_samples": LANG_SAMPLES,
    "lang_profiles": LANG_PROFILES,
    "gbt_nodes": GBT_NODES,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def stream_path(base_dir: str, name: str) -> str:
    """Path from which a stream reads table ``name``, be it stored as one file or as a folder of files.

    A stream takes a plain path for a folder. A pattern may also match a file.
    """
    return os.path.join(base_dir, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_corpus_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a labelled corpus stored as JSON lines, with an explicit schema."""
    return spark.read.schema(schema or LABELLED_MESSAGES).json(path)


def read_crawl(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Read crawled labelled posts from JSON lines; lines that are not an object are written to ``quarantine``."""
    lines = with_fields(spark.read.text(path, lineSep="\n")).select("value", F.col("fields").isNotNull().alias("good"))
    lines.filter(~F.col("good")).select("value").write.parquet(quarantine)
    return lines.filter("good").select(F.from_json("value", LABELLED_MESSAGES).alias("row")).select("row.*")


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read language profiles stored as JSON, one object per line or file.

    The schema is given: inferring it would turn every gram into a column.
    """
    return spark.read.schema(LANG_PROFILES).json(path)
