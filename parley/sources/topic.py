"""The message topic as a source and a sink.

In production the topic is Kafka: ``readStream.format("kafka")`` yields the
record columns ``key, value, topic, partition, offset, timestamp,
timestampType``. Offline, and in tests, a folder of Parquet files with the same
columns stands in for it; everything downstream is identical.

The source is named by configuration (session settings), so a job does not
hard-code brokers or paths:

* ``parley.topic.servers`` and ``parley.topic.name``: a Kafka topic;
* ``parley.topic.log``: a partitioned log in a shared folder (see ``parley.sources.log``);
* ``parley.topic.path``: a folder (or file) of record files;
* ``parley.topic.minPartitions``: the least number of tasks reading it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamReader

from parley.sources import log
from parley.sources.tables import TOPIC_RECORDS

SERVERS_CONF = "parley.topic.servers"
TOPIC_CONF = "parley.topic.name"
LOG_CONF = "parley.topic.log"
PATH_CONF = "parley.topic.path"
MIN_PARTITIONS_CONF = "parley.topic.minPartitions"


@dataclass(frozen=True)
class TopicSource:
    """A Kafka topic, a log with offsets, or a folder of record files with the topic's columns."""

    path: str | None = None
    servers: str | None = None
    topic: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    file_pattern: str | None = None
    # Kafka splits its partitions to be read by at least this many tasks. Files keep their own splits.
    min_partitions: int | None = None
    # How many partitions a Kafka topic has. If known, a replay begins reading at its start offsets.
    partitions: int | None = None
    log: str | None = None

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None and self.topic is not None

    @classmethod
    def from_conf(cls, spark: SparkSession, default_path: str | None = None) -> "TopicSource":
        """The configured topic; otherwise the record files under ``default_path``."""
        servers = spark.conf.get(SERVERS_CONF, None)
        topic = spark.conf.get(TOPIC_CONF, None)
        path = spark.conf.get(PATH_CONF, None)
        configured = spark.conf.get(MIN_PARTITIONS_CONF, None)
        min_partitions = int(configured) if configured else None
        if servers and topic:
            return cls(servers=servers, topic=topic, min_partitions=min_partitions)
        if log := spark.conf.get(LOG_CONF, None):
            return cls(log=log)
        if path:
            return cls(path=path)
        if default_path:
            return cls(path=default_path)
        raise ValueError(f"no topic configured: set {SERVERS_CONF} and {TOPIC_CONF}, {LOG_CONF} or {PATH_CONF}")

    def file_options(self) -> dict[str, str]:
        opts = dict(self.options)
        if self.file_pattern:
            opts["pathGlobFilter"] = self.file_pattern
        return opts


def kafka_start(source: TopicSource, starts: dict[int, int]) -> str:
    """Kafka's ``startingOffsets``. It needs an offset for every partition, so without their number all are read."""
    if not starts or not source.partitions:
        return "earliest"
    earliest = -2
    offsets = {str(p): starts.get(p, earliest) for p in range(source.partitions)}
    return json.dumps({source.topic: offsets})


def _log_reader(reader: DataFrameReader | DataStreamReader, source: TopicSource, starts: dict[int, int]) -> DataFrame:
    offsets = json.dumps({str(partition): offset for partition, offset in starts.items()})
    return reader.format(log.FORMAT).options(startingOffsets=offsets, **source.options).load(source.log)


def read_stream(
    spark: SparkSession,
    source: TopicSource,
    starting_offsets: dict[int, int] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame with the record columns.

    The whole topic is read, from the earliest offset. ``starting_offsets``
    maps some or all partitions to the first offset wanted; the others are
    read from their beginning.
    """
    if source.log:
        log.register(spark)
        return _log_reader(spark.readStream, source, starting_offsets or {})
    if source.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", kafka_start(source, starting_offsets or {}))
        )
        if source.min_partitions:
            reader = reader.option("minPartitions", str(source.min_partitions))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return from_offsets(reader.load(), starting_offsets or {})
    reader = spark.readStream.schema(TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in source.file_options().items():
        reader = reader.option(k, v)
    records = reader.parquet(source.path)
    if starting_offsets:
        records = from_offsets(records, starting_offsets)
    return records


def read_batch(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The whole topic as a batch DataFrame."""
    if source.log:
        log.register(spark)
        return _log_reader(spark.read, source, {})
    if source.is_kafka:
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("subscribe", source.topic)
        )
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.schema(TOPIC_RECORDS).options(**source.file_options()).parquet(source.path)


def from_offsets(records: DataFrame, starts: dict[int, int]):
    """Records at or after their partition's start; partitions without a start from the beginning."""
    cond = F.lit(True)
    for partition, offset in starts.items():
        cond = cond & ~((F.col("partition") == partition) & (F.col("offset") < offset))
    return records.filter(cond)


def sink_options(servers: str, topic: str, compression: str = "gzip") -> dict[str, str]:
    """Options of a Kafka writer, in batch and in streams."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.compression.type": compression}


def write_records(records: DataFrame, servers: str, topic: str, compression: str = "gzip") -> None:
    """Publish ``key, value`` records to a Kafka topic (batch)."""
    records.select("key", "value").write.format("kafka").options(**sink_options(servers, topic, compression)).save()


def topic_sink(servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """A sink for micro-batches of ``key, value`` records: a Kafka topic."""
    return lambda batch, batch_id: write_records(batch, servers, topic)


def write_log(records: DataFrame, path: str, partitions: int = 6, replace: bool = False) -> None:
    """Publish records (key, value and, if known, partition and timestamp) to a log, in their order (batch)."""
    log.register(records.sparkSession)
    if "timestamp" not in records.columns:
        records = records.withColumn("timestamp", F.current_timestamp())
    mode = "overwrite" if replace else "append"
    records.write.format(log.FORMAT).mode(mode).option("partitions", partitions).save(path)


def publish_to_log(records: DataFrame, path: str, checkpoint: str, partitions: int = 6) -> StreamingQuery:
    """Publish a stream of ``key, value`` records to a log, exactly once, until all present are written."""
    log.register(records.sparkSession)
    rows = records.select("key", "value", F.current_timestamp().alias("timestamp"))
    options = {"path": path, "partitions": partitions, "checkpointLocation": checkpoint}
    return rows.writeStream.format(log.FORMAT).options(**options).trigger(availableNow=True).start()
