"""A partitioned message log in a shared folder, read and written like a Kafka topic.

``format("message_log")`` has the record columns of a topic. Every record has an
offset within its partition, and readers may start at given offsets. It serves
where no broker is at hand: archives, replays and tests.

Writing tasks store their records as segments without offsets. Only the commit,
one small file written by the driver, gives them their place in the log, so
readers never see a part of a write, and failed tasks leave nothing behind that
is read. One job at a time may write to a log.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamArrowWriter,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

FORMAT = "message_log"
COLUMNS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


@dataclass
class Segment(InputPartition):
    """Records of one partition in a file; in the log their offsets begin at ``first``."""

    partition: int
    file: str
    count: int
    first: int = 0
    start: int = 0  # offsets that are wanted
    end: int = 0


@dataclass
class Written(WriterCommitMessage):
    task: int
    segments: list[Segment]


@dataclass
class Log:
    """The commits in a log's folder, in order. Each holds its segments and where every partition ends after it."""

    path: str
    topic: str = field(init=False)

    def __post_init__(self) -> None:
        self.files, self.root = fs.FileSystem.from_uri(self.path)
        self.topic = self.root.rstrip("/").rsplit("/", 1)[-1]

    def commits(self) -> Iterator[dict]:
        """Newest first, back to the last one that replaced the log."""
        found = self.files.get_file_info(fs.FileSelector(f"{self.root}/commits", allow_not_found=True))
        for info in sorted((f for f in found if f.path.endswith(".json")), key=lambda f: f.path, reverse=True):
            with self.files.open_input_stream(info.path) as stream:
                commit = json.loads(stream.read())
            yield commit
            if commit["replaces"]:
                return

    def ends(self) -> dict[str, int]:
        return next(self.commits(), {"ends": {}})["ends"]

    def between(self, start: dict[str, int], end: dict[str, int]) -> list[Segment]:
        """Segments with records from the start offsets (0 if not given) up to the end offsets."""
        found = []
        for commit in self.commits():
            for values in commit["segments"]:
                segment, name = Segment(**values), str(values["partition"])
                segment.start = max(segment.first, start.get(name, 0))
                segment.end = min(segment.first + segment.count, end.get(name, 0))
                if segment.start < segment.end:
                    found.append(segment)
        return found

    def commit(self, written: list[Written | None], replaces: bool = False, writer: str = "", batch: int = -1) -> None:
        """Append segments in the order of their tasks. A batch that the same writer committed before is left out."""
        before = list(self.commits())
        if batch >= 0 and any(c["writer"] == writer and c["batch"] >= batch for c in before):
            return
        ends = dict(before[0]["ends"]) if before and not replaces else {}
        segments = []
        for message in sorted((w for w in written if w), key=lambda w: w.task):
            for segment in message.segments:
                segment.first = ends.get(str(segment.partition), 0)
                ends[str(segment.partition)] = segment.first + segment.count
                segments.append(vars(segment))
        number = before[0]["number"] + 1 if before else 0
        content = {"number": number, "replaces": replaces, "writer": writer, "batch": batch, "ends": ends, "segments": segments}
        self.files.create_dir(f"{self.root}/commits")
        unfinished = f"{self.root}/commits/{uuid.uuid4().hex}.unfinished"
        with self.files.open_output_stream(unfinished) as stream:
            stream.write(json.dumps(content).encode())
        self.files.move(unfinished, f"{self.root}/commits/{number:020d}.json")

    def read(self, segment: Segment) -> Iterator[pa.RecordBatch]:
        place = segment.first
        with self.files.open_input_file(f"{self.root}/segments/{segment.file}") as stream:
            for batch in pq.ParquetFile(stream).iter_batches():
                skipped = max(0, segment.start - place)
                rows = batch.slice(skipped, max(0, segment.end - place - skipped))
                n, first = len(rows), place + skipped
                place += len(batch)
                if n:
                    columns = [
                        rows["key"],
                        rows["value"],
                        pa.array([self.topic] * n),
                        pa.array([segment.partition] * n, pa.int32()),
                        pa.array(range(first, first + n), pa.int64()),
                        rows["timestamp"],
                        pa.array([0] * n, pa.int32()),
                    ]
                    yield pa.record_batch(columns, [c.split()[0] for c in COLUMNS.split(", ")])

    def write(self, batches: Iterator[pa.RecordBatch], partitions: int) -> Written:
        """Store a task's records, in order, as one segment for each partition."""
        task = TaskContext.get().partitionId()
        self.files.create_dir(f"{self.root}/segments")
        segments: dict[int, Segment] = {}
        writers: dict[int, pq.ParquetWriter] = {}
        try:
            for batch in batches:
                table = pa.table(
                    {
                        "key": batch["key"].cast(pa.binary()),
                        "value": batch["value"].cast(pa.binary()),
                        "timestamp": batch["timestamp"].cast(pa.timestamp("us", "UTC")),
                    }
                )
                if "partition" in batch.schema.names:
                    chosen = batch["partition"].cast(pa.int32())
                else:
                    keys = enumerate(table["key"].to_pylist(), task)
                    chosen = pa.array([(i if key is None else zlib.crc32(key)) % partitions for i, key in keys], pa.int32())
                for partition in chosen.unique().to_pylist():
                    rows = table.filter(pc.equal(chosen, partition))
                    if partition not in writers:
                        segments[partition] = Segment(partition, f"{uuid.uuid4().hex}.parquet", 0)
                        writers[partition] = pq.ParquetWriter(
                            f"{self.root}/segments/{segments[partition].file}", table.schema, filesystem=self.files, compression="gzip"
                        )
                    writers[partition].write_table(rows)
                    segments[partition].count += len(rows)
        finally:
            for writer in writers.values():
                writer.close()
        return Written(task, list(segments.values()))


class LogReader(DataSourceReader):
    def __init__(self, log: Log, start: dict[str, int]) -> None:
        self.log, self.start = log, start

    def partitions(self) -> list[Segment]:
        return self.log.between(self.start, self.log.ends()) or [Segment(0, "", 0)]

    def read(self, segment: Segment) -> Iterator[pa.RecordBatch]:
        return self.log.read(segment) if segment.count else iter(())


class LogStreamReader(DataSourceStreamReader):
    def __init__(self, log: Log, start: dict[str, int]) -> None:
        self.log, self.start = log, start

    def initialOffset(self) -> dict[str, int]:
        return self.start

    def latestOffset(self) -> dict[str, int]:
        return self.start | self.log.ends()

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[Segment]:
        return self.log.between(start, end)

    def read(self, segment: Segment) -> Iterator[pa.RecordBatch]:
        return self.log.read(segment)


class LogWriter(DataSourceArrowWriter):
    def __init__(self, log: Log, partitions: int, replaces: bool) -> None:
        self.log, self.n_partitions, self.replaces = log, partitions, replaces

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        return self.log.write(iterator, self.n_partitions)

    def commit(self, messages: list[Written | None]) -> None:
        self.log.commit(messages, self.replaces)


class LogStreamWriter(DataSourceStreamArrowWriter):
    def __init__(self, log: Log, partitions: int, name: str) -> None:
        self.log, self.n_partitions, self.name = log, partitions, name

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        return self.log.write(iterator, self.n_partitions)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        self.log.commit(messages, writer=self.name, batch=batchId)


class MessageLog(DataSource):
    """Options: ``path``; ``startingOffsets``, such as ``{"0": 12}``, for reading; ``partitions`` (default 6) for writing.

    Written rows have key, value and timestamp. A ``partition`` column may say
    where they go; otherwise records with equal keys share a partition. A
    stream needs its ``checkpointLocation``, which tells repeated batches.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return COLUMNS

    def _start(self) -> dict[str, int]:
        return json.loads(self.options.get("startingOffsets", "{}"))

    def reader(self, schema: StructType) -> LogReader:
        return LogReader(Log(self.options["path"]), self._start())

    def streamReader(self, schema: StructType) -> LogStreamReader:
        return LogStreamReader(Log(self.options["path"]), self._start())

    def writer(self, schema: StructType, overwrite: bool) -> LogWriter:
        return LogWriter(Log(self.options["path"]), int(self.options.get("partitions", 6)), overwrite)

    def streamWriter(self, schema: StructType, overwrite: bool) -> LogStreamWriter:
        return LogStreamWriter(Log(self.options["path"]), int(self.options.get("partitions", 6)), self.options["checkpointLocation"])


def register(spark: SparkSession) -> None:
    """Make ``format("message_log")`` known to a session."""
    spark.dataSource.register(MessageLog)
