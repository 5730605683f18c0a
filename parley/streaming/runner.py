"""Running streaming queries with checkpoints, exactly once into files.

Three shapes cover the jobs:

* ``append_files``: a stateless or watermarked stream into a Parquet file
  sink. The sink's commit log makes output exactly once across restarts.
* ``per_batch``: ``foreachBatch`` for work that needs batch operators inside a
  micro-batch (aggregating gram scores, for instance). Each batch writes its
  own folder, named by batch id, so a replayed batch replaces its own output
  and never adds a second copy.
* ``updated_state``: a stateful aggregation in update mode; its running state
  lives in the checkpoint, every batch writes the groups it changed to a
  folder named by batch id, and the newest row of each group is its current
  value.

``until_done`` runs a query with the ``availableNow`` trigger: everything
present when it starts, then stop. A long-running service would use a
processing-time trigger instead.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.operators.util import broadcast_if_small, spread

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
COMMITS_SUFFIX = "_commits"


def until_done(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def append_files(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, fmt: str = "parquet"
) -> StreamingQuery:
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_dir)


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt, then mark the batch committed.

    Every attempt adds a marker of its own, so a crash while one is written
    never hides the batch: its replay adds another. Names begin with the time,
    and readers take the earliest marked attempt of each batch.
    """
    attempt = f"a{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")
    marker = df.sparkSession.createDataFrame([(attempt,)], f"{ATTEMPT_COLUMN} string")
    marker.coalesce(1).write.mode("append").parquet(f"{out_dir}{COMMITS_SUFFIX}/{BATCH_COLUMN}={batch_id}")


def committed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of the earliest committed attempt at each batch, with their ``batch_id``."""
    written = spark.read.parquet(out_dir)
    markers = spark.read.schema(f"{ATTEMPT_COLUMN} string, {BATCH_COLUMN} int").parquet(f"{out_dir}{COMMITS_SUFFIX}")
    commits = markers.groupBy(BATCH_COLUMN).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    # One marker per micro-batch: the table grows with batches, not with data.
    return written.join(broadcast_if_small(commits), [BATCH_COLUMN, ATTEMPT_COLUMN]).drop(ATTEMPT_COLUMN)


Sink = Callable[[DataFrame, int], None]


def show_batch(batch: DataFrame, batch_id: int) -> None:
    """A sink that prints the first rows of every micro-batch to the console."""
    print(f"batch {batch_id}")
    batch.show(truncate=False)


def per_batch(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink: str | Sink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply a batch ``transform`` to every micro-batch and pass it to ``sink``.

    A folder gets every batch exactly once, as a committed attempt. Any other
    sink gets a batch again if the stream stopped while it was being written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(spread(batch))
        if isinstance(sink, str):
            write_batch(rows, sink, batch_id)
        else:
            sink(rows, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything committed by ``per_batch``, without the batch column."""
    return committed(spark, out_dir).drop(BATCH_COLUMN)


def updated_state(
    aggregated: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation in update mode: each batch writes only the groups it changed.

    The running state stays in the checkpoint; the output grows with the
    changes, not with the whole state, and ``latest_rows`` reads the current
    value of every group back.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, out_dir, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The newest committed row of every group (by batch id), one hash aggregation."""
    written = committed(spark, out_dir)
    values = [c for c in written.columns if c not in keys and c != BATCH_COLUMN]
    newest = written.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    )
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
