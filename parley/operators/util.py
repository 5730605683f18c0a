"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count ever broadcast; beyond it a join falls back to a shuffle.
MAX_BROADCAST_ROWS = 5_000_000


def broadcast_bounded(df: DataFrame, bound: int) -> DataFrame:
    """Broadcast a side whose row count is at most ``bound`` by construction."""
    if bound > MAX_BROADCAST_ROWS:
        return df
    return F.broadcast(df)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; larger sides join by shuffle."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row, without a join."""
    columns = [c for frame in frames for c in frame.columns]
    padded = [
        frame.select([F.col(c) if c in frame.columns else F.lit(None).cast("bigint").alias(c) for c in columns])
        for frame in frames
    ]
    union = padded[0]
    for frame in padded[1:]:
        union = union.unionByName(frame)
    return union.agg(*[F.max(c).alias(c) for c in columns])


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores before heavy per-row text work.

    A table stored as one large row group is read by a single task. Inputs
    with at least as many splits as the session has cores (always the case
    for large tables) are returned unchanged, and streams are never touched.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
