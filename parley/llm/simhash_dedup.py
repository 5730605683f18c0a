"""Near-duplicate detection by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within d bits of each other both lie within d/2 bits of some
value between them. So every distinct fingerprint emits all values within d/2
bits, and those that meet at a value are linked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.common import only_rows, stored
from parley.llm.components import connected_components

SHINGLE = 3
MAX_BITS = 2
SEED = 42
BLOCK = 1 << 16  # shingles whose bits are unpacked at a time


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text, as a signed integer; 0 without words.

    Words are split at ASCII white space with A-Z lower-cased. Shingles are
    hashed with XXH64, repeats included; a bit is 1 if it is set in over half.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED) for i in range(start, min(n, start + BLOCK))
        ]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    ``max_bits`` is even. All fingerprints that emit one value lie within
    ``max_bits`` of each other, so linking each to the smallest of them joins
    the same components as all pairs would. With distance 2 at most 65 meet at
    one value, whatever the data.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side covers half the distance")
    masks = [
        sum(1 << bit for bit in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)
    ]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    balls = fingerprints.select("fingerprint", F.explode(F.lit(masks)).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value")
    )
    met = balls.withColumn("lowest", F.min("fingerprint").over(Window.partitionBy("value")))
    return (
        met.filter("fingerprint <> lowest")
        .select("fingerprint", "lowest")
        .distinct()
        .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("lowest"))) <= max_bits)
    )


def near_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row of ``docs`` with its group of near duplicates.

    Returns doc_id, row_hash, fingerprint, component_id (the smallest id that
    links reach, null if all are null) and ``first``, the (doc_id, row_hash) of
    that row. Null and empty texts have fingerprint 0 and are linked like any
    other. Copies share a fingerprint and meet before anything is linked.
    """
    rows = stored(
        docs.select(
            "doc_id", F.xxhash64("text").alias("row_hash"), fingerprint_column(F.col("text"), shingle).alias("fingerprint")
        ),
        "simhash_dedup",
    )
    rank = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_hash")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(rank).alias("first")), "simhash_dedup")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    firsts = grouped.groupBy("root").agg(F.min("first").alias("first"))
    groups = grouped.drop("first").join(firsts, "root").select("fingerprint", "first")
    # Stored first, so that both sides are shuffled for the join and Spark can split a very large group.
    return rows.join(stored(groups, "simhash_dedup"), "fingerprint").select(
        "doc_id", "row_hash", "fingerprint", F.col("first.doc_id").alias("component_id"), "first"
    )


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, with the columns of ``docs``."""
    kept = (
        near_groups(docs, shingle, max_bits)
        .filter(F.expr("doc_id <=> first.doc_id and row_hash = first.row_hash"))
        .groupBy("doc_id", "row_hash")
        .agg(F.count("*").alias("repeats"))
    )
    return only_rows(docs, stored(kept, "simhash_dedup"))
