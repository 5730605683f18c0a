"""Exact deduplication of long texts by recipes of content-defined chunks.

A text is cut where its own content says so. Every chunk gets a 64-bit
identifier, verified against the chunk's SHA-256 over the whole corpus, and
two texts are equal when their ordered lists of identifiers are. Only
identifiers are shuffled, some forty bytes for each chunk, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import only_rows, stored, without_spaces

# A chunk ends at the first punctuation mark after 512 characters, or at 4096 characters.
CHUNK = r"(?s).{511,4095}?\p{P}|.{1,4096}"


def recipes(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, row_hash, chars, text_sha256 and ``chunks`` (id, digest) in text order.

    White space is removed before cutting. A null text counts as empty and has no chunks.
    """
    normal = docs.select(
        "doc_id",
        F.xxhash64("text").alias("row_hash"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
        without_spaces(F.col("text")).alias("normal"),
    )
    return normal.select(
        "doc_id",
        "row_hash",
        "chars",
        F.sha2("normal", 256).alias("text_sha256"),
        F.transform(
            F.regexp_extract_all("normal", F.lit(CHUNK), F.lit(0)),
            lambda chunk: F.struct(F.xxhash64(chunk).alias("id"), F.unhex(F.sha2(chunk, 256)).alias("digest")),
        ).alias("chunks"),
    )


def ambiguous_ids(recipe_table: DataFrame) -> list[int]:
    """Identifiers that different chunks share.

    Among n distinct chunks about n²/2⁶⁵ pairs share a 64-bit identifier: none
    in practice, and some hundreds among 10¹¹ chunks, so the list stays small.
    """
    chunks = recipe_table.select(F.explode("chunks").alias("chunk")).select("chunk.*")
    clashes = chunks.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    return [r["id"] for r in clashes.filter("low <> high").select("id").collect()]


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the row that stays of its group of equal texts.

    Returns doc_id, row_hash, keep_id, group_size, kept, text_sha256 and
    ``repeats``. Texts are equal if they are identical without white space;
    null and empty texts are one group. The longest original stays, then the
    smallest id; a null id comes last. Rows repeated with the same id and text
    are one document: all of them are marked as kept, and ``repeats`` of that
    row counts them.
    """
    table = stored(recipes(docs), "exact_dedup")
    clashing = ambiguous_ids(table)
    recipe = F.transform("chunks", lambda chunk: chunk["id"])
    digests = F.transform(F.filter("chunks", lambda chunk: chunk["id"].isin(clashing)), lambda chunk: chunk["digest"])
    rows = table.select(
        "doc_id",
        "row_hash",
        "text_sha256",
        F.struct((-F.col("chars")).alias("shorter"), F.isnull("doc_id").alias("no_id"), "doc_id", "row_hash").alias("rank"),
        (F.struct(recipe.alias("ids"), digests.alias("digests")) if clashing else recipe).alias("recipe"),
    )
    # Copies of one row meet in a partial count before they are shuffled.
    groups = (
        rows.groupBy("recipe", "rank")
        .agg(F.count("*").alias("repeats"))
        .groupBy("recipe")
        .agg(F.min(F.struct("rank", "repeats")).alias("first"), F.sum("repeats").alias("group_size"))
    )
    # Stored first, so that both sides are shuffled for the join and Spark can split a very large group.
    return rows.join(stored(groups, "exact_dedup"), "recipe").select(
        "doc_id",
        "row_hash",
        F.col("first.rank.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("first.rank")).alias("kept"),
        "text_sha256",
        F.col("first.repeats").alias("repeats"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    kept = duplicate_groups(docs).filter("kept").select("doc_id", "row_hash", "repeats")
    return only_rows(docs, stored(kept, "exact_dedup"))
