"""Helpers shared by the operators: stored tables, word splitting, labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.session import run_dir

# White space is the six ASCII characters space, \t, \n, \v, \f and \r; words are what lies between.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; empty for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def without_spaces(text: Column) -> Column:
    """The text with every white-space character removed; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage at files that every executor can read, so a lost
    executor costs only its running tasks.
    """
    path = run_dir(df.sparkSession, job) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1), one row per id; other labels are left out and an id labelled both ways counts as 0."""
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    return known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents.

    The sample is the labels with the smallest hashes of their id, so reruns
    agree. Its size is bounded by ``rows``, so it is broadcast to the documents
    and no text is shuffled.
    """
    chosen = document_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def row_hash(df: DataFrame) -> DataFrame:
    """Add ``row_hash``, which with ``doc_id`` tells rows apart even if ids are null or repeated."""
    return df.withColumn("row_hash", F.xxhash64("text"))


def only_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (doc_id, row_hash), each once, with all their columns.

    Texts are shuffled once, by id. If a document is repeated with the same id
    and text, its rows collapse before the shuffle.
    """
    rows = row_hash(docs.select(F.struct("*").alias("row"), "doc_id", "text")).drop("text")
    found = rows.alias("d").join(
        kept.select("doc_id", "row_hash").alias("k"),
        F.expr("d.doc_id <=> k.doc_id and d.row_hash = k.row_hash"),
        "left_semi",
    )
    most = kept.agg(F.max("repeats")).first()[0]
    if most is not None and most > 1:
        found = found.dropDuplicates(["doc_id", "row_hash"])
    return found.select("row.*")
