"""Reports over the labelled sentiment corpus.

All of these are single-pass aggregations (global or grouped), so they
pre-aggregate map-side and never gather one class or one text into a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.labels import encode_label, in_any_class, in_negative, in_positive
from parley.functions.text import LABEL_WORDS
from parley.operators.util import one_row

POSITIVE = "positive"
NEGATIVE = "negative"


def class_array(label: Column) -> Column:
    """The classes a label joins: none, one, or both for a text holding both marks."""
    return F.filter(
        F.array(
            F.when(in_positive(label), F.lit(POSITIVE)),
            F.when(in_negative(label), F.lit(NEGATIVE)),
        ),
        lambda c: c.isNotNull(),
    )


def with_classes(df: DataFrame, label_col: str = "isPositive") -> DataFrame:
    """One row per (row, class it joins); rows joining no class drop out.

    One scan with a generator, instead of two filtered scans and a union.
    """
    return df.withColumn("class", F.explode(class_array(F.col(label_col))))


def usable_rows(df: DataFrame, text_col: str = "message", label_col: str = "isPositive") -> DataFrame:
    """Rows that can train or score: a text, and a label that joins a class."""
    return df.filter(F.col(text_col).isNotNull() & in_any_class(F.col(label_col)))


def class_counts(df: DataFrame, label_col: str = "isPositive") -> DataFrame:
    """Total, positive and negative row counts and the smaller class size."""
    label = F.col(label_col)
    counts = df.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(in_positive(label)).alias("n_positive"),
        F.count_if(in_negative(label)).alias("n_negative"),
    )
    return counts.withColumn("minority", F.least("n_positive", "n_negative"))


def label_value_report(df: DataFrame, label_col: str = "isPositive") -> DataFrame:
    """How each distinct label text is treated: classes joined and numeric label."""
    label = F.col("label_value")
    return (
        df.groupBy(F.col(label_col).alias("label_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "label_value",
            "n_rows",
            in_positive(label).alias("in_positive"),
            in_negative(label).alias("in_negative"),
            encode_label(label).alias("encoded_label"),
        )
    )


def label_word_leakage(
    df: DataFrame,
    words: Sequence[str] = LABEL_WORDS,
    text_col: str = "message",
    label_col: str = "isPositive",
) -> DataFrame:
    """Share of each class whose lower-cased text contains each label word.

    One global aggregation yields every count; ``stack`` turns it into one row
    per class and word, so both classes appear even when one is empty.
    """
    rows = df.filter(F.col(text_col).isNotNull())
    lowered = F.lower(F.col(text_col))
    label = F.col(label_col)
    aggs = [
        F.count_if(in_positive(label)).alias("n_class_positive"),
        F.count_if(in_negative(label)).alias("n_class_negative"),
    ]
    for i, word in enumerate(words):
        has = lowered.contains(word)
        aggs.append(F.count_if(in_positive(label) & has).alias(f"pos_{i}"))
        aggs.append(F.count_if(in_negative(label) & has).alias(f"neg_{i}"))
    totals = rows.agg(*aggs)
    entries = []
    for i, word in enumerate(words):
        escaped = word.replace("'", "''")
        entries.append(f"'{POSITIVE}', '{escaped}', pos_{i}, n_class_positive")
        entries.append(f"'{NEGATIVE}', '{escaped}', neg_{i}, n_class_negative")
    stacked = totals.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) as (class, word, n_rows, n_class)"
    )
    return stacked.withColumn("share", F.try_divide(F.col("n_rows"), F.col("n_class")).cast("double"))


def corpus_quality_report(
    df: DataFrame, id_col: str = "id", text_col: str = "message", label_col: str = "isPositive"
) -> DataFrame:
    """Repeated rows, missing or blank text, unlabelled rows and shared texts."""
    text = F.col(text_col)
    simple = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col(id_col)).alias("n_ids"),
        F.count_if(text.isNull()).alias("n_null_message"),
        F.count_if(text.isNotNull() & (F.rtrim(text, F.lit(" ")) == "")).alias("n_blank_message"),
        F.count_if(~in_any_class(F.col(label_col))).alias("n_unlabelled"),
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    shared = (
        df.filter(text.isNotNull())
        .groupBy(text)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(id_col)).alias("ids"))
        .agg(F.coalesce(F.sum(F.when(F.col("ids") > 1, F.col("rows"))), F.lit(0)).alias("n_shared_text"))
    )
    combined = one_row(simple, distinct_rows, shared)
    return combined.select(
        "n_rows",
        "n_ids",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated"),
        "n_null_message",
        "n_blank_message",
        "n_unlabelled",
        F.col("n_shared_text").cast("bigint").alias("n_shared_text"),
    )


def repost_label_conflicts(
    df: DataFrame, id_col: str = "id", text_col: str = "message", label_col: str = "isPositive"
) -> DataFrame:
    """Texts that occur in both the positive and the negative class."""
    label = F.col(label_col)
    return (
        df.filter(F.col(text_col).isNotNull())
        .groupBy(F.col(text_col).alias("message"))
        .agg(
            F.count_if(in_positive(label)).alias("n_positive"),
            F.count_if(in_negative(label)).alias("n_negative"),
            F.count_distinct(F.col(id_col)).alias("n_ids"),
        )
        .filter((F.col("n_positive") > 0) & (F.col("n_negative") > 0))
    )
