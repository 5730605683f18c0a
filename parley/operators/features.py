"""Hashed term-count features of message text.

Tokens are hashed into ``NUM_FEATURES`` buckets and counted per message. The
counts are computed inside each row with higher-order functions, so no
exploded token rows are shuffled; long forms are produced only where a
report needs them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import (
    LABEL_WORDS,
    NUM_FEATURES,
    run_ends,
    run_lengths,
    bucket_terms,
    token_buckets,
    tokenize,
)


def with_buckets(
    df: DataFrame,
    text_col: str = "message",
    num_features: int = NUM_FEATURES,
    words: Sequence[str] = LABEL_WORDS,
    out: str = "buckets",
) -> DataFrame:
    """Bucket of every token of ``text_col``, in token order."""
    return df.withColumn(out, token_buckets(tokenize(F.col(text_col), words), num_features))


def featurize(
    df: DataFrame,
    text_col: str = "message",
    num_features: int = NUM_FEATURES,
    words: Sequence[str] = LABEL_WORDS,
) -> DataFrame:
    """Add ``indices`` (ascending distinct buckets) and ``values`` (their counts)."""
    buckets = with_buckets(df, text_col, num_features, words, out="_buckets")
    runs = buckets.withColumn("_buckets", F.array_sort("_buckets")).withColumn("_ends", run_ends(F.col("_buckets")))
    return (
        runs.withColumn("indices", F.transform("_ends", lambda end: F.get("_buckets", end - 1)))
        .withColumn("values", run_lengths(F.col("_ends")))
        .drop("_buckets", "_ends")
    )


def vectorizer(num_features: int = NUM_FEATURES, input_col: str = "bucket_terms", output_col: str = "features"):
    """A fixed-vocabulary counter turning bucket strings into a sparse vector.

    The vocabulary is the bucket numbers themselves, in order, so term ``"17"``
    lands at index 17. It needs no fitting and runs in the JVM on streams too.
    """
    vocabulary = [str(i) for i in range(num_features)]
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol=input_col, outputCol=output_col)


def with_feature_vector(
    df: DataFrame,
    text_col: str = "message",
    num_features: int = NUM_FEATURES,
    words: Sequence[str] = LABEL_WORDS,
) -> DataFrame:
    """Add an ML ``features`` vector of hashed term counts (an empty vector for a null text).

    The vectoriser never sees a null, whatever order the optimizer evaluates
    filters and projections in.
    """
    terms = with_buckets(df, text_col, num_features, words, out="_buckets").withColumn(
        "bucket_terms", F.coalesce(bucket_terms(F.col("_buckets")), F.array().cast("array<string>"))
    )
    return vectorizer(num_features).transform(terms).drop("_buckets", "bucket_terms")


def term_counts_long(
    df: DataFrame,
    id_col: str = "id",
    text_col: str = "message",
    num_features: int = NUM_FEATURES,
    words: Sequence[str] = LABEL_WORDS,
) -> DataFrame:
    """Long form ``(id, bucket, tf)``: one row per distinct id and non-empty bucket.

    Rows sharing an id are copies, so the long form is made distinct; the
    per-row counts are exact before that step, so no token rows are shuffled.
    """
    feats = featurize(df.filter(F.col(text_col).isNotNull()), text_col, num_features, words)
    long = feats.select(
        F.col(id_col).alias("id"),
        F.explode(F.arrays_zip(F.col("indices").alias("bucket"), F.col("values").alias("tf"))).alias("e"),
    ).select("id", F.col("e.bucket").alias("bucket"), F.col("e.tf").cast("bigint").alias("tf"))
    return long.distinct()


def bucket_collisions(
    df: DataFrame,
    text_col: str = "message",
    num_features: int = NUM_FEATURES,
    words: Sequence[str] = LABEL_WORDS,
) -> DataFrame:
    """Distinct tokens, occurrences and the most frequent token of each bucket."""
    tokens = df.filter(F.col(text_col).isNotNull()).select(
        F.explode(tokenize(F.col(text_col), words)).alias("token")
    )
    per_token = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    per_token = per_token.withColumn("bucket", F.pmod(F.hash("token"), F.lit(num_features)).cast("int"))
    return per_token.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.sum("n").alias("n_occurrences"),
        # Most occurrences first, then the smallest token.
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("token"))).getField("token").alias("top_token"),
    )
