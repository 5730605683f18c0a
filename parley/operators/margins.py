"""Margins of the tree model: how far a text lies from the border between the classes.

The margin is the sum of all tree outputs. Above 0 the class is positive.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.text import run_ends, run_lengths, token_bucket, tokenize
from parley.operators.features import featurize, vectorizer, with_feature_vector
from parley.operators.trees import Ensemble


def _add_margin(df: DataFrame, classifier: GBTClassificationModel, out_col: str) -> DataFrame:
    """Add the margin of ``features``, which is dropped."""
    scorer = classifier.copy().setRawPredictionCol("_raw").setPredictionCol("").setProbabilityCol("")
    scored = scorer.transform(df)
    # Spark ML's raw prediction holds one value for each class: the margin's negative and the margin.
    return scored.withColumn(out_col, F.get(vector_to_array("_raw"), F.lit(1))).drop("_raw", "features")


def with_margin(df: DataFrame, classifier: GBTClassificationModel, text_col: str, out_col: str = "margin") -> DataFrame:
    """Add each text's margin, rounded to 9 decimals."""
    scored = _add_margin(with_feature_vector(df, text_col), classifier, out_col)
    return scored.withColumn(out_col, F.round(out_col, 9))


def token_effects(df: DataFrame, classifier: GBTClassificationModel, ensemble: Ensemble, text_col: str) -> DataFrame:
    """What each distinct token adds to a message's margin: ``token``, ``effect`` and ``flips``.

    ``effect`` is the margin minus that of the message without the token, and
    ``flips`` tells whether the class changes without it. Tokens whose bucket
    no tree looks at never have an effect and are left out, as is the empty token.

    Each token needs one more scoring of its message. So that long messages
    stay cheap, it sees only buckets that the trees look at, and counts above
    every threshold are lowered to the first such count, which no tree can tell apart.
    """
    splits = [n for tree in ensemble.trees for n in tree.nodes.values() if not n.is_leaf]
    seen = {n.feature for n in splits}
    most = max((math.floor(n.threshold) + 1 for n in splits), default=1)
    looked_at = F.lit([i in seen for i in range(classifier.numFeatures)])

    def terms(removed_bucket: Column, removed: Column) -> Column:
        def copies(c: Column) -> Column:
            left = c["n"] - F.when(c["bucket"] == removed_bucket, removed).otherwise(0)
            return F.array_repeat(c["bucket"].cast("string"), F.least(left, F.lit(most)).cast("int"))

        return F.flatten(F.transform("_counts", copies))

    counts = F.arrays_zip(F.col("indices").alias("bucket"), F.col("values").alias("n"))
    messages = (
        featurize(df, text_col, classifier.numFeatures)
        .withColumn("_counts", F.filter(counts, lambda c: F.get(looked_at, c["bucket"])))
        .withColumn("_tokens", F.array_sort(tokenize(F.col(text_col))))
        .withColumn("_ends", run_ends(F.col("_tokens")))
        .withColumn("_lengths", run_lengths(F.col("_ends")))
        .select("_counts", "_tokens", "_ends", "_lengths", terms(F.lit(-1), F.lit(0.0)).alias("bucket_terms"))
    )
    whole = _add_margin(vectorizer(classifier.numFeatures).transform(messages).drop("bucket_terms"), classifier, "_whole")

    def distinct_token(end: Column, i: Column) -> Column:
        token = F.get("_tokens", end - 1)
        bucket = token_bucket(token, classifier.numFeatures)
        return F.struct(token.alias("token"), F.get("_lengths", i).alias("n"), bucket.alias("bucket"))

    tokens = F.transform("_ends", distinct_token)
    tokens = F.filter(tokens, lambda t: (t["token"] != "") & F.get(looked_at, t["bucket"]))
    each = whole.select("_whole", "_counts", F.explode(tokens).alias("_t"))
    without = each.select("_whole", F.col("_t.token").alias("token"), terms(F.col("_t.bucket"), F.col("_t.n")).alias("bucket_terms"))
    scored = _add_margin(vectorizer(classifier.numFeatures).transform(without), classifier, "_without")
    return scored.select(
        "token",
        F.round(F.col("_whole") - F.col("_without"), 9).alias("effect"),
        ((F.col("_whole") > 0) != (F.col("_without") > 0)).alias("flips"),
    )
