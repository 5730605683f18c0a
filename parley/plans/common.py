"""Pieces shared by the jobs: reading tables and scoring with a tree model."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.labels import in_any_class, numeric_label
from parley.functions.text import LABEL_WORDS, NUM_FEATURES
from parley.operators.features import with_feature_vector
from parley.operators.trees import load_ensemble, to_classifier
from parley.session import run_dir
from parley.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def saved_classifier(spark: SparkSession, base_dir: str) -> GBTClassificationModel:
    """The saved sentiment model (``gbt_nodes``), checked and loaded once."""
    return to_classifier(spark, load_ensemble(table(spark, base_dir, "gbt_nodes")), NUM_FEATURES)


def with_sentiment(
    df: DataFrame,
    classifier: GBTClassificationModel,
    text_col: str = "text",
    out_col: str = "sentiment",
    num_features: int = NUM_FEATURES,
    words: tuple[str, ...] = LABEL_WORDS,
) -> DataFrame:
    """Add 1.0 (positive) or 0.0 (negative) from the tree model; null for a null text."""
    scorer = classifier.copy().setPredictionCol(out_col).setRawPredictionCol("").setProbabilityCol("")
    scored = scorer.transform(with_feature_vector(df, text_col, num_features, words)).drop("features")
    return scored.withColumn(out_col, F.when(F.col(text_col).isNotNull(), F.col(out_col)))


def id_split(id_col: str = "id") -> Column:
    """The evaluation split of the saved model: ids ending in 0-6 trained it."""
    return F.when(F.pmod(F.col(id_col), F.lit(10)) < 7, F.lit("train")).otherwise(F.lit("validation"))


def usable_labelled(corpus: DataFrame) -> DataFrame:
    """Labelled rows with a text and a label joining a class, with a numeric ``label``."""
    return corpus.filter(F.col("message").isNotNull() & in_any_class(F.col("isPositive"))).withColumn(
        "label", numeric_label(F.col("isPositive"))
    )


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    For small derived tables used several times (a size check, a broadcast,
    every micro-batch): they are computed once, and the lineage is cut.
    """
    path = run_dir(spark, job) + "/table"
    df.write.parquet(path)
    return spark.read.parquet(path)
