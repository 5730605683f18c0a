"""Training the boosted-tree sentiment classifier and evaluating predictions.

The training set is the balanced corpus minus unusable rows, featurised with
hashed term counts and split 70/30 by a salted hash of the id. The model is
Spark ML's two-class boosted trees with the settings the classifier has always
used: 30 iterations of depth 6, step 0.1 and log loss. Evaluation metrics are
one grouped aggregation per split.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.labels import numeric_label
from parley.functions.text import LABEL_WORDS, NUM_FEATURES
from parley.operators.boosting import GBTClassifier
from parley.operators.features import with_feature_vector
from parley.operators.sampling import balance_classes, split_column, with_reject_reason


VALUES_PER_TASK = 2**29  # rows times features of one task when fitting; absent features take no room
WORTH_A_TASK = 2**26  # with fewer of them, starting another task takes longer than it saves


@dataclass(frozen=True)
class FeatureSettings:
    """How text becomes features; saved beside a model so scoring matches training."""

    num_features: int = NUM_FEATURES
    label_words: tuple[str, ...] = LABEL_WORDS


@dataclass(frozen=True)
class BoostSettings:
    max_iter: int = 30
    max_depth: int = 6
    step_size: float = 0.1
    max_bins: int = 32
    seed: int = 42
    train_percent: int = 70
    features: FeatureSettings = field(default_factory=FeatureSettings)


class EmptyTrainingSet(ValueError):
    """There is nothing to fit a model on."""


def labelled_examples(balanced: DataFrame, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Good rows of a balanced set with ``label``, ``split`` and a ``features`` vector."""
    marked = balanced if "reject_reason" in balanced.columns else with_reject_reason(balanced)
    good = marked.filter(F.col("reject_reason").isNull())
    with_label = good.select(
        "id",
        "message",
        numeric_label(F.col("isPositive")).cast("double").alias("label"),
        split_column("id", settings.train_percent).alias("split"),
    )
    f = settings.features
    return with_feature_vector(with_label, "message", f.num_features, f.label_words)


def training_examples(corpus: DataFrame, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Balance the corpus, drop rejects, featurise and split."""
    return labelled_examples(balance_classes(corpus), settings)


def fit(train: DataFrame, settings: BoostSettings = BoostSettings()) -> GBTClassificationModel:
    """Fit the two-class boosted trees; an empty training set raises ``EmptyTrainingSet``."""
    rows = train.count()
    if not rows:
        raise EmptyTrainingSet("the training set is empty: no usable row in either class")
    # Every task sums up all features at each level, so there are no more of them than needed.
    cores = train.sparkSession.sparkContext.defaultParallelism
    size = rows * settings.features.num_features
    tasks = max(math.ceil(size / VALUES_PER_TASK), min(cores, math.ceil(size / WORTH_A_TASK)))
    if tasks > cores:
        tasks = math.ceil(tasks / cores) * cores
    # A small set is shuffled, so that all cores still compute its features.
    train = train.coalesce(tasks) if cores <= tasks <= train.rdd.getNumPartitions() else train.repartition(tasks)
    classifier = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=settings.max_iter,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        maxBins=settings.max_bins,
        lossType="logistic",
        subsamplingRate=1.0,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        featureSubsetStrategy="all",
        seed=settings.seed,
    )
    return classifier.fit(train)


def save_model(
    spark: SparkSession, model: GBTClassificationModel, path: str, settings: BoostSettings = BoostSettings()
) -> str:
    """Save the model and, beside it, the feature settings it was trained with."""
    model.write().save(f"{path}/model")
    meta = json.dumps(asdict(settings.features), ensure_ascii=False)
    spark.createDataFrame([(meta,)], "settings string").coalesce(1).write.text(
        f"{path}/feature_settings"
    )
    return path


def load_model(spark: SparkSession, path: str) -> tuple[GBTClassificationModel, FeatureSettings]:
    model = GBTClassificationModel.load(f"{path}/model")
    raw = json.loads(spark.read.text(f"{path}/feature_settings").first()[0])
    return model, FeatureSettings(raw["num_features"], tuple(raw["label_words"]))


def saved_nodes(spark: SparkSession, path: str) -> DataFrame:
    """The saved model's trees as a node table ``(tree_id, tree_weight, node)``."""
    data = spark.read.parquet(f"{path}/model/data")
    # Tree metadata is stored as (tree id, metadata JSON, weight) tuples.
    meta = spark.read.parquet(f"{path}/model/treesMetadata")
    meta = meta.toDF("tree_id", "metadata", "tree_weight").select("tree_id", "tree_weight")
    return data.select(F.col("treeID").alias("tree_id"), F.col("nodeData").alias("node")).join(
        meta, "tree_id"
    ).select("tree_id", "tree_weight", "node")


def class_tallies(scored: DataFrame) -> DataFrame:
    """Rows and correct predictions per true class and split (one grouped aggregation)."""
    label = F.col("label")
    right = F.col("prediction") == label
    return scored.groupBy("split").agg(
        F.count_if(label == 1).alias("n_positive"),
        F.count_if(label == 0).alias("n_negative"),
        F.count_if((label == 1) & right).alias("positive_correct"),
        F.count_if((label == 0) & right).alias("negative_correct"),
    )


def class_accuracy(tallies: DataFrame) -> DataFrame:
    """Correct share of each true class per split; null for an empty class."""
    return tallies.select(
        "split",
        F.try_divide(F.col("positive_correct").cast("double"), F.col("n_positive")).alias("positive_accuracy"),
        F.try_divide(F.col("negative_correct").cast("double"), F.col("n_negative")).alias("negative_accuracy"),
    )


def error_rate(scored: DataFrame) -> DataFrame:
    """Rows and misclassified share per split."""
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("error"),
    )


def evaluation_report(scored: DataFrame) -> DataFrame:
    """Counts, per-class accuracy and error per split, in one aggregation."""
    tallies = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("positive_correct"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("negative_correct"),
    )
    return tallies.select(
        "split",
        "n_rows",
        "n_positive",
        "n_negative",
        "positive_correct",
        "negative_correct",
        F.try_divide(F.col("positive_correct").cast("double"), F.col("n_positive")).alias("positive_accuracy"),
        F.try_divide(F.col("negative_correct").cast("double"), F.col("n_negative")).alias("negative_accuracy"),
        F.try_divide(
            (F.col("n_rows") - F.col("positive_correct") - F.col("negative_correct")).cast("double"), F.col("n_rows")
        ).alias("error_rate"),
    )
