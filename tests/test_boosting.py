"""Trees fitted on sparse counts are those of Spark ML."""

from __future__ import annotations

import pytest
from pyspark.ml import classification
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from parley.operators import boosting
from parley.operators.boosting import FEATURE, find_cuts
from parley.operators.training import saved_nodes


@pytest.fixture(scope="module")
def counts(spark):
    """Rows with up to three of five features, one of them with more counts than bins, and a noisy label."""
    rows = []
    for i in range(600):
        a, b, c = i * 7919 % 61, i * 104729 % 5, i * 1299709 % 3
        values = {j: float(v) for j, v in ((0, a), (1, b), (3, c)) if v}
        rows.append((float((a > 30) + b + (i * 31 % 7 == 0) > 2), Vectors.sparse(5, values)))
    return spark.createDataFrame(rows, ["label", "features"]).repartition(3).cache()


def tree_nodes(spark, model, path):
    model.write().save(f"{path}/model")
    nodes = saved_nodes(spark, str(path)).select("tree_id", "tree_weight", "node.*").orderBy("tree_id", "id").collect()
    return [(n.tree_id, n.tree_weight, n.id, n.leftChild, n.rightChild, n.rawCount, n.split) for n in nodes], [
        (n.prediction, *n.impurityStats, n.gain if n.leftChild > 0 else 0, n.impurity if n.leftChild > 0 else 0) for n in nodes
    ]


def test_trees_equal_those_of_spark_ml(spark, counts, tmp_path):
    settings = {"maxIter": 4, "maxDepth": 3, "stepSize": 0.1, "maxBins": 16, "minInfoGain": 1e-9}
    shape, numbers = tree_nodes(spark, boosting.GBTClassifier(**settings).fit(counts), tmp_path / "sparse")
    expected, expected_numbers = tree_nodes(spark, classification.GBTClassifier(**settings).fit(counts), tmp_path / "ml")
    assert shape == expected
    for found, wanted in zip(numbers, expected_numbers):
        assert found == pytest.approx(wanted, abs=1e-9)


def test_a_model_without_any_feature_predicts_the_commoner_label(spark):
    rows = spark.range(9).select((F.col("id") > 2).cast("double").alias("label"))
    empty = spark.createDataFrame([(Vectors.sparse(5, {}),)], ["features"])
    model = boosting.GBTClassifier(maxIter=2, maxDepth=2).fit(rows.crossJoin(empty))
    assert {r.prediction for r in model.transform(empty).collect()} == {1.0}


def test_cuts_lie_between_counts():
    sizes = [(2 * FEATURE + 1, 3), (2 * FEATURE + 4, 2), (5 * FEATURE + 2, 10)]
    assert find_cuts(sizes, 10, 32).tolist() == [2 * FEATURE + 0.5, 2 * FEATURE + 2.5]
