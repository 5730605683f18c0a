"""Tree ensembles: validation, scoring and fitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parley.functions.text import NUM_FEATURES
from parley.operators import training
from parley.operators.trees import ModelError, load_ensemble, model_summary, to_classifier
from parley.plans.common import with_sentiment
from parley.plans.model import fit_model
from parley.sources.tables import GBT_NODES, read_crawl, read_table


def node(i, pred, left=-1, right=-1, feature=-1, threshold=None):
    split = (feature, [] if threshold is None else [threshold], -1)
    return (i, pred, 0.0, [1.0, 0.0, 0.0], 1, 0.5, left, right, split)


def toy_nodes(spark, extra=()):
    # A made-up two-tree model: tree 0 splits on bucket 1170 ("a"), tree 1 on bucket 168 ("good").
    rows = [
        (0, 1.0, node(0, 0.0, 1, 2, 1170, 0.5)),
        (0, 1.0, node(1, -1.0)),
        (0, 1.0, node(2, 1.0)),
        (1, 0.1, node(0, 0.0, 1, 2, 168, 1.5)),
        (1, 0.1, node(1, 5.0)),
        (1, 0.1, node(2, 20.0)),
    ] + list(extra)
    return spark.createDataFrame(rows, GBT_NODES)


def test_trees_follow_thresholds(spark):
    classifier = to_classifier(spark, load_ensemble(toy_nodes(spark)), NUM_FEATURES)
    texts = spark.createDataFrame([("a",), ("b",), ("good good",), ("a good good",), (None,)], "text string")
    scored = {r.text: r.sentiment for r in with_sentiment(texts, classifier).collect()}
    # "b": -1 + 0.5 < 0; "good good": -1 + 2.0 > 0; "a": 1 + 0.5 > 0.
    assert scored == {"a": 1.0, "b": 0.0, "good good": 1.0, "a good good": 1.0, None: None}


def test_conflicting_or_broken_models_are_refused(spark):
    with pytest.raises(ModelError, match="defined twice"):
        load_ensemble(toy_nodes(spark, [(1, 0.1, node(2, 3.0))]))
    with pytest.raises(ModelError, match="dangling"):
        load_ensemble(toy_nodes(spark, [(2, 0.1, node(0, 0.0, 1, 9, 3, 0.5)), (2, 0.1, node(1, 1.0))]))
    with pytest.raises(ModelError, match="no root"):
        load_ensemble(toy_nodes(spark, [(3, 0.1, node(4, 1.0))]))
    with pytest.raises(ModelError, match="dangling"):
        model_summary(toy_nodes(spark, [(2, 0.1, node(0, 0.0, 1, 9, 3, 0.5)), (2, 0.1, node(1, 1.0))])).collect()


def test_depth_has_no_bound_and_cycles_are_refused(spark):
    # Inner nodes 0, 2, 4, ... each have a leaf on the left and the next inner node on the right.
    deep = [(2, 0.1, node(i, 0.0, i + 1, i + 2, 3, 0.5)) for i in range(0, 200, 2)]
    deep += [(2, 0.1, node(i, 1.0)) for i in [*range(1, 200, 2), 200]]
    assert {r.tree_id: r.depth for r in model_summary(toy_nodes(spark, deep)).collect()}[2] == 100
    cycle = [(2, 0.1, node(0, 0.0, 1, 2, 3, 0.5)), (2, 0.1, node(1, 0.0, 0, 2, 3, 0.5)), (2, 0.1, node(2, 1.0))]
    with pytest.raises(ModelError, match="cycle"):
        model_summary(toy_nodes(spark, cycle)).collect()


def test_repeated_identical_node_rows_are_harmless(spark):
    nodes = toy_nodes(spark, [(0, 1.0, node(1, -1.0))])
    assert len(load_ensemble(nodes).trees) == 2
    summary = {r.tree_id: r for r in model_summary(nodes).collect()}
    assert (summary[0].n_nodes, summary[0].n_leaves, summary[0].depth, summary[0].n_trees) == (3, 2, 1, 2)


def test_fitted_model_has_default_shape_and_keeps_its_predictions_as_a_node_table(spark, small_dir, tmp_path):
    # The corpus comes as JSON lines, as a crawler writes it.
    read_table(spark, small_dir, "labelled_messages").write.json(f"{tmp_path}/crawl")
    corpus = read_crawl(spark, f"{tmp_path}/crawl", f"{tmp_path}/quarantine")
    path, examples = fit_model(spark, corpus)
    nodes = training.saved_nodes(spark, path)
    per_tree = nodes.groupBy("tree_id").agg(F.first("tree_weight").alias("w")).orderBy("tree_id").collect()
    assert [r.tree_id for r in per_tree] == list(range(30))
    assert per_tree[0].w == 1.0 and all(abs(r.w - 0.1) < 1e-12 for r in per_tree[1:])
    assert max(r.depth for r in model_summary(nodes).collect()) <= 6
    model, _ = training.load_model(spark, path)
    by_ml = {r.id: r.prediction for r in model.transform(examples).select("id", "prediction").collect()}
    again = to_classifier(spark, load_ensemble(nodes), NUM_FEATURES)
    from_nodes = with_sentiment(examples.drop("features"), again, "message", "p").select("id", "p").collect()
    assert {r.id: r.p for r in from_nodes} == by_ml


def test_empty_training_set_is_an_error(spark):
    empty = spark.createDataFrame([], "label double, features vector".replace("vector", "array<double>"))
    with pytest.raises(training.EmptyTrainingSet):
        training.fit(empty)
