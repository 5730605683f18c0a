"""Boosted-tree ensembles stored as node tables.

A model is a table of nodes ``(tree_id, tree_weight, node)``: the layout
Spark ML writes for a saved ``GBTClassificationModel``. The table is checked,
completed to a saved model and loaded, so that Spark ML itself scores rows:
one projection, no join and no shuffle, in batch and in streams alike.

The model itself is small and does not grow with the data; it is read once on
the driver, as loading any Spark ML model does.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.session import run_dir


@dataclass(frozen=True)
class Node:
    node_id: int
    prediction: float
    left: int
    right: int
    feature: int
    threshold: float | None
    # Known of fitted trees only; stats are the number, sum and sum of squares of the targets.
    gain: float = 0.0
    impurity: float = 0.0
    stats: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @property
    def is_leaf(self) -> bool:
        return self.left == -1


@dataclass(frozen=True)
class Tree:
    tree_id: int
    weight: float
    nodes: dict[int, Node] = field(default_factory=dict)

    def in_order(self) -> list[Node]:
        """All nodes from the root down, left branches first."""
        found, stack = [], [0]
        while stack:
            node = self.nodes[stack.pop()]
            found.append(node)
            if not node.is_leaf:
                stack += [node.right, node.left]
        return found


@dataclass(frozen=True)
class Ensemble:
    trees: tuple[Tree, ...]


class ModelError(ValueError):
    """The node table does not describe a valid ensemble."""


def node_rows(nodes: DataFrame) -> DataFrame:
    """Flat node columns, with repeated identical rows removed."""
    return nodes.select(
        F.col("tree_id"),
        F.col("tree_weight"),
        F.col("node.id").alias("node_id"),
        F.col("node.prediction").alias("prediction"),
        F.col("node.leftChild").alias("left_child"),
        F.col("node.rightChild").alias("right_child"),
        F.col("node.split.featureIndex").alias("feature_index"),
        F.try_element_at(F.col("node.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
        F.col("node.gain").alias("gain"),
        F.try_element_at(F.col("node.impurityStats"), F.lit(1)).alias("row_count"),
    ).distinct()


def load_ensemble(nodes: DataFrame) -> Ensemble:
    """Read and validate a node table; raise ``ModelError`` when it is malformed."""
    flat = node_rows(nodes).select(
        "tree_id", "tree_weight", "node_id", "prediction", "left_child", "right_child", "feature_index", "threshold"
    )
    rows = flat.collect()
    by_tree: dict[int, dict[int, Node]] = {}
    weights: dict[int, set[float]] = {}
    for r in rows:
        if r.tree_id is None or r.node_id is None:
            raise ModelError("node without a tree id or node id")
        tree = by_tree.setdefault(r.tree_id, {})
        node = Node(
            r.node_id,
            r.prediction,
            -1 if r.left_child is None else r.left_child,
            -1 if r.right_child is None else r.right_child,
            -1 if r.feature_index is None else r.feature_index,
            r.threshold,
        )
        if r.node_id in tree and tree[r.node_id] != node:
            raise ModelError(f"tree {r.tree_id}: node {r.node_id} is defined twice, differently")
        tree[r.node_id] = node
        weights.setdefault(r.tree_id, set()).add(r.tree_weight)
    trees = []
    for tree_id in sorted(by_tree):
        if len(weights[tree_id]) != 1:
            raise ModelError(f"tree {tree_id}: conflicting tree weights {sorted(weights[tree_id])}")
        tree_nodes = by_tree[tree_id]
        _validate_tree(tree_id, tree_nodes)
        trees.append(Tree(tree_id, next(iter(weights[tree_id])), tree_nodes))
    if not trees:
        raise ModelError("model has no trees")
    return Ensemble(tuple(trees))


def _validate_tree(tree_id: int, nodes: dict[int, Node]) -> None:
    if 0 not in nodes:
        raise ModelError(f"tree {tree_id}: no root node 0")
    seen: set[int] = set()
    stack = [0]
    while stack:
        node_id = stack.pop()
        if node_id in seen:
            raise ModelError(f"tree {tree_id}: node {node_id} is reached twice")
        seen.add(node_id)
        node = nodes[node_id]
        if node.is_leaf:
            continue
        if node.threshold is None or node.feature < 0:
            raise ModelError(f"tree {tree_id}: inner node {node_id} has no split")
        for child in (node.left, node.right):
            if child not in nodes:
                raise ModelError(f"tree {tree_id}: node {node_id} has dangling child {child}")
            stack.append(child)


def to_classifier(spark: SparkSession, ensemble: Ensemble, num_features: int) -> GBTClassificationModel:
    """Write the ensemble as a saved Spark ML model under the shared folder, and load it."""
    path = run_dir(spark, "tree_model")
    nodes = []
    for tree in ensemble.trees:
        order = tree.in_order()
        place = {node.node_id: i for i, node in enumerate(order)} | {-1: -1}
        for i, n in enumerate(order):
            split = (-1, [], -1) if n.is_leaf else (n.feature, [n.threshold], -1)
            left, right = (-1, -1) if n.is_leaf else (place[n.left], place[n.right])
            about = (n.impurity, list(n.stats), int(n.stats[0]), n.gain)
            nodes.append((tree.tree_id, (i, n.prediction, *about, left, right, split)))
    split = "struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>"
    node = (
        "struct<id:int,prediction:double,impurity:double,impurityStats:array<double>,rawCount:bigint,gain:double,"
        f"leftChild:int,rightChild:int,split:{split}>"
    )
    spark.createDataFrame(nodes, f"treeID int, nodeData {node}").write.parquet(f"{path}/data")
    trees = [(t.tree_id, _metadata(spark, "regression.DecisionTreeRegressionModel"), t.weight) for t in ensemble.trees]
    spark.createDataFrame(trees, "_1 int, _2 string, _3 double").write.parquet(f"{path}/treesMetadata")
    about = _metadata(
        spark, "classification.GBTClassificationModel", numFeatures=num_features, numTrees=len(ensemble.trees)
    )
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return GBTClassificationModel.load(path)


def _metadata(spark: SparkSession, name: str, **more: int) -> str:
    about = {
        "class": f"org.apache.spark.ml.{name}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": "saved_trees",
        "paramMap": {"impurity": "variance"},
        "defaultParamMap": {},
    }
    return json.dumps(about | more)


def tree_outputs(ensemble: Ensemble, leaves: Column) -> Column:
    """``tree_weight * leaf`` of every tree, in tree order.

    ``leaves`` is an array with the number of the leaf that a row reaches in
    each tree, counted from left to right.
    """
    outputs = [[t.weight * n.prediction for n in t.in_order() if n.is_leaf] for t in ensemble.trees]
    return F.transform(leaves, lambda leaf, tree: F.get(F.get(F.lit(outputs), tree), leaf.cast("int")))


def prefix_sums(outputs: Column) -> Column:
    """Array whose k-th element (1-based) is the sum of the first k outputs, added in order.

    ``outputs`` should be a column already computed in an earlier projection,
    so the trees are walked once per row, not once per prefix.
    """
    return F.transform(
        F.sequence(F.lit(1), F.size(outputs)),
        lambda k: F.aggregate(F.slice(outputs, F.lit(1), k), F.lit(0.0), lambda acc, x: acc + x),
    )


def flat_nodes(nodes: DataFrame) -> DataFrame:
    """One row per node with the columns a reader of the model needs."""
    return node_rows(nodes).select(
        "tree_id", "tree_weight", "node_id", "prediction", "left_child", "right_child", "feature_index", "threshold"
    )


def feature_importances(nodes: DataFrame) -> DataFrame:
    """Impurity reduction per feature (gain times node rows), normalised and ranked.

    Tree weights are not applied. The table has at most one row per feature,
    so the final ranking window is small whatever the model.
    """
    inner = node_rows(nodes).filter(F.col("left_child") != -1)
    raw = (
        inner.groupBy(F.col("feature_index"))
        .agg(F.sum(F.col("gain") * F.col("row_count")).alias("raw"))
        .filter(F.col("raw") > 0)
    )
    everything = Window.partitionBy(F.lit(1))
    return raw.select(
        "feature_index",
        (F.col("raw") / F.sum("raw").over(everything)).alias("importance"),
        F.row_number().over(everything.orderBy(F.desc("raw"), F.asc("feature_index"))).alias("rank"),
    )


def _depths(edges: DataFrame) -> list[tuple[int, int]]:
    """The depth of every tree that has edges (tree_id, parent, child), level by level on the driver.

    A node defined twice has the children of both definitions, and the longest
    path counts. Raises ``ModelError`` on a cycle.
    """
    below: dict[int, dict[int, list[int]]] = {}
    for tree_id, parent, child in edges.collect():
        below.setdefault(tree_id, {}).setdefault(parent, []).append(child)
    depths = []
    for tree_id, children in below.items():
        depth, level = 0, set(children.get(0, []))
        while level:
            depth, level = depth + 1, {c for node in level for c in children.get(node, [])}
            if depth > len(children):  # longer than any path that passes each inner node once
                raise ModelError(f"tree {tree_id}: a node lies on a cycle")
        depths.append((tree_id, depth))
    return depths


def model_summary(nodes: DataFrame) -> DataFrame:
    """Weight, node and leaf counts and depth of each tree, plus the tree count.

    Depth follows both children from each root until only leaves remain.
    Raises ``ModelError`` if a tree has no root, a cycle or a child that does not exist.
    """
    flat = node_rows(nodes).select("tree_id", "tree_weight", "node_id", "left_child", "right_child")
    keys = flat.select("tree_id", "node_id").distinct()
    children = flat.filter(F.col("left_child") != -1).select(
        "tree_id", "node_id", F.explode(F.array("left_child", "right_child")).alias("child")
    )
    dangling = children.join(
        keys.withColumnRenamed("node_id", "child"), ["tree_id", "child"], "left_anti"
    ).limit(1).collect()
    if dangling:
        d = dangling[0]
        raise ModelError(f"tree {d.tree_id}: node {d.node_id} has dangling child {d.child}")
    rootless = keys.groupBy("tree_id").agg(F.count_if(F.col("node_id") == 0).alias("roots")).filter(
        F.col("roots") == 0
    ).limit(1).collect()
    if rootless:
        raise ModelError(f"tree {rootless[0].tree_id}: no root node 0")

    depth = nodes.sparkSession.createDataFrame(
        _depths(children.select("tree_id", "node_id", "child").distinct()), "tree_id int, depth int"
    )
    per_tree = flat.groupBy("tree_id").agg(
        F.first("tree_weight").alias("weight"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(F.col("left_child") == -1).alias("n_leaves"),
    )
    everything = Window.partitionBy(F.lit(1))
    return per_tree.join(depth, "tree_id", "left").select(
        "tree_id",
        "weight",
        "n_nodes",
        "n_leaves",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.count(F.lit(1)).over(everything).alias("n_trees"),
    )
