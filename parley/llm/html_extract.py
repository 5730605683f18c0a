"""Main text of web pages, by boosted trees over the features of their elements.

The trees give every element a probability of holding main text. Decoding then
chooses the likeliest set of elements in which nothing is kept below an
element that is dropped.
"""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parley.llm.page_layouts import MARK, layout
from parley.llm.page_tree import PageTree
from parley.operators.training import saved_nodes
from parley.session import run_dir

LAYOUTS = 800  # made-up pages that the model learns from
TREES = 20
DEPTH = 4
SEED = 11

Tree = tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def labelled_elements(layouts: int = LAYOUTS, seed: int = SEED) -> list[tuple[list[float], float]]:
    """Features of all elements of made-up pages, and whether main text lies below them."""
    random, rows = Random(seed), []
    for _ in range(layouts):
        tree = PageTree(layout(random))
        holds = [0.0] * len(tree.tags)
        for element, text in tree.blocks:
            while MARK in text and element >= 0:
                holds[element], element = 1.0, tree.parents[element]
        rows += zip(tree.features(), holds)
    return rows


def train(spark: SparkSession, layouts: int = LAYOUTS) -> list[Tree]:
    """Fit the trees and return them as arrays: weight, feature, threshold, left, right and output."""
    rows = spark.createDataFrame(labelled_elements(layouts), "features array<double>, label double")
    classifier = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=SEED)
    path = run_dir(spark, "html_extract")
    classifier.fit(rows.withColumn("features", array_to_vector("features"))).save(f"{path}/model")
    nodes = saved_nodes(spark, path).orderBy("tree_id", "node.id").collect()
    trees: dict[int, list] = {}
    for row in nodes:
        trees.setdefault(row["tree_id"], []).append(row)
    return [_arrays(rows) for rows in trees.values()]


def _arrays(rows: list) -> Tree:
    nodes = [r["node"] for r in rows]
    place = {n["id"]: i for i, n in enumerate(nodes)}
    leaf = [n["leftChild"] < 0 for n in nodes]
    return (
        rows[0]["tree_weight"],
        np.array([max(0, n["split"]["featureIndex"]) for n in nodes]),
        np.array([np.inf if at_leaf else n["split"]["leftCategoriesOrThreshold"][0] for n, at_leaf in zip(nodes, leaf)]),
        np.array([i if at_leaf else place[n["leftChild"]] for i, (n, at_leaf) in enumerate(zip(nodes, leaf))]),
        np.array([i if at_leaf else place[n["rightChild"]] for i, (n, at_leaf) in enumerate(zip(nodes, leaf))]),
        np.array([n["prediction"] for n in nodes]),
    )


def margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Half the log odds of holding main text, for each row of features."""
    total, rows = np.zeros(len(features)), np.arange(len(features))
    for weight, feature, threshold, left, right, output in trees:
        at = np.zeros(len(features), int)
        for _ in range(DEPTH):
            at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
        total += weight * output[at]
    return total


def kept_elements(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice in which every kept element's parent is kept, too.

    ``gain`` is how much likelier it makes a subtree to keep its top element
    than to drop all of it.
    """
    gain = log_odds.tolist()
    for e in range(len(parents) - 1, 0, -1):
        gain[parents[e]] += max(0.0, gain[e])
    kept = [True]
    for e in range(1, len(parents)):
        kept.append(kept[parents[e]] and gain[e] > 0)
    return kept


def main_text(html: str | None, trees: list[Tree]) -> str:
    """The kept blocks in page order, joined by one space; empty for a null page or one without main text."""
    tree = PageTree(html)
    if not tree.blocks:
        return ""
    kept = kept_elements(tree.parents, 2 * margins(trees, np.array(tree.features())))
    return " ".join(text for element, text in tree.blocks if kept[element])


def main_text_column(html: Column, trees: list[Tree]) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, trees) for page in pages], dtype=object)

    return extract(html)
