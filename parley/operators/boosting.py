"""Boosted trees fitted on sparse term counts.

A message has a few of some thousand features. Spark ML's own trees visit all
features of every row at each level, absent ones too. Here each task lists its
rows by feature and count, so a level costs as much as the counts that there
are. Loss, splits and predictions are those of Spark ML, and so is the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import classification
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from parley.operators.trees import Ensemble, Node, Tree, to_classifier

FEATURE = 2**32  # a feature and a count are kept as one number: feature * FEATURE + count
GATHERED = 2**25  # bytes of sums that the driver adds up itself; of more, the tasks add up most
PURE = 2.0**-52  # rows whose targets vary less are not split

Split = tuple[int, int, int]  # a node, its cut and the first cut of the next feature


@dataclass(frozen=True)
class Part:
    """One task's share of the training set. ``rows[starts[i]:starts[i + 1]]`` are the rows between cut i and the next."""

    label: np.ndarray  # 1 or -1
    margin: np.ndarray
    target: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


class GBTClassifier(classification.GBTClassifier):
    """Spark ML's two-class boosted trees for features that are counts; all rows and features are used for every tree.

    Cuts between counts come from all rows, not from a sample.
    """

    def _fit(self, dataset: DataFrame) -> classification.GBTClassificationModel:
        vector = F.unwrap_udt(self.getFeaturesCol())
        num_features = dataset.select(vector["size"]).first()[0]
        examples = dataset.select(F.col(self.getLabelCol()).cast("double").alias("label"), vector["indices"], vector["values"])
        listed = examples.toDF("label", "features", "counts").mapInArrow(_by_count, "label binary, rows binary, keys binary, sizes binary")
        listed = listed.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        n_rows = listed.map(lambda part: len(part.label) // 8).sum()
        sizes = listed.flatMap(lambda part: zip(np.frombuffer(part.keys, np.int64).tolist(), np.frombuffer(part.sizes, np.int64).tolist()))
        cuts = find_cuts(sizes.reduceByKey(add).collect(), n_rows, self.getMaxBins())

        parts = listed.map(lambda part: _cut(part, cuts)).persist(StorageLevel.MEMORY_AND_DISK)
        trees, used = [], listed
        for number in range(self.getMaxIter()):
            weight = self.getStepSize() if number else 1.0
            nodes, levels = self._grow(parts, cuts)
            trees.append(Tree(number, weight, nodes))
            used.unpersist()
            used, parts = parts, _boost(parts, nodes, levels, weight).persist(StorageLevel.MEMORY_AND_DISK)
        used.unpersist()
        parts.unpersist()
        return self._copyValues(to_classifier(dataset.sparkSession, Ensemble(tuple(trees)), num_features))

    def _grow(self, parts: RDD, cuts: np.ndarray) -> tuple[dict[int, Node], list[list[Split]]]:
        """The nodes of one tree, and its splits level by level. The children of node n are 2n + 1 and 2n + 2."""
        bytes_per_node = 3 * 8 * (len(cuts) + 1) * parts.getNumPartitions()
        feature = (cuts // FEATURE).astype(np.int64)
        ends = np.searchsorted(feature, feature, side="right")
        nodes: dict[int, Node] = {}
        levels: list[list[Split]] = []
        growing = [0]
        while growing:
            depth = 1 if len(growing) * bytes_per_node <= GATHERED else 2
            sums = parts.map(_summing(list(levels), growing, len(cuts))).treeReduce(np.add, depth)
            if not levels:
                nodes[0] = _leaf(0, sums[:, 0, -1])
            total, right = sums[:, :, -1:], _above(sums[:, :, :-1], ends)
            left = total - right
            gain = _variance(total) - (left[0] * _variance(left) + right[0] * _variance(right)) / total[0]
            gain = gain.round(12)  # gains that differ by rounding errors only are equal: the first feature is taken
            gain[np.minimum(left[0], right[0]) < self.getMinInstancesPerNode()] = -1
            splits, children = [], []
            for i, n in enumerate(growing):
                cut = int(gain[i].argmax()) if len(cuts) else -1
                if cut < 0 or gain[i, cut] <= 0 or gain[i, cut] < self.getMinInfoGain():
                    continue
                threshold = float(cuts[cut] - feature[cut] * FEATURE)
                nodes[n] = replace(
                    nodes[n], left=2 * n + 1, right=2 * n + 2, feature=int(feature[cut]), threshold=threshold, gain=float(gain[i, cut])
                )
                splits.append((n, cut, int(ends[cut])))
                for child, stats in ((2 * n + 1, left[:, i, cut]), (2 * n + 2, right[:, i, cut])):
                    nodes[child] = _leaf(child, stats)
                    if _variance(stats) >= PURE:
                        children.append(child)
            if splits:
                levels.append(splits)
            growing = children if len(levels) < self.getMaxDepth() else []
        return nodes, levels


def find_cuts(sizes: list[tuple[int, int]], n_rows: int, max_bins: int) -> np.ndarray:
    """Where each feature may be split, ascending: midway between counts, and with many counts about equally many rows apart.

    ``sizes`` has the number of rows for each feature and count above 0.
    """
    cuts = []
    most = min(max_bins, n_rows) - 1
    for feature, group in groupby(sorted(sizes), lambda size: size[0] // FEATURE):
        present = [(key % FEATURE, n) for key, n in group]
        absent = n_rows - sum(n for _, n in present)
        values = [(0, absent)] * (absent > 0) + present
        step = n_rows / (most + 1)
        seen, goal = 0, step
        for (value, n), (following, n_following) in zip(values, values[1:]):
            seen += n
            if len(values) - 1 > most:
                if abs(seen - goal) >= abs(seen + n_following - goal):
                    continue
                goal += step
            cuts.append(feature * FEATURE + (value + following) / 2)
    return np.array(cuts, np.float64)


def _by_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's labels, and its rows in order of feature and count."""
    labels, rows, keys, n = [], [], [], 0
    for batch in batches:
        features, counts = batch["features"], batch["counts"]
        labels.append(batch["label"].to_numpy())
        rows.append(np.repeat(np.arange(n, n + len(batch), dtype=np.int32), features.value_lengths().to_numpy()))
        keys.append(features.flatten().to_numpy().astype(np.int64) * FEATURE + counts.flatten().to_numpy().astype(np.int64))
        n += len(batch)
    if n:
        key = np.concatenate(keys)
        order = np.argsort(key, kind="stable")
        found, sizes = np.unique(key, return_counts=True)
        columns = (np.concatenate(labels) * 2 - 1, np.concatenate(rows)[order], found, sizes.astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["label", "rows", "keys", "sizes"])


def _cut(part: Row, cuts: np.ndarray) -> Part:
    """Rows listed by cut instead of by count; those below a feature's first cut are left out, like absent ones."""
    label, rows = np.frombuffer(part.label), np.frombuffer(part.rows, np.int32)
    keys, sizes = np.frombuffer(part.keys, np.int64), np.frombuffer(part.sizes, np.int64)
    below = np.searchsorted(cuts, keys) - 1
    above = (below >= 0) & (np.append(cuts, -1)[below] // FEATURE == keys // FEATURE)
    per_cut = np.bincount(below[above], sizes[above], len(cuts)).astype(np.int64)
    return Part(label, np.zeros(len(label)), label, rows[np.repeat(above, sizes)], np.append(0, np.cumsum(per_cut)))


def _places(part: Part, levels: list[list[Split]]) -> np.ndarray:
    """The node that each row has reached."""
    place = np.zeros(len(part.label), np.int32)
    for depth, splits in enumerate(levels):
        child = np.arange(2 ** (depth + 1) - 1, dtype=np.int32)
        for n, _, _ in splits:
            child[n] = 2 * n + 1
        parent, place = place, child[place]
        for n, cut, end in splits:
            rows = part.rows[part.starts[cut] : part.starts[end]]
            place[rows[parent[rows] == n]] += 1
    return place


def _summing(levels: list[list[Split]], growing: list[int], n_cuts: int):
    """A function for parts: number, sum and sum of squares of the targets, by growing node and cut; last those of the node."""

    def sums(part: Part) -> np.ndarray:
        number = np.full(2 ** (len(levels) + 1) - 1, len(growing))
        number[growing] = np.arange(len(growing))
        group = number[_places(part, levels)]
        keys = group[part.rows] * (n_cuts + 1) + np.repeat(np.arange(n_cuts), np.diff(part.starts))
        size = (len(growing) + 1) * (n_cuts + 1)
        found = []
        for values in (np.ones(len(group)), part.target, part.target**2):
            table = np.bincount(keys, values[part.rows], size).reshape(-1, n_cuts + 1)
            table[:, -1] = np.bincount(group, values, len(growing) + 1)
            found.append(table[:-1])
        return np.stack(found)

    return sums


def _above(sums: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums over each cut and all later ones of its feature."""
    sums, later = sums.copy(), ends - np.arange(len(ends)) - 1
    for distance in range(1, later.max(initial=0) + 1):
        cuts = np.flatnonzero(later == distance)
        sums[:, :, cuts] += sums[:, :, cuts + 1]
    return sums


def _variance(sums: np.ndarray) -> np.ndarray:
    n = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] ** 2 / n) / n


def _leaf(n: int, sums: np.ndarray) -> Node:
    return Node(n, float(sums[1] / sums[0]), -1, -1, -1, None, gain=-1.0, impurity=float(_variance(sums)), stats=tuple(map(float, sums)))


def _boost(parts: RDD, nodes: dict[int, Node], levels: list[list[Split]], weight: float) -> RDD:
    """Add a tree to the margins; the next one is fitted to the slope of the log loss."""
    outputs = np.zeros(max(nodes) + 1)
    for n, node in nodes.items():
        outputs[n] = weight * node.prediction

    def boosted(part: Part) -> Part:
        margin = part.margin + outputs[_places(part, levels)]
        return replace(part, margin=margin, target=4 * part.label / (1 + np.exp(2 * part.label * margin)))

    return parts.map(boosted)
