"""Nearest neighbours by inner product, with a navigable small-world graph for each shard.

Rows are dealt over shards of limited size. A task builds a shard's graph and
then answers the queries, which follow the shard's rows; the best of all shards
are merged. A graph has layers: the lowest holds all vectors, each higher one a
random sixteenth of the one below. Vectors are numbered so that every layer
holds the first ones, and its links are one flat array of neighbour numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEAREST = 20
SHARD_ROWS = 10_000  # vectors in one graph, about
LINKS = 16  # links of a vector in the upper layers; twice as many in the lowest
BUILD_WIDTH = 64  # candidates kept while a vector's neighbours are sought
SEARCH_WIDTH = 96  # candidates kept while a query is answered
EXPANDED = 4  # candidates whose links are followed at a time
TOGETHER = 512  # vectors that are inserted or sought at a time


class Graph:
    """Links between vectors of equal length, such that near ones are reached in few steps."""

    def __init__(self, vectors: np.ndarray) -> None:
        # One more component makes all vectors equally long. The nearest by angle then has the largest inner product.
        norms = np.einsum("nd,nd->n", vectors, vectors)
        last = np.sqrt(np.maximum(0, norms.max(initial=0) - norms))
        self.order = np.random.default_rng(len(vectors)).permutation(len(vectors))
        self.vectors = np.column_stack([vectors, last])[self.order].astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        self.layers: list[np.ndarray] = []  # from the top; -1 fills the place of missing links
        for size in reversed(sizes):
            self._add_layer(size, 2 * LINKS if size == sizes[0] else LINKS)

    def _add_layer(self, size: int, width: int) -> None:
        links = np.full((size, width), -1, np.int32)
        above = len(self.layers[-1]) if self.layers else min(size, TOGETHER)
        start = 0
        while start < size:
            # The vectors of the layer above come first and at most TOGETHER at a time, later ones find them as entries.
            end = min(size, start + TOGETHER, above if start < above else 2 * start)
            new = np.arange(start, end)
            own = self.vectors[start:end] @ self.vectors[start:end].T
            np.fill_diagonal(own, -np.inf)
            near = np.argsort(-own, axis=1)[:, : 2 * LINKS]
            scores, found = np.take_along_axis(own, near, 1), near + start
            if start:
                entries = self._entries(self.vectors[start:end]) if start >= above else np.zeros((len(new), 1), np.int64)
                known = self._search(links, self.vectors[start:end], entries, BUILD_WIDTH)
                found, scores = np.hstack([found, known[0]]), np.hstack([scores, known[1]])
            links[start:end] = self._spread(found, scores, LINKS, width)
            self._link_back(links, new)
            start = end
        self.layers.append(links)

    def _spread(self, found: np.ndarray, scores: np.ndarray, most: int, width: int) -> np.ndarray:
        """Up to ``most`` of the candidates in each row, first those nearer to the row's vector than to one chosen before."""
        order = np.argsort(-scores, axis=1)[:, : 4 * LINKS]
        found, scores = np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)
        near = self.vectors[found]
        between = near @ near.transpose(0, 2, 1)
        valid = np.isfinite(scores) & (found >= 0)
        chosen = np.zeros_like(valid)
        for i in range(found.shape[1]):
            chosen[:, i] = valid[:, i] & ~(chosen[:, :i] & (between[:, i, :i] > scores[:, i, None])).any(axis=1)
        order = np.argsort(np.where(valid, 1 - chosen.astype(int), 2), axis=1, kind="stable")[:, :most]
        out = np.full((len(found), width), -1, np.int32)
        out[:, : order.shape[1]] = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(found, order, 1), -1)
        return out

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Link the neighbours of new vectors to them; where there is no room left, choose anew."""
        width = links.shape[1]
        source, target = np.repeat(new, width), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        scores = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-scores, target))
        source, target = source[order], target[order]
        changed, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        near = place < width
        back = np.full((len(changed), width), -1, np.int64)
        back[np.repeat(np.arange(len(changed)), counts)[near], place[near]] = source[near]
        back[(back[:, :, None] == links[changed][:, None, :]).any(axis=2)] = -1
        for at in range(0, len(changed), TOGETHER):
            nodes = changed[at : at + TOGETHER]
            found = np.hstack([links[nodes], back[at : at + TOGETHER]])
            scores = np.einsum("nkd,nd->nk", self.vectors[found], self.vectors[nodes])
            scores[found < 0] = -np.inf
            full = (found >= 0).sum(axis=1) > width
            packed = np.take_along_axis(found, np.argsort(-scores, axis=1), 1)[:, :width]
            packed[full] = self._spread(found[full], scores[full], width, width)
            links[nodes] = packed

    def _entries(self, queries: np.ndarray) -> np.ndarray:
        """Where to start in the next layer: the nearest found in those above."""
        entries = np.zeros((len(queries), 1), np.int64)
        for links in self.layers:
            entries = self._search(links, queries, entries, EXPANDED)[0]
        return entries

    def _search(self, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors found for each query by following links, and their scores, best first."""
        n = len(queries)
        seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for missing links
        seen[:, -1] = True
        found, scores = np.full((n, width), -1, np.int64), np.full((n, width), -np.inf, np.float32)
        open_ = np.zeros((n, width), bool)
        rows, fresh = np.arange(n), entries
        while len(rows):
            fresh = np.sort(fresh, axis=1)
            known = seen[rows[:, None], fresh]
            known[:, 1:] |= fresh[:, 1:] == fresh[:, :-1]
            seen[rows[:, None], fresh] = True
            near = np.einsum("nkd,nd->nk", self.vectors[fresh], queries[rows])
            near[known] = -np.inf
            all_scores = np.hstack([scores[rows], near])
            order = np.argsort(-all_scores, axis=1)[:, :width]
            scores[rows] = np.take_along_axis(all_scores, order, 1)
            found[rows] = np.take_along_axis(np.hstack([found[rows], fresh]), order, 1)
            open_[rows] = np.take_along_axis(np.hstack([open_[rows], ~known]), order, 1)
            rows = rows[open_[rows].any(axis=1)]
            nearest = np.argsort(~open_[rows], axis=1, kind="stable")[:, :EXPANDED]
            follow = np.take_along_axis(open_[rows], nearest, 1)
            open_[rows[:, None], nearest] = False
            fresh = links[np.take_along_axis(found[rows], nearest, 1)]
            fresh = np.where(follow[:, :, None], fresh, -1).reshape(len(rows), nearest.shape[1] * links.shape[1])
        return np.where(np.isfinite(scores), found, -1), scores

    def nearest(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """Numbers of the vectors nearest to each query, best first; -1 where there are no more."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        found = self._search(self.layers[-1], queries, self._entries(queries), width)[0]
        return np.where(found >= 0, self.order[found], -1)


class Shard:
    """A shard's rows behind its graph. Equal vectors are one in the graph, as links among them would lead nowhere else."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.vectors, group = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, group.ravel()))
        self.ids = np.split(ids[order], np.cumsum(np.bincount(group.ravel()))[:-1])
        self.graph = Graph(self.vectors)

    def answer(self, query_id: int, query: np.ndarray, near: np.ndarray, top: int) -> tuple[list[int], list[float]]:
        near = near[near >= 0]
        # Added up in order, so that equal vectors score the same in every shard.
        scores = np.cumsum(self.vectors[near].astype(float) * query.astype(float), axis=1)[:, -1]
        rows = [(-s, i) for s, v in zip(scores.tolist(), near) for i in self.ids[v][: top + 1].tolist() if i != query_id]
        rows = sorted(rows)[:top]
        return [i for _, i in rows], [-s for s, _ in rows]


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def answers(top: int):
    """Reads shards one after another, each with its vectors before its queries, and answers these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, shard = None, [], None
        for batch in batches:
            shards, asked = batch["shard"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asked.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(shards)]):
                if start == end:
                    continue
                if shards[start] != current:
                    current, waiting, shard = shards[start], [], None
                ids = batch["vec_id"].slice(start, end - start).to_numpy()
                vectors = batch["vector"].slice(start, end - start).flatten().to_numpy().reshape(len(ids), -1)
                if not asked[start]:
                    waiting.append((ids, vectors))
                    continue
                if shard is None:
                    shard = Shard(*(np.concatenate(x) for x in zip(*waiting)))
                    waiting = []
                for at in range(0, len(ids), TOGETHER):
                    some, queries = ids[at : at + TOGETHER], vectors[at : at + TOGETHER]
                    found = [shard.answer(i, q, near, top) for i, q, near in zip(some, queries, shard.graph.nearest(queries))]
                    yield pa.record_batch(
                        {
                            "query_id": pa.array(some),
                            "ids": pa.array([x[0] for x in found], pa.list_(pa.int64())),
                            "scores": pa.array([x[1] for x in found], pa.list_(pa.float64())),
                        }
                    )

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, top: int = NEAREST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``top`` rows of ``vectors`` (vec_id, vector) with the largest inner product, for each of ``queries`` (same columns).

    Returns query_id, rank, vec_id and score; ties go to the smaller id. A
    query never finds rows with its own id. Only vectors of the query's length
    are compared. Rows without an id, and vectors that are null, zero or hold
    a null or a number that isn't finite, take no part. Repeated queries are
    answered once, repeated vectors are found as often as they occur.
    """

    def clean(rows: DataFrame) -> DataFrame:
        taken = rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<float>"))
        return taken.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector"))

    vectors, queries = clean(vectors), clean(queries).dropDuplicates(["vec_id"])
    shards, first = {}, 0  # by the length of vectors, of which a table has one or few
    for row in vectors.groupBy("size").count().collect():
        shards[row["size"]] = (first, -(-row["count"] // shard_rows))
        first += shards[row["size"]][1]
    if not shards:
        return vectors.select(*[F.lit(None).cast(t).alias(c) for c, t in (("query_id", "long"), ("rank", "int"), ("vec_id", "long"), ("score", "double"))])
    spans = F.create_map(*[F.lit(x) for size, span in shards.items() for x in (size, F.array(*map(F.lit, span)))])
    span = F.element_at(spans, F.col("size"))
    dealt = vectors.select(
        (span[0] + F.pmod(F.xxhash64("vec_id", "vector"), span[1])).cast("int").alias("shard"), F.lit(False).alias("is_query"), "vec_id", "vector"
    )
    every = F.explode(F.sequence(span[0], span[0] + span[1] - 1)).alias("shard")
    asked = queries.filter(F.col("size").isin(*shards)).select(every, F.lit(True).alias("is_query"), "vec_id", "vector")
    by_shard = dealt.unionByName(asked).repartitionById(first, F.col("shard")).sortWithinPartitions("shard", "is_query")
    found = by_shard.mapInArrow(answers(top), "query_id long, ids array<long>, scores array<double>")
    pairs = F.arrays_zip(F.transform("scores", lambda s: -s).alias("loss"), F.col("ids").alias("vec_id"))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, top).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "row")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("row.vec_id").alias("vec_id"), (-F.col("row.loss")).alias("score")
    )
