"""Ranked search for the words of given texts, with few accumulators.

Every document's occurrences of the searched terms are stored once. Tasks then
answer all searches over their own documents, term after term, rarest first. A
term adds to the accumulators of the documents that hold it. Once all terms
that are left could not lift a new document to the k-th best partial score, no
accumulators are created any more, and the terms left only update those that
exist. So every score that is returned is complete, and merging the best of all
tasks gives the exact ranking.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from parley.llm.common import stored

TOP = 10
BLOCK_TERMS = 1_000_000  # terms of the texts that are searched for together; one longer text is a block of its own
LENGTH_SHARE = 75  # percent of a document's weight that depends on its length
# ASCII letters and digits and all other characters beyond ASCII form terms; A-Z are lower-cased.
LETTERS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


@dataclass
class Statistics:
    """Size of the corpus and the number of documents that hold each term."""

    documents: int
    length: int
    holders: np.ndarray

    def weights(self) -> list[int]:
        return [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.holders.tolist()]


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document doc_id, n_terms and, for those of its terms that ``numbers`` has, ``terms`` and ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lengths, found, counts = [], [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                own = np.array([n for n in map(numbers.get, words) if n is not None], np.int32)
                own, times = np.unique(own, return_counts=True)
                sizes.append(len(words))
                lengths.append(len(own))
                found.append(own)
                counts.append(times)
            ends = pa.array(np.cumsum([0, *lengths]), pa.int32())
            flat = [np.concatenate(x or [np.empty(0)]).astype(np.int32) for x in (found, counts)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_terms": pa.array(sizes, pa.int64()),
                    "terms": pa.ListArray.from_arrays(ends, pa.array(flat[0])),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(flat[1])),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def statistics(counted: DataFrame, n_terms: int) -> Statistics:
    total = counted.agg(F.count_if(F.col("n_terms") > 0).alias("n"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("length")).first()
    holders = np.zeros(n_terms, np.int64)
    # One row for each searched term, of which a block has a limited number.
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    return Statistics(total["n"], total["length"], holders)


class Postings:
    """Documents of each term among those of a batch, and what the term adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, corpus: Statistics) -> None:
        lengths = batch["terms"].value_lengths().to_numpy()
        term, count = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        order = np.argsort(term, kind="stable")
        self.documents = np.repeat(np.arange(len(lengths)), lengths)[order]
        n_terms = batch["n_terms"].to_numpy()
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * n_terms * corpus.documents // max(1, corpus.length)
        count = count[order]
        self.gain = 1_000_000_000 * count // (1000 * count + 8 * norm[self.documents])
        self.ends = np.searchsorted(term[order], np.arange(len(corpus.holders) + 1))
        self.size = len(lengths)

    def of(self, term: int) -> slice:
        return slice(self.ends[term], self.ends[term + 1])


def best(postings: Postings, query: list[tuple[int, int]], floor: int, top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the best, and their scores.

    ``query`` lists terms with their weights, rarest first. Documents that
    score less than ``floor`` may be left out, and so may all below the k-th.
    """
    query = [(postings.of(term), weight) for term, weight in query]
    query = [(own, weight) for own, weight in query if own.start < own.stop]
    most = [weight * int(postings.gain[own].max()) for own, weight in query]
    left = sum(most)  # no document without an accumulator can reach more than this
    scores, survivors = np.zeros(postings.size, np.int64), None
    for (own, weight), bound in zip(query, most):
        if survivors is None and left < floor:
            survivors = np.flatnonzero(scores)
        documents, left = postings.documents[own], left - bound
        if survivors is None:
            scores[documents] += weight * postings.gain[own]
            if left < scores.max() and postings.size >= top:
                floor = max(floor, int(np.partition(scores, -top)[-top]))
        elif len(survivors):
            place = np.minimum(np.searchsorted(documents, survivors), len(documents) - 1)
            held = documents[place] == survivors
            scores[survivors[held]] += weight * postings.gain[own][place[held]]
    found = np.flatnonzero((scores > 0) & (scores >= floor))
    if len(found) > top:
        found = found[scores[found] >= np.partition(scores[found], -top)[-top]]
    return found, scores[found]


def search_block(docs: DataFrame, items: list[Row], top: int) -> DataFrame:
    """The best documents for each of a few items: item (its place in ``items``), doc_id and score, ``top`` from each task."""
    numbers: dict[bytes, int] = {}
    wanted = [Counter(numbers.setdefault(t, len(numbers)) for t in terms(item["text"])) for item in items]
    counted = stored(term_counts(docs, numbers), "lexical_search")
    corpus = statistics(counted, len(numbers))
    weights = corpus.weights()
    rarest_first = sorted(range(len(numbers)), key=lambda t: int(corpus.holders[t]))
    place = {t: i for i, t in enumerate(rarest_first)}
    queries = [[(t, n * weights[t]) for t, n in sorted(own.items(), key=lambda x: place[x[0]])] for own in wanted]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[tuple[int, bool, int]]] = [[] for _ in queries]
        for batch in batches:
            postings, ids = Postings(batch, corpus), batch["doc_id"]
            for item, query in enumerate(queries):
                floor = -kept[item][-1][0] if len(kept[item]) == top else 0
                for document, score in zip(*(x.tolist() for x in best(postings, query, floor, top))):
                    doc_id = ids[document].as_py()
                    kept[item].append((-score, doc_id is None, doc_id or 0))
                kept[item] = sorted(kept[item])[:top]
        rows = [(i, None if no_id else doc_id, -score) for i, own in enumerate(kept) for score, no_id, doc_id in own]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    found = counted.filter("n_terms > 0").mapInArrow(rank, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def blocks(items: DataFrame) -> Iterator[list[Row]]:
    """Items in groups that hold a limited number of terms."""
    block, size = [], 0
    for item in items.toLocalIterator():
        own = len(terms(item["text"]))
        if block and size + own > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append(item)
        size += own
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents (doc_id, text) for the text of each item (item_id, text).

    Returns item_id, rank, doc_id and score. Equal scores are ranked by
    ascending id, null last; documents that hold none of an item's terms are
    left out. Repeated documents are ranked one by one. Repeated items are
    searched for once; items that share an id but not their text are ranked
    separately. Null and empty texts find nothing and are never found.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in blocks(items.select(F.col("item_id").cast("long"), "text").filter("text is not null").distinct()):
        ids = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(block)], "item long, item_id long")
        ranked = stored(search_block(docs, block, top), "lexical_search")
        found = found.unionByName(ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return found
