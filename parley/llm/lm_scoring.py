"""Scores documents by stupid backoff, with a bigram model of all other documents.

A word after another scores the share of the first word's occurrences that it
follows. Where no other document has the pair, it scores 0.4 times its own share
of all words. A word that no other document has counts as 0.4 occurrences. A
document's own words never count, so a text of unique words looks unlikely.

Documents are packed into blocks of some megabytes. Each block lists its distinct
words and pairs as sorted hashes, cut into ranges. A task adds up one range of all
blocks and gives each block its totals back, in the order of its list. With them,
the block scores its documents. Lists travel as packed numbers, since a corpus has
almost as many pairs as words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import stored

BACKOFF = 0.4
BLOCK_BYTES = 8_000_000  # text in a block; its last document may exceed it
MIX = np.uint64(0x9E3779B97F4A7C15)  # makes the hash of a pair depend on the order of its words


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all 64-bit numbers, one to one."""
    x = (x + np.uint64(1)) * MIX
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, in order, and the number of words of each text."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][np.diff(ends) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.searchsorted(starts, ends))
    if not len(starts):
        return np.zeros(0, np.uint64), sizes
    # Each byte counts times a number that depends on its place in the word.
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = mixed(np.arange(lengths.max(), dtype=np.uint64))[place]
    values *= np.where(inside, data.astype(np.uint16) + 1, 0)[starts[0] :].astype(np.uint64)
    return mixed(np.add.reduceat(values, starts - starts[0])), sizes


def pairs_of(own: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words that another word of their document follows, and the hashes of these pairs."""
    document = np.repeat(np.arange(len(sizes)), sizes)
    left = np.flatnonzero(document[:-1] == document[1:])
    return left, own[left] * MIX + own[left + 1]


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all their lowest bytes first, then the next ones, so that the zeros of small numbers compress well."""
    return np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def packed_table(parts: list[pa.RecordBatch]) -> bytes:
    """The rows as one compressed value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        for part in parts:
            stream.write_batch(part)
    return sink.getvalue().to_pybytes()


def unpacked_table(data: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all()


def in_blocks(docs: DataFrame) -> DataFrame:
    """Lower-cased texts, one row for each ``block`` with its packed ``docs``; stored, so that the blocks stay as they are."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size = TaskContext.get().partitionId() << 32, 0
        block, parts = first, []

        def row() -> pa.RecordBatch:
            return pa.record_batch({"block": pa.array([block]), "docs": pa.array([packed_table(parts)], pa.binary())})

        for batch in batches:
            ends = size + np.cumsum(batch["bytes"].to_numpy())
            size = int(ends[-1]) if len(ends) else size
            numbers = first + ends // BLOCK_BYTES
            for number in np.unique(numbers).tolist():
                if number != block and parts:
                    yield row()
                    parts = []
                start, end = np.searchsorted(numbers, [number, number + 1])
                block = number
                parts.append(batch.slice(start, end - start).select(["doc_id", "text"]))
        if parts:
            yield row()

    texts = docs.select(F.col("doc_id").cast("long"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    sized = texts.withColumn("bytes", F.octet_length("text").cast("long"))
    return stored(sized.mapInArrow(pack, "block long, docs binary"), "lm_scoring")


def grams_of(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and then of all pairs of a block, the number of words of each text, and the places of first words of pairs."""
    if not len(docs):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    own, sizes = word_hashes(docs["text"].combine_chunks())
    left, pairs = pairs_of(own, sizes)
    return np.concatenate([own, pairs]), sizes, left


def block_counts(blocks: DataFrame, n_ranges: int) -> DataFrame:
    """How often each block has each of its words and pairs: a row for each ``block`` and ``range`` of hashes, with packed ``grams`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch["block"], batch["docs"]):
                grams, n = np.unique(grams_of(unpacked_table(docs))[0], return_counts=True)
                number = (grams >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
                found, starts = np.unique(number, return_index=True)
                slices = list(zip(starts, [*starts[1:], len(grams)]))
                yield pa.record_batch(
                    {
                        "block": pa.array([block.as_py()] * len(found), pa.int64()),
                        "range": found.astype(np.int64),
                        "grams": pa.array([packed(np.diff(grams[a:b], prepend=np.uint64(0))) for a, b in slices], pa.binary()),
                        "n": pa.array([packed(n[a:b]) for a, b in slices], pa.binary()),
                    }
                )

    return blocks.mapInArrow(count, "block long, range long, grams binary, n binary")


def add_up(counts: pa.Table) -> pa.Table:
    """For each block's grams in one range, how often all blocks have them."""
    grams = [np.cumsum(unpacked(steps), dtype=np.uint64) for steps in counts["grams"]]
    _, kind = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(kind, np.concatenate([unpacked(n) for n in counts["n"]]))[kind]
    each = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
    return pa.table({"block": counts["block"], "range": counts["range"], "totals": pa.array([packed(t) for t in each], pa.binary())})


def times_in_document(document: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """For each occurrence, how often its document has the same ``kind`` (numbers from 0)."""
    _, place, n = np.unique(document * (kind.max(initial=0) + 1) + kind, return_inverse=True, return_counts=True)
    return n[place]


def score_block(blocks: pa.Table, totals: pa.Table) -> pa.Table:
    """Sums of each document of a block, given how often all blocks have its grams.

    ``shares`` says how many of its words are scored by their share of all
    words, whose number is not known here.
    """
    docs = unpacked_table(blocks["docs"][0])
    grams, sizes, left = grams_of(docs)
    document = np.repeat(np.arange(len(sizes)), sizes)
    _, kind = np.unique(grams, return_inverse=True)
    total = [unpacked(t) for t in totals.sort_by("range")["totals"]]
    total = np.concatenate([np.zeros(0, np.uint64), *total]).astype(np.int64)
    # How often all other documents have each word, and each pair.
    others = total[kind] - times_in_document(np.concatenate([document, document[left]]), kind)
    words, found = others[: len(document)], others[len(document) :]
    score = np.log(np.maximum(BACKOFF, words))  # the first word of a document has no other before it
    backed_off = np.log(BACKOFF) + score[left + 1]
    score[left + 1] = np.where(found > 0, np.log(np.maximum(1, found)) - np.log(np.maximum(1, words[left])), backed_off)
    by_share = np.ones(len(words))
    by_share[left + 1] = found <= 0
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": pa.array(sizes, pa.int64()),
            "score": np.bincount(document, score, len(sizes)).astype(float),
            "shares": np.bincount(document, by_share, len(sizes)).astype(float),
        }
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every document (doc_id, text): doc_id, n_words, log_score and mean_log_score.

    Words are lower-cased and split at white space. A document without words
    scores 0 with a null mean. Rows that share an id are scored one by one,
    and their scores are added.
    """
    blocks = in_blocks(docs)
    # With as many ranges as blocks, a range of all blocks is about as large as a block.
    counts = block_counts(blocks, max(1, blocks.count()))
    totals = counts.groupBy("range").applyInArrow(add_up, "block long, range long, totals binary")
    sums = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    sums = sums.applyInArrow(score_block, "doc_id long, n_words long, score double, shares double")
    sums = stored(sums, "lm_scoring")
    n_all = sums.agg(F.sum("n_words")).first()[0] or 0
    score = F.col("score") - F.col("shares") * F.log(F.greatest(F.lit(1), F.lit(n_all) - F.col("n_words")))
    return (
        sums.groupBy("doc_id")
        .agg(F.sum("n_words").alias("n_words"), F.sum(score).alias("log_score"))
        .withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
    )
