"""Tokenising documents and packing them into training sequences of fixed size."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parley.llm.bin_packing import Slot, pack_lengths
from parley.llm.common import stored

CAPACITY = 2048
SEPARATOR = 0  # id that ends every document
RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"
SPECIAL = {"<|endoftext|>": 50256}  # tokens of the vocabulary that are found whole wherever a text holds them
SLICE_ROWS = 200_000  # pieces that one task ranks, about
# How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level tokenizer in ``folder``."""
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def patient_tokenizer(folder: str) -> Tokenizer:
    """The same tokenizer, slower but without a limit on runs of white space."""
    return Tokenizer.from_file(os.path.join(folder, VOCABULARY))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """A document's ids with the separator at its end; only the separator for a null or empty text."""
    try:
        ids = tokenizer(folder).encode(text or "", allowed_special="all")
    except ValueError:  # its pattern can't go back over hundreds of thousands of spaces
        ids = patient_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return np.array([*ids, SEPARATOR], "<u4")


def piece_starts(length: int, capacity: int) -> list[int]:
    """Where a document is cut: nowhere if it fits, else into full pieces after a first one that may be shorter."""
    return [0, *range(length % capacity or capacity, length, capacity)]


def pieces(docs: DataFrame, folder: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32 and, if asked for, its ``ids``."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text, folder)
                starts = piece_starts(len(ids), capacity)
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    own = ids[start:end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(own.tobytes()), *[own] * with_ids))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    # Ids travel as text, which keeps null apart from numbers at full precision.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, schema)


def place(lengths: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    The driver plans on the number of pieces of each length, at most
    ``capacity`` numbers. Pieces are then numbered within their length, in
    slices by hash so that a very common length is shared by many tasks.
    """
    slices = max(1, lengths.count() // SLICE_ROWS)
    sliced = lengths.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)))
    counts = sliced.groupBy("length", "_slice").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_slice")) - F.col("_n")
    counts = stored(counts.withColumn("_before", before), "packing")
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    in_slice = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        sliced.withColumn("_rank", F.row_number().over(in_slice))
        .join(counts, ["length", "_slice"])
        .withColumn("_rank", F.col("_before") + F.col("_rank") - 1)
        .select(*lengths.columns, "_rank")
    )
    return _look_up(ranked, pack_lengths(by_length, capacity))


def _look_up(ranked: DataFrame, slots: list[Slot]) -> DataFrame:
    """Turn the rank of each piece within its length into a sequence and an offset."""
    table = np.array(sorted(slots), np.int64).reshape(-1, len(Slot._fields))
    rank_bits = 48
    keys = (table[:, 0] << rank_bits) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << rank_bits) + rank.to_numpy(), side="right") - 1
        _, first_rank, per_bin, first_bin, _, offset = table[at].T
        sequence, place_in_bin = np.divmod(rank.to_numpy() - first_rank, per_bin)
        return pd.DataFrame({"sequence_id": first_bin + sequence, "offset": offset + place_in_bin * length.to_numpy()})

    found = ranked.withColumn("_found", find("length", "_rank"))
    return found.select(*[c for c in ranked.columns if c != "_rank"], "_found.sequence_id", "_found.offset")


def pack_documents(docs: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text) into few sequences of at most ``capacity`` tokens.

    Returns one row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Repeated rows are packed as often as they occur; a
    null or empty text is one separator. Texts are tokenised once.
    """
    return place(stored(pieces(docs, folder, capacity), "packing"), capacity)


def sequence_tokens(docs: DataFrame, packed: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, in order.

    Rows of ``docs`` must have distinct ids.
    """
    ids = pieces(docs, folder, capacity, with_ids=True).select("doc_id", "piece", "ids")
    placed = packed.select("doc_id", "piece", "sequence_id", "offset").join(ids, ["doc_id", "piece"])
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda x: x["ids"])).alias("ids"))
