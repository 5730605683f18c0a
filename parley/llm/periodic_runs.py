"""Finds stretches of text that repeat themselves, by block convolution.

A run is a stretch of words with a smallest period q (words q apart are equal)
that is at least twice as long as q and that no neighbouring word extends.
Periods from 2B to 4B are found with blocks of B words, for every power of two
B: a run's first q words hold a whole block, which occurs again q words later.
So the sums of squared differences between each block and the words at all
those distances are computed at once by a number-theoretic transform. A sum of
zero is an occurrence, and its distance seeds a run that is then extended word
by word to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 12  # words of the shortest run
FIRST_BLOCK = 8  # periods below twice this are compared word by word, which is cheaper than a transform
MAX_BLOCK = 1 << 17  # longer periods are found with blocks of this size at more distances
PRIME, ROOT = 786433, 10  # 3 * 2**18 + 1 and a primitive root of it
SLICE_BYTES = 1 << 20  # text whose words are searched together

RUNS = "array<struct<start: long, length: long, period: long>>"


def reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo ``PRIME``, around zero. Whole numbers below 2**53 stay exact in doubles."""
    whole = x * (1 / PRIME)
    np.rint(whole, out=whole)
    whole *= PRIME
    x -= whole
    return x


class Transform:
    """Exact transform of blocks that are padded with zeros to twice their size.

    A size of rows * columns is transformed as two smaller matrix products with
    a factor between them. Results are in the order (row, column), frequency
    row + rows * column.
    """

    def __init__(self, block: int) -> None:
        size = 2 * block
        bits = size.bit_length() - 1
        self.block, self.rows = block, size if size <= 128 else 1 << (bits + 1) // 2
        self.columns = size // self.rows
        powers = np.empty(size)
        power, step = 1, pow(ROOT, (PRIME - 1) // size, PRIME)
        for k in range(size):
            powers[k] = power
            power = power * step % PRIME
        powers = reduced(powers)
        row, column = np.arange(self.rows), np.arange(self.columns)
        by_row, by_column = np.outer(row, row) * self.columns, np.outer(column, column) * self.rows
        between = np.outer(column, row)
        self.into = [powers[x % size] for x in (by_row, between, by_column)]
        self.back = [powers[-x % size] for x in (by_row, between, by_column)]
        self.back[1] = reduced(self.back[1] * pow(size, -1, PRIME))
        mirror = -(row[:, None] + self.rows * column) % size
        self.mirror = (mirror % self.rows * self.columns + mirror // self.rows).ravel()
        self.sign = np.where(row % 2, -1.0, 1.0).repeat(self.columns)

    def forward(self, blocks: np.ndarray) -> np.ndarray:
        by_row, between, by_column = self.into
        half = blocks.reshape(len(blocks), self.rows // 2, self.columns).transpose(0, 2, 1)
        x = reduced(np.ascontiguousarray(half).reshape(-1, self.rows // 2) @ by_row[: self.rows // 2])
        if self.columns > 1:
            x = reduced(x.reshape(-1, self.columns, self.rows) * between).transpose(0, 2, 1)
            x = reduced(np.ascontiguousarray(x).reshape(-1, self.columns) @ by_column)
        return x.reshape(len(blocks), -1)

    def inverse(self, x: np.ndarray) -> np.ndarray:
        """The first half of each result."""
        by_row, between, by_column = self.back
        if self.columns > 1:
            x = reduced(x.reshape(-1, self.columns) @ by_column).reshape(-1, self.rows, self.columns).transpose(0, 2, 1)
        x = reduced(np.ascontiguousarray(x).reshape(-1, self.columns, self.rows) * between)
        x = reduced(x.reshape(-1, self.rows) @ by_row[:, : self.rows // 2])
        return x.reshape(-1, self.columns, self.rows // 2).transpose(0, 2, 1).reshape(-1, self.block)


transform = lru_cache(maxsize=None)(Transform)  # at most one for each power of two


def occurrences(text: np.ndarray, block: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the blocks that occur again, and how many words later.

    Distances are 2 to 4 blocks; with the largest block all up to ``longest`` words.
    """
    offsets = range(2, 4 if block < MAX_BLOCK else max(4, longest // block + 1))
    n = -(-len(text) // block)
    padded = np.zeros((n + offsets.stop + 1) * block)
    padded[: len(text)] = text
    values = reduced(padded)
    sums = np.concatenate([[0.0], np.cumsum(reduced(values * values))])
    squares = reduced(sums[block:] - sums[:-block])  # of the block's length of words from each place on
    squares = np.append(squares, np.zeros(block - 1)).reshape(-1, block)
    tool = transform(block)
    found = tool.forward(values.reshape(-1, block))
    mirrored = found[:n, tool.mirror]
    blocks, distances = [], []
    for offset in offsets:
        window = found[offset : offset + n] + tool.sign * found[offset + 1 : offset + n + 1]
        products = tool.inverse(reduced(mirrored * window))
        differences = reduced(squares[:n, :1] + squares[offset : offset + n] - 2 * products)
        at, shift = np.nonzero(differences == 0)
        blocks.append(at)
        distances.append(shift + offset * block)
    at, distance = np.concatenate(blocks), np.concatenate(distances)
    inside = (at + 1) * block + distance <= len(text)
    return at[inside], distance[inside]


class Prefixes:
    """Hashes of all prefixes of a text, to compare stretches of it in a few steps."""

    MOD = (1 << 31) - 1

    def __init__(self, text: np.ndarray) -> None:
        self.n, self.powers = len(text), np.ones(1, np.int64)
        while len(self.powers) <= self.n:
            step = int(self.powers[-1]) * 1_000_003 % self.MOD
            self.powers = np.concatenate([self.powers, self.powers * step % self.MOD])
        terms = (text + 1) % self.MOD * self.powers[: self.n] % self.MOD
        self.sums = np.concatenate([[0], np.cumsum(terms) % self.MOD])

    def alike(self, x: np.ndarray, y: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether the words from x to y probably equal those ``distance`` later."""
        left = (self.sums[y] - self.sums[x]) % self.MOD * self.powers[distance] % self.MOD
        return left == (self.sums[y + distance] - self.sums[x + distance]) % self.MOD

    def extended(self, x: np.ndarray, distance: np.ndarray, most: int, way: int) -> np.ndarray:
        """How far, up to ``most`` words, the words after (way 1) or before (way -1) x equal those ``distance`` later."""
        room = np.minimum(most, self.n - distance - x if way > 0 else x)
        low, high = np.zeros_like(x), room
        while np.any(low < high):
            middle = (low + high + 1) // 2
            first, last = (x, x + middle) if way > 0 else (x - middle, x)
            same = self.alike(first, last, distance)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def stretch(text: np.ndarray, x: int, distance: int) -> tuple[int, int]:
    """First and last (exclusive) of the words around x that equal those ``distance`` later, word by word."""
    differ = np.flatnonzero(text[:-distance] != text[distance:])
    place = int(np.searchsorted(differ, x))
    return (
        int(differ[place - 1]) + 1 if place else 0,
        int(differ[place]) if place < len(differ) else len(text) - distance,
    )


def long_runs(text: np.ndarray, block: int, longest: int, prefixes: Prefixes) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of runs whose period is at least two blocks."""
    at, distance = occurrences(text, block, longest)
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    # Blocks side by side that recur at one distance are one match.
    first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(distance) != 0))[: len(at)])
    blocks = np.diff(np.append(first, len(at)))
    at, distance = at[first], distance[first]
    enough = (blocks + 2) * block > distance  # less than a block can be added on each side
    at, distance, blocks = at[enough], distance[enough], blocks[enough]
    start = at * block - prefixes.extended(at * block, distance, block - 1, -1)
    end = (at + blocks) * block
    end = end + prefixes.extended(end, distance, block - 1, 1)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    whole = end - start >= distance
    for s, e, q, x in zip(*(v[whole].tolist() for v in (start, end + distance, distance, at * block))):
        found[s, e] = min(found.get((s, e), (q, x)), (q, x))
    for (s, e), (q, x) in found.items():
        if not np.array_equal(text[s : e - q], text[s + q : e]):  # two stretches shared a hash
            s, e = stretch(text, x, q)
            e += q
        if e - s >= 2 * q:
            yield s, e, q


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs of several documents: rows of document, start, length and period, in this order.

    ``words`` holds a number for each word, document after document.
    """
    # Long documents come first, so that each scale searches the start of the text. A number of its own ends each.
    order = np.argsort(-sizes, kind="stable")
    lengths = sizes[order] + 1
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(order)), lengths)
    place = np.arange(len(owner)) - begins[owner]
    source = (np.cumsum(sizes) - sizes)[order][owner] + place
    ended = place == lengths[owner] - 1
    text = np.where(ended, owner + (words.max(initial=0) + 1), np.append(words, 0)[np.where(ended, 0, source)])
    found: dict[tuple[int, int], int] = {}

    def add(start: int, end: int, period: int) -> None:
        found[start, end] = min(period, found.get((start, end), period))

    for q in range(1, min(2 * FIRST_BLOCK, len(text))):
        same = np.concatenate([[False], text[q:] == text[:-q], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + q
        enough = end - start >= max(MIN_LENGTH, 2 * q)
        for s, e in zip(start[enough].tolist(), end[enough].tolist()):
            add(s, e, q)
    block, longest, prefixes = FIRST_BLOCK, int(sizes.max(initial=0)), None
    while 4 * block <= longest and block <= MAX_BLOCK:
        searched = int(np.count_nonzero(sizes >= 4 * block))
        part = text[: int(lengths[:searched].sum())]
        prefixes = prefixes or Prefixes(text)
        for run in long_runs(part, block, longest // 2, prefixes):
            add(*run)
        block *= 2
    runs = np.array([(s, e - s, q) for (s, e), q in found.items()], np.int64).reshape(-1, 3)
    holder = owner[runs[:, 0]]
    rows = np.column_stack([order[holder], runs[:, 0] - begins[holder], runs[:, 1], runs[:, 2]])
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def search(texts: list[bytes]) -> tuple[list[list[dict[str, int]]], list[bytes]]:
    """Runs of each text, and each text without repetitions."""
    split = [text.split() for text in texts]  # at ASCII white space
    sizes = np.array([len(words) for words in split], np.int64)
    every = pa.array([word for words in split for word in words], pa.binary())
    runs = find_runs(every.dictionary_encode().indices.to_numpy().astype(np.int64), sizes)
    found: list[list[dict[str, int]]] = [[] for _ in texts]
    dropped = {int(d): np.zeros(sizes[d] + 1, np.int64) for d in np.unique(runs[:, 0])}
    for d, start, length, period in runs.tolist():
        found[d].append({"start": start, "length": length, "period": period})
        dropped[d][start + period] += 1
        dropped[d][start + length] -= 1
    for d, change in dropped.items():
        split[d] = [split[d][i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return found, [b" ".join(words) for words in split]


def periodic_runs(text: Column) -> Column:
    """A text's runs and the text without their repetitions, as a struct of ``runs`` and ``collapsed``.

    Words are what stands between ASCII white space. ``runs`` are ordered by
    start, then period, and count in words. ``collapsed`` leaves out every word
    that a run holds after its first period, and joins the others by one space.
    A null, empty or blank text has no runs and collapses to an empty text.
    """
    kind = pa.struct(
        [("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), ("collapsed", pa.string())]
    )

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def find(column: pa.Array) -> pa.Array:
        runs: list = []
        collapsed: list[bytes] = []
        waiting: list[bytes] = []
        size = 0
        for value in column.cast(pa.large_binary()):
            waiting.append(value.as_py() or b"")
            size += len(waiting[-1])
            if size > SLICE_BYTES:
                for out, new in zip((runs, collapsed), search(waiting)):
                    out += new
                waiting, size = [], 0
        for out, new in zip((runs, collapsed), search(waiting)):
            out += new
        texts = pa.array(collapsed, pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.array(runs, kind[0].type), texts], fields=list(kind))

    return find(text)
