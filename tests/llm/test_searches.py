"""Repeated passages, ranked search and nearest vectors, against plain versions on small rows that hold odd cases.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from parley.llm import jobs, lexical_search, periodic_runs, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying all periods."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(12, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng: random.Random) -> str:
    words = [str(rng.randrange(rng.choice([1, 2, 60]))) for _ in range(rng.randint(0, 260))]
    for _ in range(rng.randint(0, 3)):
        start = rng.randrange(len(words) + 1)
        period = rng.randint(1, 1 + (len(words) - start) // 2)
        for i in range(start + period, rng.randint(start, len(words))):
            words[i] = words[i - period]
    return rng.choice([" ", "\n", " \t"]).join(words)


ODD_TEXTS = [None, "", " \n\t ", "one", "a " * 11, "a " * 12, " a b " * 9, "été " * 5000, ("x y z " * 400 + "w ") * 3]


def test_runs_match_all_periods_tried(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *(repetitive(rng) for _ in range(150))]
    rows = [(i % 50 or None, text, "kept", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, found int").repartition(3)
    found = Counter(map(tuple, jobs.find_repetitions(docs).collect()))
    wanted: Counter = Counter()
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = plain_runs(words) if len(words) < 3000 or len(set(words)) > 1 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        longest = min(((-n, s, p) for s, n, p in runs), default=None)
        best = (longest[1], -longest[0], longest[2], 1000 * -longest[0] // longest[2]) if longest else (None,) * 4
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2])))
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, left)]
        wanted[(doc_id, len(runs), *best, *digests)] += 1
    assert found == wanted


def test_long_periods_are_found_with_the_largest_block(monkeypatch):
    monkeypatch.setattr(periodic_runs, "MAX_BLOCK", 16)
    rng = random.Random(3)
    words = [str(rng.randrange(9)) for _ in range(700)]
    text = words[:50] + words[50:350] * 3
    found, _ = periodic_runs.search([" ".join(text).encode()])
    assert [(r["start"], r["length"], r["period"]) for r in found[0]] == plain_runs(text)


def test_shared_hashes_do_not_change_runs(monkeypatch):
    """With a modulus this small nearly all stretches seem alike, and words are compared one by one."""
    monkeypatch.setattr(periodic_runs.Prefixes, "MOD", 3)
    text = [str(i % 37) if i > 20 else f"w{i}" for i in range(200)]
    found, _ = periodic_runs.search([" ".join(text).encode()])
    assert [(r["start"], r["length"], r["period"]) for r in found[0]] == plain_runs(text)


def plain_search(docs: list[tuple], text: str | None, top: int) -> list[tuple[int | None, int]]:
    def terms(value: str | None) -> list[str]:
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(value or "")]

    split = [(doc_id, Counter(terms(value))) for doc_id, value in docs]
    n_docs, length = sum(bool(c) for _, c in split), sum(c.total() for _, c in split)
    scores = []
    for doc_id, counts in split:
        norm = 25 + 75 * counts.total() * n_docs // max(1, length)
        score = 0
        for term in terms(text):
            holders = sum(term in c for _, c in split)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
            score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * norm))
        scores.append((-score, doc_id is None, doc_id or 0))
    return [(None if no_id else doc_id, -score) for score, no_id, doc_id in sorted(scores)[:top] if score]


@pytest.fixture(scope="module")
def searched():
    rng = random.Random(4)
    names = ["alpha", "Beta", "GAMMA", "Été", "naïve", "x1", "日本", "rare"] + [f"w{i}" for i in range(60)]
    texts = [rng.choice([" ", "-", " ", "\n"]).join(rng.choices(names, [1 / (i + 1) for i in range(68)], k=rng.randint(0, 40))) for _ in range(400)]
    docs = [(i % 390 or None, text) for i, text in enumerate(texts)] + [(7, None), (8, ""), (9, "!?"), (11, "alpha " * 30_000)]
    docs += [(500 + i, "the same copy of alpha and w7") for i in range(100)]
    items = [(1, texts[3]), (2, "Alpha alpha ALPHA w7"), (3, "nowhere"), (4, None), (5, ""), (6, " ".join(names)), (2, "Alpha alpha ALPHA w7"), (None, "rare")]
    return docs, items


@pytest.mark.parametrize("block_terms", [3, 1_000_000])
def test_ranking_equals_scoring_every_document(spark, searched, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    docs, items = searched
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    found = defaultdict(list)
    for r in lexical_search.search(table, spark.createDataFrame(items, "item_id long, text string"), top=10).collect():
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    for item_id, text in items:
        ranked = plain_search(docs, text, 10)
        assert sorted(found[item_id]) == [(i + 1, *row) for i, row in enumerate(ranked)]


def test_no_accumulators_are_made_that_cannot_win():
    """Documents that only hold the common term stay out once ten others are ahead."""
    import pyarrow as pa

    terms, counts = [[0, 1]] * 10 + [[1]] * 500, [[1, 1]] * 10 + [[1]] * 500
    batch = pa.record_batch(
        {
            "doc_id": pa.array(range(510)),
            "n_terms": pa.array(map(len, terms), pa.int64()),
            "terms": pa.array(terms, pa.list_(pa.int32())),
            "counts": pa.array(counts, pa.list_(pa.int32())),
        }
    )
    postings = lexical_search.Postings(batch, lexical_search.Statistics(510, 520, np.array([10, 510])))
    found, scores = lexical_search.best(postings, [(0, 3900), (1, 1)], 0)
    assert found.tolist() == list(range(10))
    assert len(set(scores.tolist())) == 1 and scores[0] > 3900 * postings.gain[postings.of(0)].max()


def test_search_in_empty_tables(spark, searched):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(searched[1], "item_id long, text string")
    assert lexical_search.search(docs, items).count() == 0
    assert lexical_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def plain_nearest(rows: list[tuple], query: tuple, top: int) -> list[tuple[float, int]]:
    return sorted((-float(np.dot(np.array(v, float), np.array(query[1], float))), i) for i, v in rows if i != query[0] and len(v) == len(query[1]))[:top]


def test_nearest_vectors_are_found_in_every_shard(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, size=(3000, 1))).astype(np.float32).tolist()
    vectors[100:900] = [vectors[100]] * 800  # many copies of one vector
    good = list(enumerate(vectors)) + [(4000 + i, [float(i), 1.0]) for i in range(5)] + [(17, vectors[17])]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [None] * 16), (5004, [float("nan")] * 16), (5005, [float("inf")] * 16), (None, vectors[1])]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in good + odd], "vec_id long, vector array<float>, score double")
    asked = table.filter("vec_id % 20 = 0 or vec_id is null")
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(table, asked, top=20, shard_rows=900).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    queries = [row for row in good if row[0] % 20 == 0]
    assert set(found) == {i for i, _ in queries}
    hits = total = 0
    for query in queries:
        nearest = plain_nearest(good, query, 20)
        own = found[query[0]]
        assert len(own) == len(nearest) and own == sorted(own)
        hits += len({i for _, i in own} & {i for _, i in nearest})
        total += len({i for _, i in nearest})
    assert hits >= 0.97 * total
    assert found[4000] == plain_nearest(good, (4000, [0.0, 1.0]), 20)  # all candidates, as there are only four


def test_no_usable_vectors_give_no_neighbours(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, vector array<float>")
    found = vector_search.nearest_vectors(table, table)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 0
