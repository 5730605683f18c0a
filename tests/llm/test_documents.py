"""Operators over documents, against plain Python on small rows that hold odd cases.

All texts, and the credentials in them, are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parley.llm import exact_dedup, lm_scoring, mixing, packing, quality_classifier, quality_rules, secret_scan
from parley.llm import simhash_dedup
from parley.llm.bin_packing import pack_lengths
from parley.llm.common import word_count
from parley.llm.components import connected_components
from parley.llm.text_statistics import text_statistics

SCHEMA = "doc_id long, text string, source string, row string, kept int, size int"  # some names clash with inner ones
WORD = re.compile(r"[^\x20\x09-\x0d]+")
FOLDER = os.environ.get("TOKENIZER_DIR", "")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) + rng.choice(("", "", ".")) for _ in range(words))


LONG = prose(1, 6000)
ROWS = [
    (1, LONG, "a"),
    (2, LONG.replace(" ", "  \n"), "a"),  # equal without white space, and longer
    (3, LONG + " end", "b"),
    (4, None, None),
    (5, "", "b"),
    (6, " \t\n\x0b\f\r", "b"),
    (7, "one two three four five six one two three four five", "c"),
    (8, "Same line\nSame line\n\n\nSame line ### $$ été Ünï", "c"),
    (9, prose(2, 40), None),
    (9, prose(2, 40), None),  # a repeated row
    (None, prose(3, 30), "a"),  # two documents without an id
    (None, prose(4, 30), "a"),
    (10, " nbsp is no space here", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, "r", 1, 2) for i, t, s in ROWS], SCHEMA).repartition(3)


def statistics(text: str | None) -> tuple[int, ...]:
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_match_plain_python(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = text_statistics(docs.select("doc_id", "text", F.col("text").alias("original"))).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        assert tuple(row[n] for n in names) == statistics(row["original"])


def labelled(spark):
    """Made-up documents: prose is good, words with symbols and repeated words are bad."""
    rows = []
    for i in range(300):
        text = prose(100 + i, 30 + i % 50)
        if i % 5 == 0:
            text = text.replace(" ", "### ") if i % 2 else " ".join([text.split()[0]] * 60)
        rows.append((i, text, int(i % 5 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_rules_learned_from_labels_separate_unseen_documents(spark, docs):
    table = labelled(spark)
    rules = quality_rules.learn_from_documents(table, table.filter("doc_id < 200").select("doc_id", "quality"))
    assert rules
    judged = quality_rules.judge(table.filter("doc_id >= 200"), rules)
    assert judged.filter("kept <> (quality = 1)").count() <= 2
    kept = quality_rules.keep_good(docs, rules)
    assert kept.columns == docs.columns
    assert {4, 5, 6}.isdisjoint(r["doc_id"] for r in kept.collect())
    assert {1, 2, 3} <= {r["doc_id"] for r in kept.collect()}


def test_no_labels_give_no_rules_and_even_scores(spark):
    table = labelled(spark)
    none = table.select("doc_id", "quality").filter("false")
    assert quality_rules.learn_from_documents(table, none) == []
    ranking = quality_classifier.learn_ranking(table, none)
    scores = quality_classifier.score_documents(table.select("doc_id", "text"), ranking)
    assert {r["score"] for r in scores.collect()} == {0.5}


def test_ranking_is_accurate_on_held_out_documents(spark, docs):
    table = labelled(spark)
    ranking = quality_classifier.learn_ranking(table, table.filter("doc_id % 3 <> 1").select("doc_id", "quality"))
    scored = quality_classifier.score_documents(table.filter("doc_id % 3 = 1"), ranking)
    assert scored.filter("predicted = quality").count() >= 0.97 * scored.count()
    odd = quality_classifier.score_documents(docs.select("doc_id", "text"), ranking).collect()
    assert len(odd) == len(ROWS) and all(0 <= r["score"] <= 1 for r in odd)


def test_ranking_learns_from_every_labelled_document(spark):
    """Documents of the preferred kind come last by the hash of their id, after 20,000 others."""
    place = F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    table = spark.range(20_100).withColumnRenamed("id", "doc_id").withColumn("quality", (place > 20_000).cast("int"))
    table = table.withColumn("text", F.when(F.col("quality") == 1, "several plain words in a row").otherwise("# $ # $ & |"))
    ranking = quality_classifier.learn_ranking(table, table)
    scored = quality_classifier.score_documents(table, ranking)
    assert scored.filter("predicted <> quality").isEmpty()


def test_exact_copies_match_plain_grouping(docs):
    found = exact_dedup.duplicate_groups(docs).collect()
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), i is None, i or 0))
    expected = Counter((i, min(g)[2] or None, len(g)) for g in groups.values() for i in [(x[2] or None) for x in g])
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in left.collect()) == [0, 0, 2, 3, 6, 7, 8, 9, 10]


def test_clashing_chunk_identifiers_are_told_apart(docs, monkeypatch):
    """Even if every identifier were shared, digests keep different texts apart."""
    ids = [r["id"] for r in exact_dedup.recipes(docs).select(F.explode("chunks.id").alias("id")).distinct().collect()]
    before = sorted(map(str, exact_dedup.duplicate_groups(docs).collect()))
    monkeypatch.setattr(exact_dedup, "ambiguous_ids", lambda table: ids)
    assert sorted(map(str, exact_dedup.duplicate_groups(docs).collect())) == before


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, None)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), **dict.fromkeys(range(200, 203), 200)}


def test_ball_hashing_finds_the_components_of_all_pairs(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, 1, 3, (1 << 63), (1 << 64) - 1}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values) for _ in range(3)}
    values = sorted(values)
    component = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2:
                    component[a] = component[b] = min(component[a], component[b])
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash_dedup.near_links(spark.createDataFrame(signed, "fingerprint long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    groups = defaultdict(set)
    for (s,), v in zip(signed, values):
        groups[found.get(s, s)].add(v)
    wanted = defaultdict(set)
    for v, c in component.items():
        wanted[c].add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_near_copies_are_linked_and_odd_rows_stay(docs):
    rows = simhash_dedup.near_groups(docs).collect()
    component = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"]}
    assert len(rows) == len(ROWS)
    assert component[1] == component[2] == component[3] == 1
    assert component[4] == component[5] == component[6] == 4
    left = simhash_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in left.collect()) == [0, 0, 1, 4, 7, 8, 9, 10]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("aaaaaabbc") if i % 11 else None, rng.randint(0, 60)) for i in range(4000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.sampling_plan(sized)
    taken = mixing.mix(sized, plan).collect()
    sizes, words, targets = Counter(), Counter(), {}
    for r in taken:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        words[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    free = {s: targets[s] / weights[s] for s in targets if targets[s] < 2 * sizes[s] - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6  # sources below their limit share by weight
    assert all(abs(words[s] - targets[s]) <= 60 for s in targets)
    again = mixing.mix(sized.repartition(7), mixing.sampling_plan(sized)).collect()
    assert Counter(map(tuple, taken)) == Counter(map(tuple, again))


def test_mixed_documents_keep_columns_and_repeat_rows(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert max(Counter(r["text"] for r in mixed.filter("doc_id < 9").collect()).values()) <= 2


def test_packing_places_every_item_once():
    rng = np.random.default_rng(4)
    for counts in ({5: 3}, {2048: 4}, dict(zip(*np.unique(rng.integers(1, 2049, 30_000), return_counts=True)))):
        counts = {int(k): int(v) for k, v in counts.items()}
        fill, placed = Counter(), Counter()
        for slot in sorted(pack_lengths(counts, 2048), key=lambda s: s.offset):
            assert slot.first_rank >= 0
            placed[slot.length] += slot.per_bin * slot.bins
            for b in range(slot.first_bin, slot.first_bin + slot.bins):
                assert fill[b] == slot.offset
                fill[b] += slot.per_bin * slot.length
        assert placed == counts and max(fill.values()) <= 2048
        assert len(fill) <= 1.01 * sum(k * v for k, v in counts.items()) / 2048 + 2


@pytest.mark.skipif(not FOLDER, reason="needs the tokenizer files named by TOKENIZER_DIR")
def test_sequences_hold_exactly_the_tokens_of_the_documents(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = [None, "", "  a b\n\n\t'll I'LL x1234 ½ 漢字かな 🙂🙂 <b>", "a  <|endoftext|>\n <|endoftext|>", LONG, *[prose(s, 20 * s) for s in range(2, 30)]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack_documents(table, FOLDER)
    ids = {r["sequence_id"]: r["ids"] for r in packing.sequence_tokens(table, packed, FOLDER).collect()}
    assert max(map(len, ids.values())) <= 2048
    rebuilt = defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        own = ids[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert len(rebuilt[r["doc_id"]]) == r["start"] and zlib.crc32(np.array(own, "<u4").tobytes()) == r["ids_crc32"]
        rebuilt[r["doc_id"]] += own
    assert dict(rebuilt) == {i: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is unset")
def test_two_million_spaces_are_packed(spark):
    from tokenizers import Tokenizer

    text = "Start" + " " * 2_000_000 + "end <|endoftext|>"
    ids = [*Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids, 0]
    assert packing.token_ids(text, FOLDER).tolist() == ids
    packed = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), FOLDER).collect()
    assert sum(r["length"] for r in packed) == len(ids) and max(r["length"] for r in packed) <= packing.CAPACITY


def plain_backoff(texts: dict[int, str | None]) -> dict[int, float]:
    """Stupid backoff for each text, counting only the other texts."""
    words = {i: WORD.findall((t or "").lower()) for i, t in texts.items()}
    scores = {}
    for i, own in words.items():
        others = [x for j, x in words.items() if j != i]
        single = Counter(w for x in others for w in x)
        pairs = Counter(p for x in others for p in zip(x, x[1:]))

        def share(word: str) -> float:
            return max(0.4, single[word]) / max(1, single.total())

        scores[i] = math.log(share(own[0])) if own else 0.0
        for a, b in zip(own, own[1:]):
            scores[i] += math.log(pairs[a, b] / single[a] if pairs[a, b] else 0.4 * share(b))
    return scores


@pytest.mark.parametrize("block_bytes", [lm_scoring.BLOCK_BYTES, 1000, 1])
def test_language_model_scores_match_plain_backoff(spark, monkeypatch, block_bytes):
    """Scores are the same whether a block holds many documents, some or one."""
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", block_bytes)
    rng = random.Random(6)
    texts = {i: " ".join(rng.choices([f"w{k}" for k in range(200)], [1 / (k + 1) for k in range(200)], k=rng.randint(0, 80))) for i in range(60)}
    texts |= {100: None, 101: "", 102: " \n", 103: "unique words nobody has", 104: "w1 " * 300, 105: texts[0], 106: "same same\tsame", 107: "W1 w2"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    wanted = plain_backoff(texts)
    scores = lm_scoring.score_documents(table).collect()
    assert len(scores) == len(texts)
    for r in scores:
        assert r["n_words"] == len(WORD.findall(texts[r["doc_id"]] or ""))
        assert r["log_score"] == pytest.approx(wanted[r["doc_id"]], rel=1e-5, abs=1e-5)


def test_blocks_exchange_their_counts_as_short_lists(spark):
    """A corpus has almost as many pairs as words, so a row or a full hash for each would need more room than the texts."""
    table = spark.createDataFrame([(i, prose(i, 2000)) for i in range(20)], "doc_id long, text string").coalesce(1)
    counts = lm_scoring.block_counts(lm_scoring.in_blocks(table), 3).collect()
    assert sorted(r["range"] for r in counts) == [0, 1, 2]
    lists = [lm_scoring.unpacked(pa.scalar(bytes(r["grams"]), pa.binary())) for r in counts]
    hashes = [int(step) for steps in lists for step in steps]
    words = [WORD.findall(prose(i, 2000)) for i in range(20)]
    assert len(hashes) == len({w for x in words for w in x} | {p for x in words for p in zip(x, x[1:])})
    assert sum(len(pa.compress(bytes(r["grams"]), "lz4", asbytes=True)) for r in counts) < 7.5 * len(hashes)


def test_random_strings_score_below_prose(spark):
    rng = random.Random(7)
    names = [prose(i, 1).strip(".") for i in range(300)]
    rows = [(i, " ".join(rng.choices(names, [1 / (k + 1) for k in range(300)], k=60))) for i in range(200)]
    rows += [(1000 + i, " ".join("".join(rng.choices("klmnopqrst", k=9)) for _ in range(60))) for i in range(50)]
    scores = lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert max(r["mean_log_score"] for r in scores if r["doc_id"] >= 1000) < min(r["mean_log_score"] for r in scores if r["doc_id"] < 1000)


def found(text: str) -> list[str]:
    return [secret_scan.KINDS[s.kind] for s in secret_scan.find_secrets(text)]


def test_secrets_count_by_form_and_weak_parts_only_together():
    key = "AKIA" + "EXAMPLE0EXAMPLE0"  # made up
    assert found(f"key {key} and API_KEY: 'abcdefabcdef1234'") == ["access", "assign", "hex"]
    assert found("token: secret: abcdefghijklmnop") == []  # the first, failing match takes the second key word
    assert found("user: maria") == found("pwd=hunter22") == found("see https://example.org/") == []
    assert found("host=db.example.org user=maria pwd=hunter22") == ["endpoint", "identifier", "weak_secret"]
    assert found("user=maria" + " far" * 200 + " pwd=hunter22") == []
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == []


def test_parts_of_a_credential_are_linked_in_settings_and_after_long_tokens():
    """All credentials are made up for this test."""
    assert found("DB_HOST=db1 DB_USER=maria DB_PASS=hunter22") == ["endpoint", "identifier", "weak_secret"]
    assert found("db-user: maria, db-pwd: hunter22") == ["identifier", "weak_secret"]
    assert found("superuser=maria bypass=hunter22") == []
    key = "AKIA" + "EXAMPLE0EXAMPLE0"
    for name in ("aws_secret_access_key", "SecretAccessKey", "access_key", "secret_key"):
        assert found(f"aws_access_key_id = {key}\n{name} = made/up+key") == ["access", "weak_secret"]
    assert found("token=" + "Made.Up." * 40 + " user=maria") == ["assign", "identifier"]
    assert found("pwd=hunter22" + " " * 200 + "user=maria") == ["weak_secret", "identifier"]
    assert found("pwd=hunter22" + " " * 201 + "user=maria") == []


def test_operators_take_empty_tables(docs):
    empty = docs.filter("false")
    assert quality_rules.judge(empty.select("doc_id", "text"), []).count() == 0
    assert exact_dedup.drop_exact_copies(empty).count() == 0
    assert simhash_dedup.drop_near_copies(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    assert lm_scoring.score_documents(empty).count() == 0
    assert empty.select(word_count(F.col("text"))).count() == 0
    if FOLDER:
        assert packing.pack_documents(empty, FOLDER).count() == 0
