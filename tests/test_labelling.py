"""Jobs that extend the corpus, explain the model and tune it."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oracle_support import assert_same_rows
from parley.functions.labels import word_label
from parley.functions.text import tokenize
from parley.operators.margins import with_margin
from parley.plans import labelling
from parley.plans.common import saved_classifier, usable_labelled
from parley.sources.tables import read_table


def test_label_words_decide_in_any_case_and_inside_words(spark):
    texts = {"Все ДОБРЕ": True, "непогано": False, "поганий": False, "добре, але погано": None, "так": None, "": None, None: None}
    rows = spark.createDataFrame(list(texts.items()), "text string, wanted boolean")
    assert rows.filter(~word_label(F.col("text")).eqNullSafe(F.col("wanted"))).count() == 0


def test_chat_corpus_matches_the_reference_sql(spark, odd_dir):
    assert_same_rows(labelling.label_chat_corpus(spark, odd_dir), labelling.LABEL_CHAT_CORPUS_SQL, odd_dir)


def test_picked_messages_match_the_reference_sql(spark, small_dir):
    assert_same_rows(labelling.pick_messages_to_label(spark, small_dir), labelling.PICK_MESSAGES_TO_LABEL_SQL, small_dir)


def test_word_effects_match_scoring_each_text_without_the_word(spark, small_dir):
    messages = read_table(spark, small_dir, "labelled_messages").filter("message is not null").dropDuplicates(["id"])
    variants = []
    for row in messages.select("id", tokenize(F.col("message")).alias("tokens")).collect():
        variants.append((row.id, None, " ".join(row.tokens)))
        variants += [(row.id, t, " ".join(x for x in row.tokens if x != t)) for t in set(row.tokens) - {""}]
    scored = with_margin(spark.createDataFrame(variants, "id long, token string, text string"), saved_classifier(spark, small_dir), "text")
    scored = scored.select("id", "token", "margin").collect()
    whole = {r.id: r.margin for r in scored if r.token is None}
    effects = defaultdict(list)
    for r in scored:
        if r.token is not None:
            effects[r.token].append((whole[r.id] - r.margin, (whole[r.id] > 0) != (r.margin > 0)))
    wanted = {t: e for t, e in effects.items() if any(abs(x) > 1e-8 for x, _ in e)}
    got = {r.token: r for r in labelling.sentiment_word_effects(spark, small_dir).collect()}
    assert wanted and set(got) == set(wanted)
    for token, e in wanted.items():
        assert got[token].n_messages == len(e) and got[token].n_flips == sum(f for _, f in e)
        assert got[token].mean_effect == pytest.approx(sum(x for x, _ in e) / len(e), abs=1e-8)


def test_tuning_predicts_every_row_once_and_picks_the_smallest_error(spark, small_dir):
    rows = labelling.tune_sentiment_model(spark, small_dir, depths=(1, 2), tree_counts=(1, 3)).collect()
    usable = usable_labelled(read_table(spark, small_dir, "labelled_messages")).count()
    assert {(r.max_depth, r.n_trees) for r in rows} == {(1, 1), (1, 3), (2, 1), (2, 3)}
    assert all(r.n_rows == usable and 0 <= r.error <= 1 for r in rows)
    best = min(rows, key=lambda r: (r.error, r.n_trees, r.max_depth))
    assert [r for r in rows if r.is_best] == [best]
