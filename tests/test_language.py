"""Character grams, profiles and language detection."""

from __future__ import annotations

from pyspark.sql import functions as F

from parley.functions.grams import char_grams
from parley.operators import language as lang_ops
from parley.sources.tables import LANG_PROFILES


def test_grams_of_padded_words(spark):
    df = spark.createDataFrame([("ab",), ("a",), ("Пр, ння!",), ("123",), ("",)], "t string")
    got = {r.t: r.g for r in df.select("t", char_grams(F.col("t")).alias("g")).collect()}
    assert got["ab"] == ["a", "b", " a", "ab", "b ", " ab", "ab "]
    assert got["a"] == ["a", " a", "a ", " a "]
    assert sorted(got["Пр, ння!"]) == sorted(
        ["П", "р", " П", "Пр", "р ", " Пр", "Пр ", "н", "н", "я", " н", "нн", "ня", "я ", " нн", "ння", "ня "]
    )
    assert got["123"] == [] and got[""] == []


def test_only_first_ten_thousand_characters_count(spark):
    df = spark.createDataFrame([("a" * 9_998 + " b c",)], "t string")
    grams = df.select(char_grams(F.col("t")).alias("g")).first().g
    assert "b" in grams and "c" not in grams



def test_detection_picks_best_score_and_breaks_ties_by_code(spark):
    profiles = spark.createDataFrame(
        [("xx", {"a": 8, "b": 2}, [10, 0, 0]), ("yy", {"a": 2, "b": 8}, [10, 0, 0])], LANG_PROFILES
    )
    weights = lang_ops.profile_weights(lang_ops.flatten_profiles(profiles))
    texts = spark.createDataFrame(
        [(1, "aab"), (2, "abb"), (3, "ab"), (4, "123"), (5, "zzz"), (6, ""), (7, None)], "id long, text string"
    )
    got = dict(lang_ops.detect(texts, weights, ["id"], "text").collect())
    assert got == {1: "xx", 2: "yy", 3: "xx", 4: "unknown", 5: "unknown", 6: "unknown", 7: "unknown"}


def test_learned_profiles_round_trip_and_merge(spark, tmp_path):
    samples = spark.createDataFrame(
        [(1, "ab ab", "xx"), (2, "ba", "xx"), (3, "cc", "yy"), (4, None, "yy"), (5, "!!", "zz"), (6, "ab", None)],
        "sample_id long, text string, lang string",
    )
    built = lang_ops.build_profiles(samples)
    out = str(tmp_path / "profiles")
    built.write.json(out)
    back = {r.name: (dict(r.freq), list(r.n_words)) for r in spark.read.schema(LANG_PROFILES).json(out).collect()}
    assert back["zz"] == ({}, [0, 0, 0])
    assert back["xx"][0]["a"] == 3 and back["xx"][0][" ab"] == 2
    assert back["xx"][1] == [6, 9, 6]
    merged = {r.name: (dict(r.freq), list(r.n_words)) for r in lang_ops.merge_profiles(built, built).collect()}
    assert merged["xx"][0]["a"] == 6 and merged["xx"][1] == [12, 18, 12]
    assert set(merged) == {"xx", "yy", "zz"}


def test_top_grams_rank_by_count_then_code_point(spark):
    profiles = spark.createDataFrame([("xx", {"b": 5, "a": 5, "c": 1}, [11, 0, 0])], LANG_PROFILES)
    top = lang_ops.top_grams(lang_ops.flatten_profiles(profiles), k=2).orderBy("rank").collect()
    assert [(r.rank, r.gram) for r in top] == [(1, "a"), (2, "b")]
    assert abs(top[0].share - 5 / 11) < 1e-12


def test_two_step_choice_for_many_languages_agrees(spark, small_dir, monkeypatch):
    from parley.plans.language import detect_language

    single = {r.sample_id: r.detected for r in detect_language(spark, small_dir).collect()}
    monkeypatch.setattr(lang_ops, "SINGLE_PASS_LANGUAGES", 0)
    two_step = {r.sample_id: r.detected for r in detect_language(spark, small_dir).collect()}
    assert single == two_step


def test_profile_folder_round_trip(spark, tmp_path):
    from parley.sources.tables import read_profiles

    folder = tmp_path / "profiles"
    folder.mkdir()
    # Made-up profiles, one JSON object per file as profile folders store them.
    (folder / "xx").write_text('{"freq":{"a":8," a":3,"ab ":1},"n_words":[8,3,1],"name":"xx"}')
    (folder / "yy").write_text('{"freq":{},"n_words":[0,0,0],"name":"yy"}')
    flat = {(r.lang, r.gram): (r.n, r.freq, r.total) for r in lang_ops.flatten_profiles(read_profiles(spark, str(folder))).collect()}
    assert flat == {("xx", "a"): (1, 8, 8), ("xx", " a"): (2, 3, 3), ("xx", "ab "): (3, 1, 1)}
