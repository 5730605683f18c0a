"""Exact, reproducible class balancing and the stable train/validation split."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from parley.operators.corpus import class_counts
from parley.operators.sampling import balance_classes, reject_summary, split_column, with_reject_reason

# Made-up corpus rows for the tests: odd labels, null and blank texts, and one
# post repeated many times.
ROWS = [
    (1, "Це ДОБРЕ", "true"),
    (2, "дуже добре кіно", "true"),
    (3, "гарний день", "true"),
    (4, "Поганий день", "false"),
    (5, None, "false"),
    (6, "так", None),
    (7, "   ", "TRUE"),
    (8, "ні", "untrue"),
    (9, "обидва", "true/false"),
    (10, "", "FALSE"),
]
SCHEMA = "id long, message string, isPositive string"


def corpus(spark, hot_copies=0):
    rows = ROWS + [(11, "повтор", "false")] * hot_copies
    return spark.createDataFrame(rows, SCHEMA)


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_class_counts_use_substring_rules(spark):
    row = class_counts(corpus(spark)).first()
    assert (row.n_total, row.n_positive, row.n_negative, row.minority) == (10, 5, 3, 3)


def test_balanced_classes_are_exact_and_drawn_from_their_class(spark):
    df = corpus(spark)
    balanced = balance_classes(df)
    per_class = Counter(r["class"] for r in balanced.collect())
    assert per_class == {"positive": 3, "negative": 3}
    source = Counter(tuple(r) for r in df.collect())
    for r in balanced.collect():
        if r["class"] == "positive":
            assert "true" in r.isPositive
        else:
            assert "false" in r.isPositive
        assert (r.id, r.message, r.isPositive) in source


def test_balance_does_not_depend_on_partitioning(spark):
    df = corpus(spark, hot_copies=50)
    first = as_counter(balance_classes(df))
    again = as_counter(balance_classes(df.repartition(7)))
    fewer = as_counter(balance_classes(df.coalesce(1)))
    assert first == again == fewer


def test_repeated_rows_are_taken_at_most_as_often_as_they_occur(spark):
    df = corpus(spark, hot_copies=50)
    balanced = balance_classes(df)
    per_class = Counter(r["class"] for r in balanced.collect())
    assert per_class["positive"] == per_class["negative"] == 5
    copies = Counter((r.id, r["class"]) for r in balanced.collect())
    assert copies[(11, "negative")] <= 50


def test_empty_class_gives_empty_sample(spark):
    df = spark.createDataFrame([(1, "a", "true"), (2, "b", "true")], SCHEMA)
    assert balance_classes(df).count() == 0


def test_rejects_and_good_rows_add_up(spark):
    marked = with_reject_reason(balance_classes(corpus(spark)))
    summary = dict(reject_summary(marked).collect())
    assert summary["rejected"] + summary["good"] == 6
    rejected = marked.filter(F.col("reject_reason").isNotNull()).collect()
    assert all(r.message is None and r.reject_reason == "null_message" for r in rejected)


def test_split_is_stable_per_id_and_near_seventy_percent(spark):
    ids = spark.range(0, 20_000).withColumn("id", F.col("id") * 7 - 3000)
    split = ids.select("id", split_column("id").alias("split"))
    share = split.filter(F.col("split") == "train").count() / 20_000
    assert 0.68 < share < 0.72
    again = ids.repartition(5).select("id", split_column("id").alias("split2"))
    assert split.join(again, "id").filter(F.col("split") != F.col("split2")).count() == 0


def test_previous_max_over_several_blocks_matches_a_plain_window(spark):
    from pyspark.sql import Window

    from parley.operators.chats import with_previous_max

    df = spark.range(0, 5000).select(
        (F.col("id") * 3).alias("k"), F.pmod(F.col("id") * 7919, F.lit(1000)).alias("v")
    )
    blocked = with_previous_max(df, "k", "v", "prev")
    plain = df.withColumn(
        "prev", F.max("v").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1))
    )
    assert blocked.exceptAll(plain).count() == 0 and plain.exceptAll(blocked).count() == 0


def test_repeat_rows_in_chunks(spark):
    from parley.operators.sampling import repeat_rows

    df = spark.createDataFrame([("a", 10), ("b", 3), ("c", 1)], "k string, n long")
    got = Counter(r.k for r in repeat_rows(df, "n", chunk=3).collect())
    assert got == {"a": 10, "b": 3, "c": 1}


def test_corpus_json_lines_read_with_the_given_schema(spark, tmp_path):
    from parley.sources.tables import read_corpus_json

    path = tmp_path / "corpus.json"
    # Made-up corpus lines, with a boolean label, a text label and an unknown field.
    path.write_text(
        '{"id": 1, "message": "Це ДОБРЕ", "isPositive": true, "extra": 1}\n'
        '{"id": 2, "message": null, "isPositive": "false"}\n'
    )
    rows = {r.id: r for r in read_corpus_json(spark, str(path)).collect()}
    assert rows[1].isPositive == "true" and rows[2].message is None
    assert class_counts(read_corpus_json(spark, str(path))).first().minority == 1


def test_hot_row_copies_are_generated_in_several_tasks(spark):
    from parley.operators.sampling import repeat_rows

    df = spark.createDataFrame([("hot", 200_000), ("cold", 2)], "k string, n long")
    out = repeat_rows(df, "n", chunk=10_000).withColumn("task", F.spark_partition_id())
    per_task = out.filter(F.col("k") == "hot").groupBy("task").count().collect()
    assert sum(r["count"] for r in per_task) == 200_000
    assert len(per_task) >= 3
