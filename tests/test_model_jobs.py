"""Jobs that fit a model and compare it with the saved one, on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from parley.operators import training
from parley.operators.features import with_feature_vector
from parley.plans import model
from parley.plans.common import usable_labelled
from parley.sources.tables import read_table


def test_new_and_saved_model_are_compared_on_the_same_rows(spark, small_dir):
    (row,) = model.compare_with_saved_model(spark, small_dir).collect()
    assert row.n_rows > 0
    assert all(0 <= share <= 1 for share in (row.agree, row.new_error, row.saved_error))
    # Where the models agree, both are right or both are wrong.
    assert abs(row.new_error - row.saved_error) <= 1 - row.agree + 1e-9


def test_drift_report_covers_every_usable_post_once(spark, small_dir):
    usable = usable_labelled(read_table(spark, small_dir, "labelled_messages"))
    times = sorted(r[0] for r in usable.select(F.unix_micros("created_at")).collect())
    median = times[(len(times) - 1) // 2]
    report = {r.split: r for r in model.retrain_drift_report(spark, small_dir).collect()}
    assert set(report) == {"older", "train", "validation"}
    assert report["older"].n_rows == sum(t < median for t in times)
    assert sum(r.n_rows for r in report.values()) == len(times)
    assert all(0 <= r.new_error <= 1 and 0 <= r.saved_error <= 1 for r in report.values())


def test_tasks_of_a_fit_are_bounded(spark, monkeypatch):
    sizes = []
    fit = training.GBTClassifier.fit
    monkeypatch.setattr(training, "VALUES_PER_TASK", 20 * 2000)
    monkeypatch.setattr(training.GBTClassifier, "fit", lambda self, rows: sizes.extend(rows.rdd.glom().map(len).collect()) or fit(self, rows))
    rows = spark.range(1000).select(F.concat(F.lit("word "), "id").alias("message"), (F.col("id") % 2).cast("double").alias("label"))
    training.fit(with_feature_vector(rows.coalesce(1), "message"), training.BoostSettings(max_iter=1, max_depth=1))
    assert sum(sizes) == 1000 and max(sizes) <= 40
