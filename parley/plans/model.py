"""Jobs around the boosted-tree sentiment model: fit, save, score and evaluate.

A saved model scores rows in one projection, so evaluating millions of rows is
a single map stage followed by a small grouped aggregation.
"""

from __future__ import annotations


from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import NUM_FEATURES, join_tokens, tokenize
from parley.operators import training
from parley.operators.corpus import class_counts as count_classes
from parley.operators.features import with_feature_vector
from parley.operators.messages import lower_medians
from parley.operators.sampling import balance_classes, reject_summary, with_reject_reason
from parley.operators.trees import (
    feature_importances as importances,
    flat_nodes,
    load_ensemble,
    model_summary,
    prefix_sums,
    to_classifier,
    tree_outputs,
)
from parley.operators.util import spread
from parley.plans import sql_parts
from parley.plans.common import id_split, saved_classifier, table, usable_labelled, with_sentiment
from parley.session import run_dir


def _scored_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable labelled rows with ``label``, the evaluation ``split`` and the saved model's ``prediction``."""
    rows = usable_labelled(spread(table(spark, base_dir, "labelled_messages"))).withColumn("split", id_split())
    return with_sentiment(rows, saved_classifier(spark, base_dir), "message", "prediction")


def predict_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved model's class for every labelled row; null for a null message."""
    rows = spread(table(spark, base_dir, "labelled_messages").select("id", "message"))
    return with_sentiment(rows, saved_classifier(spark, base_dir), "message", "prediction").select("id", "prediction")


def class_tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.class_tallies(_scored_corpus(spark, base_dir))


def class_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.class_accuracy(training.class_tallies(_scored_corpus(spark, base_dir)))


def error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.error_rate(_scored_corpus(spark, base_dir))


def preview_predictions(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Label, prediction and cleaned text of the ``n`` usable rows with the smallest ids.

    The ordered limit is a bounded top-k; only those rows are then scored.
    """
    rows = usable_labelled(table(spark, base_dir, "labelled_messages")).orderBy("id").limit(n)
    scored = with_sentiment(rows, saved_classifier(spark, base_dir), "message", "prediction")
    return scored.select(
        "id",
        F.col("label").cast("double").alias("label"),
        "prediction",
        join_tokens(tokenize(F.col("message"))).alias("clean_text"),
    )


def staged_validation_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation error of the saved model cut to its first k trees, k = 1..n_trees.

    Each row computes all prefix margins at once from its per-tree outputs;
    one global aggregation then sums the mistakes of every prefix length, and
    ``stack`` turns the sums into one row per k.
    """
    ensemble = load_ensemble(table(spark, base_dir, "gbt_nodes"))
    classifier = to_classifier(spark, ensemble, NUM_FEATURES).setLeafCol("leaves")
    n_trees = len(ensemble.trees)
    rows = usable_labelled(table(spark, base_dir, "labelled_messages")).filter(id_split() == "validation")
    scored = classifier.transform(with_feature_vector(spread(rows).select("label", "message"), "message"))
    leaves = scored.select("label", vector_to_array("leaves").alias("leaves"))
    outputs = leaves.select("label", tree_outputs(ensemble, F.col("leaves")).alias("outputs"))
    margins = outputs.select("label", prefix_sums(F.col("outputs")).alias("m"))
    wrong = margins.select(
        F.transform(
            F.col("m"), lambda x: (F.when(x > 0, 1).otherwise(0) != F.col("label")).cast("int")
        ).alias("wrong")
    )
    totals = wrong.agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(F.col("wrong")[k]).alias(f"w{k}") for k in range(n_trees)]
    )
    pairs = ", ".join(f"{k + 1}, w{k}" for k in range(n_trees))
    per_k = totals.selectExpr("n_rows", f"stack({n_trees}, {pairs}) as (k, n_wrong)")
    return per_k.select(
        F.col("k").cast("int").alias("k"),
        "n_rows",
        F.try_divide(F.col("n_wrong").cast("double"), F.col("n_rows")).alias("error"),
    )


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    return importances(table(spark, base_dir, "gbt_nodes"))


def saved_model_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_summary(table(spark, base_dir, "gbt_nodes"))


def _balanced(spark: SparkSession, corpus: DataFrame, out: str) -> DataFrame:
    """The balanced corpus with reject reasons, written once and read back.

    Writing it cuts the lineage: the reject report, fitting (many passes) and
    evaluation all read the same files instead of re-balancing the corpus.
    """
    with_reject_reason(balance_classes(corpus)).write.parquet(f"{out}/balanced")
    return spark.read.parquet(f"{out}/balanced")


def _check_reload(spark: SparkSession, model, path: str, rows: DataFrame) -> None:
    """A model loaded back from ``path`` must predict exactly what ``model`` does.

    Both models score the same rows in one pass, under different column
    names, so the comparison needs no join.
    """
    loaded, _ = training.load_model(spark, path)
    fitted = model.copy().setPredictionCol("p_fit").setRawPredictionCol("r_fit").setProbabilityCol("q_fit")
    again = loaded.setPredictionCol("p_loaded").setRawPredictionCol("r_loaded").setProbabilityCol("q_loaded")
    both = again.transform(fitted.transform(rows))
    if not both.filter(F.col("p_fit") != F.col("p_loaded")).isEmpty():
        raise RuntimeError("the reloaded model predicts differently from the fitted one")


def fit_model(
    spark: SparkSession, corpus: DataFrame, settings: training.BoostSettings = training.BoostSettings()
) -> tuple[str, DataFrame]:
    """Fit and save a model of a labelled corpus; returns the saved path and the examples it used."""
    out = run_dir(spark, "sentiment_model")
    balanced = _balanced(spark, corpus, out)
    for row in reject_summary(balanced).collect():
        print(f"balanced rows {row.outcome}: {row.n_rows}")
    examples = training.labelled_examples(balanced, settings)
    model = training.fit(spread(examples.filter(F.col("split") == "train")), settings)
    training.save_model(spark, model, out, settings)
    _check_reload(spark, model, out, examples)
    return out, examples


def fit_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the 30-tree model on the training split, save it, and return its nodes."""
    path, _ = fit_model(spark, table(spark, base_dir, "labelled_messages"))
    nodes = training.saved_nodes(spark, path)
    return flat_nodes(nodes).select(
        "tree_id", "tree_weight", "node_id", "prediction",
        "left_child", "right_child", "feature_index", "threshold",
    )


def train_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_and_report(spark, table(spark, base_dir, "labelled_messages"))


def train_and_report(spark: SparkSession, corpus: DataFrame) -> DataFrame:
    """The trainer: report class and reject counts, fit, save, and evaluate per split."""
    settings = training.BoostSettings()
    counts = count_classes(corpus).first()
    print(f"corpus rows: {counts.n_total} total, {counts.n_positive} positive, {counts.n_negative} negative")
    path, examples = fit_model(spark, corpus, settings)
    model, _ = training.load_model(spark, path)
    scored = model.transform(examples)
    return training.evaluation_report(scored)


def compare_with_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrain, then compare the new and the saved model on the validation rows."""
    path, examples = fit_model(spark, table(spark, base_dir, "labelled_messages"))
    model, _ = training.load_model(spark, path)
    validation = examples.filter(F.col("split") == "validation")
    new = model.transform(validation).select("label", "message", F.col("prediction").alias("p_new"))
    both = with_sentiment(new, saved_classifier(spark, base_dir), "message", "p_saved")
    return both.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("p_new") == F.col("p_saved")).cast("double")).alias("agree"),
        F.avg((F.col("p_new") != F.col("label")).cast("double")).alias("new_error"),
        F.avg((F.col("p_saved") != F.col("label")).cast("double")).alias("saved_error"),
    )


def retrain_drift_report(spark: SparkSession, base_dir: str, since: int | None = None) -> DataFrame:
    """Errors of a model retrained on new posts and of the saved one, on the same rows.

    Posts from ``since`` on (Unix microseconds; by default the median of all
    posts) are new: seven tenths of their ids train the model. The rest of
    them and all older posts are held out.
    """
    usable = usable_labelled(spread(table(spark, base_dir, "labelled_messages")))
    created = F.unix_micros("created_at")
    if since is None:
        since = lower_medians(usable.select(F.lit(0).alias("all"), created.alias("created")), "all", "created").get(0, 0)
    rows = usable.withColumn("split", F.when(created < since, F.lit("older")).otherwise(id_split()))
    settings = training.BoostSettings()
    out = run_dir(spark, "retrain_drift_report")
    train = _balanced(spark, rows.filter("split = 'train'"), out)
    model = training.fit(spread(training.labelled_examples(train, settings)), settings)
    training.save_model(spark, model, out, settings)
    scored = with_sentiment(rows, model, "message", "p_new")
    both = with_sentiment(scored, saved_classifier(spark, base_dir), "message", "p_saved")
    return both.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("p_new") != F.col("label")).cast("double")).alias("new_error"),
        F.avg((F.col("p_saved") != F.col("label")).cast("double")).alias("saved_error"),
    )


# Reference SQL (DuckDB, over the tables as views under their names) -------------

_USABLE = """
usable AS (
  SELECT id, message, CASE WHEN lower("isPositive") = 'true' THEN 1 ELSE 0 END AS label,
         CASE WHEN ((id % 10) + 10) % 10 < 7 THEN 'train' ELSE 'validation' END AS split
  FROM labelled_messages
  WHERE message IS NOT NULL
    AND (coalesce(contains("isPositive", 'true'), false) OR coalesce(contains("isPositive", 'false'), false))
)"""

_SCORED = f"""WITH RECURSIVE {_USABLE},
texts AS (SELECT DISTINCT id, message AS text FROM usable),
{sql_parts.tree_margin_ctes('texts', 'id')},
scored AS (SELECT u.*, p.prediction FROM usable u JOIN predicted p USING (id))"""

PREDICT_SAVED_MODEL_SQL = f"""WITH RECURSIVE
texts AS (SELECT DISTINCT id, message AS text FROM labelled_messages WHERE message IS NOT NULL),
{sql_parts.tree_margin_ctes('texts', 'id')}
SELECT l.id, p.prediction FROM labelled_messages l LEFT JOIN predicted p ON l.id = p.id AND l.message IS NOT NULL
"""

CLASS_TALLIES_SQL = f"""{_SCORED}
SELECT split, count_if(label = 1) AS n_positive, count_if(label = 0) AS n_negative,
       count_if(label = 1 AND prediction = 1) AS positive_correct,
       count_if(label = 0 AND prediction = 0) AS negative_correct
FROM scored GROUP BY split
"""

CLASS_ACCURACY_SQL = f"""{_SCORED}
SELECT split,
       CASE WHEN count_if(label = 1) = 0 THEN NULL
            ELSE count_if(label = 1 AND prediction = 1) / count_if(label = 1) END AS positive_accuracy,
       CASE WHEN count_if(label = 0) = 0 THEN NULL
            ELSE count_if(label = 0 AND prediction = 0) / count_if(label = 0) END AS negative_accuracy
FROM scored GROUP BY split
"""

ERROR_RATE_SQL = f"""{_SCORED}
SELECT split, count(*) AS n_rows, avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END) AS error
FROM scored GROUP BY split
"""

PREVIEW_PREDICTIONS_SQL = f"""WITH RECURSIVE {_USABLE},
top AS (SELECT * FROM usable ORDER BY id LIMIT 100),
texts AS (SELECT DISTINCT id, message AS text FROM top),
{sql_parts.tree_margin_ctes('texts', 'id')}
SELECT t.id, t.label::DOUBLE AS label, p.prediction,
       array_to_string({sql_parts.tokens_expr('t.message')}, ' ') AS clean_text
FROM top t JOIN predicted p USING (id)
"""

STAGED_VALIDATION_ERROR_SQL = f"""WITH RECURSIVE {_USABLE},
rows AS (SELECT id, message, label FROM usable WHERE split = 'validation'),
texts AS (SELECT DISTINCT id, message AS text FROM rows),
{sql_parts.tree_margin_ctes('texts', 'id')},
ks AS (SELECT unnest(range(1, (SELECT count(DISTINCT tree_id) FROM nodes) + 1)) AS k),
staged AS (
  SELECT m.id, ks.k, sum(m.out) FILTER (WHERE m.tree_id < ks.k) AS margin FROM margins m, ks GROUP BY m.id, ks.k
)
SELECT s.k::INTEGER AS k, count(*) AS n_rows,
       avg(CASE WHEN (CASE WHEN s.margin > 0 THEN 1 ELSE 0 END) <> r.label THEN 1.0 ELSE 0.0 END) AS error
FROM rows r JOIN staged s USING (id) GROUP BY s.k
"""

FEATURE_IMPORTANCES_SQL = """
WITH n AS (
  SELECT DISTINCT tree_id, tree_weight, node.id AS node_id, node.leftChild AS left_child,
         node.split.featureIndex AS feature, node.gain AS gain, node.impurityStats[1] AS row_count
  FROM gbt_nodes
),
raw AS (
  SELECT feature AS feature_index, sum(gain * row_count) AS raw FROM n WHERE left_child <> -1
  GROUP BY feature HAVING sum(gain * row_count) > 0
)
SELECT feature_index, raw / sum(raw) OVER () AS importance,
       row_number() OVER (ORDER BY raw DESC, feature_index) AS rank
FROM raw
"""

SAVED_MODEL_SUMMARY_SQL = """
WITH RECURSIVE n AS (
  SELECT DISTINCT tree_id, tree_weight, node.id AS node_id, node.leftChild AS l, node.rightChild AS r FROM gbt_nodes
),
d AS (
  SELECT tree_id, node_id, 0 AS depth FROM n WHERE node_id = 0
  UNION ALL
  SELECT d.tree_id, c.node_id, d.depth + 1
  FROM d JOIN n p ON p.tree_id = d.tree_id AND p.node_id = d.node_id
  JOIN n c ON c.tree_id = d.tree_id AND (c.node_id = p.l OR c.node_id = p.r)
  WHERE p.l <> -1
),
per_tree AS (
  SELECT tree_id, min(tree_weight) AS weight, count(*) AS n_nodes, count_if(l = -1) AS n_leaves FROM n GROUP BY tree_id
)
SELECT t.tree_id, t.weight, t.n_nodes, t.n_leaves, m.depth, count(*) OVER () AS n_trees
FROM per_tree t JOIN (SELECT tree_id, max(depth) AS depth FROM d GROUP BY tree_id) m USING (tree_id)
"""
