"""Jobs that extend the training corpus, explain the saved sentiment model and tune it.

New examples come from the chat history: messages that hold a label word, and
those that the model is least sure about, for people to label.
"""

from __future__ import annotations

import logging
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.labels import word_label
from parley.functions.text import NUM_FEATURES
from parley.operators import language as lang_ops
from parley.operators import training
from parley.operators.corpus import class_counts
from parley.operators.features import with_feature_vector
from parley.operators.margins import token_effects, with_margin
from parley.operators.messages import message_updates
from parley.operators.sampling import balance_classes
from parley.operators.trees import load_ensemble, prefix_sums, to_classifier, tree_outputs
from parley.operators.util import spread
from parley.plans import sql_parts
from parley.plans.common import materialize, saved_classifier, table, usable_labelled
from parley.plans.language import shipped_weights
from parley.plans.model import train_and_report
from parley.session import run_dir
from parley.sources.tables import read_corpus_json

log = logging.getLogger(__name__)


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update id and text of all chat messages with a text; edits are left out."""
    rows = message_updates(table(spark, base_dir, "chat_updates"))
    return rows.select("update_id", F.col("message.text").alias("text")).filter(F.col("text").isNotNull())


def label_chat_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label chat messages by the label words they hold, write them as a corpus and train a model on it.

    The corpus is JSON lines with ``id``, ``message`` and a boolean
    ``isPositive``, as the trainer reads them. Messages with words of both
    kinds, or of neither, are left out. The model and its report are saved if
    both classes occur.
    """
    labelled = _texts(spark, base_dir).withColumn("isPositive", word_label(F.col("text"))).filter("isPositive is not null")
    # Only labelled messages are shuffled to drop redelivered copies.
    corpus = labelled.dropDuplicates(["update_id"]).select(F.col("update_id").alias("id"), F.col("text").alias("message"), "isPositive")
    out = run_dir(spark, "label_chat_corpus")
    corpus.write.json(f"{out}/corpus")
    written = read_corpus_json(spark, f"{out}/corpus")
    if class_counts(written).first().minority:
        try:
            train_and_report(spark, written).write.json(f"{out}/report")
        except training.EmptyTrainingSet:
            log.warning("no model was trained: all %d labelled messages fell into the validation split", written.count())
    return written.select(F.col("id").alias("update_id"), "message", F.col("isPositive").cast("boolean").alias("isPositive"))


def pick_messages_to_label(spark: SparkSession, base_dir: str, per_language: int = 100) -> DataFrame:
    """Per language, the chat texts that the saved model is least sure about and that nobody has labelled."""
    labelled = usable_labelled(table(spark, base_dir, "labelled_messages")).select(F.col("message").alias("text"))
    texts = _texts(spark, base_dir).groupBy("text").agg(F.count_distinct("update_id").alias("n_messages"))
    scored = with_margin(texts.join(labelled, "text", "left_anti"), saved_classifier(spark, base_dir), "text")
    # Stored, so that the numbers given to the texts stay the same in the detection and in the join.
    stored = materialize(spark, scored.withColumn("number", F.monotonically_increasing_id()), "pick_messages_to_label")
    detected = lang_ops.detect(stored, shipped_weights(spark, base_dir), ["number"], "text", max_chars=None)
    least_sure = Window.partitionBy("lang").orderBy(F.abs("margin"), "text")
    # Spark keeps the first rows of each language in every task before it shuffles them for the ranking.
    return (
        stored.join(detected.filter(F.col("lang") != lang_ops.UNKNOWN), "number")
        .withColumn("rank", F.row_number().over(least_sure))
        .filter(F.col("rank") <= per_language)
        .select("lang", "rank", "text", "margin", "n_messages")
    )


def sentiment_word_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words push the saved model towards positive (above 0) or negative, on the labelled messages."""
    messages = table(spark, base_dir, "labelled_messages").select("id", "message").filter("message is not null")
    ensemble = load_ensemble(table(spark, base_dir, "gbt_nodes"))
    classifier = to_classifier(spark, ensemble, NUM_FEATURES)
    effects = token_effects(spread(messages.dropDuplicates(["id"])), classifier, ensemble, "message")
    # Decimals add up to the same sum in any order.
    return (
        effects.groupBy("token")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.sum(F.col("effect").cast("decimal(18,9)")).cast("double").alias("total"),
            F.count_if("flips").alias("n_flips"),
            F.max(F.col("effect") != 0).alias("any"),
        )
        .filter("any")
        .select("token", "n_messages", F.round(F.col("total") / F.col("n_messages"), 9).alias("mean_effect"), "n_flips")
    )


def tune_sentiment_model(
    spark: SparkSession,
    base_dir: str,
    depths: tuple[int, ...] = (3, 6),
    tree_counts: tuple[int, ...] = (10, 20, 30),
    folds: int = 3,
    parallelism: int = 3,
) -> DataFrame:
    """Cross-validate tree depths and numbers of trees, then fit and save the model with the best setting.

    Rows with the same id share a fold. Boosting adds one tree after another,
    so the first 10 trees of a model of 30 are the model of 10: each depth and
    fold needs one fit, and all its lengths are judged in one pass.
    """
    out = run_dir(spark, "tune_sentiment_model")
    fold = F.coalesce(F.pmod("id", F.lit(folds)), F.lit(0)).cast("int")
    usable_labelled(table(spark, base_dir, "labelled_messages")).withColumn("fold", fold).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")

    def fit(corpus: DataFrame, settings: training.BoostSettings, path: str) -> None:
        balance_classes(corpus).write.parquet(f"{path}/balanced")
        examples = training.labelled_examples(spark.read.parquet(f"{path}/balanced"), settings)
        training.save_model(spark, training.fit(spread(examples), settings), path, settings)

    def mistakes(task: tuple[int, int]) -> list[tuple[int, int, int, int]]:
        """Depth, number of trees, rows and wrong predictions on one fold of a model of the others."""
        depth, held_out = task
        path = f"{out}/depth={depth}/fold={held_out}"
        fit(rows.filter(F.col("fold") != held_out), training.BoostSettings(max_iter=max(tree_counts), max_depth=depth), path)
        ensemble = load_ensemble(training.saved_nodes(spark, path))
        model = training.load_model(spark, path)[0].setLeafCol("leaves")
        scored = model.transform(with_feature_vector(spread(rows.filter(F.col("fold") == held_out)), "message"))
        outputs = scored.select("label", tree_outputs(ensemble, vector_to_array("leaves")).alias("outputs"))
        margins = outputs.select("label", prefix_sums(F.col("outputs")).alias("margins"))
        wrong = [F.count_if((F.get("margins", k - 1) > 0).cast("int") != F.col("label")) for k in tree_counts]
        n_rows, *n_wrong = margins.agg(F.count(F.lit(1)), *wrong).first()
        return [(depth, k, n_rows, n) for k, n in zip(tree_counts, n_wrong)]

    tasks = [(depth, held_out) for depth in depths for held_out in range(folds)]
    with ThreadPool(parallelism) as pool:
        results = pool.map(inheritable_thread_target(spark)(mistakes), tasks)
    totals = {(depth, k): [0, 0] for depth in depths for k in tree_counts}
    for depth, k, n_rows, n_wrong in (row for result in results for row in result):
        totals[depth, k][0] += n_rows
        totals[depth, k][1] += n_wrong
    best = min(totals, key=lambda s: (totals[s][1], s[1], s[0]))
    fit(rows, training.BoostSettings(max_iter=best[1], max_depth=best[0]), f"{out}/best")
    report = [(*s, n_rows, n_wrong / n_rows, s == best) for s, (n_rows, n_wrong) in totals.items()]
    return spark.createDataFrame(report, "max_depth int, n_trees int, n_rows long, error double, is_best boolean")


# Reference SQL (DuckDB, over the tables as views under their names) -------------

LABEL_CHAT_CORPUS_SQL = """
WITH marked AS (
  SELECT DISTINCT update_id, message.text AS message, contains(lower(message.text), 'добре') AS good,
         contains(lower(message.text), 'погано') OR contains(lower(message.text), 'поганий') AS bad
  FROM chat_updates WHERE message.text IS NOT NULL
)
SELECT update_id, message, good AS "isPositive" FROM marked WHERE good <> bad
"""

PICK_MESSAGES_TO_LABEL_SQL = f"""WITH RECURSIVE
labelled AS (
  SELECT message FROM labelled_messages
  WHERE message IS NOT NULL AND (contains("isPositive", 'true') OR contains("isPositive", 'false'))
),
texts AS (
  SELECT message.text AS text, count(DISTINCT update_id) AS n_messages, row_number() OVER () AS number
  FROM chat_updates WHERE message.text IS NOT NULL AND message.text NOT IN (SELECT message FROM labelled)
  GROUP BY message.text
),
{sql_parts.tree_margin_ctes('texts', 'number')},
sums AS (SELECT number, round(sum(out), 9) AS margin FROM margins GROUP BY number),
{sql_parts.PROFILE_WEIGHTS},
{sql_parts.detect_ctes('texts', 'number')},
ranked AS (
  SELECT d.lang, t.text, s.margin, t.n_messages,
         row_number() OVER (PARTITION BY d.lang ORDER BY abs(s.margin), t.text) AS rank
  FROM texts t JOIN sums s USING (number) JOIN detected d USING (number) WHERE d.lang <> 'unknown'
)
SELECT lang, rank, text, margin, n_messages FROM ranked WHERE rank <= 100
"""
