"""A quality score learned from pairs of documents, one preferred to the other.

Bradley-Terry: the log odds that one document is better are the difference of
their scores. With scores linear in text features, that is a logistic
regression without intercept on feature differences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.common import document_labels, stored
from parley.llm.text_statistics import text_statistics

BLOCK = 10_000  # about so many documents of the rarer label are paired within a block
PAIRS = 4  # documents of the other label that each document is compared with
EDGE = 0.01  # share of each label left beyond the threshold's two bounds
NEAR = 0.001  # share of a label's documents on either side of a bound that are looked at closely

FEATURES = (
    "least(1, n_symbols / greatest(n_words, 1))",
    "n_upper / greatest(word_chars, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "n_dup_lines / greatest(n_lines, 1)",
    "n_distinct_words / greatest(n_words, 1)",
    "ln(1 + n_words) / 10",
    "least(2, word_chars / greatest(n_words, 1) / 10)",
)


@dataclass(frozen=True)
class Ranking:
    weights: tuple[float, ...]
    threshold: float

    def raw(self) -> Column:
        return sum((F.expr(f).cast("double") * w for f, w in zip(FEATURES, self.weights)), F.lit(0.0))

    def score(self) -> Column:
        """Between 0 and 1, and 0.5 at the threshold."""
        return 1 / (1 + F.exp(self.threshold - self.raw()))


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all documents whose ``quality`` in ``labels`` is 1 (preferred) or 0.

    The threshold lies midway between a high quantile of the scores of label 0
    and a low one of label 1. Without both labels every score is 0.5.
    """
    # Statistics are joined with the labels, so that no text is shuffled.
    statistics = text_statistics(docs.select("doc_id", "text"))
    rows = stored(statistics.join(document_labels(labels, "quality"), "doc_id"), "quality_classifier")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Ranking((0.0,) * len(FEATURES), 0.0)
    model = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=100).fit(_differences(rows, counts))
    ranking = Ranking(tuple(map(float, model.coefficients)), 0.0)
    raw = rows.select("label", ranking.raw().alias("raw"))
    bounds = [_percentile(raw.filter(F.col("label") == label), counts[label], share) for label, share in ((0, 1 - EDGE), (1, EDGE))]
    return Ranking(ranking.weights, sum(bounds) / 2)


def _percentile(rows: DataFrame, count: int, share: float) -> float:
    """The exact percentile of ``raw``; only values near it are brought together."""
    margin = NEAR + 2 / count
    low, high = rows.select(F.percentile_approx("raw", [max(0.0, share - margin), min(1.0, share + margin)], 10_000)).first()[0]
    near = F.col("raw").between(low, high)
    below, within = rows.agg(F.count_if(F.col("raw") < low), F.count_if(near)).first()
    place = (share * (count - 1) - below) / max(1, within - 1)
    return rows.filter(near).agg(F.percentile("raw", F.lit(place))).first()[0]


def _differences(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Feature differences of pairs; ``label`` is 1 where the first document is the preferred one.

    Documents are dealt into blocks by a hash of their id and paired within them.
    """
    blocks = 1 + (min(counts.values()) - 1) // BLOCK
    features = F.array(*[F.expr(f).cast("double") for f in FEATURES])
    in_block = Window.partitionBy("label", "block").orderBy(F.xxhash64("doc_id"), "doc_id")
    placed = rows.select("label", "doc_id", features.alias("x"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    placed = placed.withColumn("place", F.row_number().over(in_block))
    more = 0 if counts[0] >= counts[1] else 1
    turns = F.explode(F.sequence(F.lit(0), F.lit(PAIRS - 1))).alias("turn")
    first = placed.filter(F.col("label") == more).select("block", F.col("x").alias("a"), turns, "place")
    others = placed.filter(F.col("label") == 1 - more).select("block", F.col("x").alias("b"), F.col("place").alias("other"))
    sizes = others.groupBy("block").agg(F.max("other").alias("size"))
    other = F.pmod(F.col("place") * PAIRS + F.col("turn"), F.col("size")) + 1
    pairs = first.join(F.broadcast(sizes), "block").withColumn("other", other).join(others, ["block", "other"])
    # Every second pair is turned round, so that both outcomes occur.
    turned = F.col("turn") % 2
    sign = 1 - 2 * turned
    return pairs.select(
        array_to_vector(F.zip_with("a", "b", lambda a, b: (a - b) * sign)).alias("features"),
        F.abs(more - turned).cast("double").alias("label"),
    )


def score_documents(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """Replace ``text`` by ``score`` and ``predicted`` (1 from 0.5 on); null and empty texts are scored as having no words."""
    kept = [c for c in docs.columns if c != "text"]
    scored = text_statistics(docs).select(*kept, ranking.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
