"""Quality rules learned as an ordered list of readable threshold conditions.

Sequential covering: a rule grows by the threshold that best separates bad
documents from good ones, is pruned on rows it has not seen, and the documents
it covers are set aside before the next rule is learned. The result is a Spark
conditional expression over text statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.common import labelled_sample, stored
from parley.llm.text_statistics import text_statistics

TRAINING_ROWS = 20_000  # labelled documents that rules are learned from, at most
CUTS = 64  # thresholds tried per measure, midway between evenly spaced quantiles
MAX_RULES = 12
MAX_CONDITIONS = 3
MIN_PRECISION = 0.95  # share of bad documents among those a rule covers, on rows it has not seen
MIN_COVERED = 5  # bad documents that a rule must cover, in the rows it grows from

MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value, cut = F.expr(MEASURES[self.measure]), F.lit(self.threshold)
        return value > cut if self.above else value <= cut

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule], F.lit(True))


def decision_list(rules: list[Rule]) -> Column:
    """The text of the first rule that rejects a document, or null if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(covers(rule), F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
    return verdict


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that cover documents with ``label`` 0, from the statistics of labelled documents.

    ``labelled`` has ``doc_id``, ``label`` and the text statistics. Two thirds
    of the ids grow rules and one third prunes them. Every count is one
    aggregation over all the rows; the driver sees one row per threshold.
    Without labels of both kinds there are no rules.
    """
    rows = labelled.select(
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning"),
        (F.col("label") == 0).alias("bad"),
        *[c for c in labelled.columns if c not in ("doc_id", "label")],
    )
    quantiles = [i / CUTS for i in range(CUTS + 1)]
    cuts = rows.agg(
        *[F.percentile_approx(F.expr(e), quantiles, 100_000).alias(m) for m, e in MEASURES.items()]
    ).first()
    if cuts is None or cuts[0] is None:
        return []
    thresholds = {m: [(a + b) / 2 for a, b in pairwise(sorted(set(cuts[m])))] for m in MEASURES}
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left = rows.filter(~reduce(lambda a, b: a | b, map(covers, rules), F.lit(False)))
        grown = _grow(left.filter("not pruning"), thresholds)
        if not grown:
            break
        if rule := _prune(left.filter("pruning"), grown):
            rules.append(rule)
        else:  # What the rule began with does not hold on unseen rows, so others are tried without it.
            del thresholds[grown[0].measure]
    return rules


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    rule: Rule = ()
    while thresholds and len(rule) < MAX_CONDITIONS:
        best, gain, pure = None, 0.0, False
        cells = _cells(rows.filter(covers(rule)), thresholds)
        for measure, counts in cells.items():
            all_bad, all_good = (sum(c[k] for c in counts) for k in (0, 1))
            bad = good = 0
            for cut, (b, g) in zip(thresholds[measure], counts):
                bad, good = bad + b, good + g
                for above, p, n in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                    if p >= MIN_COVERED and (now := _gain(p, n, all_bad, all_good)) > gain:
                        best, gain, pure = Condition(measure, above, cut), now, n == 0
        if best is None:
            break
        rule += (best,)
        if pure:
            break
    return rule


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Information gained about the bad documents that stay covered."""
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def _cells(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[str, list[list[int]]]:
    """Bad and good documents per measure between neighbouring thresholds."""

    def cell(measure: str) -> Column:
        value = F.expr(MEASURES[measure])
        return F.struct(
            F.lit(measure).alias("measure"),
            F.size(F.filter(F.lit(thresholds[measure]), lambda cut: cut < value)).alias("cell"),
        )

    counts = {m: [[0, 0] for _ in range(len(cuts) + 1)] for m, cuts in thresholds.items()}
    for r in (
        rows.select("bad", F.explode(F.array(*map(cell, thresholds))).alias("at"))
        .groupBy("at")
        .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
        .collect()
    ):
        counts[r["at"]["measure"]][r["at"]["cell"]] = [r["bad"], r["good"]]
    return counts


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The leading conditions with the best precision on ``rows``, or none if it is too low."""
    starts = [rule[: k + 1] for k in range(len(rule))]
    counts = rows.agg(*[F.count_if(covers(s) & (F.col("bad") == b)) for s in starts for b in (True, False)]).first()
    precision = [counts[2 * k] / max(1, counts[2 * k] + counts[2 * k + 1]) for k in range(len(starts))]
    best = max(range(len(starts)), key=lambda k: (precision[k], -k))
    return starts[best] if precision[best] >= MIN_PRECISION else ()


def learn_from_documents(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules from the documents that ``labels`` (doc_id, quality) marks 0 or 1."""
    sample = labelled_sample(docs, labels, "quality", training_rows)
    return learn_rules(stored(text_statistics(sample), "quality_rules"))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every document by its whole text; columns other than ``text`` stay.

    Adds the text statistics, ``base_failed`` (under ten words, or over 20 %
    of the words repeated), ``rule`` (the learned rule that rejects it, or
    null) and ``kept``. A null or empty text has no words, so it is rejected.
    """
    return (
        text_statistics(docs)
        .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
        .withColumn("rule", decision_list(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns and nothing else.

    The row travels as one struct, so its columns may bear any names. The
    nondeterministic id keeps Spark from moving the filter below the
    statistics, which would compute every array again for each use.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    judged = judge(rows, rules).withColumn("_id", F.monotonically_increasing_id())
    return judged.filter("kept and _id >= 0").select("row.*")
