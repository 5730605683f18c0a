"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Whole copies of all its documents
come first; what is left is filled by a sample in which documents are ranked
by random odds divided by their inclusion odds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.common import stored, word_count

WEIGHTS = (3, 1, 2)  # given to the sources in code-point order, null last, repeating
SHARE = 1.5  # words the mix takes, relative to all words
MOST = 2.0  # times that a source may be taken
CELLS = 1 << 16  # cells of the ranking from which the last document is found
SEED = 7


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add ``target`` to ``totals``, which has one row (source, source_size) for each source.

    Targets are in proportion to the weights, but at most ``most`` times the
    source's size; the excess goes to the other sources by weight. Sources
    that reach their limit come first when ordered by limit over weight, so
    one ordered pass finds the level of the rest. One row a source is all that
    meets in a task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = totals.withColumn("_weight", F.get(F.lit(list(map(float, weights))), place)).withColumn(
        "_limit", F.col("source_size") * most
    )
    ordered = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_limit").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    wanted = F.sum("source_size").over(Window.partitionBy()) * share
    levels = weighted.withColumn(
        "_level", (wanted - before) / F.sum("_weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    )
    # Past the first source below its limit the levels only fall, so the largest of them is that source's.
    level = F.max(F.when(F.col("_limit") > F.col("_level") * F.col("_weight"), F.col("_level"))).over(Window.partitionBy())
    return levels.withColumn("_common", level).select(
        "source", "source_size", F.coalesce(F.least("_limit", F.col("_common") * F.col("_weight")), "_limit").alias("target")
    )


def preference(size: Column) -> Column:
    """How much likelier a document is sampled: grows slowly with its length, as fragments carry little context."""
    return F.log2(size + 2)


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds, mapped from 0..infinity to 0..1.

    The random number comes from a hash of id, source and size, so reruns agree.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size"), 12) + 0.5) / float(1 << 52)
    wanted = F.col("_rest") / F.greatest("source_size", F.lit(1)) * preference(F.col("size")) / F.col("_mean")
    p = F.least(F.greatest(wanted, F.lit(1e-9)), F.lit(1 - 1e-9))
    return u * (1 - p) / (u * (1 - p) + (1 - u) * p)


def sampling_plan(sized: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = SEED) -> DataFrame:
    """One row for each source: its target, whole copies, and where its ranking is cut.

    ``sized`` has doc_id, source and size. The cut is where the words taken
    come nearest to the target: counts of words by cell of the ranking find
    the cell, and only that cell's documents are ordered.
    """
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * preference(F.col("size"))).alias("_preferred")
    )
    size = F.greatest("source_size", F.lit(1))
    targets = source_targets(totals, weights, share, most).withColumnRenamed("source", "_source")
    copies = F.floor(F.col("target") / size)
    plan = stored(
        totals.drop("source_size")
        .join(targets, F.expr("source <=> _source"))
        .select(
            "source",
            "source_size",
            "target",
            copies.alias("_copies"),
            (F.col("target") - copies * F.col("source_size")).alias("_rest"),
            F.greatest(F.col("_preferred") / size, F.lit(1.0)).alias("_mean"),
        ),
        "mixing",
    )
    ranked = _with_plan(sized, plan).withColumn("_rank", _rank(seed)).withColumn("_cell", F.floor(F.col("_rank") * CELLS))
    by_cell = Window.partitionBy("source").orderBy("_cell")
    cells = ranked.groupBy("source", "_cell").agg(F.sum("size").alias("_words"), F.first("_rest").alias("_rest"))
    last = (
        cells.withColumn("_before", F.sum("_words").over(by_cell) - F.col("_words"))
        .filter("_before <= _rest")
        .groupBy("source")
        .agg(F.max(F.struct("_cell", "_before")).alias("_last"))
        .select(F.col("source").alias("_source"), "_last.*")
    )
    last = stored(last.withColumnRenamed("_cell", "_last_cell"), "mixing")
    in_cell = (
        ranked.join(last, F.expr("source <=> _source and _cell = _last_cell"))
        .groupBy("source", "_rank")
        .agg(F.sum("size").alias("_words"), F.first("_rest").alias("_rest"), F.first("_before").alias("_before"))
    )
    taken = F.col("_before") + F.sum("_words").over(Window.partitionBy("source").orderBy("_rank"))
    cuts = (
        in_cell.withColumn("_taken", taken)
        .filter("_taken - _words / 2 <= _rest")
        .groupBy("source")
        .agg(F.max("_rank").alias("_cut"))
        .withColumnRenamed("source", "_cut_source")
    )
    return stored(
        plan.join(last, F.expr("source <=> _source"), "left")
        .join(cuts, F.expr("source <=> _cut_source"), "left")
        .select(*plan.columns, F.coalesce("_last_cell", F.lit(-1)).alias("_last_cell"), F.coalesce("_cut", F.lit(-1.0)).alias("_cut")),
        "mixing",
    )


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with their source's plan; Spark broadcasts the plan while it is small."""
    other = plan.withColumnRenamed("source", "_plan_source")
    return rows.join(other, F.expr("source <=> _plan_source")).drop("_plan_source")


def mix(sized: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``copies`` (how often the mix takes a document), ``source_size`` and ``target``.

    Other columns of ``sized`` stay; they may not bear these names or begin
    with an underscore. Null sources are one source. Rows that share id,
    source and size are taken or left together.
    """
    ranked = _with_plan(sized, plan).withColumn("_rank", _rank(seed))
    cell = F.floor(F.col("_rank") * CELLS)
    chosen = (cell < F.col("_last_cell")) | ((cell == F.col("_last_cell")) & (F.col("_rank") <= F.col("_cut")))
    return ranked.withColumn("copies", (F.col("_copies") + chosen.cast("int")).cast("long")).drop(
        "_copies", "_rest", "_mean", "_last_cell", "_cut", "_rank"
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns.

    Sizes are numbers of words; a null text has none.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = sampling_plan(stored(sized, "mixing"), **settings)
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    taken = mix(rows, plan).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
