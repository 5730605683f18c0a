"""Reproducible sampling: exact class balancing and a stable train/validation split.

Balancing keeps exactly ``n`` rows of each class, ``n`` the smaller class
size. A global ``limit`` would pick arbitrary rows and funnel each class
through one task; a window per class would put a whole class into one task.
Instead every row gets a salted 64-bit hash, rows are ranked by it, and the
cut is found from per-bucket counts:

1. the top bits of the hash give ``2**bucket_bits`` ordered buckets; their
   row counts form a small table whose running sums show, per class, which
   buckets lie wholly or partly under the cut ``n``;
2. rows of buckets wholly under the cut are kept as they are read, with no
   shuffle;
3. only the one bucket per class that the cut runs through is ranked. Its
   identical rows are first collapsed to one row with a copy count, so a row
   repeated a billion times is one row to rank, and each takes as many copies
   as still fit under the cut.

The result depends only on the data, not on partitioning or reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.corpus import with_classes
from parley.operators.util import broadcast_bounded

ROW_COLUMNS: tuple[str, ...] = ("id", "message", "isPositive")


def _row_hash(salt: str, cols: Sequence[str]):
    return F.xxhash64(F.lit(salt), *[F.col(c) for c in cols])


def balance_classes(
    df: DataFrame,
    row_cols: Sequence[str] = ROW_COLUMNS,
    label_col: str = "isPositive",
    salt: str = "sample",
    bucket_bits: int = 16,
) -> DataFrame:
    """Exactly ``n`` rows per class, chosen by a salted hash; columns ``row_cols`` + ``class``."""
    cols = list(row_cols)
    classed = with_classes(df.select(*cols), label_col).withColumn("h", _row_hash(salt, cols))
    classed = classed.withColumn("bucket", F.shiftright(F.col("h"), 64 - bucket_bits))

    # Copies of a row share its hash, so counting raw rows per bucket counts copies too;
    # partial aggregation leaves at most 2 * 2**bucket_bits rows to shuffle.
    per_bucket = classed.groupBy("class", "bucket").agg(F.count(F.lit(1)).alias("n_bucket"))
    by_class = Window.partitionBy("class")
    earlier = by_class.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    cuts = (
        per_bucket.withColumn("class_total", F.sum("n_bucket").over(by_class))
        .withColumn("n_before", F.coalesce(F.sum("n_bucket").over(earlier), F.lit(0)))
        # Both classes must be present for either to keep rows.
        .withColumn("n_classes", F.size(F.collect_set("class").over(everything)))
        .withColumn(
            "target",
            F.when(F.col("n_classes") == 2, F.min("class_total").over(everything)).otherwise(F.lit(0)),
        )
        .filter(F.col("n_before") < F.col("target"))
        .withColumn("whole", F.col("n_before") + F.col("n_bucket") <= F.col("target"))
        .select("class", "bucket", "n_before", "target", "whole")
    )
    # At most 2 * 2**bucket_bits rows, whatever the data size.
    cuts = broadcast_bounded(cuts, 2 * 2**bucket_bits)

    under_cut = classed.join(cuts, ["class", "bucket"])
    straddling = (
        under_cut.filter(~F.col("whole"))
        .groupBy("class", "n_before", "target", "h", *cols)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    in_bucket = Window.partitionBy("class").orderBy("h", *cols).rowsBetween(Window.unboundedPreceding, -1)
    taken = straddling.withColumn(
        "take",
        F.least(
            F.col("copies"),
            F.col("target") - F.col("n_before") - F.coalesce(F.sum("copies").over(in_bucket), F.lit(0)),
        ),
    ).filter(F.col("take") > 0)
    whole = under_cut.filter("whole").select(*cols, "class")
    return whole.unionByName(repeat_rows(taken.select(*cols, "class", "take"), "take"))


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Each row ``count_col`` times, spreading a hot row's copies over many tasks.

    A row is first split into chunks of at most ``chunk`` copies. The chunk
    rows (one per chunk, not one per copy) are shuffled by row and chunk, so
    the chunks of a row repeated a billion times land in different tasks,
    and each task then generates only its own chunks' copies.
    """
    count = F.col(count_col).cast("long")
    n_chunks = F.ceil(count / F.lit(chunk)).cast("long")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
    # An explicit partition count: adaptive execution must not merge these small chunk rows back together.
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread_chunks = chunks.repartition(n_parts, F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    size = F.least(F.lit(chunk).cast("long"), count - F.col("_chunk") * F.lit(chunk)).cast("int")
    out = spread_chunks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), size)))
    return out.drop("_chunk", "_copy", count_col)


def split_column(id_col: str = "id", train_percent: int = 70, salt: str = "split"):
    """``train`` or ``validation`` from a salted hash of the id.

    Rows sharing an id share a split, and the split does not depend on
    partitioning or on the other rows; the training share is
    ``train_percent`` up to sampling noise.
    """
    bucket = F.pmod(F.xxhash64(F.lit(salt), F.col(id_col)), F.lit(100))
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("validation"))


def with_reject_reason(df: DataFrame, text_col: str = "message") -> DataFrame:
    """Mark rows that cannot be featurised; good rows have a null reason."""
    return df.withColumn(
        "reject_reason", F.when(F.col(text_col).isNull(), F.lit("null_message")).otherwise(F.lit(None).cast("string"))
    )


def reject_summary(marked: DataFrame) -> DataFrame:
    """Rejected and good row counts, both rows always present."""
    totals = marked.agg(
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("good"),
    )
    return totals.selectExpr("stack(2, 'rejected', rejected, 'good', good) as (outcome, n_rows)")
