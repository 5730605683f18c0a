"""Statistics of whole texts as native column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import WORD, words

WINDOW = 5  # words in a window that counts as repeated
SYMBOLS = "[#*$%&|<>]"

# What ``text_statistics`` adds, all long and zero for a null or empty text.
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_upper",
    "n_lines",
)


def text_statistics(df: DataFrame) -> DataFrame:
    """Replace the column ``text`` of ``df`` by its ``STATISTICS``; other columns stay.

    ``word_chars`` counts code points in words, ``n_dup_lines`` the lines with
    a word that equal an earlier line, and ``n_repeat_words`` the words that
    lie in a window of five words found at least twice in the text. Windows
    are compared by 64-bit hashes. Only texts that repeat a window sort their
    windows. Each step is a column of its own, so that no lambda recomputes
    an array. Columns of ``df`` may not bear the names of ``STATISTICS``.
    """
    kept = [c for c in df.columns if c != "text"]
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = df.select(
        *kept,
        words(F.col("text")).alias("_words"),
        lines.alias("_lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
    )
    hashed = split.select(
        *kept,
        "n_symbols",
        "n_upper",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"),
    )
    last = F.size("_hashes") - WINDOW
    windows = hashed.withColumn(
        "_windows",
        F.when(
            last >= 0,
            F.transform(
                F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    ordered = windows.withColumn(
        "_ordered",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    repeated = ordered.withColumn(
        "_at",
        F.sort_array(
            F.transform(
                F.filter(
                    "_ordered",
                    lambda x, i: F.coalesce(F.get("_ordered", i - 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce(F.get("_ordered", i + 1)["h"] == x["h"], F.lit(False)),
                ),
                lambda x: x["i"],
            )
        ),
    )
    # A window adds the words up to the next repeated window, or all its own.
    added = F.zip_with(
        "_at",
        F.slice("_at", 2, F.greatest(F.size("_at"), F.lit(0))),
        lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))).cast("long"),
    )
    return repeated.select(
        *kept,
        F.size("_hashes").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda s, x: s + x), F.lit(0).cast("long")).alias(
            "n_repeat_words"
        ),
        F.size(F.array_distinct("_hashes")).cast("long").alias("n_distinct_words"),
        "n_upper",
        "n_lines",
    )
