"""Language identification over character n-gram profiles, as Spark jobs.

A profile holds, per language, the count of every gram and the total count of
grams of each length. A gram's weight for a language is
``round(1e6 * ln(1 + p / 5e-5))`` with ``p = freq / total`` for its length:
this ranks languages as a smoothed naive Bayes score does, but grams a
language has never seen add nothing, so an inner join finds all the terms.
Integer weights make the sums exact and independent of addition order.

Detection explodes each text into gram occurrences and joins them with the
weight table, pivoted to one row per gram and one weight column per language
(broadcast after a size check; profiles do not grow with the data), so the
join never fans out. One aggregation keyed by row sums every language with
map-side partial aggregation and keeps the best: highest score, ties to the
smallest code. Rows without any matching gram get ``unknown``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.grams import MAX_CHARS, MAX_GRAM, char_grams
from parley.operators import util
from parley.operators.util import broadcast_if_small

UNKNOWN = "unknown"
SMOOTHING = 5e-5
WEIGHT_SCALE = 1_000_000


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """``(lang, gram, n, freq, total)``: one row per map entry of each profile.

    ``total`` is the ``n``-th element of ``n_words``, null if the array is shorter.
    """
    entries = profiles.select(
        F.col("name").alias("lang"), F.explode(F.col("freq")).alias("gram", "freq"), F.col("n_words")
    )
    n = F.char_length(F.col("gram"))
    return entries.select(
        "lang",
        "gram",
        n.cast("int").alias("n"),
        F.col("freq").cast("bigint").alias("freq"),
        F.try_element_at(F.col("n_words"), n).cast("bigint").alias("total"),
    )


def gram_weight(freq: Column, total: Column) -> Column:
    p = F.try_divide(freq.cast("double"), total.cast("double"))
    return F.round(F.lit(float(WEIGHT_SCALE)) * F.log(F.lit(1.0) + p / F.lit(SMOOTHING))).cast("bigint")


def profile_weights(flat_profiles: DataFrame) -> DataFrame:
    """``(gram, lang, weight)`` from a flat profile table; unusable entries drop out."""
    return flat_profiles.select(
        "gram", "lang", gram_weight(F.col("freq"), F.col("total")).alias("weight")
    ).filter(F.col("weight").isNotNull())


def gram_occurrences(
    df: DataFrame, key_cols: Sequence[str], text_col: str, max_chars: int | None = MAX_CHARS
) -> DataFrame:
    """``(keys..., gram)``, one row per gram occurrence; a text without grams keeps one null-gram row."""
    return df.select(*key_cols, F.explode_outer(char_grams(F.col(text_col), max_chars)).alias("gram"))


# Scores and language ranks are packed into one bigint, so that choosing the best language is a plain hash aggregation
# (max of a number). The rank takes only the bits that the number of languages needs. With 128 languages that leaves
# room for texts of over a billion grams.
# Up to this many languages, one aggregation keeps a running sum per language.
SINGLE_PASS_LANGUAGES = 128


# Weights too large to broadcast are joined by a shuffle, and each of the most frequent grams is dealt over many tasks.
COMMON_GRAMS = 2_000


def language_codes(weights: DataFrame) -> list[str]:
    """The languages of a weight table in ascending code order (one row per profile)."""
    return [r.lang for r in weights.select("lang").distinct().orderBy("lang").collect()]


def join_weights(grams: DataFrame, keys: Sequence[str], weights: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add the weight columns of each gram occurrence; null for grams without a weight.

    Weights of at most ``max_rows`` rows are broadcast. Larger ones are
    shuffled: then a few grams make up most occurrences, so the rows of each
    common one get as many copies as there are tasks, and its occurrences are
    spread over them by their text.
    """
    if weights.count() <= (util.MAX_BROADCAST_ROWS if max_rows is None else max_rows):
        return grams.join(F.broadcast(weights), "gram", "left")
    tasks = int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = grams.groupBy("gram").count().orderBy(F.desc("count"), "gram").limit(COMMON_GRAMS)
    common = F.broadcast(counts.select("gram", F.lit(True).alias("_common")))
    part = F.when(F.col("_common") | F.col("gram").isNull(), F.pmod(F.xxhash64(*keys, "gram"), F.lit(tasks))).otherwise(0)
    dealt = grams.join(common, "gram", "left").withColumn("_part", part).drop("_common")
    copies = F.when(F.col("_common"), F.expr(f"sequence(0L, {tasks - 1}L)")).otherwise(F.expr("array(0L)"))
    spread = weights.join(common, "gram", "left").withColumn("_part", F.explode(copies)).drop("_common")
    return dealt.join(spread, ["gram", "_part"], "left").drop("_part")


def detect(
    df: DataFrame,
    weights: DataFrame,
    key_cols: Sequence[str],
    text_col: str = "text",
    out_col: str = "lang",
    max_chars: int | None = MAX_CHARS,
) -> DataFrame:
    """``(keys..., lang)``: the best language of each row's text, or ``unknown``.

    ``key_cols`` must identify a row (they may also carry small per-row
    values). Every input row yields exactly one output row, with no join back.
    The highest score wins and ties go to the smallest code. ``max_chars`` is how
    much of a text is read; all of it if None.
    """
    keys = list(key_cols)
    codes = language_codes(weights)
    bits = len(codes).bit_length()
    code_array = F.array(*[F.lit(c) for c in codes]) if codes else F.array().cast("array<string>")
    # Rank 0 for the largest code, so a larger packed value also means a smaller code on ties.
    rank = F.lit(len(codes)) - F.array_position(code_array, F.col("lang"))
    candidates = weights.select("gram", rank.cast("long").alias("_rank"), F.col("weight").alias("_w"))
    grams = gram_occurrences(df, keys, text_col, max_chars)
    if 0 < len(codes) <= SINGLE_PASS_LANGUAGES:
        # One row per gram with a weight column per language: the join does not fan out, and
        # one aggregation keyed by row sums every language, then keeps the best packed score.
        wide = candidates.groupBy("gram").agg(
            *[F.max(F.when(F.col("_rank") == r, F.col("_w"))).alias(f"_w{r}") for r in range(len(codes))]
        )
        joined = join_weights(grams, keys, wide)
        sums = joined.groupBy(*keys).agg(*[F.sum(f"_w{r}").alias(f"_s{r}") for r in range(len(codes))])
        packed = [F.shiftleft(F.col(f"_s{r}"), bits) + F.lit(r) for r in range(len(codes))]
        best = sums.select(*keys, (F.greatest(*packed) if len(packed) > 1 else packed[0]).alias("_best"))
    else:
        joined = join_weights(grams, keys, candidates)
        scores = joined.groupBy(*keys, "_rank").agg(F.sum("_w").alias("_score"))
        packed_score = F.shiftleft(F.col("_score"), bits) + F.col("_rank")
        best = scores.groupBy(*keys).agg(F.max(packed_score).alias("_best"))
    position = F.lit(len(codes)) - F.pmod(F.col("_best"), F.lit(2**bits))
    found = F.when(F.col("_best").isNotNull(), F.element_at(code_array, position.cast("int")))
    return best.select(*keys, F.coalesce(found, F.lit(UNKNOWN)).alias(out_col))


def detect_with_coverage(
    df: DataFrame,
    weights: DataFrame,
    key_cols: Sequence[str],
    text_col: str = "text",
) -> DataFrame:
    """``(keys..., lang, n_grams, n_matched)``: the detected language, all the text's gram
    occurrences, and how many of them the winning language's profile holds.

    The language is chosen as ``detect`` does, by the start of a very long text.

    The same single aggregation as ``detect``, with a match count per language
    beside each score; rows without a match get ``unknown`` and ``n_matched`` 0.
    """
    keys = list(key_cols)
    codes = language_codes(weights)
    n = len(codes)
    text = F.col(text_col)

    def marked(grams: Column, scored: bool, counted: bool) -> Column:
        marks = F.lit(scored).alias("scored"), F.lit(counted).alias("counted")
        return F.transform(grams, lambda gram: F.struct(gram.alias("gram"), *marks))

    both = F.concat(marked(char_grams(text), True, False), marked(char_grams(text, None), False, True))
    occurrences = F.when(F.char_length(text) > MAX_CHARS, both).otherwise(marked(char_grams(text), True, True))
    grams = df.select(*keys, F.explode_outer(occurrences).alias("_g")).select(*keys, "_g.*")
    n_grams = F.count(F.when(F.col("counted"), F.col("gram"))).alias("n_grams")
    if n == 0:
        return grams.groupBy(*keys).agg(
            F.lit(UNKNOWN).alias("lang"), n_grams, F.lit(0).cast("long").alias("n_matched")
        )
    code_array = F.array(*[F.lit(c) for c in codes])
    rank = F.lit(n) - F.array_position(code_array, F.col("lang"))
    candidates = weights.select("gram", rank.cast("long").alias("_rank"), F.col("weight").alias("_w"))
    wide = candidates.groupBy("gram").agg(
        *[F.max(F.when(F.col("_rank") == r, F.col("_w"))).alias(f"_w{r}") for r in range(n)]
    )
    joined = join_weights(grams, keys, wide)
    sums = joined.groupBy(*keys).agg(
        n_grams,
        *[F.sum(F.when(F.col("scored"), F.col(f"_w{r}"))).alias(f"_s{r}") for r in range(n)],
        *[F.count(F.when(F.col("counted"), F.col(f"_w{r}"))).alias(f"_c{r}") for r in range(n)],
    )
    packed = [F.shiftleft(F.col(f"_s{r}"), n.bit_length()) + F.lit(r) for r in range(n)]
    best = sums.withColumn("_best", F.greatest(*packed) if n > 1 else packed[0])
    winner = F.pmod(F.col("_best"), F.lit(2 ** n.bit_length())).cast("int")
    matched = F.element_at(F.array(*[F.col(f"_c{r}") for r in range(n)]), winner + 1)
    found = F.when(F.col("_best").isNotNull(), F.element_at(code_array, (F.lit(n) - winner).cast("int")))
    return best.select(
        *keys,
        F.coalesce(found, F.lit(UNKNOWN)).alias("lang"),
        "n_grams",
        F.coalesce(F.when(F.col("_best").isNotNull(), matched), F.lit(0)).cast("long").alias("n_matched"),
    )


def gram_counts(df: DataFrame, key_cols: Sequence[str], text_col: str) -> DataFrame:
    """``(keys..., gram, n, count)``: occurrences of each gram per row; rows without letters give none."""
    grams = df.select(*key_cols, F.explode(char_grams(F.col(text_col))).alias("gram"))
    return grams.groupBy(*key_cols, "gram").agg(F.count(F.lit(1)).alias("count")).withColumn(
        "n", F.char_length("gram").cast("int")
    )


def learn_profiles_flat(
    samples: DataFrame, lang_col: str = "lang", text_col: str = "text", max_chars: int | None = MAX_CHARS
) -> DataFrame:
    """Flat profiles ``(lang, gram, n, freq, total)`` learned from tagged text.

    Uses rows whose language and text are both present. Gram occurrences are
    counted per (language, gram) with partial aggregation, so a very common
    gram or language does not land in one task unaggregated.
    """
    rows = samples.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    grams = rows.select(F.col(lang_col).alias("lang"), F.explode(char_grams(F.col(text_col), max_chars)).alias("gram"))
    freq = grams.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("freq")).withColumn(
        "n", F.char_length("gram").cast("int")
    )
    # One row per language and gram length: joined by broadcast, never by a shuffle on so few keys.
    totals = freq.groupBy("lang", "n").agg(F.sum("freq").alias("total"))
    return freq.join(broadcast_if_small(totals), ["lang", "n"]).select(
        "lang", "gram", "n", "freq", F.col("total").cast("bigint")
    )


def profiles_from_flat(
    freq: DataFrame, languages: DataFrame, max_gram: int = MAX_GRAM
) -> DataFrame:
    """The profile format ``(name, freq map, n_words array)`` from ``(lang, gram, freq)`` rows.

    ``languages`` lists every language that must get a row; a language without
    grams gets an empty map and zero totals. The map of one language is the
    output format itself, bounded by the number of distinct short grams.
    """
    by_len = freq.withColumn("n", F.char_length("gram").cast("int"))
    maps = by_len.groupBy("lang").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("gram", "freq")))).alias("freq"),
        *[F.sum(F.when(F.col("n") == i, F.col("freq")).otherwise(0)).alias(f"t{i}") for i in range(1, max_gram + 1)],
    )
    out = languages.select(F.col("lang")).distinct().join(maps, "lang", "left")
    return out.select(
        F.col("lang").alias("name"),
        F.coalesce(F.col("freq"), F.create_map().cast("map<string,bigint>")).alias("freq"),
        F.array(*[F.coalesce(F.col(f"t{i}"), F.lit(0)).cast("bigint") for i in range(1, max_gram + 1)]).alias(
            "n_words"
        ),
    )


def build_profiles(
    samples: DataFrame, lang_col: str = "lang", text_col: str = "text", max_chars: int | None = MAX_CHARS
) -> DataFrame:
    """Profiles in the stored format, one row per language of the tagged rows."""
    rows = samples.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    grams = rows.select(F.col(lang_col).alias("lang"), F.explode(char_grams(F.col(text_col), max_chars)).alias("gram"))
    freq = grams.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("freq"))
    languages = rows.select(F.col(lang_col).alias("lang"))
    return profiles_from_flat(freq, languages)


def merge_profiles(old: DataFrame, new: DataFrame, max_gram: int = MAX_GRAM) -> DataFrame:
    """Gram-wise sum of two profile tables; totals add element-wise, a missing side as 0."""
    def entries(p: DataFrame) -> DataFrame:
        return p.select(F.col("name").alias("lang"), F.explode(F.col("freq")).alias("gram", "freq"))

    def totals(p: DataFrame) -> DataFrame:
        return p.select(
            F.col("name").alias("lang"),
            *[F.coalesce(F.try_element_at(F.col("n_words"), F.lit(i)), F.lit(0)).alias(f"t{i}") for i in range(1, max_gram + 1)],
        )

    freq = entries(old).unionByName(entries(new)).groupBy("lang", "gram").agg(F.sum("freq").alias("freq"))
    maps = freq.groupBy("lang").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("gram", "freq")))).alias("freq")
    )
    sums = totals(old).unionByName(totals(new)).groupBy("lang").agg(
        *[F.sum(f"t{i}").alias(f"t{i}") for i in range(1, max_gram + 1)]
    )
    out = sums.join(maps, "lang", "left")
    return out.select(
        F.col("lang").alias("name"),
        F.coalesce(F.col("freq"), F.create_map().cast("map<string,bigint>")).alias("freq"),
        F.array(*[F.col(f"t{i}").cast("bigint") for i in range(1, max_gram + 1)]).alias("n_words"),
    )


def top_grams(flat_profiles: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent grams of each profile, ties by code point order.

    A per-language window; a profile's size is bounded by its short grams.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("lang").orderBy(F.desc("freq"), F.asc("gram"))
    ranked = flat_profiles.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "lang",
        F.col("rank").cast("int"),
        "gram",
        "freq",
        F.try_divide(F.col("freq").cast("double"), F.col("total").cast("double")).alias("share"),
    )
