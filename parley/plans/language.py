"""Language jobs: profiles, n-gram counts, detection and its evaluation.

Profiles are small (a few thousand grams per language) and do not grow with
the data, so their weight table is broadcast to the detection join after its
size is checked. Texts are exploded into gram occurrences inside each task,
joined, and summed per row with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.grams import has_letter
from parley.functions.messages import number_field, text_field, with_fields
from parley.operators import language as lang_ops
from parley.operators.messages import record_texts
from parley.operators.util import spread
from parley.plans import sql_parts
from parley.plans.common import materialize, table
from parley.session import job_dir, run_dir
from parley.sources.sinks import replace_table
from parley.sources.tables import LANG_PROFILES, read_profiles


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "lang_profiles")


def shipped_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gram weights of the shipped profiles."""
    return lang_ops.profile_weights(lang_ops.flatten_profiles(profiles(spark, base_dir)))


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "lang_samples")


def read_language_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per language and gram, with its length, count and length total."""
    return lang_ops.flatten_profiles(profiles(spark, base_dir))


def char_ngram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every 1-3 character gram in each language sample."""
    counts = lang_ops.gram_counts(spread(samples(spark, base_dir)), ["sample_id"], "text")
    return counts.select("sample_id", "gram", "n", "count")


def detect_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best shipped-profile language of every sample, or 'unknown'."""
    rows = spread(samples(spark, base_dir).select("sample_id", "text"))
    return lang_ops.detect(rows, shipped_weights(spark, base_dir), ["sample_id"], "text", "detected")


def language_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Given against detected language, with each pair's share of the given language."""
    rows = spread(samples(spark, base_dir).filter(F.col("lang").isNotNull()))
    detected = lang_ops.detect(rows, shipped_weights(spark, base_dir), ["sample_id", "lang"], "text", "detected")
    pairs = detected.groupBy("lang", "detected").agg(F.count(F.lit(1)).alias("n_rows"))
    per_lang = Window.partitionBy("lang")
    return pairs.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(per_lang))


def build_language_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn profiles from the tagged samples, write them as JSON records, read them back."""
    built = lang_ops.build_profiles(spread(samples(spark, base_dir)))
    out = run_dir(spark, "language_profiles") + "/profiles"
    built.write.json(out)
    return spark.read.schema(LANG_PROFILES).json(out)


def evaluate_language_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn from even sample ids, detect odd ones, and report accuracy per language."""
    rows = spread(samples(spark, base_dir))
    learned = lang_ops.learn_profiles_flat(rows.filter(F.pmod(F.col("sample_id"), F.lit(2)) == 0))
    weights = materialize(spark, lang_ops.profile_weights(learned), "evaluate_language_detection")
    held_out = rows.filter((F.pmod(F.col("sample_id"), F.lit(2)) == 1) & F.col("lang").isNotNull())
    detected = lang_ops.detect(held_out, weights, ["sample_id", "lang"], "text", "detected")
    return detected.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("detected") == F.col("lang")).alias("n_correct")
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def merge_profile_counts(spark: SparkSession, base_dir: str, table_name: str = "language_profiles") -> DataFrame:
    """Add counts learned from the samples to the shipped profiles and swap the table in."""
    new = lang_ops.build_profiles(spread(samples(spark, base_dir)))
    merged = lang_ops.merge_profiles(profiles(spark, base_dir), new)
    return replace_table(spark, merged, table_name, job_dir(spark, "profile_tables"))


def top_grams_per_language(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return lang_ops.top_grams(lang_ops.flatten_profiles(profiles(spark, base_dir)), k)


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(table(spark, base_dir, "topic_records"))


def detect_message_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every topic record's message text, 'unknown' when none fits."""
    texts = record_texts(_topic(spark, base_dir))
    return lang_ops.detect(texts, shipped_weights(spark, base_dir), ["partition", "offset"], "text")


def unknown_language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose language is unknown, counted by cause."""
    texts = record_texts(_topic(spark, base_dir)).select(
        "partition",
        "offset",
        "text",
        F.col("text").isNotNull().alias("has_text"),
        F.coalesce(has_letter(F.col("text")), F.lit(False)).alias("has_letter"),
    )
    detected = lang_ops.detect(
        texts, shipped_weights(spark, base_dir), ["partition", "offset", "has_text", "has_letter"], "text"
    )
    cause = (
        F.when(F.col("lang") != lang_ops.UNKNOWN, F.lit(None))
        .when(~F.col("has_text"), F.lit("no_text"))
        .when(~F.col("has_letter"), F.lit("no_letters"))
        .otherwise(F.lit("no_match"))
    )
    return (
        detected.select(cause.alias("cause"))
        .filter(F.col("cause").isNotNull())
        .groupBy("cause")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def chat_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chat's most frequent detected language and its share of the chat's records."""
    rows = with_fields(_topic(spark, base_dir)).select(
        "partition", "offset", number_field("chat_id").alias("chat_id"), text_field("message").alias("text")
    ).filter(F.col("chat_id").isNotNull() & F.col("text").isNotNull())
    detected = lang_ops.detect(rows, shipped_weights(spark, base_dir), ["partition", "offset", "chat_id"], "text")
    per = detected.groupBy("chat_id", "lang").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("lang") != lang_ops.UNKNOWN
    chats = per.groupBy("chat_id").agg(
        F.sum("n").alias("n_messages"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("neg"), F.col("lang"), F.col("n")))).alias("main"),
    )
    return chats.select(
        "chat_id",
        "n_messages",
        F.col("main.lang").alias("main_lang"),
        (F.col("main.n") / F.col("n_messages")).alias("main_share"),
    )


def profile_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per detected language, how much of its messages' text its profile covers.

    For every topic message detected as a language, count the gram
    occurrences of its text and those present in that language's profile.
    A falling share signals that the messages use words the profiles have
    not seen, and that the profiles need relearning.
    """
    texts = record_texts(_topic(spark, base_dir))
    detected = lang_ops.detect_with_coverage(texts, shipped_weights(spark, base_dir), ["partition", "offset"], "text")
    per_lang = detected.filter(F.col("lang") != lang_ops.UNKNOWN).groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("n_grams").alias("n_grams"),
        F.sum("n_matched").alias("n_matched"),
    )
    return per_lang.withColumn("coverage", F.col("n_matched") / F.col("n_grams"))


def profile_switch_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the topic's language tags would change with profiles learned anew from the samples.

    The new profiles are saved as a folder of JSON records and read back from
    it, as a job that uses them would. Both are applied to whole texts.
    """
    folder = run_dir(spark, "profile_switch_impact") + "/profiles"
    lang_ops.build_profiles(spread(samples(spark, base_dir)), max_chars=None).write.json(folder)
    learned = lang_ops.profile_weights(lang_ops.flatten_profiles(read_profiles(spark, folder)))
    texts, key = record_texts(_topic(spark, base_dir)), ["partition", "offset"]
    tagged = [
        lang_ops.detect(texts, materialize(spark, weights, "profile_switch_impact"), key, "text", column, None)
        for weights, column in ((shipped_weights(spark, base_dir), "shipped_lang"), (learned, "new_lang"))
    ]
    pairs = tagged[0].join(tagged[1], key)
    return pairs.groupBy("shipped_lang", "new_lang").agg(F.count(F.lit(1)).alias("n_messages"))


# Reference SQL (DuckDB, over the tables as views under their names) -------------

_RECORD_TEXTS = """
record_values AS (
  SELECT "partition", "offset", CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS vt FROM topic_records
),
record_objects AS (
  SELECT "partition", "offset", CASE WHEN json_valid(vt) AND json_type(vt) = 'OBJECT' THEN vt END AS obj
  FROM record_values
),
texts AS (SELECT "partition", "offset", json_extract_string(obj, '$.message') AS text FROM record_objects)"""

_KEY = '"partition", "offset"'

READ_LANGUAGE_PROFILES_SQL = """
SELECT lang, gram, length(gram) AS n, freq, n_words[length(gram)] AS total FROM (
  SELECT name AS lang, unnest(map_keys(freq)) AS gram, unnest(map_values(freq)) AS freq, n_words FROM lang_profiles
)"""

CHAR_NGRAM_COUNTS_SQL = f"""
SELECT sample_id, gram, length(gram) AS n, count(*) AS count FROM (
  SELECT sample_id, unnest({sql_parts.grams_expr('text')}) AS gram FROM lang_samples WHERE text IS NOT NULL
) GROUP BY sample_id, gram
"""

DETECT_LANGUAGE_SQL = f"""WITH {sql_parts.PROFILE_WEIGHTS},
texts AS (SELECT sample_id, text FROM lang_samples),
{sql_parts.detect_ctes('texts', 'sample_id')}
SELECT sample_id, lang AS detected FROM detected
"""

LANGUAGE_CONFUSION_MATRIX_SQL = f"""WITH {sql_parts.PROFILE_WEIGHTS},
texts AS (SELECT sample_id, text, lang AS given FROM lang_samples WHERE lang IS NOT NULL),
{sql_parts.detect_ctes('texts', 'sample_id')}
SELECT t.given AS lang, d.lang AS detected, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY t.given) AS share
FROM texts t JOIN detected d USING (sample_id) GROUP BY t.given, d.lang
"""

_LEARNED_WEIGHTS_TEMPLATE = f"""
learn_grams AS (
  SELECT lang, unnest({sql_parts.grams_expr('text')}) AS gram FROM lang_samples
  WHERE __TRAIN__ AND lang IS NOT NULL AND text IS NOT NULL
),
learn_freq AS (SELECT lang, gram, count(*) AS freq FROM learn_grams GROUP BY lang, gram),
learn_totals AS (SELECT lang, length(gram) AS n, sum(freq) AS total FROM learn_freq GROUP BY ALL),
weights AS (
  SELECT f.lang, f.gram, round(1000000 * ln(1 + (f.freq / t.total) / 0.00005))::BIGINT AS weight
  FROM learn_freq f JOIN learn_totals t ON f.lang = t.lang AND length(f.gram) = t.n
)"""

def learned_weights(train_condition: str) -> str:
    """CTEs ending in ``weights``: profiles learned from the samples matching ``train_condition``."""
    return _LEARNED_WEIGHTS_TEMPLATE.replace("__TRAIN__", train_condition)


EVALUATE_LANGUAGE_DETECTION_SQL = f"""WITH {learned_weights("sample_id % 2 = 0")},
texts AS (SELECT sample_id, text, lang AS given FROM lang_samples WHERE ((sample_id % 2) + 2) % 2 = 1 AND lang IS NOT NULL),
{sql_parts.detect_ctes('texts', 'sample_id')}
SELECT given AS lang, count(*) AS n_rows, count_if(d.lang = t.given) AS n_correct,
       count_if(d.lang = t.given) / count(*) AS accuracy
FROM texts t JOIN detected d USING (sample_id) GROUP BY given
"""

TOP_GRAMS_PER_LANGUAGE_SQL = """
SELECT lang, rank::INTEGER AS rank, gram, freq, freq / n_words[length(gram)] AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY freq DESC, gram) AS rank FROM (
    SELECT name AS lang, unnest(map_keys(freq)) AS gram, unnest(map_values(freq)) AS freq, n_words FROM lang_profiles
  )
) WHERE rank <= 20
"""

DETECT_MESSAGE_LANGUAGE_SQL = f"""WITH {sql_parts.PROFILE_WEIGHTS},
{_RECORD_TEXTS},
{sql_parts.detect_ctes('texts', _KEY)}
SELECT "partition", "offset", lang FROM detected
"""

UNKNOWN_LANGUAGE_REPORT_SQL = f"""WITH {sql_parts.PROFILE_WEIGHTS},
{_RECORD_TEXTS},
{sql_parts.detect_ctes('texts', _KEY)},
causes AS (
  SELECT CASE WHEN d.lang <> 'unknown' THEN NULL
              WHEN t.text IS NULL THEN 'no_text'
              WHEN NOT regexp_matches(t.text, '\\p{{L}}') THEN 'no_letters'
              ELSE 'no_match' END AS cause
  FROM texts t JOIN detected d USING ({_KEY})
)
SELECT cause, count(*) AS n_records FROM causes WHERE cause IS NOT NULL GROUP BY cause
"""

CHAT_LANGUAGES_SQL = f"""WITH {sql_parts.PROFILE_WEIGHTS},
record_values AS (
  SELECT "partition", "offset", CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS vt FROM topic_records
),
record_objects AS (
  SELECT "partition", "offset", CASE WHEN json_valid(vt) AND json_type(vt) = 'OBJECT' THEN vt END AS obj
  FROM record_values
),
texts AS (
  SELECT * FROM (
    SELECT "partition", "offset", CASE WHEN json_type(obj, '$.chat_id') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '$.chat_id') AS BIGINT) END AS chat_id,
           json_extract_string(obj, '$.message') AS text
    FROM record_objects
  ) WHERE chat_id IS NOT NULL AND text IS NOT NULL
),
{sql_parts.detect_ctes('texts', _KEY)},
per AS (SELECT t.chat_id, d.lang, count(*) AS n FROM texts t JOIN detected d USING ({_KEY}) GROUP BY ALL),
main AS (
  SELECT chat_id, lang, n FROM (
    SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY n DESC, lang) AS r FROM per WHERE lang <> 'unknown'
  ) WHERE r = 1
),
totals AS (SELECT chat_id, sum(n) AS n_messages FROM per GROUP BY chat_id)
SELECT t.chat_id, t.n_messages, m.lang AS main_lang, m.n / t.n_messages AS main_share
FROM totals t LEFT JOIN main m USING (chat_id)
"""

_PROFILE_FROM_COUNTS = """
maps AS (
  SELECT lang, map(list(gram ORDER BY gram), list(freq ORDER BY gram)) AS freq,
         coalesce(sum(freq) FILTER (WHERE length(gram) = 1), 0) AS t1,
         coalesce(sum(freq) FILTER (WHERE length(gram) = 2), 0) AS t2,
         coalesce(sum(freq) FILTER (WHERE length(gram) = 3), 0) AS t3
  FROM counts GROUP BY lang
)"""

BUILD_LANGUAGE_PROFILES_SQL = f"""
WITH tagged AS (SELECT lang, text FROM lang_samples WHERE lang IS NOT NULL AND text IS NOT NULL),
grams AS (SELECT lang, unnest({sql_parts.grams_expr('text')}) AS gram FROM tagged),
counts AS (SELECT lang, gram, count(*) AS freq FROM grams GROUP BY lang, gram),
{_PROFILE_FROM_COUNTS}
SELECT l.lang AS name, coalesce(m.freq, MAP {{}}::MAP(VARCHAR, BIGINT)) AS freq,
       [coalesce(m.t1, 0), coalesce(m.t2, 0), coalesce(m.t3, 0)]::BIGINT[] AS n_words
FROM (SELECT DISTINCT lang FROM tagged) l LEFT JOIN maps m USING (lang)
"""

MERGE_PROFILE_COUNTS_SQL = f"""
WITH tagged AS (SELECT lang, text FROM lang_samples WHERE lang IS NOT NULL AND text IS NOT NULL),
new_grams AS (SELECT lang, unnest({sql_parts.grams_expr('text')}) AS gram FROM tagged),
new_counts AS (SELECT lang, gram, count(*) AS freq FROM new_grams GROUP BY lang, gram),
old_counts AS (
  SELECT name AS lang, unnest(map_keys(freq)) AS gram, unnest(map_values(freq)) AS freq FROM lang_profiles
),
counts AS (
  SELECT lang, gram, sum(freq)::BIGINT AS freq
  FROM (SELECT * FROM old_counts UNION ALL SELECT * FROM new_counts) GROUP BY lang, gram
),
{_PROFILE_FROM_COUNTS},
totals AS (
  SELECT lang, sum(t1)::BIGINT AS t1, sum(t2)::BIGINT AS t2, sum(t3)::BIGINT AS t3 FROM (
    SELECT name AS lang, coalesce(n_words[1], 0) AS t1, coalesce(n_words[2], 0) AS t2, coalesce(n_words[3], 0) AS t3
    FROM lang_profiles
    UNION ALL
    SELECT lang,
           count(*) FILTER (WHERE length(gram) = 1), count(*) FILTER (WHERE length(gram) = 2),
           count(*) FILTER (WHERE length(gram) = 3)
    FROM new_grams GROUP BY lang
  ) GROUP BY lang
)
SELECT t.lang AS name, coalesce(m.freq, MAP {{}}::MAP(VARCHAR, BIGINT)) AS freq, [t.t1, t.t2, t.t3] AS n_words
FROM totals t LEFT JOIN maps m USING (lang)
"""

PROFILE_COVERAGE_SQL = f"""WITH {sql_parts.PROFILE_WEIGHTS},
{_RECORD_TEXTS},
{sql_parts.detect_ctes('texts', _KEY)},
matched AS (
  SELECT g."partition", g."offset", count(*) AS n_grams, count(w.weight) AS n_matched
  FROM det_grams g JOIN detected d USING ({_KEY})
  LEFT JOIN weights w ON w.gram = g.gram AND w.lang = d.lang
  GROUP BY g."partition", g."offset"
)
SELECT d.lang, count(*) AS n_messages, sum(m.n_grams) AS n_grams, sum(m.n_matched) AS n_matched,
       sum(m.n_matched) / sum(m.n_grams) AS coverage
FROM detected d JOIN matched m USING ({_KEY}) WHERE d.lang <> 'unknown' GROUP BY d.lang
"""
