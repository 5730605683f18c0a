"""Jobs over the tables of a folder: each takes a session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import exact_dedup, html_extract, lexical_search, lm_scoring, mixing, packing, periodic_runs
from parley.llm import quality_classifier, quality_rules, secret_scan, simhash_dedup, url_filter, vector_search
from parley.llm.common import stored, word_count

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by rules learned from their quality labels."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_from_documents(docs, read(spark, tables_dir, "labels"))
    return quality_rules.judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, for every document, the one that stays of those with an equal text."""
    docs = read(spark, tables_dir, "documents")
    return exact_dedup.duplicate_groups(docs).drop("row_hash", "repeats")


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, for every document, its fingerprint and group of near duplicates."""
    groups = simhash_dedup.near_groups(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix of sources takes each document, and each source's size and target."""
    docs = read(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    return mixing.mix(sized, mixing.sampling_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a ranking learned from labels that are not held out.

    A third of the ids, by their checksum, is held out to measure the scores.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    ranking = quality_classifier.learn_ranking(docs, read(spark, tables_dir, "labels").filter(~held_out))
    return quality_classifier.score_documents(docs, ranking).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address and the addresses it is linked with."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the secrets of every document and list where they are."""
    docs = read(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    by_form = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS[:3]]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.written(by_form), 256).alias("base_sha256"),
        secret_scan.written(F.col("found")).alias("spans"),
    )


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read(spark, tables_dir, "pages")
    text = html_extract.main_text_column(F.col("html"), html_extract.train(spark))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def score_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a bigram model of all documents."""
    return lm_scoring.score_documents(read(spark, tables_dir, "documents"))


def find_repetitions(docs: DataFrame) -> DataFrame:
    """Stretches of every document (doc_id, text) that repeat with a period: their number, the longest, and digests.

    ``runs_sha256`` covers a line for each run, ``collapsed_sha256`` the text
    without repetitions. ``exponent_milli`` says how often the longest run
    repeats its period, in thousandths.
    """
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # The longest run; of equally long ones that with the smallest start, then period.
    by_length = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", F.array_max(by_length)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best, to find texts that leaked into the corpus."""
    return lexical_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The nearest other embeddings of every twentieth one, by id."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_search.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % every == 0))
