"""Corpus and stop-list checks: file statistics, repeated deliveries and registrations,
late lines, stop-list loading and unused entries, and the text-file round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import WHITESPACE_CHARS, WORD_PATTERN, is_blank, text_file_bytes, word_count
from lexitally.operators.ordering import with_prior_max
from lexitally.plans.words import corpus_words
from lexitally.session import fresh_dir
from lexitally.sources.tables import corpus_files, corpus_lines, stopword_lists
from lexitally.sources.text_files import TEXT_SCHEMA

LATE_AFTER_SECONDS = 3600


def corpus_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered file: lines, distinct lines, NULL and blank lines, text-file bytes, words."""
    per_file = corpus_lines(spark, folder).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_id").alias("distinct_lines"),
        F.count_if(F.col("text").isNull()).alias("null_lines"),
        F.count_if(is_blank("text")).alias("blank_lines"),
        F.sum(text_file_bytes("text")).alias("bytes"),
        F.sum(word_count("text")).alias("words"),
    )
    joined = corpus_files(spark, folder).select("file_id", "path").join(per_file, "file_id", "left")
    counts = ["lines", "distinct_lines", "null_lines", "blank_lines", "bytes", "words"]
    return joined.select("file_id", "path", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids delivered more than once, with their file, line number and number of copies."""
    return (
        corpus_lines(spark, folder)
        .groupBy("line_id")
        .agg(F.min("file_id").alias("file_id"), F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def reregistered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths registered under more than one file id, which makes jobs count their lines again."""
    return (
        corpus_files(spark, folder)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.array_sort(F.collect_list("file_id")).alias("file_ids"),
            F.min("registered_at").alias("first_registered_at"),
        )
        .where(F.col("registrations") > 1)
    )


def late_line_report(spark: SparkSession, folder: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Lines published more than an hour before a line that precedes them in the same file."""
    timed = corpus_lines(spark, folder).where(F.col("published_at").isNotNull())
    # Copies of a line are identical: collapse them first (map-side) so that a line
    # delivered many times is one row in its block's window.
    timed = timed.select("line_id", "file_id", "line_no", "published_at").distinct()
    with_prior = with_prior_max(timed, "published_at")
    lateness = (F.unix_micros("prior_max") - F.unix_micros("published_at")) / F.lit(1_000_000.0)
    late = with_prior.withColumn("lateness_seconds", lateness).where(F.col("lateness_seconds") > late_after_seconds)
    return late.select("line_id", "file_id", "line_no", "lateness_seconds")


def stopword_list_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each stop list as a set of exact entries: one row per distinct (list_name, word)."""
    return stopword_lists(spark, folder).select("list_name", "word").distinct()


def unused_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Stop-list entries that never equal a lower-cased corpus word, with their first line number.

    Corpus words are only probed against the small set of entries, so the vocabulary is
    never shuffled: just the entries that occur, once per task.
    """
    entries = stopword_lists(spark, folder).groupBy("list_name", "word").agg(
        F.min("line_no").alias("first_line_no")
    )
    entry_words = entries.select("word").distinct()
    used = corpus_words(corpus_lines(spark, folder)).join(entry_words, "word", "left_semi").distinct()
    return entries.join(used, "word", "left_anti").select("list_name", "word", "first_line_no")


def text_file_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the corpus as plain text files (NULL as an empty line) and scan them back as lines."""
    out = out_dir or fresh_dir(spark, "text_file_roundtrip")
    corpus_lines(spark, folder).select(F.coalesce("text", F.lit("")).alias("text")).write.mode(
        "errorifexists"
    ).text(out)
    return spark.read.schema(TEXT_SCHEMA).text(out)


# Expected-result SQL (DuckDB dialect).
CORPUS_FILE_STATS_SQL = f"""
    WITH s AS (
        SELECT file_id, count(*) AS lines, count(DISTINCT line_id) AS distinct_lines,
               count(*) FILTER (WHERE text IS NULL) AS null_lines,
               count(*) FILTER (WHERE text IS NOT NULL AND NOT regexp_matches(text, '[^{WHITESPACE_CHARS}]'))
                   AS blank_lines,
               sum(coalesce(strlen(text), 0) + 1) AS bytes,
               sum(coalesce(len(regexp_extract_all(text, '{WORD_PATTERN}')), 0)) AS words
        FROM corpus_lines GROUP BY file_id)
    SELECT f.file_id, f.path,
           CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(distinct_lines, 0) AS BIGINT) AS distinct_lines,
           CAST(coalesce(null_lines, 0) AS BIGINT) AS null_lines, CAST(coalesce(blank_lines, 0) AS BIGINT) AS blank_lines,
           CAST(coalesce(bytes, 0) AS BIGINT) AS bytes, CAST(coalesce(words, 0) AS BIGINT) AS words
    FROM corpus_files f LEFT JOIN s USING (file_id)
"""

DUPLICATE_DELIVERIES_SQL = """
    SELECT line_id, min(file_id) AS file_id, min(line_no) AS line_no, count(*) AS copies
    FROM corpus_lines GROUP BY line_id HAVING count(*) > 1
"""

REREGISTERED_FILES_SQL = """
    SELECT path, count(*) AS registrations, list_sort(list(file_id)) AS file_ids,
           timezone('UTC', min(registered_at)) AS first_registered_at
    FROM corpus_files GROUP BY path HAVING count(*) > 1
"""

LATE_LINE_REPORT_SQL = """
    WITH t AS (SELECT line_id, file_id, line_no, published_at FROM corpus_lines WHERE published_at IS NOT NULL),
    p AS (SELECT t.*, max(published_at) OVER (PARTITION BY file_id ORDER BY line_no
              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM t)
    SELECT line_id, file_id, line_no, max((epoch_us(prior_max) - epoch_us(published_at)) / 1e6) AS lateness_seconds
    FROM p WHERE (epoch_us(prior_max) - epoch_us(published_at)) / 1e6 > 3600
    GROUP BY line_id, file_id, line_no
"""

STOPWORD_LIST_LOAD_SQL = "SELECT DISTINCT list_name, word FROM stopword_lists"

UNUSED_STOPWORDS_SQL = f"""
    WITH used AS (SELECT DISTINCT unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word
                  FROM corpus_lines)
    SELECT list_name, word, CAST(min(line_no) AS INTEGER) AS first_line_no
    FROM stopword_lists WHERE word NOT IN (SELECT word FROM used) GROUP BY list_name, word
"""
