"""Word counts per news source and per corpus file, and corpus-wide word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import WORD_PATTERN, fold_case, split_words
from lexitally.operators.counts import count_words, sum_counts
from lexitally.operators.ranking import top_k, top_k_per_group
from lexitally.operators.stopwords import flag_stopwords
from lexitally.plans.words import corpus_words, word_counts
from lexitally.session import stored_table
from lexitally.sources.tables import corpus_lines, stop_list

LONG_WORD_LENGTH = 6


def per_file_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One frequency table per corpus file: (file_id, word, cnt) of lower-cased non-stop words."""
    return word_counts(corpus_lines(spark, folder), stop_list(spark, folder), by=["file_id"]).select(
        "file_id", "word", "cnt"
    )


def top_words_per_source(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The K most frequent lower-cased non-stop words of each news source."""
    counts = word_counts(corpus_lines(spark, folder), stop_list(spark, folder), by=["source"])
    return top_k_per_group(counts, ["source"], k).select("source", "rank", "word", "cnt")


def top_words_per_file(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The K most frequent lower-cased non-stop words of each corpus file (one map task's view)."""
    counts = word_counts(corpus_lines(spark, folder), stop_list(spark, folder), by=["file_id"])
    return top_k_per_group(counts, ["file_id"], k).select("file_id", "rank", "word", "cnt")


def top_long_words_per_source(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per source, the K most frequent case-kept words longer than six code points."""
    counts = word_counts(
        corpus_lines(spark, folder), stop_list(spark, folder), by=["source"], lowercase=False, longer=LONG_WORD_LENGTH
    )
    return top_k_per_group(counts, ["source"], k).select("source", "rank", "word", "cnt")


def combiner_truncated_top_words(spark: SparkSession, folder: str, n: int = 10, k: int = 10) -> DataFrame:
    """The combiner recipe as run: each file keeps its own top N words before the final sum.

    Counts are lower bounds of the true counts; the result is an approximate top K.
    """
    per_file = word_counts(corpus_lines(spark, folder), stop_list(spark, folder), by=["file_id"])
    kept = top_k_per_group(per_file, ["file_id"], n)
    return top_k(sum_counts(kept), k).select("rank", "word", "cnt")


def file_frequency_per_word(spark: SparkSession, folder: str) -> DataFrame:
    """For every lower-cased word (stop words kept): the files and distinct lines holding it.

    Copies of a line share its line_id, so the distinct lines holding a word are the rows
    holding it minus the extra copies of repeated lines.  One count per (word, file) gives
    both the rows and the files; only line ids and the rows of repeated lines move besides,
    never one record per (word, line).
    """
    lines = corpus_lines(spark, folder).select("file_id", "line_id", "text")
    once_per_line = F.explode(F.array_distinct(split_words(fold_case("text")))).alias("word")
    per_file = lines.select("file_id", once_per_line).groupBy("word", "file_id").agg(F.count(F.lit(1)).alias("rows"))
    per_word = per_file.groupBy("word").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
    repeated = stored_table(
        lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1), "repeated-lines"
    )
    one_copy = lines.join(repeated, "line_id").dropDuplicates(["line_id"])
    extra = one_copy.select(once_per_line, (F.col("copies") - 1).alias("extra")).groupBy("word").agg(
        F.sum("extra").alias("extra")
    )
    counted = per_word.join(extra, "word", "left")
    return counted.select(
        "word", "files", (F.col("rows") - F.coalesce(F.col("extra"), F.lit(0))).cast("long").alias("lines")
    )


def _sources(lines: DataFrame) -> DataFrame:
    return lines.select("source").distinct()


def vocabulary_size_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: number of words and of distinct lower-cased words (0 and 0 without words)."""
    lines = corpus_lines(spark, folder)
    per_word = count_words(corpus_words(lines, keep=["source"]), by=["source"])
    sizes = per_word.groupBy("source").agg(
        F.sum("cnt").cast("long").alias("words"), F.count(F.lit(1)).alias("distinct_words")
    )
    return _sources(lines).join(sizes, "source", "left").select(
        "source",
        F.coalesce("words", F.lit(0)).cast("long").alias("words"),
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
    )


def stopword_share_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: words, how many are stop words of the default list, and their share."""
    lines = corpus_lines(spark, folder)
    per_word = count_words(corpus_words(lines, keep=["source"]), by=["source"])
    flagged = flag_stopwords(per_word, stop_list(spark, folder))
    sums = flagged.groupBy("source").agg(
        F.sum("cnt").alias("words"),
        F.sum(F.when(F.col("is_stop"), F.col("cnt")).otherwise(F.lit(0))).alias("stop_words"),
    )
    joined = _sources(lines).join(sums, "source", "left")
    words = F.coalesce("words", F.lit(0)).cast("long")
    stops = F.coalesce("stop_words", F.lit(0)).cast("long")
    return joined.select(
        "source",
        words.alias("words"),
        stops.alias("stop_words"),
        F.when(words > 0, stops / words).cast("double").alias("share"),
    )


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many words (stop words kept) the corpus holds at each length in code points."""
    words = corpus_words(corpus_lines(spark, folder))
    return words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("cnt"))


# Expected-result SQL (DuckDB dialect).
_LOWER_WORDS = f"unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}'))"
_CORE = "(SELECT word FROM stopword_lists WHERE list_name = 'core')"

PER_FILE_WORD_COUNTS_SQL = f"""
    SELECT file_id, word, count(*) AS cnt
    FROM (SELECT file_id, {_LOWER_WORDS} AS word FROM corpus_lines)
    WHERE word NOT IN {_CORE} GROUP BY file_id, word
"""

TOP_WORDS_PER_SOURCE_SQL = f"""
    WITH c AS (
        SELECT source, word, count(*) AS cnt
        FROM (SELECT source, {_LOWER_WORDS} AS word FROM corpus_lines)
        WHERE word NOT IN {_CORE} GROUP BY source, word),
    r AS (SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY cnt DESC, word) AS INTEGER)
              AS rank, word, cnt FROM c)
    SELECT source, rank, word, cnt FROM r WHERE rank <= 10
"""

TOP_WORDS_PER_FILE_SQL = f"""
    WITH c AS (
        SELECT file_id, word, count(*) AS cnt
        FROM (SELECT file_id, {_LOWER_WORDS} AS word FROM corpus_lines)
        WHERE word NOT IN {_CORE} GROUP BY file_id, word),
    r AS (SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY cnt DESC, word) AS INTEGER)
              AS rank, word, cnt FROM c)
    SELECT file_id, rank, word, cnt FROM r WHERE rank <= 10
"""

TOP_LONG_WORDS_PER_SOURCE_SQL = f"""
    WITH c AS (
        SELECT source, word, count(*) AS cnt
        FROM (SELECT source, unnest(regexp_extract_all(text, '{WORD_PATTERN}')) AS word FROM corpus_lines)
        WHERE word NOT IN {_CORE} AND length(word) > 6 GROUP BY source, word),
    r AS (SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY cnt DESC, word) AS INTEGER)
              AS rank, word, cnt FROM c)
    SELECT source, rank, word, cnt FROM r WHERE rank <= 10
"""

COMBINER_TRUNCATED_TOP_WORDS_SQL = f"""
    WITH c AS (
        SELECT file_id, word, count(*) AS cnt
        FROM (SELECT file_id, {_LOWER_WORDS} AS word FROM corpus_lines)
        WHERE word NOT IN {_CORE} GROUP BY file_id, word),
    kept AS (SELECT word, cnt FROM c
             QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY cnt DESC, word) <= 10),
    s AS (SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM kept GROUP BY word)
    SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
    FROM s ORDER BY cnt DESC, word LIMIT 10
"""

FILE_FREQUENCY_PER_WORD_SQL = f"""
    SELECT word, count(DISTINCT file_id) AS files, count(DISTINCT line_id) AS lines
    FROM (SELECT file_id, line_id, {_LOWER_WORDS} AS word FROM corpus_lines)
    GROUP BY word
"""

VOCABULARY_SIZE_PER_SOURCE_SQL = f"""
    WITH w AS (SELECT source, {_LOWER_WORDS} AS word FROM corpus_lines),
    s AS (SELECT source, count(*) AS words, count(DISTINCT word) AS distinct_words FROM w GROUP BY source)
    SELECT d.source, coalesce(s.words, 0) AS words, coalesce(s.distinct_words, 0) AS distinct_words
    FROM (SELECT DISTINCT source FROM corpus_lines) d LEFT JOIN s USING (source)
"""

STOPWORD_SHARE_PER_SOURCE_SQL = f"""
    WITH w AS (SELECT source, {_LOWER_WORDS} AS word FROM corpus_lines),
    s AS (SELECT source, count(*) AS words,
                 count(*) FILTER (WHERE word IN {_CORE}) AS stop_words FROM w GROUP BY source)
    SELECT d.source, coalesce(s.words, 0) AS words, coalesce(s.stop_words, 0) AS stop_words,
           CASE WHEN coalesce(s.words, 0) > 0 THEN s.stop_words / s.words END AS share
    FROM (SELECT DISTINCT source FROM corpus_lines) d LEFT JOIN s USING (source)
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
    SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS cnt
    FROM (SELECT {_LOWER_WORDS} AS word FROM corpus_lines) GROUP BY length(word)
"""
