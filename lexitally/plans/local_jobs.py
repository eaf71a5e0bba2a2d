"""The local counting scripts' results: stop words capped at one, ties by first appearance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.text import WORD_PATTERN
from lexitally.operators.ordering import CORPUS_ORDER, count_with_first_file, top_k_first_seen
from lexitally.operators.stopwords import cap_stopwords
from lexitally.plans.words import corpus_words, word_counts
from lexitally.sources.tables import corpus_lines, stop_list


def capped_stopword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The local scripts' full table: occurrences per word, stop words counted once, no lone apostrophe."""
    counts = word_counts(corpus_lines(spark, folder), drop_apostrophe=True)
    return cap_stopwords(counts, stop_list(spark, folder)).select("word", "is_stop", "cnt")


def top_words_first_seen(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Top K lower-cased non-stop words, ties broken by first appearance in corpus order."""
    lines = corpus_lines(spark, folder).select(*CORPUS_ORDER, "text")
    counts = count_with_first_file(corpus_words(lines, stop_list(spark, folder), keep=["file_id"]))
    return top_k_first_seen(counts, lines, k).select("rank", "word", "cnt")


def capped_top_words_first_seen(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The local counting job: top K with stop words counted once and first-appearance ties."""
    lines = corpus_lines(spark, folder).select(*CORPUS_ORDER, "text")
    counts = count_with_first_file(corpus_words(lines, keep=["file_id"], drop_apostrophe=True))
    return top_k_first_seen(cap_stopwords(counts, stop_list(spark, folder)), lines, k).select("rank", "word", "cnt")


# Expected-result SQL (DuckDB dialect).
_ORDERED_WORDS = f"""
    SELECT words[pos] AS word, file_id, line_no, line_id, pos
    FROM (SELECT file_id, line_no, line_id, regexp_extract_all(lower(text), '{WORD_PATTERN}') AS words
          FROM corpus_lines),
         LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)
"""
_CORE = "(SELECT word FROM stopword_lists WHERE list_name = 'core')"

CAPPED_STOPWORD_COUNTS_SQL = f"""
    SELECT word, word IN {_CORE} AS is_stop,
           CASE WHEN word IN {_CORE} THEN 1 ELSE count(*) END AS cnt
    FROM (SELECT unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word FROM corpus_lines)
    WHERE word <> '''' GROUP BY word
"""

TOP_WORDS_FIRST_SEEN_SQL = f"""
    WITH c AS (SELECT word, count(*) AS cnt, min((file_id, line_no, line_id, pos)) AS seen
               FROM ({_ORDERED_WORDS}) WHERE word NOT IN {_CORE} GROUP BY word)
    SELECT CAST(row_number() OVER (ORDER BY cnt DESC, seen) AS INTEGER) AS rank, word, cnt
    FROM c ORDER BY cnt DESC, seen LIMIT 100
"""

CAPPED_TOP_WORDS_FIRST_SEEN_SQL = f"""
    WITH c AS (SELECT word, CASE WHEN word IN {_CORE} THEN 1 ELSE count(*) END AS cnt,
                      min((file_id, line_no, line_id, pos)) AS seen
               FROM ({_ORDERED_WORDS}) WHERE word <> '''' GROUP BY word)
    SELECT CAST(row_number() OVER (ORDER BY cnt DESC, seen) AS INTEGER) AS rank, word, cnt
    FROM c ORDER BY cnt DESC, seen LIMIT 10
"""
