"""Row-level views of the corpus: its words with positions, and its cleaned text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.text import ALNUM_WORD_PATTERN, NOISE_PATTERN, WORD_PATTERN, clean_text
from lexitally.operators.tokens import explode_words
from lexitally.sources.tables import corpus_lines


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lower-cased white-space-separated word: (line_id, pos, word)."""
    return explode_words(corpus_lines(spark, folder), keep=["line_id"], positions=True).select(
        "line_id", "pos", "word"
    )


def normalized_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lower-cased run of letters, digits and '_': (line_id, pos, word)."""
    return explode_words(corpus_lines(spark, folder), keep=["line_id"], tokenizer="alnum", positions=True).select(
        "line_id", "pos", "word"
    )


def clean_corpus_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each line cleaned to plain English letters, apostrophes and single spaces."""
    return corpus_lines(spark, folder).select("line_id", clean_text("text").alias("text"))


# Expected-result SQL (DuckDB dialect).  Positions are 0-based.
TOKENIZE_LINES_SQL = f"""
    SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, words[pos] AS word
    FROM (SELECT line_id, regexp_extract_all(lower(text), '{WORD_PATTERN}') AS words FROM corpus_lines),
         LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)
"""

NORMALIZED_TOKENS_SQL = f"""
    SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, words[pos] AS word
    FROM (SELECT line_id, regexp_extract_all(lower(text), '{ALNUM_WORD_PATTERN}') AS words FROM corpus_lines),
         LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)
"""

CLEAN_CORPUS_TEXT_SQL = """
    SELECT line_id,
           trim(regexp_replace(regexp_replace(text, '{noise}', ' ', 'g'), '[ \\t]+', ' ', 'g'), ' ') AS text
    FROM corpus_lines
""".replace("{noise}", NOISE_PATTERN.replace("'", "''"))
