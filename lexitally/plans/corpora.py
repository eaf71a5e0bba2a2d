"""The counting job over other stored text tables, alone or read together as one corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import NOISE_PATTERN, WORD_PATTERN
from lexitally.operators.ranking import top_k_per_group
from lexitally.plans.words import top_words, word_counts
from lexitally.sources.tables import read_table, stop_list, text_table

CORPUS_TABLES = ("corpus_lines", "documents", "conversations")


def union_corpus(spark: SparkSession, folder: str, tables: Sequence[str] = CORPUS_TABLES) -> DataFrame:
    """The `text` of several tables as one corpus (UNION ALL: a table listed twice counts twice)."""
    frames = [text_table(spark, folder, name).select("text") for name in tables]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionAll(frame)
    return out


def documents_top100_words(spark: SparkSession, folder: str) -> DataFrame:
    """Experiment 1 over the `documents` table: top 100 lower-cased words, 'core' stop words removed."""
    return top_words(text_table(spark, folder, "documents"), stop_list(spark, folder), 100)


def multi_corpus_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 lower-cased non-stop words of news lines, documents and conversations read as one corpus."""
    return top_words(union_corpus(spark, folder), stop_list(spark, folder), 100)


def documents_top_words_per_language(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The K most frequent lower-cased non-stop words of each `lang` of the documents table.

    Each language is a group; a language holding most documents still sends only K rows
    per task to the final ranking.
    """
    counts = word_counts(text_table(spark, folder, "documents"), stop_list(spark, folder), by=["lang"])
    return top_k_per_group(counts, ["lang"], k).select("lang", "rank", "word", "cnt")


def pages_cleaned_top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Top 100 words of raw web pages cleaned to English letters, URL first then HTML.

    The cleaner blanks out mentions, URLs and every symbol, so page addresses and markup
    punctuation do not count; lone apostrophes and 'core' stop words are dropped.
    """
    pages = read_table(spark, folder, "pages").select(F.concat_ws(" ", "url", "html").alias("text"))
    return top_words(pages, stop_list(spark, folder), k, tokenizer="clean", drop_apostrophe=True)


# Expected-result SQL (DuckDB dialect).
_CORE = "(SELECT word FROM stopword_lists WHERE list_name = 'core')"


def _top_sql(source: str) -> str:
    return f"""
    WITH w AS (SELECT unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word FROM ({source})),
    c AS (SELECT word, count(*) AS cnt FROM w WHERE word NOT IN {_CORE} GROUP BY word)
    SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
    FROM c ORDER BY cnt DESC, word LIMIT 100
    """


DOCUMENTS_TOP100_WORDS_SQL = _top_sql("SELECT text FROM documents")
MULTI_CORPUS_TOP_WORDS_SQL = _top_sql(
    "SELECT text FROM corpus_lines UNION ALL SELECT text FROM documents UNION ALL SELECT text FROM conversations"
)

DOCUMENTS_TOP_WORDS_PER_LANGUAGE_SQL = f"""
    WITH c AS (SELECT lang, word, count(*) AS cnt
               FROM (SELECT lang, unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word FROM documents)
               WHERE word NOT IN {_CORE} GROUP BY lang, word)
    SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
    FROM c QUALIFY rank <= 10
"""

_PAGE_TEXT = "concat_ws(' ', url, html)"
_NOISE_SQL = NOISE_PATTERN.replace("'", "''")
PAGES_CLEANED_TOP_WORDS_SQL = f"""
    WITH c AS (SELECT lower(trim(regexp_replace(regexp_replace({_PAGE_TEXT}, '{_NOISE_SQL}', ' ', 'g'),
                                                '[ \\t]+', ' ', 'g'), ' ')) AS t FROM pages),
    w AS (SELECT unnest(string_split(t, ' ')) AS word FROM c),
    n AS (SELECT word, count(*) AS cnt FROM w WHERE word <> '' AND word <> chr(39) AND word NOT IN {_CORE} GROUP BY word)
    SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
    FROM n ORDER BY cnt DESC, word LIMIT 100
"""
