"""Corpus-wide word counts: the two experiments, their variants, and their stored outputs.

Every function takes the session and the folder holding the tables.  Jobs that store a
result write it under `out_dir` (by default a fresh folder under the shared checkpoint
folder).  Full tables are returned as read back from there; ranked and bucketed ones come from
a checkpoint of the rows that were stored.  Collecting them does not recompute the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import ALNUM_WORD_PATTERN, NOISE_PATTERN, WORD_PATTERN
from lexitally.operators.ranking import top_k_per_group
from lexitally.operators.stopwords import drop_stopwords
from lexitally.plans.words import top_words, word_counts
from lexitally.session import fresh_dir, reliable_checkpoint
from lexitally.sinks.text import (
    bucket_of,
    read_count_lines,
    read_report,
    report_name,
    write_bucketed_counts,
    write_count_lines,
    write_report,
)
from lexitally.sources.tables import corpus_lines, stop_list, stopword_lists
from lexitally.sources.text_files import read_record_lines

LONG_WORD_LENGTH = 6


def _ranked_list_job(spark: SparkSession, folder: str, name: str, k: int, out_dir: str | None, **options) -> DataFrame:
    ranked = reliable_checkpoint(top_words(corpus_lines(spark, folder), stop_list(spark, folder), k, **options))
    write_count_lines(ranked, out_dir or fresh_dir(spark, name), order=["rank"])
    return ranked.select("rank", "word", "cnt")


def top100_words(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """Experiment 1: the 100 most frequent lower-cased words, stop words removed.

    Writes the list as `word<TAB>count` lines in rank order and returns (rank, word, cnt).
    """
    return _ranked_list_job(spark, folder, "top100_words", k, out_dir)


def top10_words(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The basic counting job: the 10 most frequent lower-cased non-stop words."""
    return _ranked_list_job(spark, folder, "top10_words", k, out_dir)


def top100_long_words(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """Experiment 2 as coded: case kept, words longer than six code points, top 100."""
    return _ranked_list_job(
        spark, folder, "top100_long_words", k, out_dir, lowercase=False, longer=LONG_WORD_LENGTH
    )


def top100_normalized_words(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """Experiment 1 as recorded: lower-cased runs of letters, digits and '_', top 100."""
    return _ranked_list_job(spark, folder, "top100_normalized_words", k, out_dir, tokenizer="alnum")


def top100_normalized_long_words(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """Experiment 2 as recorded: normalized words longer than six code points, top 100."""
    return _ranked_list_job(
        spark, folder, "top100_normalized_long_words", k, out_dir, tokenizer="alnum", longer=LONG_WORD_LENGTH
    )


def cleaned_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 words of the corpus cleaned to English letters (mentions, URLs, digits removed)."""
    return top_words(
        corpus_lines(spark, folder), stop_list(spark, folder), 100, tokenizer="clean", drop_apostrophe=True
    )


def word_frequency_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The full frequency table of lower-cased non-stop words, stored as `word<TAB>count` files."""
    counts = word_counts(corpus_lines(spark, folder), stop_list(spark, folder))
    out = out_dir or fresh_dir(spark, "word_frequency_table")
    write_count_lines(counts, out)
    return read_count_lines(spark, out)


def count_records_text_output(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The full table formatted as `word<TAB>count` lines, stored as plain text; returns the lines."""
    counts = word_counts(corpus_lines(spark, folder), stop_list(spark, folder))
    out = out_dir or fresh_dir(spark, "count_records_text_output")
    write_count_lines(counts, out)
    return read_record_lines(spark, out)


def compressed_word_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The compression recipe: the full table stored as Snappy-compressed text, read back."""
    counts = word_counts(corpus_lines(spark, folder), stop_list(spark, folder))
    out = out_dir or fresh_dir(spark, "compressed_word_counts")
    write_count_lines(counts, out, compression="snappy")
    return read_count_lines(spark, out)


def partitioned_word_counts(spark: SparkSession, folder: str, out_dir: str | None = None, n_buckets: int = 8) -> DataFrame:
    """The partitioner recipe: the full table stored in `n_buckets` folders, one bucket per word."""
    counts = reliable_checkpoint(word_counts(corpus_lines(spark, folder), stop_list(spark, folder)))
    write_bucketed_counts(counts, out_dir or fresh_dir(spark, "partitioned_word_counts"), n_buckets)
    return counts.select(bucket_of("word", n_buckets).alias("bucket"), "word", "cnt")


def top_report_file(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """Write the top-K list as the report `<stem>_TOP_<K>_WORDS.txt` and return its lines."""
    ranked = top_words(corpus_lines(spark, folder), stop_list(spark, folder), k)
    out = out_dir or fresh_dir(spark, "top_report_file")
    path = write_report(ranked, out, report_name("corpus_lines", k))
    return read_report(spark, path)


def top100_words_per_stop_list(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The top 100 lower-cased words under each stored stop-word list, to compare the lists.

    A list removes only its own entries, so its top K lies among the K + (list size) most
    frequent words of the corpus.  The corpus is counted once, those few candidates are
    taken, and each list is applied to the candidates only.
    """
    lists = stopword_lists(spark, folder).select("list_name", "word")
    sizes = lists.groupBy("list_name").agg(F.count_distinct("word").alias("n")).collect()
    if not sizes:
        return spark.createDataFrame([], "list_name string, rank int, word string, cnt bigint")
    names = sorted(r["list_name"] for r in sizes)
    n_candidates = k + max(r["n"] for r in sizes)
    counts = word_counts(corpus_lines(spark, folder))
    candidates = counts.orderBy(F.desc("cnt"), F.asc("word")).limit(n_candidates)
    per_list = candidates.withColumn("list_name", F.explode(F.array(*[F.lit(n) for n in names])))
    kept = drop_stopwords(per_list, lists, keys=["list_name"])
    return top_k_per_group(kept, ["list_name"], k).select("list_name", "rank", "word", "cnt")


# Expected-result SQL (DuckDB dialect, tables registered as views under their names).
_WORDS_SQL = """
    SELECT unnest(regexp_extract_all({text}, '{pattern}')) AS word FROM corpus_lines
"""
_CORE_STOPS_SQL = "SELECT word FROM stopword_lists WHERE list_name = 'core'"


def _ranked_sql(words_sql: str, k: int, where: str = "") -> str:
    return f"""
    WITH words AS ({words_sql}),
    kept AS (SELECT word FROM words WHERE word NOT IN ({_CORE_STOPS_SQL}) {where}),
    counted AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word)
    SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
    FROM counted ORDER BY cnt DESC, word LIMIT {k}
    """


TOP100_WORDS_SQL = _ranked_sql(_WORDS_SQL.format(text="lower(text)", pattern=WORD_PATTERN), 100)
TOP10_WORDS_SQL = _ranked_sql(_WORDS_SQL.format(text="lower(text)", pattern=WORD_PATTERN), 10)
TOP100_LONG_WORDS_SQL = _ranked_sql(
    _WORDS_SQL.format(text="text", pattern=WORD_PATTERN), 100, "AND length(word) > 6"
)
TOP100_NORMALIZED_WORDS_SQL = _ranked_sql(
    _WORDS_SQL.format(text="lower(text)", pattern=ALNUM_WORD_PATTERN), 100
)
TOP100_NORMALIZED_LONG_WORDS_SQL = _ranked_sql(
    _WORDS_SQL.format(text="lower(text)", pattern=ALNUM_WORD_PATTERN), 100, "AND length(word) > 6"
)

_LOWER_COUNTS_SQL = f"""
    SELECT word, count(*) AS cnt
    FROM (SELECT unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word FROM corpus_lines)
    WHERE word NOT IN ({_CORE_STOPS_SQL}) GROUP BY word
"""

WORD_FREQUENCY_TABLE_SQL = _LOWER_COUNTS_SQL
COMPRESSED_WORD_COUNTS_SQL = _LOWER_COUNTS_SQL
COUNT_RECORDS_TEXT_OUTPUT_SQL = f"SELECT word || chr(9) || CAST(cnt AS VARCHAR) AS value FROM ({_LOWER_COUNTS_SQL})"

TOP_REPORT_FILE_SQL = f"""
    SELECT 0 AS line_no, 'Frequency ' || chr(9) || ' Word ' AS value
    UNION ALL
    SELECT rank AS line_no, CAST(cnt AS VARCHAR) || chr(9) || chr(9) || word AS value FROM ({TOP100_WORDS_SQL})
"""

_NOISE_SQL = NOISE_PATTERN.replace("'", "''")
_CLEANED_SQL = (
    f"lower(trim(regexp_replace(regexp_replace(text, '{_NOISE_SQL}', ' ', 'g'), '[ \\t]+', ' ', 'g'), ' '))"
)

CLEANED_TOP_WORDS_SQL = _ranked_sql(
    f"SELECT unnest(string_split({_CLEANED_SQL}, ' ')) AS word FROM corpus_lines",
    100,
    "AND word <> '' AND word <> chr(39)",
)

TOP100_WORDS_PER_STOP_LIST_SQL = f"""
    WITH c AS (SELECT word, count(*) AS cnt
               FROM (SELECT unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word FROM corpus_lines)
               GROUP BY word),
    l AS (SELECT DISTINCT list_name FROM stopword_lists),
    kept AS (SELECT l.list_name, c.word, c.cnt FROM l CROSS JOIN c
             WHERE NOT EXISTS (SELECT 1 FROM stopword_lists s WHERE s.list_name = l.list_name AND s.word = c.word)),
    r AS (SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY cnt DESC, word) AS INTEGER) AS rank,
                 word, cnt FROM kept)
    SELECT list_name, rank, word, cnt FROM r WHERE rank <= 100
"""
