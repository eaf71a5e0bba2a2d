"""The vocabulary itself: how it grows, where each word occurs, and which words are misspelt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import WORD_PATTERN, word_count
from lexitally.operators.ordering import block_table, count_with_first_file, with_block
from lexitally.operators.tokens import explode_words
from lexitally.plans.corpus_repair import without_copies
from lexitally.plans.words import word_counts
from lexitally.session import fresh_dir, stored_table
from lexitally.sources.tables import corpus_lines


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per file in order of file_id: its words, those no earlier file has, and the totals so far."""
    lines = corpus_lines(spark, folder).select("file_id", "text")
    words = lines.groupBy("file_id").agg(F.sum(word_count("text")).cast("bigint").alias("words"))
    firsts = count_with_first_file(explode_words(lines, keep=["file_id"]))
    new = firsts.groupBy(F.col("first_file").alias("file_id")).agg(F.count(F.lit(1)).alias("new_words"))
    files = words.join(new, "file_id", "left").select("file_id", F.lit(0).alias("_blk"), "words", F.coalesce("new_words", F.lit(0)).alias("new_words"))
    sums = block_table(files, ["words", "new_words"])
    return sums.select(
        "file_id", "words", "new_words", (F.col("_start_words") + F.col("words")).alias("total_words"),
        (F.col("_start_new_words") + F.col("new_words")).alias("vocabulary"),
    )


def search_index(lines: DataFrame) -> DataFrame:
    """Where each lower-cased word occurs, one row per (word, file_id, block of 65,536 lines), sorted by word.

    `lines` has no copies.  Words go straight to the task that stores them: most occur once on
    a line, so counting them per line first would hold most of the text in memory.
    """
    # Line numbers count from 1, and so do blocks of them.
    placed = with_block(lines.withColumn("line_no", F.col("line_no") - 1)).withColumn("line_no", F.col("line_no") + 1)
    words = explode_words(placed, keep=["file_id", F.col("_blk").alias("block"), "line_no"])
    order = ["word", "file_id", "block"]
    index = words.repartitionByRange(*order).groupBy(*order).agg(
        F.sort_array(F.collect_set("line_no")).alias("lines"), F.count(F.lit(1)).alias("cnt")
    )
    return index.sortWithinPartitions(*order)


def write_search_index(lines: DataFrame, path: str) -> None:
    """Store the search index of `lines`, which has no copies.

    The rows are sorted by word, so a lookup skips all files and row groups whose range of words
    does not hold the one it looks for.
    """
    search_index(lines).write.parquet(path)


def find_words(spark: SparkSession, path: str, words: Sequence[str]) -> DataFrame:
    """The rows of a stored search index for the given words, whatever their case."""
    return spark.read.parquet(path).where(F.col("word").isin([word.lower() for word in words]))


def corpus_search_index(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store and return the index of all words: in which lines of which files each one occurs."""
    lines = corpus_lines(spark, folder).select("line_id", "file_id", "line_no", "text")
    out = out_dir or fresh_dir(spark, "corpus_search_index")
    write_search_index(without_copies(lines), out)
    return spark.read.parquet(out)


def _shortened(word: Column) -> Column:
    """Hashes of the word and of what is left of it without one of its characters."""
    places = F.sequence(F.lit(1), F.length(word))
    rests = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(word)), rests))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """The words differ by one character added, left out or replaced, or by two neighbours swapped."""
    places = F.sequence(F.lit(1), F.length(a))
    # Where they first differ; a swap has the two characters there in the other order, and equal rests.
    at = F.coalesce(F.get(F.filter(places, lambda i: F.substring(a, i, F.lit(1)) != F.substring(b, i, F.lit(1))), F.lit(0)), F.lit(0))

    def part(word: Column, start: Column, length: int) -> Column:
        return F.substring(word, start, F.lit(length))

    swapped = (
        (F.length(a) == F.length(b)) & (part(a, at, 1) == part(b, at + 1, 1)) & (part(a, at + 1, 1) == part(b, at, 1))
        & (part(a, at + 2, 2**31 - 1) == part(b, at + 2, 2**31 - 1))
    )
    return (F.levenshtein(a, b) == 1) | ((a != b) & swapped)


def similar_frequent_words(counts: DataFrame, ratio: int = 100) -> DataFrame:
    """Words of (word, cnt) and, where it is `ratio` times as frequent, the best word one edit away.

    Words one edit apart agree once each has lost at most one character, so only those that share
    such a shortened form are compared.  Words that can neither suggest nor be corrected, because
    no word is that much more or less frequent, are left out first.
    """
    counts = stored_table(counts, "letter-words")
    most, least = counts.agg(F.max("cnt"), F.min("cnt")).first()
    keys = F.explode(_shortened(F.col("word"))).alias("form")
    rare = counts.where(F.col("cnt") * ratio <= F.lit(most or 0)).select("word", "cnt", keys)
    frequent = counts.where(F.col("cnt") >= F.lit(least or 0) * ratio).select(F.col("word").alias("suggestion"), F.col("cnt").alias("suggestion_cnt"), keys)
    near = rare.join(frequent, "form").where(F.col("suggestion_cnt") >= F.col("cnt") * ratio).drop("form").distinct()
    best = near.where(_one_edit_apart(F.col("word"), F.col("suggestion"))).groupBy("word", "cnt").agg(
        F.min(F.struct((-F.col("suggestion_cnt")).alias("order"), "suggestion")).alias("best")
    )
    return best.select("word", "cnt", "best.suggestion", (-F.col("best.order")).alias("suggestion_cnt"))


def spelling_suggestions(spark: SparkSession, folder: str, ratio: int = 100) -> DataFrame:
    """Rare words made of letters that are one edit away from a far more frequent one."""
    counts = word_counts(corpus_lines(spark, folder), tokenizer="alnum")
    return similar_frequent_words(counts.where(F.col("word").rlike(r"^\p{L}+$")), ratio)


# Expected-result SQL (DuckDB dialect).
VOCABULARY_GROWTH_SQL = f"""
    WITH w AS (SELECT file_id, unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word FROM corpus_lines),
    f AS (SELECT DISTINCT file_id FROM corpus_lines),
    a AS (SELECT file_id, count(*) AS words FROM w GROUP BY file_id),
    b AS (SELECT file_id, count(*) AS new_words FROM (SELECT word, min(file_id) AS file_id FROM w GROUP BY word) GROUP BY file_id),
    c AS (SELECT file_id, coalesce(words, 0) AS words, coalesce(new_words, 0) AS new_words FROM f LEFT JOIN a USING (file_id) LEFT JOIN b USING (file_id))
    SELECT file_id, words, new_words, CAST(sum(words) OVER (ORDER BY file_id) AS BIGINT) AS total_words,
           CAST(sum(new_words) OVER (ORDER BY file_id) AS BIGINT) AS vocabulary FROM c
"""

CORPUS_SEARCH_INDEX_SQL = f"""
    WITH l AS (SELECT DISTINCT ON (line_id) * FROM corpus_lines),
    w AS (SELECT unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word, file_id, line_no FROM l)
    SELECT word, file_id, (line_no - 1) // 65536 AS block, list_sort(list_distinct(list(line_no))) AS lines, count(*) AS cnt
    FROM w GROUP BY ALL
"""
