"""Words that belong together, or to one source, more than chance explains.

Both jobs score a two-by-two table of counts by log-likelihood.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import WORD_PATTERN, prepare_text, split_words
from lexitally.operators.ranking import top_k, top_k_per_group
from lexitally.operators.stopwords import drop_stopwords
from lexitally.plans.words import word_counts
from lexitally.session import stored_table
from lexitally.sources.tables import corpus_lines, stop_list


def _surprise(seen: Column, row: Column, column: Column, every: Column) -> Column:
    """What one cell adds to half the log-likelihood: seen * ln(seen / expected), 0 if it is empty."""
    seen = seen.cast("double")
    return F.when(seen > 0, seen * F.ln(seen * every / (row.cast("double") * column))).otherwise(0.0)


def _more_than(a: Column, b: Column, c: Column, d: Column) -> Column:
    """a * b > c * d for bigint columns, exactly."""
    exact = [x.cast("decimal(19,0)") for x in (a, b, c, d)]
    return exact[0] * exact[1] > exact[2] * exact[3]


def pair_counts(lines: DataFrame, stops: DataFrame) -> DataFrame:
    """(first, second, cnt) of neighbouring lower-cased words of a line, neither of them a stop word."""
    words = lines.select(split_words(prepare_text("text")).alias("words"))
    neighbours = F.arrays_zip(F.col("words").alias("first"), F.slice("words", 2, 2**31 - 1).alias("second"))
    pairs = words.select(F.inline(neighbours).alias("first", "second")).where(F.col("second").isNotNull())
    for side in ("first", "second"):
        pairs = drop_stopwords(pairs, stops, word_col=side)
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt"))


def ranked_pairs(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The K pairs of (first, second, cnt) that stand together most beyond chance, with their score."""
    pairs = stored_table(pairs, "word-pairs")
    every = F.lit(pairs.agg(F.sum("cnt")).first()[0] or 0).cast("bigint")
    firsts, seconds = (pairs.groupBy(side).agg(F.sum("cnt").alias(f"with_{side}")) for side in ("first", "second"))
    n, f, s = F.col("cnt"), F.col("with_first"), F.col("with_second")
    cells = [(n, f, s), (f - n, f, every - s), (s - n, every - f, s), (every - f - s + n, every - f, every - s)]
    score = F.round(2 * reduce(Column.__add__, (_surprise(*cell, every) for cell in cells)), 4)
    likely = pairs.join(firsts, "first").join(seconds, "second").where(_more_than(n, every, f, s))
    scored = likely.select("first", "second", "cnt", score.alias("score"))
    order = [F.desc("score"), F.asc("first"), F.asc("second")]
    return top_k(scored, k, order=order).select("rank", "first", "second", "cnt", "score")


def collocations(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The two-word phrases whose words stand together most beyond chance, by log-likelihood."""
    return ranked_pairs(pair_counts(corpus_lines(spark, folder), stop_list(spark, folder)), k)


def distinctive_words(counts: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Per group of (group, word, cnt): the K words it uses most beyond their share in all other groups."""
    counts = stored_table(counts, "group-words")
    sizes = counts.groupBy(group).agg(F.sum("cnt").alias("size"))
    every = F.lit(counts.agg(F.sum("cnt")).first()[0] or 0).cast("bigint")
    # A word has one row for each group at most.
    uses = counts.withColumn("uses", F.sum("cnt").over(Window.partitionBy("word"))).join(sizes, group)
    a, size, both = F.col("cnt"), F.col("size"), F.col("uses")
    score = F.round(2 * (_surprise(a, size, both, every) + _surprise(both - a, every - size, both, every)), 4)
    scored = uses.where(_more_than(a, every, size, both)).select(group, "word", "cnt", score.alias("score"))
    ranked = top_k_per_group(scored, [group], k, order=[F.desc("score"), F.asc("word")])
    return ranked.select(group, "rank", "word", "cnt", "score")


def distinctive_words_per_source(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each news source's words that set it apart from the others, by log-likelihood."""
    counts = word_counts(corpus_lines(spark, folder), stop_list(spark, folder), by=["source"])
    return distinctive_words(counts, "source", k)


# Expected-result SQL (DuckDB dialect).
_CORE = "(SELECT word FROM stopword_lists WHERE list_name = 'core')"


def _cell_sql(seen: str, row: str, column: str) -> str:
    return f"CASE WHEN {seen} > 0 THEN ({seen}) * ln(({seen}) * all_pairs::DOUBLE / (({row})::DOUBLE * ({column}))) ELSE 0 END"


COLLOCATIONS_SQL = f"""
    WITH lines AS (SELECT regexp_extract_all(lower(text), '{WORD_PATTERN}') AS w FROM corpus_lines),
    pairs AS (SELECT w[i] AS first, w[i + 1] AS second, count(*) AS n
              FROM lines, LATERAL (SELECT unnest(range(1, len(w))) AS i)
              WHERE w[i] NOT IN {_CORE} AND w[i + 1] NOT IN {_CORE} GROUP BY ALL),
    c AS (SELECT *, sum(n) OVER (PARTITION BY first)::BIGINT AS f, sum(n) OVER (PARTITION BY second)::BIGINT AS s,
                 sum(n) OVER ()::BIGINT AS all_pairs FROM pairs),
    scored AS (SELECT first, second, n AS cnt, round(2 * (
                   {_cell_sql("n", "f", "s")} + {_cell_sql("f - n", "f", "all_pairs - s")}
                   + {_cell_sql("s - n", "all_pairs - f", "s")}
                   + {_cell_sql("all_pairs - f - s + n", "all_pairs - f", "all_pairs - s")}), 4) AS score
               FROM c WHERE n * all_pairs > f * s)
    SELECT CAST(row_number() OVER (ORDER BY score DESC, first, second) AS INTEGER) AS rank, *
    FROM scored ORDER BY rank LIMIT 100
"""

DISTINCTIVE_WORDS_PER_SOURCE_SQL = f"""
    WITH w AS (SELECT source, unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word FROM corpus_lines),
    counts AS (SELECT source, word, count(*) AS a FROM w WHERE word NOT IN {_CORE} GROUP BY ALL),
    c AS (SELECT *, sum(a) OVER (PARTITION BY source)::BIGINT AS size, sum(a) OVER (PARTITION BY word)::BIGINT AS both_,
                 sum(a) OVER ()::BIGINT AS n FROM counts),
    scored AS (SELECT source, word, a AS cnt, round(2 * (a * ln(a * n::DOUBLE / (size::DOUBLE * both_))
                   + CASE WHEN both_ > a THEN (both_ - a) * ln((both_ - a) * n::DOUBLE / ((n - size)::DOUBLE * both_)) ELSE 0 END), 4)
                   AS score
               FROM c WHERE a * n > size * both_),
    ranked AS (SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS INTEGER) AS rank,
                      word, cnt, score FROM scored)
    SELECT * FROM ranked WHERE rank <= 10
"""
