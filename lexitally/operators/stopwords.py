"""Stop-word removal, flagging and capping.

Stored stop lists are small files, which Spark broadcasts by their size; a huge one is joined
with a shuffle instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_stopwords(
    words: DataFrame, stops: DataFrame, *, word_col: str = "word", keys: Sequence[str] = ()
) -> DataFrame:
    """Remove words that exactly equal a stop word (no trimming or case folding).

    With `keys`, `stops` holds several lists and a word is compared only with the list
    whose key columns match its own (for example one list per job run).
    """
    right = stops.select(*keys, F.col("word").alias(word_col))
    return words.join(right, on=[*keys, word_col], how="left_anti")


def drop_stopwords_folded(records: DataFrame, stops: DataFrame, *, word_col: str = "word") -> DataFrame:
    """Remove records whose word, lower-cased, equals a stop word; kept words keep their spelling."""
    right = stops.select(F.col("word").alias("_stop"))
    return records.join(right, F.lower(records[word_col]) == right["_stop"], "left_anti")


def flag_stopwords(df: DataFrame, stops: DataFrame, *, word_col: str = "word", flag: str = "is_stop") -> DataFrame:
    """Add a boolean column telling whether the word exactly equals a stop word."""
    right = stops.select(F.col("word").alias(word_col)).distinct().withColumn(flag, F.lit(True))
    return df.join(right, on=word_col, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def cap_stopwords(counts: DataFrame, stops: DataFrame, *, word_col: str = "word", cnt_col: str = "cnt") -> DataFrame:
    """Keep stop words but count each as 1, as the local counting scripts do."""
    flagged = flag_stopwords(counts, stops, word_col=word_col)
    return flagged.withColumn(
        cnt_col, F.when(F.col("is_stop"), F.lit(1).cast("long")).otherwise(F.col(cnt_col))
    )
