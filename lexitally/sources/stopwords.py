"""A built-in stop list for corpora that come without one.

It is the first 127 entries of Spark's English stop words (from "i" to "now"), which
leaves out later entries such as "would" and "could", plus the capitalised "The" and
"But", which only matter when case is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUILTIN_SIZE = 127
EXTRA_ENTRIES = ("The", "But")


def builtin_stop_words(spark: SparkSession) -> DataFrame:
    """The built-in list as a one-column `word` table."""
    from pyspark.ml.feature import StopWordsRemover

    words = StopWordsRemover.loadDefaultStopWords("english")[:BUILTIN_SIZE] + list(EXTRA_ENTRIES)
    return spark.createDataFrame([(w,) for w in words], "word string")
