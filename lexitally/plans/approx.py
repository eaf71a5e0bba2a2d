"""Approximate corpus statistics with bounded memory: distinct words, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.sketches import heavy_hitters
from lexitally.plans.words import corpus_words
from lexitally.sources.tables import corpus_lines, stop_list

# HyperLogLog++ relative standard deviation; 1% keeps every estimate well within 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1 / accuracy of the group's size.
QUANTILE_ACCURACY = 10_000


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, a HyperLogLog++ estimate of the number of distinct lower-cased words."""
    lines = corpus_lines(spark, folder)
    # A row without a word keeps sources that have none.
    sources = lines.select("source", F.lit(None).cast("string").alias("word")).distinct()
    words = corpus_words(lines, keep=["source"]).select("source", "word").unionByName(sources)
    return words.groupBy("source").agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("est_distinct_words")
    )


def approx_heavy_hitters(spark: SparkSession, folder: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Lower-cased non-stop words making up at least 0.1% of kept words, with estimated counts."""
    words = corpus_words(corpus_lines(spark, folder), stop_list(spark, folder))
    return heavy_hitters(words, support=support, error=error)


def approx_word_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, approximate median, 90th and 99th percentile word length in code points."""
    words = corpus_words(corpus_lines(spark, folder), keep=["source"])
    q = F.percentile_approx(F.length("word"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return words.groupBy("source").agg(q.alias("q")).select(
        "source",
        F.col("q")[0].cast("int").alias("q50"),
        F.col("q")[1].cast("int").alias("q90"),
        F.col("q")[2].cast("int").alias("q99"),
    )
