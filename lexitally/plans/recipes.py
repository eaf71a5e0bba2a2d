"""Timing the counting recipes: both experiments under each recipe, as the timing charts show.

Recipes are the ways the counting job has been run:

- plain: exact counts, then the top K;
- combiner: each file keeps only its own top 10 before the final sum (lower bounds);
- partitioner: exact counts written in 8 buckets, one folder per bucket;
- compression: exact counts written as Snappy-compressed text.

Each (experiment, recipe) runs once over the whole corpus; the result is one row per run
with its wall-clock seconds and throughput.  Timings vary from run to run.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.ranking import top_k, top_k_per_group
from lexitally.operators.counts import sum_counts
from lexitally.plans.words import top_words, word_counts
from lexitally.session import fresh_dir
from lexitally.sinks.text import write_bucketed_counts, write_count_lines
from lexitally.sources.tables import corpus_lines, stop_list

EXPERIMENTS = {
    "all_words": {},
    "long_words": {"lowercase": False, "longer": 6},
}
RECIPES = ("plain", "combiner", "partitioner", "compression")
K = 100


def _run_recipe(spark: SparkSession, folder: str, recipe: str, options: dict, out: str) -> None:
    lines, stops = corpus_lines(spark, folder), stop_list(spark, folder)
    if recipe == "plain":
        top_words(lines, stops, K, **options).collect()
    elif recipe == "combiner":
        per_file = word_counts(lines, stops, by=["file_id"], **options)
        top_k(sum_counts(top_k_per_group(per_file, ["file_id"], 10)), K).collect()
    elif recipe == "partitioner":
        write_bucketed_counts(word_counts(lines, stops, **options), out, 8)
    elif recipe == "compression":
        write_count_lines(word_counts(lines, stops, **options), out, compression="snappy")
    else:
        raise ValueError(f"unknown recipe {recipe!r}")


def recipe_benchmark(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run every (experiment, recipe) over the whole corpus and report seconds and MB/s."""
    out = out_dir or fresh_dir(spark, "recipe_benchmark")
    corpus_bytes = corpus_lines(spark, folder).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).first()[0] or 0
    results = []
    for experiment, options in EXPERIMENTS.items():
        for recipe in RECIPES:
            start = time.perf_counter()
            _run_recipe(spark, folder, recipe, options, f"{out}/{experiment}/{recipe}")
            seconds = time.perf_counter() - start
            results.append((experiment, recipe, int(corpus_bytes), seconds, corpus_bytes / 1e6 / seconds))
    return spark.createDataFrame(
        results, "experiment string, recipe string, corpus_bytes bigint, seconds double, mb_per_s double"
    )
