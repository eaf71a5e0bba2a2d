"""Jobs driven by the run log: execute logged runs, check their configuration, time them.

Each logged run names its input files, case rule, length rule, stop list and K.  All
runs execute as one Spark job: each file is tokenized once per case rule, counted per
file, and the small per-run file table is joined to those counts, so a file read by many
runs is not re-tokenized for each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lexitally.functions.text import WORD_PATTERN, text_file_bytes
from lexitally.operators.counts import count_words
from lexitally.operators.ranking import top_k_per_group
from lexitally.operators.stopwords import drop_stopwords
from lexitally.operators.tokens import explode_words
from lexitally.session import fresh_dir, reliable_checkpoint
from lexitally.sources.tables import DEFAULT_STOP_LIST, corpus_files, corpus_lines, job_runs, stopword_lists

DEFAULT_K = 10
KNOWN_STATUSES = ("succeeded", "failed", "killed", "running")


def run_settings(runs: DataFrame) -> DataFrame:
    """Each run's effective settings, with the defaults for NULLs filled in."""
    return runs.select(
        "run_id",
        "input_files",
        F.coalesce("lowercase", F.lit(True)).alias("lowercase"),
        F.coalesce("min_length", F.lit(0)).alias("min_length"),
        F.coalesce("stop_list", F.lit(DEFAULT_STOP_LIST)).alias("stop_list"),
        F.coalesce("k", F.lit(DEFAULT_K)).alias("k"),
    )


def run_word_counts(spark: SparkSession, folder: str, run_ids: Sequence[int] | None = None) -> DataFrame:
    """(run_id, word, cnt) under each run's own settings, before any top-K cut.

    A file listed twice in a run counts twice; repeated corpus rows count each time.
    """
    runs = job_runs(spark, folder)
    if run_ids is not None:
        runs = runs.where(F.col("run_id").isin(list(run_ids)))
    settings = run_settings(runs)
    listings = (
        settings.select("run_id", F.explode("input_files").alias("file_id"), "lowercase", "min_length", "stop_list")
        .groupBy("run_id", "file_id", "lowercase", "min_length", "stop_list")
        .agg(F.count(F.lit(1)).alias("listed"))
    )
    needed = listings.select("file_id", "lowercase").distinct()
    lines = corpus_lines(spark, folder).select("file_id", "text").join(needed, "file_id")
    per_file = count_words(
        explode_words(lines, keep=["file_id", "lowercase"], lowercase=F.col("lowercase")),
        by=["file_id", "lowercase"],
    )
    per_run = per_file.join(listings, ["file_id", "lowercase"]).where(F.length("word") > F.col("min_length"))
    stops = stopword_lists(spark, folder).select(F.col("list_name").alias("stop_list"), "word")
    kept = drop_stopwords(per_run, stops, keys=["stop_list"])
    return kept.groupBy("run_id", "word").agg(F.sum(F.col("cnt") * F.col("listed")).cast("long").alias("cnt"))


def ranked_runs(spark: SparkSession, folder: str, run_ids: Sequence[int] | None = None) -> DataFrame:
    """(run_id, rank, word, cnt): each run's top K under its own settings (K <= 0 gives none)."""
    runs = job_runs(spark, folder)
    if run_ids is not None:
        runs = runs.where(F.col("run_id").isin(list(run_ids)))
    ks = run_settings(runs).select("run_id", "k")
    k_max = ks.agg(F.max("k")).first()[0]
    empty = spark.createDataFrame([], "run_id bigint, rank int, word string, cnt bigint")
    if k_max is None or k_max <= 0:
        return empty
    counts = run_word_counts(spark, folder, run_ids).join(ks, "run_id")
    return top_k_per_group(counts, ["run_id"], int(k_max), k_col="k").select("run_id", "rank", "word", "cnt")


def run_configured_jobs(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    run_ids: Sequence[int] | None = None,
    valid_only: bool = False,
) -> DataFrame:
    """Execute logged runs (all, or `run_ids`) and write each run's list under `run_id=<id>`.

    With `valid_only`, runs that `run_config_checks` flags are left out.  Returns the lists of
    the executed runs only.

    Lists are `word<TAB>count` lines in rank order.  Writing uses dynamic partition
    overwrite, so rerunning a run into the same folder replaces only that run's list.
    """
    runs = job_runs(spark, folder).select("run_id").distinct()
    if run_ids is not None:
        runs = runs.where(F.col("run_id").isin(list(run_ids)))
    if valid_only:
        runs = runs.join(run_config_checks(spark, folder), "run_id", "left_anti")
    ranked = reliable_checkpoint(ranked_runs(spark, folder, run_ids).join(runs, "run_id", "left_semi"))
    out = out_dir or fresh_dir(spark, "run_configured_jobs")
    # A run without rows stores an empty line, which replaces the list of an earlier run.
    lines = runs.join(ranked, "run_id", "left").repartition("run_id").sortWithinPartitions("run_id", "rank")
    (
        lines.select("run_id", F.coalesce(F.concat("word", F.lit("\t"), F.col("cnt").cast("string")), F.lit("")).alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .text(out)
    )
    return ranked


def run_config_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag runs the entry point should not execute: (run_id, sorted problem names)."""
    runs = job_runs(spark, folder)
    list_names = stopword_lists(spark, folder).select(F.col("list_name").alias("stop_list")).distinct()
    known_files = corpus_files(spark, folder).select("file_id").distinct().withColumn("_known", F.lit(True))
    missing = (
        runs.select("run_id", F.explode("input_files").alias("file_id"))
        .join(known_files, "file_id", "left")
        .groupBy("run_id")
        .agg(F.max(F.col("_known").isNull()).alias("missing_input"))
    )
    checked = (
        runs.join(missing, "run_id", "left")
        .join(list_names.withColumn("_listed", F.lit(True)), "stop_list", "left")
    )
    status = F.lower(F.trim(F.col("status")))
    problems = F.array(
        F.when(F.col("k").isNotNull() & (F.col("k") <= 0), F.lit("k_not_positive")),
        F.when(F.col("stop_list").isNotNull() & F.col("_listed").isNull(), F.lit("unknown_stop_list")),
        F.when(F.size("input_files") == 0, F.lit("no_input")),
        F.when(F.coalesce(F.col("missing_input"), F.lit(False)), F.lit("missing_input")),
        F.when(F.size("input_files") != F.size(F.array_distinct("input_files")), F.lit("repeated_input")),
        F.when(F.col("finished_at") < F.col("started_at"), F.lit("bad_times")),
        F.when(~status.isin(*KNOWN_STATUSES), F.lit("unknown_status")),
    )
    flagged = checked.select("run_id", F.array_sort(F.array_distinct(F.array_compact(problems))).alias("problems"))
    return flagged.where(F.size("problems") > 0)


def runnable_runs(spark: SparkSession, folder: str) -> list[int]:
    """run_ids of the log that pass the configuration checks (the entry point's work list)."""
    flagged = run_config_checks(spark, folder).select("run_id")
    return [r.run_id for r in job_runs(spark, folder).join(flagged, "run_id", "left_anti").select("run_id").collect()]


def _finished_runs(runs: DataFrame) -> DataFrame:
    status = F.lower(F.trim(F.col("status")))
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return runs.where((status == "succeeded") & F.col("finished_at").isNotNull()).withColumn("seconds", seconds)


def run_timing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment and recipe: succeeded runs and their mean, fastest and slowest seconds."""
    return (
        _finished_runs(job_runs(spark, folder))
        .groupBy("experiment", "recipe")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("seconds").alias("mean_seconds"),
            F.min("seconds").alias("min_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def _throughput(spark: SparkSession, folder: str) -> DataFrame:
    runs = _finished_runs(job_runs(spark, folder))
    file_sizes = corpus_lines(spark, folder).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(text_file_bytes("text")).alias("bytes")
    )
    listed = runs.select("run_id", F.explode_outer("input_files").alias("file_id"))
    inputs = listed.join(file_sizes, "file_id", "left").groupBy("run_id").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("input_lines"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("input_bytes"),
    )
    joined = runs.select("run_id", "experiment", "recipe", "seconds").join(inputs, "run_id")
    return joined.withColumn(
        "mb_per_s",
        F.when(F.col("seconds") > 0, F.col("input_bytes") / F.lit(1_000_000.0) / F.col("seconds")),
    )


def run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per finished run: lines and bytes read, run time and megabytes per second."""
    return _throughput(spark, folder).select("run_id", "input_lines", "input_bytes", "seconds", "mb_per_s")


def fastest_recipe_per_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment, the recipe with the best mean throughput (ties by recipe name)."""
    means = (
        _throughput(spark, folder)
        .where(F.col("mb_per_s").isNotNull())
        .groupBy("experiment", "recipe")
        .agg(F.avg("mb_per_s").alias("mean_mb_per_s"), F.count(F.lit(1)).alias("runs"))
    )
    best = Window.partitionBy("experiment").orderBy(F.desc("mean_mb_per_s"), F.asc("recipe"))
    return (
        means.withColumn("_rn", F.row_number().over(best))
        .where(F.col("_rn") == 1)
        .select("experiment", "recipe", "mean_mb_per_s", "runs")
    )


# Expected-result SQL (DuckDB dialect).
_SECONDS = "(epoch_us(finished_at) - epoch_us(started_at)) / 1e6"
_FINISHED = "lower(trim(status)) = 'succeeded' AND finished_at IS NOT NULL"

RUN_TIMING_SUMMARY_SQL = f"""
    SELECT experiment, recipe, count(*) AS runs, avg({_SECONDS}) AS mean_seconds,
           min({_SECONDS}) AS min_seconds, max({_SECONDS}) AS max_seconds
    FROM job_runs WHERE {_FINISHED} GROUP BY experiment, recipe
"""

_THROUGHPUT = f"""
    WITH sizes AS (SELECT file_id, count(*) AS lines, sum(coalesce(strlen(text), 0) + 1) AS bytes
                   FROM corpus_lines GROUP BY file_id),
    runs AS (SELECT run_id, experiment, recipe, input_files, {_SECONDS} AS seconds FROM job_runs WHERE {_FINISHED}),
    listed AS (SELECT run_id, unnest(input_files) AS file_id FROM runs),
    inputs AS (SELECT l.run_id, coalesce(sum(s.lines), 0) AS input_lines, coalesce(sum(s.bytes), 0) AS input_bytes
               FROM listed l LEFT JOIN sizes s USING (file_id) GROUP BY l.run_id)
    SELECT r.run_id, r.experiment, r.recipe, CAST(coalesce(i.input_lines, 0) AS BIGINT) AS input_lines,
           CAST(coalesce(i.input_bytes, 0) AS BIGINT) AS input_bytes, r.seconds,
           CASE WHEN r.seconds > 0 THEN coalesce(i.input_bytes, 0) / 1e6 / r.seconds END AS mb_per_s
    FROM runs r LEFT JOIN inputs i USING (run_id)
"""

RUN_THROUGHPUT_SQL = f"SELECT run_id, input_lines, input_bytes, seconds, mb_per_s FROM ({_THROUGHPUT})"

FASTEST_RECIPE_PER_EXPERIMENT_SQL = f"""
    WITH m AS (SELECT experiment, recipe, avg(mb_per_s) AS mean_mb_per_s, count(*) AS runs
               FROM ({_THROUGHPUT}) WHERE mb_per_s IS NOT NULL GROUP BY experiment, recipe)
    SELECT experiment, recipe, mean_mb_per_s, runs FROM m
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY mean_mb_per_s DESC, recipe) = 1
"""

_RUN_WORDS_SQL = f"""
    WITH runs AS (SELECT run_id, coalesce(lowercase, true) AS lc, coalesce(min_length, 0) AS ml,
                         coalesce(stop_list, 'core') AS sl, coalesce(k, 10) AS k, input_files FROM job_runs),
    listed AS (SELECT run_id, lc, ml, sl, k, unnest(input_files) AS file_id FROM runs),
    words AS (SELECT l.run_id, l.sl, l.ml, l.k,
                     unnest(regexp_extract_all(CASE WHEN l.lc THEN lower(c.text) ELSE c.text END, '{WORD_PATTERN}'))
                         AS word
              FROM listed l JOIN corpus_lines c USING (file_id)),
    kept AS (SELECT run_id, k, word FROM words w WHERE length(word) > ml
             AND NOT EXISTS (SELECT 1 FROM stopword_lists s WHERE s.list_name = w.sl AND s.word = w.word))
    SELECT run_id, k, word, count(*) AS cnt FROM kept GROUP BY run_id, k, word
"""

RUN_CONFIGURED_JOBS_SQL = f"""
    WITH r AS (SELECT run_id, k, CAST(row_number() OVER (PARTITION BY run_id ORDER BY cnt DESC, word) AS INTEGER)
                   AS rank, word, cnt FROM ({_RUN_WORDS_SQL}))
    SELECT run_id, rank, word, cnt FROM r WHERE rank <= k
"""

RUN_WORD_COUNTS_SQL = f"SELECT run_id, word, cnt FROM ({_RUN_WORDS_SQL})"

RUN_CONFIG_CHECKS_SQL = """
    WITH missing AS (SELECT DISTINCT run_id FROM (SELECT run_id, unnest(input_files) AS f FROM job_runs)
                     WHERE f IS NULL OR f NOT IN (SELECT file_id FROM corpus_files)),
    p AS (SELECT run_id, list_sort(list_distinct(list_filter([
            CASE WHEN k IS NOT NULL AND k <= 0 THEN 'k_not_positive' END,
            CASE WHEN stop_list IS NOT NULL AND stop_list NOT IN (SELECT list_name FROM stopword_lists)
                 THEN 'unknown_stop_list' END,
            CASE WHEN len(input_files) = 0 THEN 'no_input' END,
            CASE WHEN run_id IN (SELECT run_id FROM missing) THEN 'missing_input' END,
            CASE WHEN len(input_files) <> len(list_distinct(input_files)) THEN 'repeated_input' END,
            CASE WHEN finished_at < started_at THEN 'bad_times' END,
            CASE WHEN lower(trim(status)) NOT IN ('succeeded', 'failed', 'killed', 'running') THEN 'unknown_status' END
          ], lambda x: x IS NOT NULL))) AS problems FROM job_runs)
    SELECT run_id, problems FROM p WHERE len(problems) > 0
"""
