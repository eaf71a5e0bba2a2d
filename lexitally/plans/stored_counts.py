"""Jobs over stored `word<TAB>count` outputs: parse, validate, merge, re-rank and audit.

A stored line is valid when it holds exactly one tab and its count is optional spaces,
an optional sign and ASCII digits within 64 bits.  Timing messages, decimals and other
bad lines are skipped, or set aside with their reason by the validating jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.records import record_count, record_is_wellformed, record_status, record_word
from lexitally.functions.text import WORD_PATTERN
from lexitally.operators.counts import merge_count_tables, sum_counts, total_count
from lexitally.operators.ranking import top_k, top_k_per_group
from lexitally.operators.stopwords import drop_stopwords_folded
from lexitally.plans.run_log import RUN_WORD_COUNTS_SQL, run_word_counts
from lexitally.plans.words import word_counts
from lexitally.session import fresh_dir, reliable_checkpoint
from lexitally.sinks.text import write_count_lines
from lexitally.sources.tables import corpus_lines, count_records, job_runs, stop_list

RECORD_KEY = ("run_id", "part_file", "line_no")
SUCCEEDED = "succeeded"


def validated_records(records: DataFrame) -> DataFrame:
    """Every record line with its status ('ok', 'bad_count', 'malformed'), word and count."""
    return records.select(
        *RECORD_KEY,
        "value",
        record_status("value").alias("status"),
        record_word("value").alias("word"),
        record_count("value").alias("cnt"),
    )


def valid_records(records: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Parsed (run_id, part_file, line_no, word, cnt) of the valid lines only.

    Lines whose count is not an integer are always skipped.  A line without exactly one
    tab is skipped with `on_malformed="drop"` and fails the job with `"error"`.
    """
    if on_malformed not in ("drop", "error"):
        raise ValueError("on_malformed must be 'drop' or 'error'")
    cnt = record_count("value")
    if on_malformed == "error":
        cnt = F.when(
            ~record_is_wellformed("value"),
            F.raise_error(F.concat(F.lit("malformed count record: "), F.col("value"))).cast("long"),
        ).otherwise(cnt)
    return records.select(*RECORD_KEY, record_word("value").alias("word"), cnt.alias("cnt")).where(
        F.col("cnt").isNotNull()
    )


def run_is_trusted(runs: DataFrame) -> DataFrame:
    """run_ids whose run succeeded and finished: their outputs can be merged."""
    status = F.lower(F.trim(F.col("status")))
    return runs.where((status == SUCCEEDED) & F.col("finished_at").isNotNull()).select("run_id")


def trusted_records(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Records of trusted runs only; outputs of failed, unfinished or unlogged runs are left out."""
    return records.join(run_is_trusted(runs), "run_id", "left_semi")


def parse_count_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the valid stored lines: (run_id, part_file, line_no, word, cnt)."""
    return valid_records(count_records(spark, folder))


def count_record_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check every stored line; store ok records in a clean table and the rest in quarantine.

    Returns (run_id, part_file, line_no, status, word, cnt) read back from both tables.
    """
    checked = validated_records(count_records(spark, folder))
    out = out_dir or fresh_dir(spark, "count_record_validation")
    (
        checked.where(F.col("status") == "ok")
        .select(*RECORD_KEY, "word", "cnt")
        .write.mode("errorifexists")
        .parquet(f"{out}/clean")
    )
    (
        checked.where(F.col("status") != "ok")
        .select(*RECORD_KEY, "value", F.col("status").alias("reason"), "word")
        .write.mode("errorifexists")
        .parquet(f"{out}/quarantine")
    )
    clean = spark.read.parquet(f"{out}/clean").select(*RECORD_KEY, F.lit("ok").alias("status"), "word", "cnt")
    quarantined = spark.read.parquet(f"{out}/quarantine").select(
        *RECORD_KEY, F.col("reason").alias("status"), "word", F.lit(None).cast("long").alias("cnt")
    )
    return clean.unionByName(quarantined)


def merge_frequency_tables(spark: SparkSession, folder: str, trusted_only: bool = False) -> DataFrame:
    """Merge stored outputs by adding counts per exact word; `runs` = runs that contributed.

    A total beyond 64 bits is NULL.  With `trusted_only`, outputs of runs that did not succeed are left out.
    """
    records = count_records(spark, folder)
    if trusted_only:
        records = trusted_records(records, job_runs(spark, folder))
    return valid_records(records).groupBy("word").agg(
        total_count().alias("cnt"), F.count_distinct("run_id").alias("runs")
    )


def combined_corpus_and_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Add the counts of raw corpus words to the stored count records: one merged table."""
    corpus = word_counts(corpus_lines(spark, folder), stop_list(spark, folder))
    stored = valid_records(count_records(spark, folder)).select("word", "cnt")
    return merge_count_tables(corpus, stored)


def rerank_counts_per_run(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Per run, merge its part files and keep its top K non-stop words."""
    records = drop_stopwords_folded(valid_records(count_records(spark, folder)), stop_list(spark, folder))
    totals = sum_counts(records, by=["run_id"])
    return top_k_per_group(totals, ["run_id"], k).select("run_id", "rank", "word", "cnt")


def rerank_stored_counts(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """Second pass over stored outputs: set malformed lines aside, drop stop words, rank the top K.

    Malformed lines are stored with their run_id, part_file and line_no under
    `<out>/malformed`; the ranked list is written as `word<TAB>count` lines under
    `<out>/ranked` and returned as (rank, word, cnt).
    """
    checked = validated_records(count_records(spark, folder))
    out = out_dir or fresh_dir(spark, "rerank_stored_counts")
    checked.where(F.col("status") == "malformed").select(*RECORD_KEY, "value").write.parquet(f"{out}/malformed")
    valid = checked.where(F.col("status") == "ok").select("word", "cnt")
    totals = sum_counts(drop_stopwords_folded(valid, stop_list(spark, folder)))
    ranked = reliable_checkpoint(top_k(totals, k))
    write_count_lines(ranked, f"{out}/ranked", order=["rank"])
    return ranked.select("rank", "word", "cnt")


def orphan_count_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored outputs not to trust: runs missing from the log, not succeeded, or never finished."""
    per_run = count_records(spark, folder).groupBy("run_id").agg(
        F.count_distinct("part_file").alias("part_files"), F.count(F.lit(1)).alias("lines")
    )
    runs = job_runs(spark, folder).select("run_id", "status", "finished_at", F.lit(True).alias("_logged"))
    joined = per_run.join(runs, "run_id", "left")
    trusted = (
        F.col("_logged").isNotNull()
        & (F.lower(F.trim(F.col("status"))) == SUCCEEDED)
        & F.col("finished_at").isNotNull()
    )
    return joined.where(~trusted).select("run_id", "status", "part_files", "lines")


def audit_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's stored counts with a fresh count of its own inputs and settings."""
    stored = sum_counts(valid_records(count_records(spark, folder)), by=["run_id"]).withColumnRenamed(
        "cnt", "stored_cnt"
    )
    fresh = run_word_counts(spark, folder).withColumnRenamed("cnt", "true_cnt")
    joined = stored.join(fresh, ["run_id", "word"], "left")
    true_cnt = F.coalesce(F.col("true_cnt"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("stored_cnt") == true_cnt, F.lit("equal"))
        .when(F.col("stored_cnt") < true_cnt, F.lit("under"))
        .otherwise(F.lit("over"))
    )
    return joined.select("run_id", "word", "stored_cnt", true_cnt.alias("true_cnt"), status.alias("status"))


# Expected-result SQL (DuckDB dialect).  A valid count is checked by pattern first, because
# DuckDB's TRY_CAST also accepts decimals and exponents.
_FIELDS = "string_split(value, chr(9))"
_VALID = (
    f"len({_FIELDS}) = 2 AND regexp_full_match({_FIELDS}[2], ' *[+-]?[0-9]+ *') "
    f"AND TRY_CAST(trim({_FIELDS}[2]) AS BIGINT) IS NOT NULL"
)
_PARSED = f"""
    SELECT run_id, part_file, line_no, {_FIELDS}[1] AS word, TRY_CAST(trim({_FIELDS}[2]) AS BIGINT) AS cnt
    FROM count_records WHERE {_VALID}
"""
_CORE = "(SELECT word FROM stopword_lists WHERE list_name = 'core')"

PARSE_COUNT_RECORDS_SQL = _PARSED

COUNT_RECORD_VALIDATION_SQL = f"""
    SELECT run_id, part_file, line_no,
           CASE WHEN len({_FIELDS}) <> 2 THEN 'malformed' WHEN {_VALID} THEN 'ok' ELSE 'bad_count' END AS status,
           CASE WHEN len({_FIELDS}) = 2 THEN {_FIELDS}[1] END AS word,
           CASE WHEN {_VALID} THEN TRY_CAST(trim({_FIELDS}[2]) AS BIGINT) END AS cnt
    FROM count_records
"""

MERGE_FREQUENCY_TABLES_SQL = f"""
    SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, count(DISTINCT run_id) AS runs FROM ({_PARSED}) GROUP BY word
"""

COMBINED_CORPUS_AND_STORED_COUNTS_SQL = f"""
    WITH corpus AS (
        SELECT word, 1 AS cnt
        FROM (SELECT unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word FROM corpus_lines)
        WHERE word NOT IN {_CORE}),
    stored AS (SELECT word, cnt FROM ({_PARSED}))
    SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt
    FROM (SELECT * FROM corpus UNION ALL SELECT * FROM stored) GROUP BY word
"""

RERANK_COUNTS_PER_RUN_SQL = f"""
    WITH s AS (SELECT run_id, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({_PARSED})
               WHERE lower(word) NOT IN {_CORE} GROUP BY run_id, word),
    r AS (SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY cnt DESC, word) AS INTEGER) AS rank,
                 word, cnt FROM s)
    SELECT run_id, rank, word, cnt FROM r WHERE rank <= 100
"""

RERANK_STORED_COUNTS_SQL = f"""
    WITH s AS (SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({_PARSED})
               WHERE lower(word) NOT IN {_CORE} GROUP BY word)
    SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
    FROM s ORDER BY cnt DESC, word LIMIT 100
"""

ORPHAN_COUNT_OUTPUTS_SQL = """
    WITH per_run AS (SELECT run_id, count(DISTINCT part_file) AS part_files, count(*) AS lines
                     FROM count_records GROUP BY run_id)
    SELECT p.run_id, r.status, p.part_files, p.lines
    FROM per_run p LEFT JOIN job_runs r USING (run_id)
    WHERE r.run_id IS NULL OR lower(trim(r.status)) <> 'succeeded' OR r.finished_at IS NULL
"""


AUDIT_STORED_COUNTS_SQL = f"""
    WITH stored AS (SELECT run_id, word, CAST(sum(cnt) AS BIGINT) AS stored_cnt FROM ({_PARSED}) GROUP BY run_id, word),
    fresh AS ({RUN_WORD_COUNTS_SQL})
    SELECT s.run_id, s.word, s.stored_cnt, CAST(coalesce(f.cnt, 0) AS BIGINT) AS true_cnt,
           CASE WHEN s.stored_cnt = coalesce(f.cnt, 0) THEN 'equal'
                WHEN s.stored_cnt < coalesce(f.cnt, 0) THEN 'under' ELSE 'over' END AS status
    FROM stored s LEFT JOIN fresh f ON s.run_id = f.run_id AND s.word = f.word
"""
