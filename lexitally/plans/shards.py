"""The chunked job: cut the ordered corpus into ~512 MiB shards, count per shard, merge.

Shards are data, not Spark partitions: a row's shard is its byte offset in corpus order
divided by the shard size, where each row takes its UTF-8 bytes plus a newline.  Rows
are never split.  Shards come from `with_running_groups`: blocks of lines that lie
inside one shard take it from the small block table, and only the few blocks that
straddle a shard boundary order their rows, so counting per shard moves no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import WORD_PATTERN, text_file_bytes
from lexitally.operators.counts import count_words
from lexitally.operators.ordering import CORPUS_ORDER, count_with_first_file, top_k_first_seen, with_running_groups
from lexitally.operators.stopwords import cap_stopwords, drop_stopwords
from lexitally.operators.tokens import drop_lone_apostrophe, explode_words
from lexitally.session import fresh_dir
from lexitally.sinks.text import read_report, report_name, write_report
from lexitally.sources.tables import corpus_lines, stop_list

SHARD_BYTES = 512 * 1024 * 1024


def assign_shards(
    lines: DataFrame, shard_bytes: int = SHARD_BYTES, *, bytes_col: str | None = None, key: str | None = None
) -> DataFrame:
    """Add `shard` = (bytes of all earlier rows in corpus order) div `shard_bytes`.

    With `bytes_col`, each row's size is read from that column instead of `text`; with
    `key`, a bigint that sorts rows in corpus order is added too.
    """
    weight = F.col(bytes_col) if bytes_col else text_file_bytes("text")
    return with_running_groups(lines, weight, shard_bytes, out="shard", key=key)


def write_shards(lines: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write the corpus as Parquet parts, one folder per shard, rows in corpus order.

    The global sort range-partitions by (shard, corpus order), so each task writes a
    consecutive run of rows and part files follow corpus order within a shard folder.
    Copies of one line share the whole sort key; a per-row id breaks the tie, so that
    the range partitioner can spread a line delivered very many times over several tasks.
    """
    placed = assign_shards(lines.select(*CORPUS_ORDER, "text"), shard_bytes)
    (
        placed.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy("shard", *CORPUS_ORDER, "_tie")
        .select(*CORPUS_ORDER, "text", "shard")
        .write.mode("errorifexists")
        .partitionBy("shard")
        .parquet(path)
    )


def reshard_corpus(spark: SparkSession, folder: str, out_dir: str | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Cut the ordered corpus into shards of about `shard_bytes` and write one folder per shard.

    Returns (line_id, file_id, line_no, shard) read back from the written shards.
    """
    out = out_dir or fresh_dir(spark, "reshard_corpus")
    write_shards(corpus_lines(spark, folder), out, shard_bytes)
    return spark.read.parquet(out).select("line_id", "file_id", "line_no", F.col("shard").cast("long"))


def shard_summary(spark: SparkSession, folder: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per shard: rows, bytes, and the file and line number of its first and last row.

    Only sizes and keys are read; the first and last rows are found with `min_by`/`max_by`
    over a bigint corpus-order key, so the aggregate stays a hash aggregate.
    """
    lines = corpus_lines(spark, folder).select(*CORPUS_ORDER, text_file_bytes("text").alias("bytes"))
    placed = assign_shards(lines, shard_bytes, bytes_col="bytes", key="_key")
    return placed.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.min_by("file_id", "_key").alias("first_file_id"),
        F.min_by("line_no", "_key").alias("first_line_no"),
        F.max_by("file_id", "_key").alias("last_file_id"),
        F.max_by("line_no", "_key").alias("last_line_no"),
    )


def per_shard_word_counts(spark: SparkSession, folder: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The chunked job's intermediate: (shard, word, cnt) of lower-cased non-stop words."""
    placed = assign_shards(corpus_lines(spark, folder).select(*CORPUS_ORDER, "text"), shard_bytes)
    words = drop_stopwords(explode_words(placed, keep=["shard"]), stop_list(spark, folder))
    return count_words(words, by=["shard"]).select("shard", "word", "cnt")


def sharded_top_words(shards: DataFrame, stops: DataFrame, k: int = 100) -> DataFrame:
    """Count each shard with stop words capped at one, merge, and rank by count then first appearance.

    `shards` holds the corpus order columns, `text` and `shard` of every row.
    """
    words = drop_lone_apostrophe(explode_words(shards, keep=["shard", "file_id"]))
    capped = cap_stopwords(count_with_first_file(words, by=["shard"]), stops)
    merged = capped.groupBy("word").agg(F.sum("cnt").cast("long").alias("cnt"), F.min("first_file").alias("first_file"))
    return top_k_first_seen(merged, shards, k).select("rank", "word", "cnt")


def sharded_top_words_report(
    spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """The chunked job end to end: write shards, count each, merge, rank and write the report.

    Returns (rank, word, cnt) parsed back from the report file.
    """
    out = out_dir or fresh_dir(spark, "sharded_top_words_report")
    write_shards(corpus_lines(spark, folder), f"{out}/shards", shard_bytes)
    shards = spark.read.parquet(f"{out}/shards")
    ranked = sharded_top_words(shards, stop_list(spark, folder), k)
    path = write_report(ranked, out, report_name("corpus_lines", k))
    body = read_report(spark, path).where(F.col("line_no") > 0)
    fields = F.split("value", "\t\t", 2)
    return body.select(
        F.col("line_no").alias("rank"), F.get(fields, 1).alias("word"), F.get(fields, 0).cast("long").alias("cnt")
    )


# Expected-result SQL (DuckDB dialect).


def placed_sql(shard_bytes: int = SHARD_BYTES) -> str:
    """Rows of corpus_lines with their shard (DuckDB dialect)."""
    return f"""
    SELECT *, CAST(floor(coalesce(sum(coalesce(strlen(text), 0) + 1) OVER (
               ORDER BY file_id, line_no, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               / {shard_bytes}) AS BIGINT) AS shard
    FROM corpus_lines
    """


def reshard_corpus_sql(shard_bytes: int = SHARD_BYTES) -> str:
    return f"SELECT line_id, file_id, line_no, shard FROM ({placed_sql(shard_bytes)})"


def shard_summary_sql(shard_bytes: int = SHARD_BYTES) -> str:
    return f"""
    SELECT shard, count(*) AS lines, CAST(sum(coalesce(strlen(text), 0) + 1) AS BIGINT) AS bytes,
           arg_min(file_id, (file_id, line_no, line_id)) AS first_file_id,
           arg_min(line_no, (file_id, line_no, line_id)) AS first_line_no,
           arg_max(file_id, (file_id, line_no, line_id)) AS last_file_id,
           arg_max(line_no, (file_id, line_no, line_id)) AS last_line_no
    FROM ({placed_sql(shard_bytes)}) GROUP BY shard
    """


def per_shard_word_counts_sql(shard_bytes: int = SHARD_BYTES) -> str:
    return f"""
    SELECT shard, word, count(*) AS cnt
    FROM (SELECT shard, unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word
          FROM ({placed_sql(shard_bytes)}))
    WHERE word NOT IN (SELECT word FROM stopword_lists WHERE list_name = 'core')
    GROUP BY shard, word
    """


RESHARD_CORPUS_SQL = reshard_corpus_sql()
SHARD_SUMMARY_SQL = shard_summary_sql()
PER_SHARD_WORD_COUNTS_SQL = per_shard_word_counts_sql()
_PLACED = placed_sql()

SHARDED_TOP_WORDS_REPORT_SQL = f"""
    WITH w AS (
        SELECT shard, file_id, line_no, line_id, words[pos] AS word, pos
        FROM (SELECT shard, file_id, line_no, line_id, regexp_extract_all(lower(text), '{WORD_PATTERN}') AS words
              FROM ({_PLACED})),
             LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)),
    per_shard AS (
        SELECT shard, word,
               CASE WHEN word IN (SELECT word FROM stopword_lists WHERE list_name = 'core') THEN 1 ELSE count(*) END
                   AS cnt,
               min((file_id, line_no, line_id, pos)) AS seen
        FROM w WHERE word <> chr(39) GROUP BY shard, word),
    merged AS (SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, min(seen) AS seen FROM per_shard GROUP BY word)
    SELECT CAST(row_number() OVER (ORDER BY cnt DESC, seen) AS INTEGER) AS rank, word, cnt
    FROM merged ORDER BY cnt DESC, seen LIMIT 100
"""
