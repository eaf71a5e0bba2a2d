"""Structured Streaming word counts over the corpus as it arrives.

Every stream drops redelivered lines (same line_id) and keeps running counts in state.  Each micro-batch writes the rows
it updated to `<out>/batch_id=<n>` with overwrite, so a batch replayed after a restart
replaces its own output and nothing is counted twice.  The current table is the latest
value per key across batches.

Running counts take every line, however late, so they remember all line ids; the state
store keeps them on disk.  Windowed streams release the state of old windows by a watermark on
publication time.  Its delay (`lateness`) must be longer than any line is behind the newest
one: 32 days keep every line of a corpus that spans up to 31.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from lexitally.functions.text import WORD_PATTERN, word_count
from lexitally.operators.ranking import top_k_per_group
from lexitally.operators.stopwords import drop_stopwords
from lexitally.operators.tokens import explode_words
from lexitally.session import fresh_dir, stored_table
from lexitally.sources.streams import corpus_stream
from lexitally.sources.tables import stop_list

LATENESS = "32 days"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line_id once, whenever it arrives; its id stays remembered."""
    return lines.dropDuplicates(["line_id"])


def distinct_timed_lines(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Lines with a publication time, each line_id once; all state is bounded by the watermark.

    Redelivered lines are exact copies, so (line_id, published_at) identifies a line as well
    as line_id does, and Spark releases its state once the watermark passes the time.
    """
    timed = lines.where(F.col("published_at").isNotNull())
    return timed.withWatermark("published_at", lateness).dropDuplicates(["line_id", "published_at"])


def start_update_stream(
    stream: DataFrame, out_dir: str, *, checkpoint: str | None = None, processing_time: str | None = None
) -> StreamingQuery:
    """Start a streaming aggregate that logs each micro-batch's updated rows to `out_dir`.

    With `processing_time` (such as "1 minute") the query keeps running and picks up new
    files as they land; without it, it stops once the input available now is consumed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_update_stream(stream: DataFrame, out_dir: str, *, checkpoint: str | None = None) -> None:
    """Run a streaming aggregate until the available input is consumed."""
    start_update_stream(stream, out_dir, checkpoint=checkpoint).awaitTermination()


def _log_since(spark: SparkSession, out_dir: str, snapshot: str | None) -> DataFrame:
    log = spark.read.parquet(out_dir)
    if not snapshot:
        return log
    upto = int(snapshot.rstrip("/").rsplit("=", 1)[1])
    base = spark.read.parquet(snapshot).withColumn("batch_id", F.lit(upto))
    # batch_id is a partition column, so only the folders of newer batches are read.
    return base.unionByName(log.where(F.col("batch_id") > upto))


def latest_values(
    spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str], snapshot: str | None = None
) -> DataFrame:
    """The current table: for each key, its values from the latest batch that updated it.

    With `snapshot` (from `compact_update_log`), only batches after it are read.  A batch holds each
    key once, so where only one has rows, as after a first run, these are the table and don't move.
    """
    log = _log_since(spark, out_dir, snapshot)
    some = log.select("batch_id").first()
    if some is None or log.where(F.col("batch_id") != some["batch_id"]).isEmpty():
        return log.select(*keys, *values)
    return log.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


def compact_update_log(
    spark: SparkSession,
    out_dir: str,
    keys: Sequence[str],
    values: Sequence[str],
    snapshot_root: str,
    previous: str | None = None,
) -> str:
    """Write the current table as a snapshot `<snapshot_root>/upto=<batch>` and return its path.

    The log itself is left as it is; later reads combine the snapshot with newer batches.
    Starting from the `previous` snapshot, each compaction reads only what came after it.
    """
    log = _log_since(spark, out_dir, previous)
    upto = log.agg(F.max("batch_id")).first()[0]
    path = f"{snapshot_root.rstrip('/')}/upto={upto}"
    current = log.where(F.col("batch_id") <= upto).groupBy(*keys).agg(
        *[F.max_by(v, "batch_id").alias(v) for v in values]
    )
    current.write.mode("errorifexists").parquet(path)
    return path


def _words(spark: SparkSession, folder: str, lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    return drop_stopwords(explode_words(lines, keep=keep), stop_list(spark, folder))


def running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming aggregate: lower-cased non-stop word counts, each line_id counted once."""
    lines = distinct_lines(corpus_stream(spark, folder))
    return _words(spark, folder, lines, []).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def start_word_count_stream(spark: SparkSession, folder: str, out_dir: str, processing_time: str = "1 minute"):
    """Keep word counts running as corpus files arrive; returns the StreamingQuery.

    The current table is `latest_values(spark, f"{out_dir}/log", ["word"], ["cnt"])`.
    """
    return start_update_stream(running_word_counts(spark, folder), f"{out_dir}/log", processing_time=processing_time)


def streaming_word_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Running lower-cased non-stop word counts, each line_id counted once."""
    out = out_dir or fresh_dir(spark, "streaming_word_counts")
    run_update_stream(running_word_counts(spark, folder), f"{out}/log")
    return latest_values(spark, f"{out}/log", ["word"], ["cnt"])


def _windowed_counts(spark: SparkSession, folder: str, out: str, duration: str) -> DataFrame:
    lines = distinct_timed_lines(corpus_stream(spark, folder))
    words = _words(spark, folder, lines, ["published_at"])
    counts = words.groupBy(F.window("published_at", duration).alias("window"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    counts = counts.select(F.col("window.start").alias("window_start"), "word", "cnt")
    run_update_stream(counts, f"{out}/log")
    return latest_values(spark, f"{out}/log", ["window_start", "word"], ["cnt"])


def windowed_word_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Word counts per one-hour window of publication time; no line is dropped as late."""
    out = out_dir or fresh_dir(spark, "windowed_word_counts")
    return _windowed_counts(spark, folder, out, "1 hour")


def streaming_top_words_per_day(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The daily top 10 lower-cased non-stop words by UTC publication day."""
    out = out_dir or fresh_dir(spark, "streaming_top_words_per_day")
    counts = _windowed_counts(spark, folder, out, "1 day")
    ranked = top_k_per_group(counts, ["window_start"], k)
    return ranked.select(F.col("window_start").alias("day_start"), "rank", "word", "cnt")


def top_words_of_sliding_days(quarters: DataFrame, k: int) -> DataFrame:
    """Top K words of every 24 hours that overlap the six-hour `quarters` (window_start, word, cnt).

    The K best words of a quarter also count in each day around it, so no word ranks in such a day
    with less than the K-th of them has.  A word that ranks has a fourth of its count or more in its
    best quarter; those too rare for that in every quarter are left out before days are added up.
    """
    last = top_k_per_group(quarters, ["window_start"], k).where(F.col("rank") == k)
    last = stored_table(last.select("window_start", F.col("cnt").alias("least")), "quarter-ranks")
    frequent = F.col("cnt") * 4 >= F.coalesce("least", F.lit(0))
    able = stored_table(quarters.join(last, "window_start", "left").where(frequent).select("word").distinct(), "able-words")
    days = F.explode(F.array(*[F.expr(f"window_start - INTERVAL {hours} HOURS") for hours in (0, 6, 12, 18)]))
    spread = quarters.join(able, "word", "left_semi").select(days.alias("window_start"), "word", "cnt")
    return top_k_per_group(spread.groupBy("window_start", "word").agg(F.sum("cnt").alias("cnt")), ["window_start"], k)


def trending_words_sliding(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Top 10 words over 24-hour windows of publication time that advance every 6 hours.

    The stream counts each word once, in its six hours; the windows are added up from those counts.
    """
    out = out_dir or fresh_dir(spark, "trending_words_sliding")
    quarters = stored_table(_windowed_counts(spark, folder, f"{out}/quarters", "6 hours"), "quarter-counts")
    return top_words_of_sliding_days(quarters, k).select("window_start", "rank", "word", "cnt")


def streaming_source_volume(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ingest monitor: distinct lines and words received per source and hour of publication."""
    out = out_dir or fresh_dir(spark, "streaming_source_volume")
    lines = distinct_timed_lines(corpus_stream(spark, folder))
    volume = lines.groupBy("source", F.window("published_at", "1 hour").alias("window")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(word_count("text")).cast("long").alias("words")
    )
    volume = volume.select("source", F.col("window.start").alias("window_start"), "lines", "words")
    run_update_stream(volume, f"{out}/log")
    return latest_values(spark, f"{out}/log", ["source", "window_start"], ["lines", "words"])


# Expected-result SQL (DuckDB dialect).  Streams count each line_id once.
_DISTINCT = "SELECT * FROM corpus_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1"
_CORE = "(SELECT word FROM stopword_lists WHERE list_name = 'core')"

STREAMING_WORD_COUNTS_SQL = f"""
    SELECT word, count(*) AS cnt
    FROM (SELECT unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word FROM ({_DISTINCT}))
    WHERE word NOT IN {_CORE} GROUP BY word
"""

def _bucket(seconds: int) -> str:
    # Naive UTC timestamps, whatever DuckDB's time zone setting is.
    return f"timezone('UTC', to_timestamp((epoch_us(published_at) // {seconds * 1_000_000}) * {seconds}))"


WINDOWED_WORD_COUNTS_SQL = f"""
    SELECT {_bucket(3600)} AS window_start, word, count(*) AS cnt
    FROM (SELECT published_at, unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word
          FROM ({_DISTINCT}) WHERE published_at IS NOT NULL)
    WHERE word NOT IN {_CORE} GROUP BY 1, 2
"""

STREAMING_SOURCE_VOLUME_SQL = f"""
    SELECT source, {_bucket(3600)} AS window_start, count(*) AS lines,
           CAST(sum(coalesce(len(regexp_extract_all(text, '{WORD_PATTERN}')), 0)) AS BIGINT) AS words
    FROM ({_DISTINCT}) WHERE published_at IS NOT NULL GROUP BY 1, 2
"""

_TIMED_WORDS = f"""
    SELECT published_at, unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word
    FROM ({_DISTINCT}) WHERE published_at IS NOT NULL
"""

STREAMING_TOP_WORDS_PER_DAY_SQL = f"""
    WITH c AS (SELECT {_bucket(86400)} AS day_start, word, count(*) AS cnt
               FROM ({_TIMED_WORDS}) WHERE word NOT IN {_CORE} GROUP BY 1, 2),
    r AS (SELECT day_start, CAST(row_number() OVER (PARTITION BY day_start ORDER BY cnt DESC, word) AS INTEGER) AS rank,
                 word, cnt FROM c)
    SELECT day_start, rank, word, cnt FROM r WHERE rank <= 10
"""

TRENDING_WORDS_SLIDING_SQL = f"""
    WITH w AS (SELECT (epoch_us(published_at) // 21600000000) * 21600 AS s, word
               FROM ({_TIMED_WORDS}) WHERE word NOT IN {_CORE}),
    c AS (SELECT timezone('UTC', to_timestamp(s - b * 21600)) AS window_start, word, count(*) AS cnt
          FROM w, (SELECT unnest([0, 1, 2, 3]) AS b) GROUP BY 1, 2),
    r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS INTEGER)
                 AS rank, word, cnt FROM c)
    SELECT window_start, rank, word, cnt FROM r WHERE rank <= 10
"""
