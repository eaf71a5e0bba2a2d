"""Readers for the word-frequency service's stored tables.

Each table lives as Parquet at `<folder>/<name>.parquet` (a file or a folder of files).
Readers return lazy DataFrames so that Catalyst can prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("corpus_lines", "corpus_files", "stopword_lists", "job_runs", "count_records")
DEFAULT_STOP_LIST = "core"

# Inputs up to this size on disk are spread over all cores after the scan: a small table
# stored as one Parquet row group would otherwise be read and tokenized by one task.
# Larger inputs already split into many tasks and are never shuffled before tokenizing.
SMALL_INPUT_BYTES = 256 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def path_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a file or folder, from the file system's metadata."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def spread_small_input(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Spread a small input over all cores; larger inputs keep their scan splits."""
    cores = spark.sparkContext.defaultParallelism
    if cores > 1 and path_bytes(spark, path) <= SMALL_INPUT_BYTES:
        return df.repartition(cores)
    return df


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered corpus line: line_id, file_id, line_no, source, published_at, text."""
    path = table_path(folder, "corpus_lines")
    return spread_small_input(spark, spark.read.parquet(path), path)


def text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any stored table with a `text` column (documents, conversations, ...) read as a corpus."""
    path = table_path(folder, name)
    return spread_small_input(spark, spark.read.parquet(path), path)


def corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_files")


def stopword_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stopword_lists")


def job_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_runs")


def count_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_records")


def stop_list(spark: SparkSession, folder: str, list_name: str = DEFAULT_STOP_LIST) -> DataFrame:
    """The entries of one stored stop-word list as a one-column `word` table, kept exactly."""
    return (
        stopword_lists(spark, folder)
        .where(F.col("list_name") == list_name)
        .select("word")
    )
