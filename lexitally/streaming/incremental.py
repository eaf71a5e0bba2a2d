"""A persistent word-count table kept up to date as corpus files arrive.

The table is a folder of versions.  Each run counts the files that no version has, adds the
counts to the latest version and writes the sum as the next one, in a fixed number of buckets by
word, together with the list of all files counted so far.  A version exists once its commit
record does, a file that is created in one step after everything else is written; so counts and
list appear together or not at all.  What a stopped run leaves behind is never read, and neither
are versions before the latest one, which can be removed at any time.

One run at a time may update a table.  If two do, the second commit fails, because its record
already exists, and that run's counts are left out as a whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.counts import count_words, merge_count_tables
from lexitally.plans.experiments import WORD_FREQUENCY_TABLE_SQL
from lexitally.plans.words import corpus_words
from lexitally.session import fresh_dir, stored_table
from lexitally.sources.tables import corpus_files, corpus_lines, stop_list

BUCKETS = 64
COUNTS, FILES = "word string, cnt bigint", "file_id bigint"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def commit_records(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """(number, folder) of each version, oldest first; no folder if its record was cut off."""
    files, commits = _file_system(spark, f"{table_dir}/commits")
    if not files.exists(commits):
        return []
    found = []
    for status in files.listStatus(commits):
        stream = files.open(status.getPath())
        try:
            folder, end, _ = bytes(stream.readAllBytes()).decode().partition("\n")
        finally:
            stream.close()
        found.append((int(status.getPath().getName()), folder if end else ""))
    return sorted(found)


def _commit(spark: SparkSession, table_dir: str, number: int, folder: str) -> None:
    """Create the version's record; it fails if another run has created it."""
    files, record = _file_system(spark, f"{table_dir}/commits/{number}")
    stream = files.create(record, False)
    try:
        stream.write(bytearray(f"{folder}\n".encode()))
    finally:
        stream.close()


def _latest(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """The counts and the counted files of the latest version."""
    folders = [folder for _, folder in commit_records(spark, table_dir) if folder]
    if not folders:
        return spark.createDataFrame([], COUNTS), spark.createDataFrame([], FILES)
    version = f"{table_dir}/{folders[-1]}"
    return spark.read.schema(COUNTS).parquet(f"{version}/counts"), spark.read.schema(FILES).parquet(f"{version}/files")


def pending_files(spark: SparkSession, folder: str, table_dir: str) -> DataFrame:
    """(file_id, registered_at) of files not counted yet; lines of unregistered files count too."""
    registered = corpus_files(spark, folder).groupBy("file_id").agg(F.min("registered_at").alias("registered_at"))
    found = corpus_lines(spark, folder).select("file_id").distinct().join(registered, "file_id", "full")
    return found.join(_latest(spark, table_dir)[1], "file_id", "left_anti")


def prepare_version(spark: SparkSession, folder: str, table_dir: str, files: DataFrame) -> tuple[int, str]:
    """Write the next version, which counts `files` too; it takes effect when it is committed."""
    number = 1 + max((number for number, _ in commit_records(spark, table_dir)), default=0)
    counts, counted = _latest(spark, table_dir)
    version = f"version-{number}-{uuid.uuid4().hex[:12]}"
    lines = corpus_lines(spark, folder).join(files.select("file_id"), "file_id", "left_semi")
    new = count_words(corpus_words(lines, stop_list(spark, folder)))
    merged = merge_count_tables(counts, new)
    merged.repartition(BUCKETS, "word").write.parquet(f"{table_dir}/{version}/counts")
    counted.unionByName(files.select("file_id")).write.parquet(f"{table_dir}/{version}/files")
    return number, version


def update_word_count_table(
    spark: SparkSession, folder: str, table_dir: str, *, files_per_commit: int | None = None, max_commits: int | None = None
) -> int:
    """Count pending files into the table and return how many were counted.

    By default one commit counts all of them.  `files_per_commit` takes that many at a time, in
    order of registration, and `max_commits` stops early, as a run with a time budget would.
    """
    done = commits = 0
    while max_commits is None or commits < max_commits:
        files = pending_files(spark, folder, table_dir)
        if files_per_commit:
            files = files.orderBy(F.col("registered_at").asc_nulls_last(), "file_id").limit(files_per_commit)
        files = stored_table(files, "pending-files")
        if not (size := files.count()):
            break
        _commit(spark, table_dir, *prepare_version(spark, folder, table_dir, files))
        done, commits = done + size, commits + 1
    return done


def read_word_count_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest committed table: (word, cnt)."""
    return _latest(spark, table_dir)[0]


def incremental_word_counts(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Bring the persistent word-count table up to date and return it."""
    table = table_dir or fresh_dir(spark, "incremental_word_counts")
    update_word_count_table(spark, folder, table)
    return read_word_count_table(spark, table)


# Expected-result SQL (DuckDB dialect): after all files, the table equals one batch count.
INCREMENTAL_WORD_COUNTS_SQL = WORD_FREQUENCY_TABLE_SQL
