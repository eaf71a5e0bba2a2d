"""Streaming sources: the corpus table read as a stream of new Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources.tables import table_path


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read `<folder>/<name>.parquet` as a stream; a folder picks up each new file once.

    The schema is taken from the table as it is now, because streams need it up front.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def corpus_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, folder, "corpus_lines", max_files_per_trigger)
