"""The corpus before counting: one copy of each line, and one upload of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.session import fresh_dir, stored_table
from lexitally.sources.tables import corpus_files, corpus_lines, table_path

LINE_COLUMNS = ("line_id", "file_id", "line_no", "source", "published_at", "text")


def superseded_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """file_ids whose path has a later upload with lines; of uploads at one time the highest id is later."""
    uploads = files.select("path", "file_id", "registered_at").join(lines.select("file_id").distinct(), "file_id", "left_semi")
    latest = uploads.groupBy("path").agg(F.max(F.struct("registered_at", "file_id")).alias("latest"))
    return uploads.join(latest, "path").where(F.col("file_id") != F.col("latest.file_id")).select("file_id").distinct()


def without_copies(lines: DataFrame) -> DataFrame:
    """One row for each line_id.  Only the rows of repeated lines are moved."""
    repeated = stored_table(lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line_id"), "repeated-lines")
    once = lines.join(repeated, "line_id", "left_anti")
    return once.unionByName(lines.join(repeated, "line_id", "left_semi").dropDuplicates(["line_id"]))


def deduplicated_corpus(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Keep each delivered line once, and of files registered again only the latest upload with lines.

    The lines are stored as `<out>/corpus_lines.parquet`, so that folder serves the counting jobs.
    Lines of unregistered files stay.
    """
    lines = corpus_lines(spark, folder).select(*LINE_COLUMNS)
    old = stored_table(superseded_files(lines, corpus_files(spark, folder)), "superseded-files")
    path = table_path(out_dir or fresh_dir(spark, "deduplicated_corpus"), "corpus_lines")
    without_copies(lines.join(old, "file_id", "left_anti").select(*LINE_COLUMNS)).write.parquet(path)
    return spark.read.parquet(path)


# Expected-result SQL (DuckDB dialect).
DEDUPLICATED_CORPUS_SQL = """
    WITH uploads AS (SELECT path, file_id, row_number() OVER (PARTITION BY path ORDER BY registered_at DESC, file_id DESC) AS nth
                     FROM corpus_files WHERE file_id IN (SELECT file_id FROM corpus_lines))
    SELECT DISTINCT ON (line_id) line_id, file_id, line_no, source, published_at, text FROM corpus_lines
    WHERE file_id NOT IN (SELECT file_id FROM uploads WHERE nth > 1)
"""
