"""Shared fixtures: one local Spark session and DuckDB views over the stored tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("corpus_lines", "corpus_files", "stopword_lists", "job_runs", "count_records")


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("lexitally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lexitally-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_folder() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return data_folder("odd")


def duck_views(folder: str, extra: tuple[str, ...] = ()):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES + tuple(extra):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck(folder):
    return duck_views(folder)


@pytest.fixture()
def out_dir(spark):
    """A fresh output folder under the session's checkpoint folder."""
    from lexitally.session import fresh_dir

    return fresh_dir(spark, "test")


def norm(value):
    """Make Spark and DuckDB values comparable: rounded floats, naive UTC times, tuples."""
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


# A hand-made corpus (made up for the tests) whose results are worked out by hand.
TINY_LINES = [
    (0, "s0", "The zebra saw the Zebra"),
    (1, "s0", "apple ' apple, Parliament"),
    (2, "s1", "  the\tapple  parliament Between "),
    (3, "s1", "parliament council zebra ' between"),
    (4, "s1", ""),
    (5, "s1", None),
]


@pytest.fixture(scope="session")
def tiny_folder(spark) -> str:
    """The tiny corpus as a full set of tables: one file per source, stop list 'core'."""
    folder = tempfile.mkdtemp(prefix="lexitally-tiny-")
    lines = [
        (doc, 0 if src == "s0" else 1, doc + 1, src, datetime.datetime(2026, 3, 1, doc), text)
        for doc, src, text in TINY_LINES
    ]
    spark.createDataFrame(
        lines, "line_id bigint, file_id bigint, line_no bigint, source string, published_at timestamp, text string"
    ).coalesce(1).write.parquet(f"{folder}/corpus_lines.parquet")
    spark.createDataFrame(
        [("core", 1, "the"), ("core", 2, "between")], "list_name string, line_no int, word string"
    ).coalesce(1).write.parquet(f"{folder}/stopword_lists.parquet")
    spark.createDataFrame(
        [(0, "f0.txt", "s0", None, "lf", datetime.datetime(2026, 3, 1)),
         (1, "f1.txt", "s1", "utf-8", "lf", datetime.datetime(2026, 3, 2))],
        "file_id bigint, path string, source string, encoding string, line_ending string, registered_at timestamp",
    ).coalesce(1).write.parquet(f"{folder}/corpus_files.parquet")
    return folder
