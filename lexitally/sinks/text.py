"""Text sinks: `word<TAB>count` files, compressed or bucketed, and the top-K report file.

Spark's CSV writer would quote words that contain '"', so records are formatted as one
string column and written with the plain text writer.  Each writer has a reader that
parses the files back, so a job can return exactly what it stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.records import format_record, record_count, record_word
from lexitally.sources.text_files import read_record_lines

# First line of a top-K report file: "Frequency", space, tab, space, "Word", space.
REPORT_HEADER = "Frequency \t Word "


def write_count_lines(
    counts: DataFrame,
    path: str,
    *,
    word_col: str = "word",
    cnt_col: str = "cnt",
    order: Sequence[str | Column] | None = None,
    compression: str | None = None,
    partition_by: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write `word<TAB>count` lines, no header or quoting.

    With `order`, the rows are written by one task in that order: use it only for ranked
    lists, whose size is bounded by K.  `partition_by` writes one folder per value.
    """
    keep = [partition_by] if partition_by else []
    frame = counts
    if order is not None:
        frame = frame.repartition(1).sortWithinPartitions(*order)
    lines = frame.select(*keep, format_record(word_col, cnt_col).alias("value"))
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse a `value` column of `word<TAB>count` lines into (word, cnt); other columns pass through."""
    extra = [c for c in lines.columns if c != "value"]
    return lines.select(*extra, record_word("value").alias("word"), record_count("value").alias("cnt"))


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse written `word<TAB>count` files back into (word, cnt) plus any partition columns."""
    return parse_count_lines(read_record_lines(spark, path))


def read_ranked_lines(spark: SparkSession, path: str, *, by: Sequence[str] = ()) -> DataFrame:
    """Read a written ranked list back and number it: rank by cnt descending, then word."""
    parsed = read_count_lines(spark, path)
    order = (F.desc("cnt"), F.asc("word"))
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return parsed.select(*by, F.row_number().over(window).alias("rank"), "word", "cnt")


def bucket_of(word: str | Column, n_buckets: int) -> Column:
    """Bucket 0..n-1 that depends on the word alone: a stable 64-bit xxHash of its UTF-8 bytes."""
    col = F.col(word) if isinstance(word, str) else word
    return F.pmod(F.xxhash64(col), F.lit(n_buckets)).cast("int")


def write_bucketed_counts(counts: DataFrame, path: str, n_buckets: int, *, mode: str = "errorifexists") -> None:
    """Write `word<TAB>count` text in one folder per bucket; every word lands in exactly one."""
    write_count_lines(
        counts.withColumn("bucket", bucket_of("word", n_buckets)), path, partition_by="bucket", mode=mode
    )


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def report_name(source_name: str, k: int) -> str:
    """`<stem>_TOP_<K>_WORDS.txt`; the stem is the base name without its last extension."""
    base = source_name.rstrip("/").rsplit("/", 1)[-1]
    stem = base.rsplit(".", 1)[0] if "." in base else base
    return f"{stem}_TOP_{k}_WORDS.txt"


def report_lines(ranked: DataFrame, *, rank_col: str = "rank") -> DataFrame:
    """Report rows (line_no, value): the header, then `count<TAB><TAB>word` per rank."""
    spark = ranked.sparkSession
    header = spark.createDataFrame([(0, REPORT_HEADER)], "line_no int, value string")
    body = ranked.select(
        F.col(rank_col).cast("int").alias("line_no"),
        F.concat(F.col("cnt").cast("string"), F.lit("\t\t"), F.col("word")).alias("value"),
    )
    return header.unionByName(body)


def write_report(ranked: DataFrame, folder: str, name: str, *, rank_col: str = "rank") -> str:
    """Write the report as the single file `<folder>/<name>` and return its path.

    The ranked list holds at most K rows, so one task writes it in line order.  Spark
    writes into a fresh staging folder of its own, whose part file is then renamed.
    """
    spark = ranked.sparkSession
    staging = f"{folder.rstrip('/')}/_staging_{name}"
    (
        report_lines(ranked, rank_col=rank_col)
        .repartition(1)
        .sortWithinPartitions("line_no")
        .select("value")
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(staging)
    )
    fs, staging_path = _hadoop_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target = f"{folder.rstrip('/')}/{name}"
    _, target_path = _hadoop_path(spark, target)
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not move the report to {target}")
    fs.delete(staging_path, True)
    return target


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file back as (line_no, value), numbering lines from 0 in file order."""
    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.col("value"), "\n", -1)
    return whole.select(F.posexplode(lines).alias("line_no", "value"), F.size(lines).alias("_n")).where(
        F.col("line_no") < F.col("_n") - 1
    ).select(F.col("line_no").cast("int"), "value")
