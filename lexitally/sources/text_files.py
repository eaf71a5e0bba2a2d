"""Plain-text sources: corpus files read line by line and stop-word files.

Spark's text reader splits each file at '\\r\\n', '\\r' or '\\n' and reads large files in
parallel, line-safe splits sized by `spark.sql.files.maxPartitionBytes`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_SCHEMA = T.StructType([T.StructField("text", T.StringType(), True)])


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan text files as one `text` row per line; ill-formed bytes come out as U+FFFD.

    Several paths are read as one corpus (UNION ALL); a path listed twice is read twice.
    """
    if isinstance(paths, str):
        paths = [paths]
    frames = [spark.read.schema(TEXT_SCHEMA).text(p).select(F.make_valid_utf8("text").alias("text")) for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionAll(frame)
    return out


def read_stopword_file(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Stop words, one per line, kept exactly: only the '\\n' ending each line is removed.

    A byte-order mark, a '\\r' or spaces stay part of the entry, so they only match an
    identical word.  Stop-word files are small and are read whole (the text reader would
    drop a leading byte-order mark).
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.format("binaryFile").load(list(paths))
    lines = F.split(F.decode(F.col("content"), "UTF-8"), "\n", -1)
    pieces = raw.select(F.posexplode(lines).alias("i", "word"), F.size(lines).alias("n"))
    # The newline that ends the last line does not start another entry.
    kept = pieces.where(~((F.col("i") == F.col("n") - 1) & (F.col("word") == "")))
    return kept.select("word").distinct()


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of stored `word<TAB>count` files as a `value` column, split only at '\\n'.

    Partition folders such as `bucket=3` come back as extra columns.  Each file is read whole: line
    by line, the reader would drop a U+FEFF that begins its first word.
    """
    whole = spark.read.text(path, wholetext=True)
    extra = [F.col(c) for c in whole.columns if c != "value"]
    lines = F.split("value", "\n", -1)
    # Nothing follows the line end of the last record.
    records = F.slice(lines, 1, F.size(lines) - F.when(F.element_at(lines, -1) == "", 1).otherwise(0))
    return whole.select(F.explode(records).alias("value"), *extra)
