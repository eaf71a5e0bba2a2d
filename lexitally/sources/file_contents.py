"""Text files held as bytes: decoding, and cutting into numbered lines.

A file is one row with its bytes in `content`, from a stored table or from `read_contents`.
Everything is native column expressions.  Files of more than 2 GB do not fit into a row; read
those with `numbered_lines` or `read_lines`, which cut them into pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A line ends at LF, CRLF or a lone CR, and at no other character.
ANY_LINE_END = "\r\n|\r|\n"
BYTE_ORDER_MARK = "﻿"
REPLACEMENT = "�"


def read_contents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path, content) of each file under `paths`."""
    files = spark.read.format("binaryFile").load([paths] if isinstance(paths, str) else list(paths))
    return files.select("path", "content")


def _lines(text: Column, line_end: str) -> Column:
    """The lines of a text: nothing follows its last line end, and an empty text has none."""
    pieces = F.split(text, line_end, -1)
    return F.slice(pieces, 1, F.size(pieces) - F.when(F.element_at(pieces, -1) == "", 1).otherwise(0))


def file_lines(files: DataFrame, key: str, *, line_end: str = ANY_LINE_END, drop_mark: bool = True) -> DataFrame:
    """(key, line_no, text, damaged) of each line of the files, numbered from 1.

    Bytes are read as UTF-8.  Each maximal ill-formed sequence becomes one U+FFFD and marks its
    line as damaged.  With `drop_mark`, one U+FEFF at the start of a file is dropped.
    """
    raw = F.col("content").cast("string")
    # To look for damage, properly encoded U+FFFD are written as another character.
    search = F.make_valid_utf8(F.replace(raw, F.lit(REPLACEMENT), F.lit("?")))
    texts = files.select(
        key, F.make_valid_utf8(raw).alias("text"), F.when(~F.is_valid_utf8(raw), search).alias("search")
    )
    if drop_mark:
        texts = texts.select(key, *[F.when(F.startswith(c, F.lit(BYTE_ORDER_MARK)), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c)).alias(c) for c in ("text", "search")])
    marks = F.coalesce(_lines(F.col("search"), line_end), F.array().cast("array<string>"))
    lines = F.zip_with(
        _lines(F.col("text"), line_end), marks,
        lambda text, mark: F.struct(text.alias("text"), F.coalesce(F.contains(mark, F.lit(REPLACEMENT)), F.lit(False)).alias("damaged")),
    )
    return texts.select(key, F.posexplode(lines).alias("place", "line")).select(
        key, (F.col("place") + 1).cast("bigint").alias("line_no"), "line.text", "line.damaged"
    )


def numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path, line_no, text, damaged) of text files of any size, read in pieces by many tasks.

    Lines are counted per piece; a piece's first number comes from the pieces before it.
    """
    scan = spark.read.text([paths] if isinstance(paths, str) else list(paths))
    lines = scan.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"), "value",
    )
    before = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("path", "piece").agg(F.count("*").alias("lines")).select(
        "path", "piece", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("path", "piece").orderBy("place"))
    damaged = F.contains(F.make_valid_utf8(F.replace(F.col("value"), F.lit(REPLACEMENT), F.lit("?"))), F.lit(REPLACEMENT))
    return lines.withColumn("nth", within).join(starts, ["path", "piece"]).select(
        "path", (F.col("start") + F.col("nth")).alias("line_no"), F.make_valid_utf8("value").alias("text"), damaged.alias("damaged")
    )
