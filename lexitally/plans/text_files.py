"""Jobs over plain files: corpus text, stop words and stored counts, before they are tables.

The stored tables of files hold one row per file with its bytes in `content`; the functions
that take paths read the files themselves and serve the command line.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.records import record_count, record_status, record_word
from lexitally.operators.counts import sum_counts
from lexitally.operators.ranking import top_k
from lexitally.operators.stopwords import drop_stopwords_folded
from lexitally.plans.words import top_words
from lexitally.session import fresh_dir, reliable_checkpoint
from lexitally.sinks.text import write_count_lines
from lexitally.sources.file_contents import BYTE_ORDER_MARK, file_lines, numbered_lines, read_contents
from lexitally.sources.tables import DEFAULT_STOP_LIST, read_table, stopword_lists, table_path
from lexitally.sources.text_files import read_lines


def _entries(stop_files: DataFrame, key: str) -> DataFrame:
    return file_lines(stop_files, key).select(key, F.col("text").alias("word"))


def _core_words(spark: SparkSession, folder: str) -> DataFrame:
    files = read_table(spark, folder, "stopword_text_files").where(F.col("list_name") == DEFAULT_STOP_LIST)
    return _entries(files, "list_name").select("word")


def _stored_ranking(ranked: DataFrame, path: str) -> DataFrame:
    ranked = reliable_checkpoint(ranked)
    write_count_lines(ranked, path, order=["rank"])
    return ranked.select("rank", "word", "cnt")


def text_file_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw corpus files as a table of numbered lines, with those marked that held undecodable bytes."""
    out = out_dir or fresh_dir(spark, "text_file_ingest")
    file_lines(read_table(spark, folder, "corpus_text_files"), "text_file_id").write.parquet(out)
    return spark.read.parquet(out)


def repaired_content(content: bytes) -> tuple[bytes, list[tuple[int, str, int]]]:
    """The file as clean UTF-8, and (line_no, text, damaged_bytes) of each line that held damage.

    Bytes that are no part of well-formed UTF-8 are read as Windows-1252.
    """
    try:
        content.decode()
        return content, []
    except UnicodeDecodeError:
        pass
    damage = 0

    def restore(error: UnicodeError) -> tuple[str, int]:
        nonlocal damage
        damage += error.end - error.start
        return error.object[error.start : error.end].decode("cp1252", "replace"), error.end

    codecs.register_error("windows-1252", restore)
    # Lines and their ends take turns; no character holds the bytes of a line end.
    pieces, found = re.split(b"(\r\n|\r|\n)", content), []
    for i in range(0, len(pieces), 2):
        damage = 0
        text = pieces[i].decode("utf-8", "windows-1252")
        if damage:
            found.append((i // 2 + 1, text.removeprefix(BYTE_ORDER_MARK) if i == 0 else text, damage))
            pieces[i] = text.encode()
    return b"".join(pieces), found


def repair_files(files: DataFrame, out: str) -> DataFrame:
    """Store each file of (text_file_id, path, content) as clean UTF-8 with its own line ends.

    Returns the stored files with `repaired`, the lines that held damage.
    """
    kind = pa.list_(pa.struct([("line_no", pa.int64()), ("text", pa.string()), ("damaged_bytes", pa.int64())]))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                content, lines = repaired_content(row.column("content")[0].as_py())
                repaired = [dict(zip(("line_no", "text", "damaged_bytes"), line)) for line in lines]
                yield pa.RecordBatch.from_arrays(
                    [row.column("text_file_id"), row.column("path"), pa.array([content], pa.binary()), pa.array([repaired], kind)],
                    ["text_file_id", "path", "content", "repaired"],
                )

    schema = "text_file_id bigint, path string, content binary, repaired array<struct<line_no: bigint, text: string, damaged_bytes: bigint>>"
    files.select("text_file_id", "path", "content").mapInArrow(repair, schema).write.parquet(out)
    return files.sparkSession.read.parquet(out)


def repaired_text_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite raw corpus files as clean UTF-8 and return the lines that were damaged.

    Bytes left over from a one-byte encoding become the characters they stood for, so that damaged
    words are counted under their right spelling.  The files are stored as
    `<out>/corpus_text_files.parquet`, which the jobs over text files can read.
    """
    path = table_path(out_dir or fresh_dir(spark, "repaired_text_files"), "corpus_text_files")
    files = repair_files(read_table(spark, folder, "corpus_text_files"), path)
    return files.select("text_file_id", F.inline("repaired"))


def top_words_of_text_files(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """The K most frequent lower-cased words of plain text files, without those of a stop-word file.

    Writes them as `word<TAB>count` lines in rank order and returns (rank, word, cnt).
    """
    lines = file_lines(read_table(spark, folder, "corpus_text_files"), "text_file_id")
    ranked = top_words(lines, _core_words(spark, folder), k)
    return _stored_ranking(ranked, out_dir or fresh_dir(spark, "top_words_of_text_files"))


def rank_count_files(files: DataFrame, stops: DataFrame, k: int, out: str) -> DataFrame:
    """Merge stored count files, given as (path, content), and rank their K most frequent words.

    Stop words are compared with the lower-cased word.  Totals are exact beyond 64 bits.  Lines that
    are no `word<TAB>count` records are stored with their path, line number and fault under
    `<out>/bad_lines`, the ranked list as such records under `<out>/ranked`.
    """
    lines = file_lines(files, "path", line_end="\n", drop_mark=False)
    checked = lines.select("path", "line_no", F.col("text").alias("value"), record_status("text").alias("status"))
    checked.where("status != 'ok'").write.parquet(f"{out}/bad_lines")
    records = checked.where("status = 'ok'").select(record_word("value").alias("word"), record_count("value").alias("cnt"))
    totals = sum_counts(drop_stopwords_folded(records, stops), exact=True)
    return _stored_ranking(top_k(totals, k), f"{out}/ranked")


def rerank_count_files(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """Second pass over stored count files: one ranking of all, bad lines set aside."""
    out = out_dir or fresh_dir(spark, "rerank_count_files")
    return rank_count_files(read_table(spark, folder, "count_text_files"), _core_words(spark, folder), k, out)


def stopword_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the stop-word files and of the stored lists side by side, to find lists that differ.

    One row for each distinct (list_name, word), with in_file and in_table telling where it is.
    """
    in_files = _entries(read_table(spark, folder, "stopword_text_files"), "list_name")
    both = in_files.select("list_name", "word", F.lit(True).alias("file")).unionByName(
        stopword_lists(spark, folder).select("list_name", "word", F.lit(False).alias("file"))
    )
    return both.groupBy("list_name", "word").agg(
        F.bool_or("file").alias("in_file"), F.bool_or(~F.col("file")).alias("in_table")
    )


def _stop_file(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return spark.createDataFrame([], "word string")
    return _entries(read_contents(spark, path), "path").select("word")


def ingest_files(spark: SparkSession, files: Sequence[str], out: str) -> DataFrame:
    """Store text files of any size as a table of numbered lines: (path, line_no, text, damaged)."""
    numbered_lines(spark, files).write.parquet(out)
    return spark.read.parquet(out)


def count_files(spark: SparkSession, files: Sequence[str], stopwords: str | None, k: int, out: str) -> DataFrame:
    """Rank the K most frequent words of text files of any size and store the list under `out`."""
    return _stored_ranking(top_words(read_lines(spark, files), _stop_file(spark, stopwords), k), out)


def rerank_files(spark: SparkSession, files: Sequence[str], stopwords: str | None, k: int, out: str) -> DataFrame:
    """Merge and rank stored count files; see `rank_count_files`."""
    return rank_count_files(read_contents(spark, files), _stop_file(spark, stopwords), k, out)
