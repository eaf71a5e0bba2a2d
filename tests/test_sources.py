"""Text sources: corpus files, several inputs as one, stop-word files and the built-in list."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from lexitally.plans.stored_counts import valid_records
from lexitally.plans.words import top_words
from lexitally.sources import read_lines, read_stopword_file
from lexitally.sources.stopwords import builtin_stop_words


def write_bytes(data: bytes, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="lexitally-src-")
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_text_scan_splits_at_any_line_end(spark):
    path = write_bytes(b"\xef\xbb\xbfa b\r\nc\rd\n\xff e\nlast", "corpus.txt")
    got = [r.text for r in read_lines(spark, path).collect()]
    assert len(got) == 5
    assert got[0].lstrip("﻿") == "a b" and got[1:3] == ["c", "d"] and got[4] == "last"


def test_a_path_listed_twice_is_read_twice(spark):
    path = write_bytes(b"the cat\nthe dog cat\n", "c.txt")
    counts = top_words(read_lines(spark, [path, path]), None, 10).collect()
    assert [(r.word, r.cnt) for r in counts] == [("cat", 4), ("the", 4), ("dog", 2)]


def test_stop_word_file_keeps_entries_exactly(spark):
    # A made-up stop-word file with a byte-order mark, a CRLF line, a trailing space and a repeat.
    path = write_bytes("﻿said\nthe\r\nand \nthe\n\nSaid\n".encode("utf-8"), "stop.txt")
    got = sorted(r.word for r in read_stopword_file(spark, path).collect())
    assert got == sorted(["﻿said", "the\r", "and ", "the", "", "Said"])


def test_builtin_stop_words(spark):
    words = [r.word for r in builtin_stop_words(spark).collect()]
    assert len(words) == 129
    assert words[:3] == ["i", "me", "my"] and words[-3:] == ["now", "The", "But"]
    assert "would" not in words and "could" not in words


def test_malformed_records_can_fail_the_job(spark):
    records = spark.createDataFrame(
        [(1, "part-00000", 1, "a\t1"), (1, "part-00000", 2, "no tab"), (1, "part-00000", 3, "b\tx")],
        "run_id bigint, part_file string, line_no bigint, value string",
    )
    assert [r.word for r in valid_records(records).collect()] == ["a"]
    with pytest.raises(PySparkException):
        valid_records(records, on_malformed="error").collect()
