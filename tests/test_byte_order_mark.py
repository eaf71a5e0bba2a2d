"""A word that begins with U+FEFF comes back unchanged from every job that stores its counts."""

from __future__ import annotations

import datetime

import pytest

from lexitally.plans import experiments

WORD = "﻿hello"


@pytest.fixture(scope="module")
def marked_folder(spark, tiny_folder):
    from lexitally.session import fresh_dir

    root = fresh_dir(spark, "marked")
    spark.read.parquet(f"{tiny_folder}/stopword_lists.parquet").write.parquet(f"{root}/stopword_lists.parquet")
    schema = spark.read.parquet(f"{tiny_folder}/corpus_lines.parquet").schema
    line = (0, 0, 1, "s0", datetime.datetime(2026, 3, 1), WORD)
    spark.createDataFrame([line], schema).write.parquet(f"{root}/corpus_lines.parquet")
    return root


@pytest.mark.parametrize(
    "job", [experiments.top10_words, experiments.word_frequency_table, experiments.compressed_word_counts, experiments.partitioned_word_counts]
)
def test_word_is_unchanged(spark, marked_folder, job):
    assert [(r["word"], r["cnt"]) for r in job(spark, marked_folder).collect()] == [(WORD, 1)]


def test_stored_line_is_unchanged(spark, marked_folder):
    assert [r["value"] for r in experiments.count_records_text_output(spark, marked_folder).collect()] == [f"{WORD}\t1"]
