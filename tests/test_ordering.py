"""Corpus-order operators: shards across many boundaries, block sizes, first appearances."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from conftest import data_folder, duck_views, rows, sql_rows

from lexitally.functions.text import text_file_bytes
from lexitally.operators.ordering import count_with_first_file, top_k_first_seen, with_corpus_offsets, with_running_groups
from lexitally.operators.tokens import explode_words
from lexitally.plans import shards

SMALL_SHARD = 100_000


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    folder = data_folder(request.param)
    return folder, duck_views(folder)


def test_shards_across_many_boundaries(spark, scale):
    folder, con = scale
    got = rows(shards.reshard_corpus(spark, folder, shard_bytes=SMALL_SHARD))
    assert len({r[3] for r in got}) > 10
    assert got == sql_rows(con, shards.reshard_corpus_sql(SMALL_SHARD))


def test_shard_summary_across_many_boundaries(spark, scale):
    folder, con = scale
    got = rows(shards.shard_summary(spark, folder, shard_bytes=SMALL_SHARD))
    assert got == sql_rows(con, shards.shard_summary_sql(SMALL_SHARD))
    assert sorted(r[0] for r in got) == list(range(len(got)))


def test_per_shard_counts_across_many_boundaries(spark, scale):
    folder, con = scale
    got = rows(shards.per_shard_word_counts(spark, folder, shard_bytes=SMALL_SHARD))
    assert got == sql_rows(con, shards.per_shard_word_counts_sql(SMALL_SHARD))


def _first_seen(lines, k=1000):
    """Words in order of count and first appearance."""
    counts = count_with_first_file(explode_words(lines, keep=["file_id"]))
    return [(r.word, r.cnt) for r in top_k_first_seen(counts, lines, k).orderBy("rank").collect()]


def test_first_appearance_where_line_numbers_clash(spark):
    # Made-up lines: two different line ids share line 1 of file 7, so line_id must decide.
    lines = spark.createDataFrame(
        [(7, 1, 20, "b a e"), (7, 1, 10, "a c"), (7, 2, 30, "c d b"), (3, 5, 40, "d"), (7, 1, 20, "b a e"), (8, 1, 50, None)],
        "file_id bigint, line_no bigint, line_id bigint, text string",
    )
    assert _first_seen(lines) == [("a", 3), ("b", 3), ("d", 2), ("c", 2), ("e", 2)]
    assert _first_seen(lines, 3) == [("a", 3), ("b", 3), ("d", 2)]
    assert _first_seen(lines, 0) == []


@pytest.fixture(scope="module")
def small_files(spark):
    """Made-up corpus of 3,000 files with one line each, written in no order."""
    texts = {i: " ".join(f"w{(i * 7 + j) % 501}" for j in range(i % 4)) for i in range(3000)}
    rows_ = [(i, 1, -i, texts[i]) for i in texts]
    random.Random(1).shuffle(rows_)
    return texts, spark.createDataFrame(rows_, "file_id bigint, line_no bigint, line_id bigint, text string").repartition(8)


def test_running_sums_over_many_small_files(small_files):
    texts, lines = small_files
    offset, offsets = 0, {}
    for i, text in texts.items():
        offsets[i] = offset
        offset += len(text) + 1
    found = with_corpus_offsets(lines, text_file_bytes("text"))
    assert {r.file_id: r.offset for r in found.collect()} == offsets
    groups = with_running_groups(lines, text_file_bytes("text"), 1000, key="key").collect()
    assert {r.file_id: r.group for r in groups} == {i: o // 1000 for i, o in offsets.items()}
    assert [r.file_id for r in sorted(groups, key=lambda r: r.key)] == list(texts)


def test_first_appearance_over_many_small_files(small_files):
    texts, lines = small_files
    counts, first = Counter(), {}
    for i, text in texts.items():
        for word in text.split():
            counts[word] += 1
            first.setdefault(word, len(first))
    want = sorted(counts.items(), key=lambda item: (-item[1], first[item[0]]))
    assert _first_seen(lines, 50) == want[:50]
    assert _first_seen(lines, 10_000) == want
