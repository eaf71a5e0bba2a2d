"""Every job variant on a tiny hand-worked corpus, with expected results worked out by hand.

Stop words are 'the' and 'between'; the corpus has 18 white-space separated words,
one empty line and one NULL line.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from lexitally.operators.ranking import top_k_per_group
from lexitally.plans import experiments, groups, local_jobs, shards
from lexitally.operators import ordering
from lexitally.plans.words import top_words, word_counts
from lexitally.sinks.text import report_name, write_count_lines, write_report
from lexitally.sources.tables import corpus_lines, stop_list


def ranked(df):
    return [(r.word, r.cnt) for r in df.orderBy("rank").collect()]


def test_top_words(spark, tiny_folder):
    got = top_words(corpus_lines(spark, tiny_folder), stop_list(spark, tiny_folder), 100)
    assert ranked(got) == [
        ("parliament", 3), ("zebra", 3), ("'", 2), ("apple", 2), ("apple,", 1), ("council", 1), ("saw", 1)
    ]


def test_case_kept_long_words(spark, tiny_folder):
    got = experiments.top100_long_words(spark, tiny_folder)
    assert ranked(got) == [("parliament", 2), ("Between", 1), ("Parliament", 1), ("council", 1)]


def test_normalized_words(spark, tiny_folder):
    assert ranked(experiments.top100_normalized_words(spark, tiny_folder)) == [
        ("apple", 3), ("parliament", 3), ("zebra", 3), ("council", 1), ("saw", 1)
    ]
    assert ranked(experiments.top100_normalized_long_words(spark, tiny_folder)) == [
        ("parliament", 3), ("council", 1)
    ]


def test_capped_first_seen(spark, tiny_folder):
    got = local_jobs.capped_top_words_first_seen(spark, tiny_folder, k=100)
    assert ranked(got) == [
        ("zebra", 3), ("parliament", 3), ("apple", 2), ("the", 1), ("saw", 1), ("apple,", 1), ("between", 1),
        ("council", 1),
    ]


def test_sharded_counts_cap_stop_words_per_shard(spark, tiny_folder):
    lines = corpus_lines(spark, tiny_folder)
    parts = lines.select(
        "file_id", "line_no", "line_id", "text",
        F.when(F.col("source") == "s0", 0).otherwise(1).cast("long").alias("shard"),
    )
    got = shards.sharded_top_words(parts, stop_list(spark, tiny_folder), k=100)
    assert ranked(got) == [
        ("zebra", 3), ("parliament", 3), ("the", 2), ("apple", 2), ("saw", 1), ("apple,", 1), ("between", 1),
        ("council", 1),
    ]


def test_top_n_per_source(spark, tiny_folder):
    counts = word_counts(corpus_lines(spark, tiny_folder), stop_list(spark, tiny_folder), by=["source"])
    got = top_k_per_group(counts, ["source"], 2).orderBy("source", "rank").collect()
    assert [(r.source, r.word, r.cnt) for r in got] == [
        ("s0", "zebra", 2), ("s0", "'", 1), ("s1", "parliament", 2), ("s1", "'", 1)
    ]


def test_combiner_truncation_undercounts(spark, tiny_folder):
    got = groups.combiner_truncated_top_words(spark, tiny_folder, n=2, k=10)
    assert ranked(got) == [("'", 2), ("parliament", 2), ("zebra", 2)]


def test_ranked_list_file_bytes(spark, tiny_folder, out_dir):
    best = top_words(corpus_lines(spark, tiny_folder), stop_list(spark, tiny_folder), 2)
    write_count_lines(best, out_dir, order=["rank"])
    (part,) = glob.glob(os.path.join(out_dir.replace("file:", ""), "part-*"))
    assert open(part, encoding="utf-8", newline="").read() == "parliament\t3\nzebra\t3\n"


def test_report_file_bytes(spark, tiny_folder, out_dir):
    best = top_words(corpus_lines(spark, tiny_folder), stop_list(spark, tiny_folder), 2)
    path = write_report(best, out_dir, report_name("data_2.5GB.txt", 2))
    assert path.endswith("/data_2.5GB_TOP_2_WORDS.txt")
    with open(path.replace("file:", ""), encoding="utf-8", newline="") as f:
        assert f.read() == "Frequency \t Word \n3\t\tparliament\n3\t\tzebra\n"


def test_shards_of_fifty_bytes(spark, tiny_folder):
    from lexitally.functions.text import text_file_bytes
    from lexitally.operators.ordering import with_corpus_offsets

    lines = corpus_lines(spark, tiny_folder)
    offsets = with_corpus_offsets(lines, text_file_bytes("text")).orderBy("line_id").collect()
    assert [r.offset for r in offsets] == [0, 24, 50, 83, 118, 119]
    for block_lines in (1 << 16, 2):
        placed = ordering.with_running_groups(
            lines, text_file_bytes("text"), 50, out="shard", block_lines=block_lines
        ).orderBy("line_id")
        assert [r.shard for r in placed.collect()] == [0, 0, 1, 1, 2, 2]


def test_report_name_strips_only_last_extension():
    assert report_name("/data/data_2.5GB.txt", 100) == "data_2.5GB_TOP_100_WORDS.txt"
    assert report_name("corpus", 10) == "corpus_TOP_10_WORDS.txt"


def test_offsets_do_not_depend_on_block_size(spark, folder):
    """Running offsets with tiny blocks (many blocks per file) equal those with one block per file."""
    from lexitally.functions.text import text_file_bytes
    from lexitally.operators.ordering import with_corpus_offsets

    lines = corpus_lines(spark, folder).select("file_id", "line_no", "line_id", text_file_bytes("text").alias("b"))
    small = with_corpus_offsets(lines, F.col("b"), block_lines=3).select("line_id", "offset")
    large = with_corpus_offsets(lines, F.col("b")).select("line_id", "offset")
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_blocks_handle_negative_line_numbers(spark):
    from lexitally.operators.ordering import with_corpus_offsets

    df = spark.createDataFrame(
        [(1, -5, 10), (1, -1, 11), (1, 0, 12), (1, 3, 13), (2, -70000, 14), (2, 70000, 15)],
        "file_id bigint, line_no bigint, line_id bigint",
    )
    got = with_corpus_offsets(df, F.lit(1), block_lines=2).orderBy("line_id").collect()
    assert [r.offset for r in got] == [0, 1, 2, 3, 4, 5]
