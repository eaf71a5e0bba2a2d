"""Laws the counting jobs obey whatever the data and its partitioning."""

from __future__ import annotations

import re

import brute
from conftest import rows
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexitally.functions.text import clean_text
from lexitally.operators.counts import merge_count_tables, sum_counts
from lexitally.operators.ranking import top_k, top_k_per_group
from lexitally.plans.words import corpus_words, top_words, word_counts
from lexitally.sources.tables import corpus_lines, stop_list


def test_counts_do_not_depend_on_partitioning(spark, folder):
    lines = corpus_lines(spark, folder)
    stops = stop_list(spark, folder)
    one = rows(top_words(lines.repartition(1), stops, 100))
    many = rows(top_words(lines.repartition(13, "source"), stops, 100))
    assert one == many == rows(top_words(lines, stops, 100))


def test_counts_sum_to_the_kept_words(spark, folder):
    lines, stops = corpus_lines(spark, folder), stop_list(spark, folder)
    kept = corpus_words(lines, stops).count()
    total = word_counts(lines, stops).agg(F.sum("cnt")).first()[0]
    assert kept == total


def test_per_file_tables_merge_to_the_corpus_table(spark, folder):
    lines, stops = corpus_lines(spark, folder), stop_list(spark, folder)
    per_file = word_counts(lines, stops, by=["file_id"])
    merged = sum_counts(per_file)
    assert rows(merged) == rows(word_counts(lines, stops))
    halves = [per_file.where(F.col("file_id") % 2 == r) for r in (0, 1)]
    assert rows(merge_count_tables(*[sum_counts(h) for h in halves])) == rows(merged)


def test_truncated_combiner_undercounts_and_is_exact_when_n_covers_the_vocabulary(spark, folder):
    lines, stops = corpus_lines(spark, folder), stop_list(spark, folder)
    exact = {r.word: r.cnt for r in word_counts(lines, stops).collect()}
    per_file = word_counts(lines, stops, by=["file_id"])
    for n in (1, 10):
        truncated = sum_counts(top_k_per_group(per_file, ["file_id"], n))
        assert all(r.cnt <= exact[r.word] for r in truncated.collect())
    wide = sum_counts(top_k_per_group(per_file, ["file_id"], len(exact) + 1))
    assert rows(top_k(wide, 10).select("rank", "word", "cnt")) == rows(top_words(lines, stops, 10))


# Characters that exercise every branch of the cleaning pattern.
CLEAN_ALPHABET = st.sampled_from(list("ab Z@:/._-'\t19é😀ß") + [" ", "​"])


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=CLEAN_ALPHABET, max_size=25), min_size=300, max_size=300))
def test_clean_text_equals_python_regex(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.clean for r in df.select("i", clean_text("text").alias("clean")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == brute.clean(text), repr(text)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab_Zé1٣ ,.'😀ß\t")), max_size=25), min_size=300, max_size=300))
def test_alnum_words_equal_python_word_runs(spark, texts):
    from lexitally.functions.text import fold_case, split_words

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.w for r in df.select("i", split_words(fold_case("text"), "alnum").alias("w")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == re.findall(r"\w+", text.lower()), repr(text)
