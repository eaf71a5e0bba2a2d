"""Edge cases: K of zero or below, empty inputs, NULL and blank text, empty stop lists."""

from __future__ import annotations

from lexitally.operators import top_k, top_k_per_group
from lexitally.plans.words import top_words, word_counts


def lines_of(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id bigint, text string")


def test_k_of_zero_or_below_gives_no_rows(spark):
    counts = word_counts(lines_of(spark, ["a b a"]))
    assert top_k(counts, 0).count() == 0
    assert top_k(counts, -5).count() == 0
    assert top_k(counts, None).count() == 0
    assert [tuple(r) for r in top_k(counts, 5).select("rank", "word", "cnt").collect()] == [(1, "a", 2), (2, "b", 1)]


def test_only_null_and_blank_text_counts_nothing(spark):
    lines = lines_of(spark, [None, "", " \t　 "])
    assert word_counts(lines).count() == 0
    assert top_words(lines, None, 10).count() == 0


def test_empty_stop_list_removes_nothing(spark):
    stops = spark.createDataFrame([], "word string")
    got = top_words(lines_of(spark, ["the cat the"]), stops, 10).collect()
    assert [(r.word, r.cnt) for r in got] == [("the", 2), ("cat", 1)]


def test_blank_stop_entry_removes_no_word(spark):
    stops = spark.createDataFrame([("",), (" ",)], "word string")
    got = top_words(lines_of(spark, ["a  b"]), stops, 10).collect()
    assert sorted((r.word, r.cnt) for r in got) == [("a", 1), ("b", 1)]


def test_groups_with_fewer_than_k_words(spark):
    df = spark.createDataFrame([("g1", "x", 3), ("g2", "y", 1), ("g2", "z", 1)], "g string, word string, cnt bigint")
    got = top_k_per_group(df, ["g"], 10).orderBy("g", "rank").collect()
    assert [(r.g, r.rank, r.word) for r in got] == [("g1", 1, "x"), ("g2", 1, "y"), ("g2", 2, "z")]
