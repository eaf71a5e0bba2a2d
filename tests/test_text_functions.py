"""Tokenizing and cleaning expressions on hand-made text, including odd characters."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexitally.functions.text import clean_text, fold_case, is_blank, split_words, word_count

# The 29 characters Python's str.split() treats as white space.
PY_WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace()]


def one(spark, text, expr):
    return spark.createDataFrame([(text,)], "text string").select(expr.alias("x")).first().x


def test_python_whitespace_set_is_the_documented_one():
    assert len(PY_WHITESPACE) == 29
    assert "\u200b" not in PY_WHITESPACE and "\ufeff" not in PY_WHITESPACE


def test_lower_case_follows_unicode_final_sigma(spark):
    assert one(spark, "ΟΔΟΣ", fold_case("text")) == "οδος"


def test_unusual_white_space_separates_words(spark):
    assert one(spark, "a\xa0b\x1fc", split_words("text")) == ["a", "b", "c"]


def test_zero_width_space_does_not_separate(spark):
    assert one(spark, "a\u200bb", split_words("text")) == ["a\u200bb"]


def test_alnum_words_split_on_punctuation(spark):
    got = one(spark, "We've 1,000 U.S. à", split_words(fold_case("text"), "alnum"))
    assert got == ["we", "ve", "1", "000", "u", "s", "à"]


def test_null_and_blank_text(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t\u3000",), ("x",)], "text string")
    got = df.select(word_count("text").alias("n"), is_blank("text").alias("b")).collect()
    assert [(r.n, r.b) for r in got] == [(0, False), (0, True), (0, True), (1, False)]


def test_emoji_count_as_one_code_point_each(spark):
    assert one(spark, "😀😀", F.length("text")) == 2


CLEAN_CASES = [
    ("Hi @bob, see https://x.io/a?b=1 it's 2day!", "Hi see it's day"),
    ("café", "caf"),
    ("@bob_99x", "x"),
    ("a@b.com", "a com"),
    ("caféx://y z", "z"),
    ("123 !!", ""),
    ("  tab\tand   spaces ", "tab and spaces"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame(CLEAN_CASES + [(None, None)], "text string, expected string")
    got = df.select(clean_text("text").alias("got"), "expected").collect()
    assert [(r.got, r.expected) for r in got] == [(e, e) for _, e in CLEAN_CASES] + [(None, None)]


ALPHABET = st.sampled_from(PY_WHITESPACE + list("ab,'|Zé") + ["\u200b", "\ufeff", "😀", "Σ", "ß"])


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=200, max_size=200))
def test_whitespace_tokenizer_equals_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.words for r in df.select("i", split_words(fold_case("text")).alias("words")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == text.lower().split(), repr(text)


def test_whitespace_string_matches_the_pattern_class():
    from lexitally.functions.text import WHITESPACE

    assert sorted(WHITESPACE) == sorted(PY_WHITESPACE)
