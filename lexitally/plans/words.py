"""The word-count pipeline that every job shares.

    text -> case folding -> words -> length rule -> stop words removed -> counts -> top K

Each step is a native expression or operator, so a query plans to one scan, one
partially aggregated shuffle and a TakeOrderedAndProject, with no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from lexitally.operators.counts import count_words
from lexitally.operators.ranking import top_k
from lexitally.operators.stopwords import drop_stopwords
from lexitally.operators.tokens import drop_lone_apostrophe, explode_words, longer_than


def corpus_words(
    lines: DataFrame,
    stops: DataFrame | None = None,
    *,
    text_col: str = "text",
    keep: Sequence[str] = (),
    lowercase: bool | Column = True,
    tokenizer: str = "whitespace",
    longer: int = 0,
    drop_apostrophe: bool = False,
    positions: bool = False,
) -> DataFrame:
    """The words of a corpus after the case rule, length rule and stop-word removal."""
    words = explode_words(
        lines, text_col, keep=keep, lowercase=lowercase, tokenizer=tokenizer, positions=positions
    )
    if longer:
        words = longer_than(words, longer)
    if drop_apostrophe:
        words = drop_lone_apostrophe(words)
    if stops is not None:
        words = drop_stopwords(words, stops)
    return words


def word_counts(lines: DataFrame, stops: DataFrame | None = None, *, by: Sequence[str] = (), **options) -> DataFrame:
    """Frequency table (by..., word, cnt) of the corpus words."""
    return count_words(corpus_words(lines, stops, keep=by, **options), by=by)


def top_words(lines: DataFrame, stops: DataFrame | None, k: int, **options) -> DataFrame:
    """The K most frequent words as (rank, word, cnt); ties by word in code-point order."""
    return top_k(word_counts(lines, stops, **options), k).select("rank", "word", "cnt")
