"""Flatten text into one row per word, and the word-level filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import prepare_text, split_words


def explode_words(
    df: DataFrame,
    text_col: str = "text",
    *,
    keep: Sequence[str | Column] = (),
    lowercase: bool | Column = True,
    tokenizer: str = "whitespace",
    positions: bool = False,
    word_col: str = "word",
) -> DataFrame:
    """One row per word of each row's text; NULL or blank text gives no rows.

    `keep` columns are carried beside each word; `positions` adds `pos`, the 0-based
    position of the word in its line.  `lowercase` may be a per-row boolean column.
    """
    words = split_words(prepare_text(text_col, lowercase=lowercase, tokenizer=tokenizer), tokenizer)
    if positions:
        return df.select(*keep, F.posexplode(words).alias("pos", word_col))
    return df.select(*keep, F.explode(words).alias(word_col))


def longer_than(words: DataFrame, n: int | Column, word_col: str = "word") -> DataFrame:
    """Keep words strictly longer than `n` code points (attached punctuation counts)."""
    limit = n if isinstance(n, Column) else F.lit(n)
    return words.where(F.length(word_col) > F.coalesce(limit, F.lit(0)))


def drop_lone_apostrophe(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop the word that is exactly one apostrophe."""
    return words.where(F.col(word_col) != "'")
