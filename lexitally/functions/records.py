"""Parsing and formatting of stored `word<TAB>count` records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.functions.text import as_column

# A valid count: optional spaces, an optional sign, ASCII digits, optional spaces; nothing else.
COUNT_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def record_fields(value: str | Column) -> Column:
    """Fields of a record line split at every tab (trailing empty fields kept)."""
    return F.split(as_column(value), "\t", -1)


def record_is_wellformed(value: str | Column) -> Column:
    """The line holds exactly one tab."""
    return F.size(record_fields(value)) == 2


def record_word(value: str | Column) -> Column:
    """The part before the tab, exactly as stored; NULL unless the line has exactly one tab."""
    return F.when(record_is_wellformed(value), F.get(record_fields(value), 0))


def record_count(value: str | Column) -> Column:
    """The count after the tab as a bigint; NULL if malformed, not an integer or beyond 64 bits."""
    text = F.get(record_fields(value), 1)
    parsed = F.trim(text).try_cast("bigint")
    return F.when(record_is_wellformed(value) & text.rlike(COUNT_PATTERN), parsed)


def record_status(value: str | Column) -> Column:
    """'malformed' without exactly one tab, 'bad_count' for an unusable count, else 'ok'."""
    return (
        F.when(~record_is_wellformed(value), F.lit("malformed"))
        .when(record_count(value).isNull(), F.lit("bad_count"))
        .otherwise(F.lit("ok"))
    )


def format_record(word: str | Column, cnt: str | Column) -> Column:
    """`word<TAB>count` with the count in plain decimal, no quoting or escaping."""
    return F.concat(as_column(word), F.lit("\t"), as_column(cnt).cast("string"))
