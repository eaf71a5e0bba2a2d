"""Frequency tables: count words, sum stored counts, merge tables.

All aggregations are hash aggregates with a map-side partial step, so a very frequent
word costs one row per task in the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_words(words: DataFrame, *, by: Sequence[str] = (), word_col: str = "word") -> DataFrame:
    """One row per (group, word): cnt = occurrences."""
    return words.groupBy(*by, word_col).agg(F.count(F.lit(1)).alias("cnt"))


def total_count(cnt: str = "cnt", *, exact: bool = False) -> Column:
    """The sum of a bigint column: decimal(38,0) if `exact`, else a bigint that is NULL beyond 64 bits."""
    total = F.sum(F.col(cnt).cast("decimal(19,0)")).cast("decimal(38,0)")
    return total if exact else total.try_cast("bigint")


def sum_counts(
    records: DataFrame, *, by: Sequence[str] = (), word_col: str = "word", cnt_col: str = "cnt", exact: bool = False
) -> DataFrame:
    """One row per (group, word): cnt = sum of the records' counts (zero and negative add normally).

    A total beyond 64 bits is NULL, or a decimal like all others with `exact`.
    """
    return records.groupBy(*by, word_col).agg(total_count(cnt_col, exact=exact).alias("cnt"))


def merge_count_tables(*tables: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge frequency tables by adding their counts per word."""
    cols = [*by, "word", "cnt"]
    union = tables[0].select(*cols)
    for table in tables[1:]:
        union = union.unionByName(table.select(*cols))
    return sum_counts(union, by=by)
