"""Top-K rankings: global, per group, and by first appearance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def by_count_then_word() -> tuple[Column, Column]:
    """The default rank order: count descending, then word in code-point order."""
    return (F.desc("cnt"), F.asc("word"))


def top_k(counts: DataFrame, k: int | None, *, order: Sequence[Column] | None = None) -> DataFrame:
    """The first K rows in `order` with `rank` 1..K; K <= 0 or None gives no rows.

    Planned as TakeOrderedAndProject: every task keeps its own K best rows and one task
    merges them, so only K rows per task cross the network.
    """
    order = order or by_count_then_word()
    if k is None or k <= 0:
        return counts.limit(0).withColumn("rank", F.lit(0))
    best = counts.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    counts: DataFrame,
    group_cols: Sequence[str],
    k: int,
    *,
    order: Sequence[Column] | None = None,
    k_col: str | None = None,
) -> DataFrame:
    """The first K rows of each group in `order`, with `rank` 1..K.

    The filter on a constant K lets Spark insert a partial WindowGroupLimit before the
    shuffle, so even a group holding a third of all rows sends only K rows per task.
    With `k_col`, each group keeps its own K (at most the constant `k`).
    """
    window = Window.partitionBy(*group_cols).orderBy(*(order or by_count_then_word()))
    ranked = counts.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    if k_col is not None:
        ranked = ranked.where(F.col("rank") <= F.col(k_col))
    return ranked
