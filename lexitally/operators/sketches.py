"""Bounded-memory frequency sketches.

Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., "Mergeable
Summaries", PODS 2012).  Each task folds its words, in Arrow batches, into a summary of
at most `capacity` counters; the summaries are then summed per word by Spark.  Every
estimate is a lower bound that is off by at most N / (capacity + 1), where N is the
number of words, no matter how the words are spread over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.session import reliable_checkpoint

SUMMARY_SCHEMA = "word string, est long, n long"
FOLD_ROWS = 1_000_000


def _misra_gries(capacity: int, word_col: str):
    def summarize(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        total = 0
        pending: list = []
        pending_rows = 0

        def fold(summary, pending):
            merged = summary.add(pd.concat(pending).value_counts(), fill_value=0).astype("int64")
            if len(merged) > capacity:
                cut = merged.nlargest(capacity + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            return merged

        for batch in batches:
            words = batch[word_col]
            total += len(words)
            pending.append(words)
            pending_rows += len(words)
            if pending_rows >= FOLD_ROWS:
                summary, pending, pending_rows = fold(summary, pending), [], 0
        if pending:
            summary = fold(summary, pending)
        yield pd.DataFrame(
            {"word": summary.index.astype(object), "est": summary.to_numpy(dtype="int64"), "n": 0}
        )
        yield pd.DataFrame({"word": [None], "est": [0], "n": [total]})

    return summarize


def heavy_hitters(words: DataFrame, *, support: float = 0.001, error: float = 0.0001, word_col: str = "word") -> DataFrame:
    """Words making up at least `support` of all words, with counts off by at most `error` * N.

    Reports every word with frequency >= support * N and none below (support - error) * N.
    The per-task summaries (at most `capacity` rows each) are cut from their lineage with a
    reliable checkpoint, so the corpus is tokenized once.
    """
    capacity = 2 * math.ceil(1 / error)
    slack = 1.0 / (capacity + 1)
    summaries = reliable_checkpoint(
        words.select(word_col).mapInPandas(_misra_gries(capacity, word_col), SUMMARY_SCHEMA)
    )
    total = summaries.agg(F.sum("n")).first()[0] or 0
    estimates = summaries.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("est").alias("est_cnt"))
    return estimates.where(F.col("est_cnt") >= F.lit((support - slack) * total)).select(
        F.col("word").alias(word_col), "est_cnt"
    )
