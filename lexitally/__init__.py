"""lexitally: word-frequency analytics over large text corpora on Apache Spark.

Read text, split it into words, drop stop words, count, merge and rank frequencies, and
store the results as plain, compressed, bucketed or report files, with batch, streaming
and incremental jobs.  Everything runs as DataFrame plans of built-in Spark expressions.
"""

__version__ = "0.1.0"
