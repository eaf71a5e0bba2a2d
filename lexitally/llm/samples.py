"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int = 200_000) -> DataFrame:
    """(text, label) of at most `rows` labelled documents: those with the smallest hash of doc_id.

    Rows without a label are left out, and so are texts above `max_chars`, which bounds the
    sample's bytes.  The chosen ids, at most `rows`, are all that is broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.where(F.char_length("text") <= max_chars).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label").limit(rows)
