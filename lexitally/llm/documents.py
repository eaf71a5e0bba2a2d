"""Reading documents, and the small column expressions that several jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, text): two rows are the same document when id and text agree.

    The hash keeps rows apart that share a doc_id, or have none, but differ in text.
    """
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on (doc_id, text_hash) that also matches rows without a doc_id."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


def fold_of(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo `folds`; a row without an id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
