"""Exact duplicates: texts that agree once their white space is deleted.

Documents are first reduced to fingerprints in a stored table.  Each sender (a task of that
scan) passes its fingerprints, sorted and Golomb-coded, to the owners of the hash ranges; an
owner answers with a bitmap of those that it has seen more than once.  Only the suspects'
texts are then grouped, by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import golomb
from lexitally.llm.documents import WHITE_SPACE, keyed_texts, read_documents, same_document, shuffle_partitions
from lexitally.session import fresh_dir

PRINTS = "doc_id bigint, text_hash bigint, n_chars bigint, sha binary, fingerprint bigint"


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spaces = WHITE_SPACE.encode()
    for batch in batches:
        digests = [
            hashlib.sha256((text or "").encode().translate(None, spaces)).digest()
            for text in (value.as_py() for value in batch.column("text"))
        ]
        heads = np.frombuffer(b"".join(d[:8] for d in digests), ">i8").astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), batch.column("n_chars"), pa.array(digests, pa.binary()), pa.array(heads)],
            ["doc_id", "text_hash", "n_chars", "sha", "fingerprint"],
        )


def _senders_lists(owners: int):
    """For one sender: its distinct fingerprints by owner, coded, and which it holds twice itself."""

    def send(group: pa.Table) -> pa.Table:
        prints, held = np.unique(group["fingerprint"].to_numpy().view(np.uint64), return_counts=True)
        owner = ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(prints)])]
        return pa.table(
            {
                "sender": pa.array([group["sender"][0].as_py()] * len(parts), pa.int32()),
                "owner": pa.array(owner[cuts], pa.int32()),
                "hashes": pa.array([golomb.encode(prints[p]) for p in parts], pa.binary()),
                "repeated": pa.array([np.packbits(held[p] > 1).tobytes() for p in parts], pa.binary()),
            }
        )

    return send


def _answer(group: pa.Table) -> pa.Table:
    """For one owner: back to each sender, the bitmap of its fingerprints that occur elsewhere too."""
    lists = [golomb.decode(x.as_py()) for x in group["hashes"]]
    seen, times = np.unique(np.concatenate(lists), return_counts=True)
    shared = seen[times > 1]
    answers = []
    for prints, own in zip(lists, group["repeated"]):
        twice = np.unpackbits(np.frombuffer(own.as_py(), np.uint8), count=len(prints)).astype(bool)
        answers.append(np.packbits(twice | np.isin(prints, shared, assume_unique=True)).tobytes())
    return pa.table({"sender": group["sender"], "hashes": group["hashes"], "repeated": pa.array(answers, pa.binary())})


def _suspects(prints: pa.Table, answers: pa.Table) -> pa.Table:
    """One sender's documents with a fingerprint that is marked in the answers."""
    marked = [np.zeros(0, np.uint64)]
    for hashes, bits in zip(answers["hashes"], answers["repeated"]):
        own = golomb.decode(hashes.as_py())
        marked.append(own[np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=len(own)).astype(bool)])
    found = np.isin(prints["fingerprint"].to_numpy().view(np.uint64), np.concatenate(marked))
    return prints.select(["doc_id", "text_hash"]).filter(pa.array(found))


def exact_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row for each row of `docs`.

    Texts are equal when they agree after deleting all ASCII white space; NULL counts as
    empty, and all empty texts are one group.  The row with the most code points stays, then
    the one with the smallest doc_id; a missing doc_id comes last.  If the row that stays is
    repeated as a whole, `kept` is true for each of its copies.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("n_chars"), "text",
    )
    path = fresh_dir(spark, "fingerprints")
    texts.mapInArrow(_fingerprints, PRINTS).withColumn("sender", F.spark_partition_id()).write.parquet(path)
    prints = spark.read.parquet(path)
    sent = prints.select("sender", "fingerprint").groupBy("sender").applyInArrow(
        _senders_lists(shuffle_partitions(spark)), "sender int, owner int, hashes binary, repeated binary"
    )
    answers = sent.groupBy("owner").applyInArrow(_answer, "sender int, hashes binary, repeated binary")
    suspects = (
        prints.select("sender", "doc_id", "text_hash", "fingerprint")
        .groupBy("sender")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(_suspects, "doc_id bigint, text_hash bigint")
        .distinct()
    )
    # The texts themselves are the grouping key: equal fingerprints alone prove nothing.
    rows = keyed_texts(texts.select("doc_id", "text"))
    bare = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    suspected = rows.join(suspects, same_document(rows, suspects), "left_semi").select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"), bare.alias("bare")
    )
    groups = (
        suspected.groupBy("bare", "n_chars")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("size"))
        .select(F.unhex(F.sha2(F.col("bare").cast("binary"), 256)).alias("sha"), "n_chars", "doc_id", "size")
        .groupBy("sha")
        .agg(F.max_by("doc_id", "n_chars").alias("keep_id"), F.max("n_chars").alias("keep_chars"), F.sum("size").alias("group_size"))
    )
    alone = F.col("group_size").isNull()
    return prints.join(groups, "sha", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars")))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_groups(read_documents(spark, folder))


EXACT_DEDUP_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       text_sha256
FROM texts
WINDOW best AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""
