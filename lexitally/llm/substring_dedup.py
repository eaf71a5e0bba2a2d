"""Removing passages that occur more than once anywhere in the corpus.

A window is WINDOW consecutive words.  Equal windows have the same minimiser, the smallest
hash of any SEED words in them, so they meet if windows go to buckets by minimiser.  Windows
that follow each other mostly share it and travel as one packed string, a third as long as
the windows one by one.  A bucket sorts its windows, and returns for each packed string a
bitmap of those that occur again.

A minimiser within a very common passage would draw all its surroundings into one bucket.
The windows of such minimisers travel one by one, to buckets by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.documents import read_documents, shuffle_partitions
from lexitally.llm.words import SECOND_BASE, Words, chunks, range_hashes

WINDOW, SEED = 35, 6
# Windows in a packed string: as many as its bitmap has bits.
PACKED = 63
# Packed strings are most of what is shuffled.
LEVEL = 5


def smallest_of(values: np.ndarray, length: int) -> np.ndarray:
    """The least of each `length` consecutive values."""
    span = 1
    while span * 2 <= length:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = length - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Cuts:
    """Texts cut into packed strings: runs of windows with one minimiser.

    first, last: first word of a run's first window, and last word of its last.  key: what
    its bucket follows from.  marks: two hashes that stand for the packed string.
    """

    def __init__(self, texts: pa.Array, window: int, common: np.ndarray):
        words = self.words = Words(texts)
        hashes = words.hashes()
        start = np.zeros(0, np.int64)
        if len(hashes) >= window:
            start = np.flatnonzero(words.doc[: len(hashes) - window + 1] == words.doc[window - 1 :])
        if not len(start):
            self.first = self.last = start
            self.key = np.zeros(0, np.uint64)
            self.marks = self.key, self.key
            return
        seed = min(SEED, window)
        key = smallest_of(words.runs_of(hashes, seed), window - seed + 1)[start]
        alone = np.isin(key, common)
        if alone.any():
            key = np.where(alone, words.runs_of(hashes, window)[start], key)
        new = np.ones(len(start), bool)
        new[1:] = (np.diff(start) != 1) | (key[1:] != key[:-1]) | alone[1:] | alone[:-1]
        place = np.arange(len(start))
        new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % PACKED == 0
        at = np.flatnonzero(new)
        self.key, self.first = key[at], start[at]
        self.last = start[np.append(at[1:], len(start)) - 1] + window - 1
        self.marks = tuple(range_hashes(hashes, self.first, self.last + 1, base) for base in (SECOND_BASE, SECOND_BASE + 2))


def _keys(window: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.uint64)
        for batch in batches:
            for part in chunks(batch):
                yield pa.RecordBatch.from_arrays([pa.array(Cuts(part.column("text"), window, nothing).key.view(np.int64))], ["key"])

    return keys


def common_minimisers(texts: DataFrame, window: int) -> np.ndarray:
    """Minimisers with more packed strings than a tenth of a bucket should hold; 1,000 at most.

    They only decide how windows travel, so approximate counts over all texts are enough.
    """
    top = F.expr("approx_top_k(key, 1000, 20000)").alias("top")
    found = texts.mapInArrow(_keys(window), "key bigint").agg(top, F.count("*").alias("runs")).first()
    least = max(found["runs"] / (10 * shuffle_partitions(texts.sparkSession)), 100)
    return np.array([row["item"] for row in found["top"] or [] if row["count"] > least], np.int64).view(np.uint64)


def _send(window: int, buckets: int, common: np.ndarray):
    """Packed strings by bucket, compressed; equal ones of a chunk travel once, with a flag."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=LEVEL)
        for batch in batches:
            for part in chunks(batch):
                cuts = Cuts(part.column("text"), window, common)
                _, at, times = np.unique(cuts.marks[0], return_index=True, return_counts=True)
                bucket = (cuts.key[at] % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                at, times, bucket = at[order], times[order], bucket[order]
                data, words = cuts.words.spaced(), cuts.words
                place = np.concatenate([[0], np.cumsum(words.end - words.start + 1)])
                start, length = place[cuts.first[at]], place[cuts.last[at] + 1] - place[cuts.first[at]]
                ends = np.cumsum(length)
                packed = data[np.repeat(start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
                packed[ends - 1] = 10
                edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
                rows = []
                for a, b in zip(edges, edges[1:]):
                    text = packed[ends[a] - length[a] : ends[b - 1]].tobytes()
                    rows.append((int(bucket[a]), len(text), codec.compress(text, asbytes=True), (times[a:b] > 1).tobytes()))
                types = {"bucket": pa.int32(), "size": pa.int64(), "packed": pa.binary(), "again": pa.binary()}
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, types.values())], list(types))

    return send


def _count(window: int):
    """Within a bucket: the packed strings that hold repeated windows, with a bit for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, found, marks, strings = pa.Codec("zstd"), [], [], 0
        for batch in batches:
            for size, packed, again in zip(*(batch.column(c) for c in ("size", "packed", "again"))):
                data = np.frombuffer(codec.decompress(packed.as_py(), size.as_py()), np.uint8)
                offsets = np.concatenate([[0], np.flatnonzero(data == 10) + 1])
                texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
                words = Words(texts)
                hashes = words.hashes()
                start = np.flatnonzero(words.doc[: len(hashes) - window + 1] == words.doc[window - 1 :])
                string = words.doc[start]
                found.append((
                    range_hashes(hashes, start, start + window), range_hashes(hashes, start, start + window, SECOND_BASE),
                    (strings + string).astype(np.int32), (start - words.first[string]).astype(np.uint8),
                    np.frombuffer(again.as_py(), bool)[string],
                ))
                ends = words.first[1:]
                marks.append([range_hashes(hashes, words.first[:-1], ends, base) for base in (SECOND_BASE, SECOND_BASE + 2)])
                strings += len(texts)
        if not found:
            return
        one, two, string, place, again = map(np.concatenate, zip(*found))
        order = np.argsort(one)
        same = (np.diff(one[order]) == 0) & (np.diff(two[order]) == 0)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        bits = np.zeros(strings, np.int64)
        np.bitwise_or.at(bits, string[again], np.int64(1) << place[again].astype(np.int64))
        mark, second = map(np.concatenate, zip(*marks))
        at = np.unique(mark, return_index=True)[1]
        at = at[bits[at] != 0]
        columns = mark[at].view(np.int64), second[at].view(np.int64), bits[at]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["mark", "second", "bits"])

    return count


def _places(window: int, common: np.ndarray):
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                cuts = Cuts(part.column("text"), window, common)
                doc = cuts.words.doc[cuts.first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(m.view(np.int64)) for m in cuts.marks]
                    + [part.column("document").take(pa.array(doc)), pa.array((cuts.first - cuts.words.first[doc]).astype(np.int32))],
                    ["mark", "second", "document", "first"],
                )

    return places


def _remove(window: int):
    """The words that no repeated window covers, joined by one space."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = Words(part.column("text"))
                runs = part.column("runs")
                doc = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy())
                flat = runs.flatten()
                first, bits = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("first", "bits"))
                run, place = np.nonzero((bits[:, None] >> np.arange(PACKED)) & 1)
                start = words.first[doc[run]] + first[run] + place
                cover = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + window, -1)
                keep = np.cumsum(cover)[:-1] == 0
                sizes = words.end - words.start + 1
                data = words.spaced()[np.repeat(keep, sizes)]
                ends = np.concatenate([[0], np.cumsum(np.where(keep, sizes, 0))])[words.first]
                texts = [data[a : max(a, b - 1)].tobytes() for a, b in zip(ends, ends[1:])]
                n_words = np.diff(words.first)
                kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words), pa.array(n_words - kept), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return remove


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text), one row for each row of `docs`.

    A word goes if it is covered by a window whose words also start anywhere else in `docs`,
    the same text included; all copies go, the first one too.  Words are runs of anything but
    ASCII white space; NULL and empty texts have none.  Every row counts, so the texts of
    repeated rows remove each other.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("document"), "text")
    buckets = shuffle_partitions(docs.sparkSession)
    common = common_minimisers(texts.select("text"), window)
    sent = texts.select("text").mapInArrow(_send(window, buckets, common), "bucket int, size bigint, packed binary, again binary")
    repeated = sent.repartitionById(buckets, F.col("bucket")).mapInArrow(_count(window), "mark bigint, second bigint, bits bigint")
    places = texts.select("document", "text").mapInArrow(_places(window, common), "mark bigint, second bigint, document bigint, first int")
    runs = places.join(repeated, ["mark", "second"]).groupBy("document").agg(F.collect_set(F.struct("first", "bits")).alias("runs"))
    joined = texts.join(runs, "document", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(_remove(window), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def substring_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated passages of 35 words, as a SHA-256."""
    kept = drop_repeated_passages(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
