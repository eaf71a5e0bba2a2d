"""Text quality from a generalised additive model with pairwise interactions.

Each feature has a lookup table from bins to log-odds, and a few pairs of features have
two-dimensional ones.  Shallow trees, fitted to one feature after another in turn, add up to
these tables, so scoring a text is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.documents import fold_of, read_documents
from lexitally.llm.samples import labelled_texts
from lexitally.llm.words import LOWER, MARKS, Words, chunks

FEATURES = (
    "log words", "mean word length", "longest word", "upper case", "digits", "letters", "other than ASCII",
    "marks", "words of marks only", "words that end in a mark", "distinct words", "repeats of the word before",
    "log words a line", "distinct pairs of words", "one-letter words",
)
BINS, PAIR_BINS = 64, 12


def _flags(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for a, b in ranges:
        out[a : b + 1] = True
    return out


UPPER, DIGITS = _flags((65, 90)), _flags((48, 57))
LETTERS, WIDE = _flags((65, 90), (97, 122), (128, 255)), _flags((128, 255))


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES for each text; an empty text has zeros."""
    words, n = Words(texts), len(texts)
    count = np.diff(words.first).astype(float)
    size = np.maximum(np.diff(words.offsets) - 1, 1)
    length = words.end - words.start

    def share_of_bytes(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags[words.data])])
        return np.diff(sums[words.offsets]) / size

    def share_of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(words.doc[flags], minlength=n) / np.maximum(count, 1)

    def distinct(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, doc))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(doc[order]) != 0)
        return np.bincount(doc[order][new], minlength=n) / np.maximum(np.bincount(doc, minlength=n), 1)

    marks = np.concatenate([[0], np.cumsum(MARKS[words.data])])
    hashes = words.hashes(LOWER[words.data])
    same_doc = words.doc[1:] == words.doc[:-1]
    again = np.zeros(len(hashes), bool)
    again[1:] = same_doc & (hashes[1:] == hashes[:-1])
    pairs = words.runs_of(hashes, 2)
    longest = np.zeros(n)
    np.maximum.at(longest, words.doc, length)
    lines = np.diff(np.concatenate([[0], np.cumsum(words.data == 10)])[words.offsets]) + 1
    return np.column_stack([
        np.log1p(count), np.bincount(words.doc, length, n) / np.maximum(count, 1), longest,
        share_of_bytes(UPPER), share_of_bytes(DIGITS), share_of_bytes(LETTERS), share_of_bytes(WIDE), share_of_bytes(MARKS),
        share_of_words(marks[words.end] - marks[words.start] == length), share_of_words(MARKS[words.data[words.end - 1]]),
        distinct(hashes, words.doc), share_of_words(again), np.log1p(count / lines),
        distinct(pairs[same_doc], words.doc[1:][same_doc]), share_of_words(length == 1),
    ])


def _leaf_values(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The step of each bin under a tree that cuts the ordered bins in two, `depth` times over."""
    total_slope, total_weight = slope.sum(), weight.sum() + 1.0
    out = np.full(len(slope), total_slope / total_weight)
    if depth and len(slope) > 1:
        left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1] + 1.0
        gain = left**2 / left_weight + (total_slope - left) ** 2 / (total_weight - left_weight + 1.0)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total_slope**2 / total_weight + 1e-9:
            out[:cut] = _leaf_values(slope[:cut], weight[:cut], depth - 1)
            out[cut:] = _leaf_values(slope[cut:], weight[cut:], depth - 1)
    return out


def _grid_values(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The step of each cell under the best pair of cuts, one on each axis, and its gain."""
    best, out = -1.0, np.zeros_like(slope)
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    low_s, low_w = s[:-1, :-1], w[:-1, :-1]
    quarters = [
        (low_s, low_w), (s[:-1, -1:] - low_s, w[:-1, -1:] - low_w), (s[-1:, :-1] - low_s, w[-1:, :-1] - low_w),
        (s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + low_s, w[-1, -1] - w[:-1, -1:] - w[-1:, :-1] + low_w),
    ]
    gain = sum(a**2 / (b + 1.0) for a, b in quarters)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    best = float(gain[i, j])
    values = [a[i, j] / (b[i, j] + 1.0) for a, b in quarters]
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
    return out, best


class AdditiveModel:
    """Log-odds as a sum of one table for each feature and one for each chosen pair."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, pairs: int = 6):
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(column, quantiles)) for column in x.T]
        self.coarse = [cuts[:: max(1, -(-len(cuts) // (PAIR_BINS - 1)))] for cuts in self.cuts]
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        self.tables = [np.zeros(len(cuts) + 1) for cuts in self.cuts]
        self.pair_tables: dict[tuple[int, int], np.ndarray] = {}
        fine, coarse = self._bins(x)
        total = np.full(len(y), self.base)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(rounds):
            for bins, table in zip(fine, self.tables):
                slope, weight = (np.bincount(bins, v, len(table)) for v in slopes())
                step = rate * _leaf_values(slope, weight, depth=2)
                table += step
                total += step[bins]

        def on_grid(a: int, b: int) -> tuple[np.ndarray, float]:
            shape = len(self.coarse[a]) + 1, len(self.coarse[b]) + 1
            cell = coarse[a] * shape[1] + coarse[b]
            return _grid_values(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in slopes()))

        able = [i for i, cuts in enumerate(self.coarse) if len(cuts)]
        ranked = sorted(combinations(able, 2), key=lambda pair: -on_grid(*pair)[1])
        self.pair_tables = {pair: np.zeros((len(self.coarse[pair[0]]) + 1, len(self.coarse[pair[1]]) + 1)) for pair in ranked[:pairs]}
        for _ in range(rounds // 3):
            for (a, b), table in self.pair_tables.items():
                step = rate * on_grid(a, b)[0]
                table += step
                total += step[coarse[a], coarse[b]]

    def _bins(self, x: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        return tuple([np.searchsorted(c, column, "right") for c, column in zip(cuts, x.T)] for cuts in (self.cuts, self.coarse))

    def scores(self, x: np.ndarray) -> np.ndarray:
        fine, coarse = self._bins(x)
        total = self.base + sum(table[bins] for table, bins in zip(self.tables, fine))
        total = total + sum(table[coarse[a], coarse[b]] for (a, b), table in self.pair_tables.items())
        return 1 / (1 + np.exp(-total))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> AdditiveModel | None:
    """Fit on at most `rows` documents labelled in `labels`; None if there are none."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                values = [row.tobytes() for row in text_features(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(values, pa.binary())], ["label", "x"])

    sample = labelled_texts(docs, labels, "quality", rows).mapInArrow(features, "label int, x binary").toArrow()
    if not len(sample):
        return None
    x = np.frombuffer(b"".join(v.as_py() for v in sample["x"])).reshape(len(sample), len(FEATURES))
    return AdditiveModel(x, sample["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """(doc_id, score) for each row of `docs`, from its whole text: near 1 for good text.

    NULL counts as empty.  Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                known = shared.value is not None
                scores = shared.value.scores(text_features(part.column("text"))) if known else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return columns.mapInArrow(score, "doc_id bigint, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned from the labels of the two thirds that are not held out."""
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = train_quality_model(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
