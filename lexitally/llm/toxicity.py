"""Toxicity of a text: the most toxic of its overlapping windows of words.

Each word enters the network as two learned vectors: its own, and the mean of those of the
character sequences in it, which also speaks for words never seen before.  The network reads a
window in both directions and decides which words to attend to.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.documents import fold_of, read_documents
from lexitally.llm.recurrent import RecurrentNetwork, SlotVectors, sigmoid
from lexitally.llm.samples import labelled_texts
from lexitally.llm.words import LOWER, MARKS, Words, chunks, range_hashes

WINDOW, STEP = 32, 16
WORD_SLOTS, SEQUENCE_SLOTS = 1 << 17, 1 << 16
# Bytes in a character sequence, numbers in a vector, and how fast vectors learn.
SEQUENCE, FEATURES, RATE = 5, 6, 0.01
# Words and sequences in fewer labelled texts have no vector of their own.
MIN_TEXTS = 4
WINDOWS_AT_ONCE = 2048
THRESHOLD = 0.7


def _bare_words(texts: pa.Array) -> Words:
    words = Words(texts)
    words.trim(MARKS)
    return words


class Slots:
    """The slot of each word, and those of the character sequences in it.

    Sequences are the runs of SEQUENCE bytes in the lower-cased word and the byte after it; a shorter
    word has one, which reaches beyond it.
    """

    def __init__(self, words: Words):
        lower = LOWER[words.data]
        self.words = (words.hashes(lower) % np.uint64(WORD_SLOTS)).astype(np.int64)
        start = np.arange(len(lower))
        self._at = (range_hashes(lower, start, np.minimum(start + SEQUENCE, len(lower))) % np.uint64(SEQUENCE_SLOTS)).astype(np.int64)
        self._start = words.start
        self._sizes = np.maximum(words.end - words.start - SEQUENCE + 2, 1)

    def of(self, some: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For some words: their slots, those of their sequences in turn, and each word's number of sequences."""
        sizes = self._sizes[some]
        return self.words[some], self._at[ranges(self._start[some], sizes)], sizes


def ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1 and so on for each start, as many as its size, in turn."""
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)


class SlotCounts:
    """For each slot, the texts and the toxic texts that have it."""

    def __init__(self, size: int):
        self.texts, self.toxic = np.zeros(size), np.zeros(size)

    def add(self, slots: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> None:
        size = len(self.texts)
        pairs = np.unique(doc * size + slots)
        self.texts += np.bincount(pairs % size, minlength=size)
        self.toxic += np.bincount(pairs % size, toxic[pairs // size], size)

    def excess(self, share: float) -> np.ndarray:
        """Toxic texts beyond the number expected, in standard deviations / 4."""
        expected = self.texts * share
        return (np.clip((self.toxic - expected) / np.sqrt(expected + 1), -4, 12) / 4).astype(np.float32)


class ToxicityModel:
    """Vectors of words and character sequences, and the network that reads them."""

    def __init__(self, sample: pa.Table):
        """Learn from a table of (text, label)."""
        parts = [part for batch in sample.to_batches() for part in chunks(batch)]
        by_word, by_sequence = SlotCounts(WORD_SLOTS), SlotCounts(SEQUENCE_SLOTS)
        for part in parts:
            words, toxic = _bare_words(part.column("text")), part.column("label").to_numpy()
            word_slots, sequence_slots, sizes = Slots(words).of()
            by_word.add(word_slots, words.doc, toxic)
            by_sequence.add(sequence_slots, np.repeat(words.doc, sizes), toxic)
        share = float(np.mean(sample["label"].to_numpy()))
        self.words = SlotVectors(by_word.excess(share), by_word.texts >= MIN_TEXTS, FEATURES, seed=1)
        self.sequences = SlotVectors(by_sequence.excess(share), by_sequence.texts >= MIN_TEXTS, FEATURES, seed=2)
        self.network = RecurrentNetwork(inputs=2 * FEATURES)
        self._fit(*(np.concatenate(arrays, axis=-1) for arrays in zip(*map(self._lessons, parts))))

    def _fit(self, real: np.ndarray, y: np.ndarray, word_slots: np.ndarray, sizes: np.ndarray, sequence_slots: np.ndarray) -> None:
        """Learn from windows; the slots are those of their real words, window by window."""
        lengths = real.sum(axis=0)
        first_word, first_sequence = np.cumsum(lengths) - lengths, np.cumsum(sizes) - sizes

        def slots(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            some = ranges(first_word[rows], lengths[rows])
            return word_slots[some], sequence_slots[ranges(first_sequence[some], sizes[some])], sizes[some]

        def inputs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            x = np.zeros((len(rows), WINDOW, 2 * FEATURES), np.float32)
            x[real[:, rows].T] = self._vectors(*slots(rows)).T
            return x.transpose(1, 2, 0), real[:, rows]

        def learn(rows: np.ndarray, slope: np.ndarray) -> None:
            by_word = slope.transpose(2, 0, 1)[real[:, rows].T].T
            some, in_them, counts = slots(rows)
            self.words.learn(some, np.ones_like(some), by_word[:FEATURES], RATE)
            self.sequences.learn(in_them, counts, by_word[FEATURES:], RATE)

        self.network.fit(y, inputs, learn)

    def _lessons(self, part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Windows to learn from: which words are real, the labels, and the words' slots.

        A toxic text need not be toxic throughout: it teaches by the window that stands out
        most, a clean text by that one and by one other.
        """
        words, toxic = _bare_words(part.column("text")), part.column("label").to_numpy().astype(float)
        slots, (start, doc) = Slots(words), self._windows(words)
        place = start + np.arange(WINDOW)[:, None]
        real = place < words.first[doc + 1]
        values = self._vectors(*slots.of())[[0, FEATURES]].sum(axis=0)
        peak = np.where(real, values[np.where(real, place, 0)], -9).max(axis=0)
        order = np.lexsort((-peak, doc))
        top = order[np.flatnonzero(np.diff(doc[order], prepend=-1))]
        other = np.random.default_rng(0).permutation(len(doc))
        other = other[np.unique(doc[other], return_index=True)[1]]
        rows = np.concatenate([top, other[toxic[doc[other]] == 0]])
        word_slots, sequence_slots, sizes = slots.of(place[:, rows].T[real[:, rows].T])
        return real[:, rows], toxic[doc[rows]], word_slots, sizes, sequence_slots

    def _vectors(self, word_slots: np.ndarray, sequence_slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.words.table[:, word_slots], self.sequences.means(sequence_slots, sizes)])

    @staticmethod
    def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and text of every window: each STEP words on, until the text's end is covered."""
        count = np.diff(words.first)
        windows = np.where(count > 0, np.maximum(-(-(count - WINDOW) // STEP), 0) + 1, 0)
        doc = np.repeat(np.arange(len(count)), windows)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
        return words.first[doc] + nth * STEP, doc

    @staticmethod
    def _gather(inputs: np.ndarray, words: Words, start: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = start + np.arange(WINDOW)[:, None]
        real = place < words.first[doc + 1]
        return inputs[:, np.minimum(place, inputs.shape[1] - 1)].transpose(1, 0, 2) * real[:, None], real

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text; 0 for a text without words."""
        words = _bare_words(texts)
        out = np.zeros(len(texts))
        if not len(words.start):
            return out
        inputs, (start, doc) = self._vectors(*Slots(words).of()), self._windows(words)
        for i in range(0, len(doc), WINDOWS_AT_ONCE):
            some = slice(i, i + WINDOWS_AT_ONCE)
            logits, _ = self.network.forward(*self._gather(inputs, words, start[some], doc[some]))
            np.maximum.at(out, doc[some], sigmoid(logits))
        return out


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pickled model of a sample of (text, label), or nothing unless both labels occur."""
    sample = list(batches)
    if sample and len((table := pa.Table.from_batches(sample))["label"].unique()) == 2:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(ToxicityModel(table))], pa.binary())], ["model"])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = 12000) -> ToxicityModel | None:
    """Fit on at most `rows` documents labelled in `labels`; None unless both labels occur with words.

    One task learns from the sample, so the driver holds the model but neither texts nor lessons.
    """
    sample = labelled_texts(docs, labels, "toxic", rows).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    found = sample.coalesce(1).mapInArrow(_trained, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, text_hash, score) for each row of `docs`, from its whole text: near 1 for toxic text.

    NULL counts as empty.  Without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                scores = shared.value.scores(part.column("text")) if shared.value is not None else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(scores)], ["doc_id", "text_hash", "score"]
                )

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return columns.mapInArrow(score, "doc_id bigint, text_hash bigint, score double")


def learned_toxicity(docs: DataFrame, corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of `docs` by a model of the labelled documents of `corpus` that are not held out."""
    return score_toxicity(docs, train_toxicity_model(corpus, labels.where(fold_of(F.col("doc_id"), 3) != 1)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of the two thirds that are not held out."""
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    return learned_toxicity(docs, docs, labels).select(
        "doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
