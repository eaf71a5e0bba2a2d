"""The language of a text: first its family, then the language within the family.

Features are hashed three-byte sequences of the lower-cased text.  Linear support vector
machines tell each family from the others; within the chosen family, one for each pair of
languages votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.documents import fold_of, read_documents
from lexitally.llm.words import chunks

FEATURES = 2048
UNKNOWN = "und"
# Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}


def family_of(lang: str) -> str:
    return next((family for family, members in FAMILIES.items() if lang in members), lang)


def sequence_shares(texts: pa.Array) -> np.ndarray:
    """A row for each text: square roots of the shares of its hashed three-byte sequences.

    Square roots of shares have length 1, so long and short texts compare.
    """
    lower = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].astype(np.uint32)
    lengths = np.diff(offsets)
    three = np.zeros(len(data), np.uint32)
    three[:-2] = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    slot = (three * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    place = np.repeat(np.arange(len(lower), dtype=np.int64) * FEATURES, lengths) + slot
    counts = np.bincount(place, minlength=len(lower) * FEATURES).reshape(len(lower), FEATURES)
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None]).astype(np.float32)


def train_svm(x: np.ndarray, y: np.ndarray, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights and bias (last) of a linear machine with squared hinge loss; y is +1 or -1.

    Accelerated full-batch descent; both classes weigh the same.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    y = y.astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    ahead = w
    for step in range(steps):
        short = np.maximum(1 - y * (x @ ahead), 0)
        slope = -2 * (weight * y * short) @ x + decay * ahead
        new = ahead - slope / 4  # the loss curves at most 2 * |x|**2 = 4
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    return w


class LanguageModel:
    """Family machines and, within each family, a machine for each pair of languages."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        names = np.array(langs, object)
        kin = np.array([family_of(lang) for lang in langs], object)
        self.families = sorted(set(kin))
        self.members = {f: sorted(set(names[kin == f])) for f in self.families}
        self.family_machines = np.array([train_svm(x, np.where(kin == f, 1, -1)) for f in self.families]) if len(self.families) > 1 else None
        self.pairs = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                both = (names == a) | (names == b)
                self.pairs[a, b] = train_svm(x[both], np.where(names[both] == a, 1, -1))

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row, and how clear the choice was, from 0 to 1."""
        one = np.hstack([x, np.ones((len(x), 1), np.float32)])
        margins = one @ self.family_machines.T if self.family_machines is not None else np.ones((len(x), 1))
        family, sure = margins.argmax(axis=1), margins.max(axis=1)
        chosen = np.empty(len(x), object)
        for number, name in enumerate(self.families):
            rows, members = np.flatnonzero(family == number), self.members[name]
            votes = np.zeros((len(rows), len(members)))
            for (a, b), machine in self.pairs.items():
                if a in members:
                    margin = one[rows] @ machine
                    # The clearness of a win breaks ties between equal numbers of wins.
                    votes[:, members.index(a)] += (margin > 0) + np.tanh(margin) / 100
                    votes[:, members.index(b)] += (margin <= 0) - np.tanh(margin) / 100
                    sure[rows] = np.minimum(sure[rows], np.abs(margin))
            chosen[rows] = np.array(members, object)[votes.argmax(axis=1)]
        return list(chosen), 1 / (1 + np.exp(-3 * sure))


def train_language_model(docs: DataFrame, texts_per_language: int = 1000) -> LanguageModel | None:
    """Fit on about `texts_per_language` random texts of each language of `docs`; None without any."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return None

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows = [row.tobytes() for row in sequence_shares(part.column("text")).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(rows, pa.binary())], ["lang", "x"])

    sample = known.sampleBy("lang", {lang: min(1.0, texts_per_language / n) for lang, n in sizes.items()}, seed=1)
    rows = sample.mapInArrow(features, "lang string, x binary").toArrow()
    if not len(rows):
        return None
    x = np.frombuffer(b"".join(v.as_py() for v in rows["x"]), np.float16).reshape(len(rows), FEATURES)
    return LanguageModel(x.astype(np.float32), rows["lang"].to_pylist())


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of `docs`, from its whole text.

    A text that is NULL or has no letter is `und` with score 0, as is every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                texts = part.column("text")
                letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                langs, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if shared.value is not None:
                    langs, sure = shared.value.predict(sequence_shares(texts))
                langs = [lang if found else UNKNOWN for lang, found in zip(langs, letters)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(np.where(letters, sure, 0.0).astype(float))],
                    ["doc_id", "lang_pred", "score"],
                )

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return columns.mapInArrow(score, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the four fifths that are not held out."""
    docs = read_documents(spark, folder)
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = train_language_model(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
