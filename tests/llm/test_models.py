"""Held-out accuracy of the trained models, on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from lexitally.llm import language_id, quality, toxicity

SYLLABLES = {"en": "th er on an re he in ed", "de": "sch ung ein ich keit ver", "fr": "eau aux oi que re ment", "es": "cion os ado ue rr ll"}


def text_in(lang: str, random: np.random.Generator, words: int = 50) -> list[str]:
    parts = SYLLABLES[lang].split()
    return ["".join(random.choice(parts, random.integers(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def tables(spark):
    random, docs, labels = np.random.default_rng(0), [], []
    for i in range(900):
        lang = list(SYLLABLES)[i % 4]
        words, toxic, good = text_in(lang, random), int(i % 5 == 0), int(i % 3 > 0)
        if toxic:
            words[i % 50] = "vile!"
        docs.append((i, " ".join(words) if good else " | ".join(words).upper(), lang))
        labels.append((i, good, toxic))
    docs += [(1000, None, "en"), (1001, "", None), (1002, " 12 ?", "fr"), (None, "the then", None)]
    labels += [(1000, None, None), (1001, 0, 0), (None, 1, 1), (5000, 1, 1)]
    return (
        spark.createDataFrame(docs, "doc_id bigint, text string, lang string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
    )


def test_languages(tables):
    docs, _ = tables
    model = language_id.train_language_model(docs.where("doc_id % 5 != 0"))
    found = {r["doc_id"]: r for r in language_id.predict_languages(docs, model).collect()}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    held_out = range(0, 900, 5)
    assert np.mean([found[i]["lang_pred"] == list(SYLLABLES)[i % 4] for i in held_out]) > 0.97


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_labels(tables, label):
    docs, labels = tables
    train, score = {
        "quality": (quality.train_quality_model, quality.score_quality),
        "toxic": (toxicity.train_toxicity_model, toxicity.score_toxicity),
    }[label]
    found = {r["doc_id"]: r["score"] for r in score(docs, train(docs, labels.where("doc_id % 2 = 0"))).collect()}
    assert len(found) == 904 and all(0 <= s <= 1 for s in found.values())
    truth = {r["doc_id"]: r[label] for r in labels.where("doc_id % 2 = 1 AND doc_id < 900").collect()}
    assert np.mean([(found[i] >= 0.5) == y for i, y in truth.items()]) > 0.95


def test_toxicity_is_learned_in_a_task(tables, monkeypatch):
    """The driver gets the finished model only, so its memory does not have to hold the texts."""

    def learn_here(self, sample):
        raise AssertionError("the driver learns from texts")

    monkeypatch.setattr(toxicity.ToxicityModel, "__init__", learn_here)
    assert toxicity.train_toxicity_model(*tables).network.weights


def test_without_labels(tables):
    docs, labels = tables
    none = labels.limit(0)
    assert toxicity.train_toxicity_model(docs, none) is None and quality.train_quality_model(docs, none) is None
    assert language_id.train_language_model(docs.limit(0)) is None
    assert {r["score"] for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}
    assert {r["lang_pred"] for r in language_id.predict_languages(docs, None).collect()} == {"und"}
