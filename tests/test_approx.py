"""Approximate statistics checked against exact values and their stated error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute
import pytest

from lexitally.plans import approx


@pytest.fixture(scope="module")
def words_by_source(folder):
    out = defaultdict(list)
    for r in brute.load(folder, "corpus_lines"):
        out[r["source"]].extend(brute.words(r["text"]))
    return out


def test_vocabulary_estimates_within_five_percent(spark, folder, words_by_source):
    got = {r.source: r.est_distinct_words for r in approx.approx_vocabulary_size(spark, folder).collect()}
    for source, words in words_by_source.items():
        if words:
            exact = len(set(words))
            assert abs(got[source] - exact) <= 0.05 * exact, source


def test_length_quantiles_within_one_percent_in_rank(spark, folder, words_by_source):
    got = {r.source: r for r in approx.approx_word_length_quantiles(spark, folder).collect()}
    for source, words in words_by_source.items():
        lengths = [len(w) for w in words]
        n = len(lengths)
        if not n:
            continue
        for q, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            v = getattr(got[source], name)
            assert v in set(lengths)
            assert sum(x < v for x in lengths) <= (q + 0.01) * n
            assert sum(x <= v for x in lengths) >= (q - 0.01) * n


def test_heavy_hitters_job_bounds(spark, folder):
    stops = brute.stop_set(folder)
    exact = Counter(w for r in brute.load(folder, "corpus_lines") for w in brute.words(r["text"]) if w not in stops)
    n = sum(exact.values())
    got = {r.word: r.est_cnt for r in approx.approx_heavy_hitters(spark, folder).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    for w, est in got.items():
        assert exact[w] >= 0.0009 * n
        assert abs(est - exact[w]) <= 0.0001 * n
