"""Associations, the repaired corpus and vocabulary jobs against plain Python, on words made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import brute
import pytest
from conftest import data_folder, rows

from lexitally.plans import associations, corpus_repair, vocabulary
from lexitally.plans.experiments import top10_words


def likelihood(*cells: tuple[int, int, int], every: int) -> float:
    return round(2 * sum(o * math.log(o * every / (r * c)) for o, r, c in cells if o), 4)


def test_collocations(spark):
    choose = random.Random(4)
    lines = [" ".join(choose.choices(["New York", "x", "the", "y", "Z", "of", "big  apple"], k=6)) for _ in range(200)] + [None, "", "alone"]
    pairs = Counter()
    for line in lines:
        words = (line or "").lower().split()
        pairs.update((a, b) for a, b in zip(words, words[1:]) if not {a, b} & {"the", "of"})
    every, first, second = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    want = []
    for (a, b), n in pairs.items():
        f, s = first[a], second[b]
        if n * every > f * s:
            cells = (n, f, s), (f - n, f, every - s), (s - n, every - f, s), (every - f - s + n, every - f, every - s)
            want.append((-likelihood(*cells, every=every), a, b, n))
    want = [(i + 1, a, b, n, -score) for i, (score, a, b, n) in enumerate(sorted(want)[:7])]
    frame, stops = spark.createDataFrame([(x,) for x in lines], "text string"), spark.createDataFrame([("the",), ("of",)], "word string")
    found = associations.ranked_pairs(associations.pair_counts(frame, stops), 7).orderBy("rank").collect()
    assert [tuple(r)[:4] for r in found] == [w[:4] for w in want]
    assert [r["score"] for r in found] == pytest.approx([w[4] for w in want], abs=1e-4)


def test_distinctive_words(spark):
    counts = {("a", "rain"): 50, ("b", "rain"): 2, ("a", "sun"): 10, ("b", "sun"): 60, ("a", "only"): 3, ("c", "all"): 9, ("a", "all"): 1}
    every = sum(counts.values())
    want = []
    for group in "abc":
        size, scored = sum(n for (g, _), n in counts.items() if g == group), []
        for (g, word), n in counts.items():
            uses = sum(m for (_, w), m in counts.items() if w == word)
            if g == group and n * every > size * uses:
                scored.append((-likelihood((n, size, uses), (uses - n, every - size, uses), every=every), word, n))
        want += [(group, i + 1, word, n, -score) for i, (score, word, n) in enumerate(sorted(scored)[:2])]
    frame = spark.createDataFrame([(*key, n) for key, n in counts.items()], "feed string, word string, cnt bigint")
    assert rows(associations.distinctive_words(frame, "feed", 2)) == sorted(want, key=repr)


def test_one_group_has_no_distinctive_words(spark):
    frame = spark.createDataFrame([("a", "x", 3), ("a", "y", 1)], "feed string, word string, cnt bigint")
    assert associations.distinctive_words(frame, "feed").collect() == []


def test_deduplicated_corpus_again(spark, odd_folder, out_dir):
    """The result serves as a corpus, and repairing it once more changes nothing."""
    for name in ("corpus_files", "stopword_lists"):
        spark.read.parquet(f"{odd_folder}/{name}.parquet").write.parquet(f"{out_dir}/{name}.parquet")
    once = rows(corpus_repair.deduplicated_corpus(spark, odd_folder, out_dir))
    assert len({row[0] for row in once}) == len(once) < spark.read.parquet(f"{odd_folder}/corpus_lines.parquet").count()
    assert rows(corpus_repair.deduplicated_corpus(spark, out_dir)) == once
    assert len(top10_words(spark, out_dir).collect()) == 10


def test_index_lookup(spark, folder, out_dir):
    vocabulary.corpus_search_index(spark, folder, out_dir)
    lines = {r["line_id"]: r for r in brute.load(folder, "corpus_lines")}.values()
    for word in ("The", "parliament", "nowhere-to-be-found"):
        want = {(r["file_id"], r["line_no"]) for r in lines if word.lower() in brute.words(r["text"])}
        found = vocabulary.find_words(spark, out_dir, [word]).selectExpr("file_id", "explode(lines) AS line_no")
        assert {tuple(r) for r in found.collect()} == want


def test_index_of_odd_lines(spark):
    """Made-up lines: repeated words and line numbers, no text, no file, no number, and the edges of a block."""
    lines = [
        (1, 1, "b a B"), (1, 2, "a"), (1, 2, "A c"), (1, 65536, "a"), (1, 65537, "a a"),
        (2, 3, None), (2, 4, " "), (None, 5, "a"), (2, None, "a a"),
    ]
    want = [
        ("a", None, 0, (5,), 1), ("a", 1, 0, (1, 2, 65536), 4), ("a", 1, 1, (65537,), 2), ("a", 2, None, (), 2),
        ("b", 1, 0, (1,), 2), ("c", 1, 0, (2,), 1),
    ]
    frame = spark.createDataFrame(lines, "file_id bigint, line_no bigint, text string")
    assert rows(vocabulary.search_index(frame)) == sorted(want, key=repr)


def one_edit_apart(a: str, b: str) -> bool:
    splits = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    return a != b and (
        any(x + y[1:] == b for x, y in splits if y) or any(x + y[1] + y[0] + y[2:] == b for x, y in splits if len(y) > 1)
        or any(b[: len(x)] == x and (b[len(x) + 1 :] == y or (y and b[len(x) + 1 :] == y[1:] and len(b) == len(a))) for x, y in splits)
    )


def test_similar_frequent_words(spark):
    choose = random.Random(3)
    counts = {"".join(choose.choices("abé😀", k=choose.randint(1, 5))): choose.choice([1, 2, 3, 20, 45, 60]) for _ in range(400)}
    counts |= {"government": 900, "goverment": 3, "governmnet": 9, "x" * 3000: 1}
    want = []
    for word, cnt in counts.items():
        near = [(-n, other) for other, n in counts.items() if one_edit_apart(word, other)]
        if near and -min(near)[0] >= 20 * cnt:
            want.append((word, cnt, min(near)[1], -min(near)[0]))
    frame = spark.createDataFrame(list(counts.items()), "word string, cnt bigint")
    assert rows(vocabulary.similar_frequent_words(frame, 20)) == sorted(want, key=repr)
    assert vocabulary.similar_frequent_words(frame.limit(0)).collect() == []


def test_spelling_suggestions(spark):
    folder = data_folder("sf0.01")
    found = vocabulary.spelling_suggestions(spark, folder, ratio=20).collect()
    assert found and all(r.suggestion_cnt >= 20 * r.cnt and one_edit_apart(r.word, r.suggestion) and r.word.isalpha() for r in found)
