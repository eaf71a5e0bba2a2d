"""Quality rules against plain Python, and their verdict on texts made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexitally.llm.quality_rules import class_distance, common_word_distance, text_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, n_words int, known string, classes int, common string"
COMMON = {"en": "the of and to in is that it for was on with as be by".split(), "de": "der die und in den von zu das mit sich auf ist im dem ein".split()}


def prose(seed: int, lang: str, words: int) -> str:
    """Sentences of invented words, every second one a common word of the language."""
    random = np.random.default_rng(seed)
    out = []
    for i in range(words):
        common = COMMON[lang][min(int(random.exponential(4)), 14)]
        word = common if random.random() < 0.5 else "".join(random.choice(list("aeinorstlmd"), random.integers(3, 9)))
        out.append(word.capitalize() + "." if i % 12 == 11 else word)
    return " ".join(out)


ODD = [
    None, "", " \n\t", "one two three", "a b c d e f g h i j", "x\ny\nx\n \n \nx \n", "a b c d e a b c d e", "w " * 30,
    "one two three four five six seven eight nine ten eleven one two three four five", "é|ü #1 & <b> 100% * $", "naïve x " * 7,
]
JUNK = [
    prose(900, "en", 200).upper().replace(" ", "!! "), " | ".join(prose(901, "en", 200).split()), prose(902, "de", 300).replace(" ", " 12 "),
    " ".join(prose(903, "en", 400)[i : i + 3] for i in range(0, 1500, 7)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, "en" if i % 3 else "de", 40 + 7 * i), "en" if i % 3 else "de", 0, "", 0, "") for i in range(90)]
    rows += [(100 + i, text, "en", 0, "", 0, "") for i, text in enumerate(ODD)]
    rows += [(200 + i, text, "de" if i == 2 else "en", 0, "", 0, "") for i, text in enumerate(JUNK)]
    rows += [(300, prose(300, "de", 300), None, 0, "", 0, ""), (None, prose(301, "en", 300), "en", 0, "", 0, ""), rows[5], rows[5]]
    rows += [(400, "long " + prose(302, "en", 200_000), "en", 0, "", 0, "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def counts(text: str) -> tuple:
    words = WORD.findall(text)
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts(docs):
    want = sorted(((row["doc_id"], *counts(row["text"] or "")) for row in docs.collect()), key=repr)
    found = text_quality(docs)
    assert sorted((tuple(row)[:7] for row in found.collect()), key=repr) == want


def test_verdict(docs):
    kept = {row["doc_id"]: row["kept"] for row in text_quality(docs).collect()}
    assert all(kept[i] for i in [*range(90), 300, 400, None])
    assert not any(kept[200 + i] for i in range(len(JUNK)))


def test_language_without_reference(spark, docs):
    """A language with hardly any text has nothing to be compared with."""
    rare = spark.createDataFrame([(500, "Қазақ тілі " * 3 + " ".join(f"сөз{i}" for i in range(150)), "kk", 0, "", 0, "")], SCHEMA)
    found = text_quality(docs.unionByName(rare)).where("doc_id = 500").first()
    assert found["kept"] and found["class_distance"] is None and found["common_word_distance"] is None


def test_empty_table(docs):
    assert text_quality(docs.limit(0)).collect() == []


def distance(p: list[float], q: list[float]) -> float:
    total = sum(x * math.log2(2 * x / (a + b)) for a, b in zip(p, q) for x in (a, b) if x > 0)
    return math.sqrt(max(total / 2, 0))


def test_distances(spark):
    row = spark.range(1).select(
        F.expr("array(10L, 0L, 30L, 0L, 60L)").alias("classes"),
        F.expr("array(struct('the' AS word, 5 AS uses), struct('x' AS word, 2 AS uses))").alias("common"),
        F.expr("struct(array(0.1D, 0.2D, 0D, 0D, 0.7D) AS classes, map('the', 0.2D, 'of', 0.1D) AS common)").alias("reference"),
    ).select(
        class_distance(F.col("classes"), F.col("reference")), common_word_distance(F.col("common"), F.lit(50), F.col("reference"))
    ).first()
    assert row[0] == pytest.approx(distance([0.1, 0, 0.3, 0, 0.6], [0.1, 0.2, 0, 0, 0.7]))
    assert row[1] == pytest.approx(distance([0.1, 0, 0.9], [0.2, 0.1, 0.7]))
