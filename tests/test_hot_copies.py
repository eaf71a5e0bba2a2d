"""A third of all rows are copies of one line: results stay exact."""

from __future__ import annotations

import datetime
import tempfile
from collections import Counter, defaultdict

import brute
import pytest

from lexitally.plans import local_jobs, shards

SHARD = 2_000


@pytest.fixture(scope="module")
def hot_folder(spark):
    # Made-up lines: 600 ordinary lines in 3 files, and one line of file 2 delivered 300 times.
    rows = []
    line_id = 0
    for file_id in (1, 2, 3):
        for line_no in range(1, 201):
            line_id += 1
            words = [f"w{(line_id * 7 + j) % 37}" for j in range(line_id % 5 + 1)]
            rows.append((line_id, file_id, line_no, "s", datetime.datetime(2026, 3, 1), " ".join(words)))
    hot = next(r for r in rows if r[1] == 2 and r[2] == 100)
    rows += [hot] * 300
    folder = tempfile.mkdtemp(prefix="lexitally-hot-")
    spark.createDataFrame(
        rows, "line_id bigint, file_id bigint, line_no bigint, source string, published_at timestamp, text string"
    ).repartition(7).write.parquet(f"{folder}/corpus_lines.parquet")
    spark.createDataFrame([("core", 1, "w3")], "list_name string, line_no int, word string").write.parquet(
        f"{folder}/stopword_lists.parquet"
    )
    return folder


def ordered_lines(folder):
    return brute.corpus_order(brute.load(folder, "corpus_lines"))


def test_first_appearance_with_hot_copies(spark, hot_folder):
    stops = brute.stop_set(hot_folder)
    counts, first = Counter(), {}
    for ordinal, r in enumerate(ordered_lines(hot_folder)):
        for pos, w in enumerate(brute.words(r["text"])):
            if w not in stops:
                counts[w] += 1
                first.setdefault(w, (ordinal, pos))
    expected = brute.ranked(counts, 100, key=lambda item: (-item[1], first[item[0]]))
    got = local_jobs.top_words_first_seen(spark, hot_folder).orderBy("rank").collect()
    assert [tuple(r) for r in got] == expected


def test_shards_with_hot_copies(spark, hot_folder):
    stops = brute.stop_set(hot_folder)
    offset, expected, placed = 0, Counter(), Counter()
    for r in ordered_lines(hot_folder):
        shard = offset // SHARD
        offset += brute.text_bytes(r["text"])
        placed[(r["line_id"], shard)] += 1
        expected.update((shard, w) for w in brute.words(r["text"]) if w not in stops)
    got = shards.per_shard_word_counts(spark, hot_folder, shard_bytes=SHARD).collect()
    assert sorted(((r.shard, r.word), r.cnt) for r in got) == sorted(expected.items())
    written = shards.reshard_corpus(spark, hot_folder, shard_bytes=SHARD).collect()
    assert Counter((r.line_id, r.shard) for r in written) == placed
    per_shard = defaultdict(int)
    for (_, shard), n in placed.items():
        per_shard[shard] += n
    summary = {r.shard: r.lines for r in shards.shard_summary(spark, hot_folder, shard_bytes=SHARD).collect()}
    assert summary == dict(per_shard)


def test_file_frequency_with_hot_copies(spark, hot_folder):
    from lexitally.plans.groups import file_frequency_per_word

    files, lines = defaultdict(set), defaultdict(set)
    for r in brute.load(hot_folder, "corpus_lines"):
        for w in brute.words(r["text"]):
            files[w].add(r["file_id"])
            lines[w].add(r["line_id"])
    expected = sorted((w, len(files[w]), len(lines[w])) for w in files)
    got = sorted(tuple(r) for r in file_frequency_per_word(spark, hot_folder).collect())
    assert got == expected
