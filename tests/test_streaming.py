"""Streams and the incremental table: arrival in pieces, restarts, redelivery, late lines."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import brute
import pytest
from conftest import rows

from lexitally.plans.words import word_counts
from lexitally.sources.tables import corpus_lines, stop_list
from lexitally.streaming import incremental, word_streams

EPOCH = datetime(1970, 1, 1)


def utc(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture()
def arriving(spark, folder):
    """A folder whose corpus_lines table is a folder that receives new files over time."""
    root = tempfile.mkdtemp(prefix="lexitally-arrive-")
    for name in ("stopword_lists", "corpus_files"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def deliver(spark, folder, root, part, condition):
    spark.read.parquet(f"{folder}/corpus_lines.parquet").where(condition).coalesce(1).write.parquet(
        f"{root}/corpus_lines.parquet/part={part}"
    )


def test_stream_restarts_without_double_counting(spark, folder, arriving, out_dir):
    deliver(spark, folder, arriving, 1, "file_id < 20")
    word_streams.streaming_word_counts(spark, arriving, out_dir=out_dir).collect()
    deliver(spark, folder, arriving, 2, "file_id >= 20")
    # Redelivery of lines already counted (same line_id, same content) must not count again.
    deliver(spark, folder, arriving, 3, "file_id < 5")
    got = word_streams.streaming_word_counts(spark, arriving, out_dir=out_dir)
    lines = {r["line_id"]: r["text"] for r in brute.load(folder, "corpus_lines")}
    stops = brute.stop_set(folder)
    expected = Counter(w for t in lines.values() for w in brute.words(t) if w not in stops)
    assert sorted((r.word, r.cnt) for r in got.collect()) == sorted(expected.items())


def _distinct_timed_lines(folder):
    seen = {}
    for r in brute.load(folder, "corpus_lines"):
        if r["published_at"] is not None:
            seen[r["line_id"]] = (utc(r["published_at"]), r["text"])
    return seen.values()


def test_daily_top_words(spark, folder, out_dir):
    stops = brute.stop_set(folder)
    per_day = defaultdict(Counter)
    for ts, text in _distinct_timed_lines(folder):
        per_day[datetime(ts.year, ts.month, ts.day)].update(w for w in brute.words(text) if w not in stops)
    expected = [(day, *row) for day, c in per_day.items() for row in brute.ranked(c, 10)]
    got = word_streams.streaming_top_words_per_day(spark, folder, out_dir=out_dir)
    assert sorted((utc(r.day_start), r.rank, r.word, r.cnt) for r in got.collect()) == sorted(expected)


def test_sliding_windows_of_a_day_every_six_hours(spark, folder, out_dir):
    stops = brute.stop_set(folder)
    six = timedelta(hours=6)
    per_window = defaultdict(Counter)
    for ts, text in _distinct_timed_lines(folder):
        start = EPOCH + ((ts - EPOCH) // six) * six
        for back in range(4):
            per_window[start - back * six].update(w for w in brute.words(text) if w not in stops)
    expected = [(s, *row) for s, c in per_window.items() for row in brute.ranked(c, 10) if c]
    got = word_streams.trending_words_sliding(spark, folder, out_dir=out_dir)
    assert sorted((utc(r.window_start), r.rank, r.word, r.cnt) for r in got.collect()) == sorted(expected)


def test_sliding_windows_count_each_word_once(spark, folder, out_dir):
    word_streams.trending_words_sliding(spark, folder, out_dir=out_dir)
    stops = brute.stop_set(folder)
    words = sum(w not in stops for _, text in _distinct_timed_lines(folder) for w in brute.words(text))
    assert spark.read.parquet(f"{out_dir}/quarters/log").agg({"cnt": "sum"}).first()[0] == words


@pytest.mark.parametrize("k", [0, 1, 3, 50])
def test_top_words_of_sliding_days(spark, k):
    """Made-up counts: busy and quiet quarters, gaps, ties, and words that rank only by their sum."""
    choose, six = random.Random(5), timedelta(hours=6)
    counts = {}
    for quarter in [*range(9), 12, 20, 21]:
        for word in choose.sample("abcdefghijklmnopqrst", 2 if quarter % 4 == 3 else 15):
            counts[datetime(2026, 3, 28) + quarter * six, word] = choose.choice([1, 2, 3, 8]) * (1 if quarter % 2 else 5)
    per_window = defaultdict(Counter)
    for (start, word), cnt in counts.items():
        for back in range(4):
            per_window[start - back * six][word] += cnt
    expected = [(start, *row) for start, c in per_window.items() for row in brute.ranked(c, k)]
    frame = spark.createDataFrame([(*key, cnt) for key, cnt in counts.items()], "window_start timestamp, word string, cnt bigint")
    got = word_streams.top_words_of_sliding_days(frame, k).select("window_start", "rank", "word", "cnt")
    assert rows(got) == sorted(expected, key=repr)


def test_incremental_table_survives_stops(spark, folder, out_dir):
    batch = rows(word_counts(corpus_lines(spark, folder), stop_list(spark, folder)))
    files = incremental.pending_files(spark, folder, out_dir).count()
    assert incremental.update_word_count_table(spark, folder, out_dir, files_per_commit=7, max_commits=2) == 14
    partial = rows(incremental.read_word_count_table(spark, out_dir))
    assert partial != batch
    # A run that stops after writing the counts of the rest, but before the commit, changes nothing.
    pending = incremental.pending_files(spark, folder, out_dir)
    number, _ = incremental.prepare_version(spark, folder, out_dir, pending)
    assert rows(incremental.read_word_count_table(spark, out_dir)) == partial
    assert incremental.pending_files(spark, folder, out_dir).count() == files - 14
    # Neither does one that stops while it writes the commit record.
    with open(f"{out_dir.removeprefix('file:')}/commits/{number}", "w") as record:
        record.write("version-")
    assert rows(incremental.read_word_count_table(spark, out_dir)) == partial
    assert incremental.update_word_count_table(spark, folder, out_dir) == files - 14
    assert incremental.update_word_count_table(spark, folder, out_dir) == 0
    assert rows(incremental.read_word_count_table(spark, out_dir)) == batch


def test_incremental_table_counts_unregistered_files(spark, tiny_folder, out_dir):
    """Lines whose file is missing from corpus_files count like all others."""
    root = tempfile.mkdtemp(prefix="lexitally-unregistered-")
    for name in ("corpus_lines", "stopword_lists"):
        spark.read.parquet(f"{tiny_folder}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    spark.read.parquet(f"{tiny_folder}/corpus_files.parquet").where("file_id = 0").write.parquet(f"{root}/corpus_files.parquet")
    batch = word_counts(corpus_lines(spark, root), stop_list(spark, root))
    assert rows(incremental.incremental_word_counts(spark, root, out_dir)) == rows(batch)


def test_long_running_stream_picks_up_new_files(spark, folder, arriving, out_dir):
    deliver(spark, folder, arriving, 1, "file_id < 20")
    query = word_streams.start_word_count_stream(spark, arriving, out_dir, processing_time="1 second")
    try:
        query.processAllAvailable()
        deliver(spark, folder, arriving, 2, "file_id >= 20")
        query.processAllAvailable()
    finally:
        query.stop()
    got = word_streams.latest_values(spark, f"{out_dir}/log", ["word"], ["cnt"])
    lines = {r["line_id"]: r["text"] for r in brute.load(folder, "corpus_lines")}
    stops = brute.stop_set(folder)
    expected = Counter(w for t in lines.values() for w in brute.words(t) if w not in stops)
    assert sorted((r.word, r.cnt) for r in got.collect()) == sorted(expected.items())


def test_compacted_log_reads_the_same_table(spark, folder, arriving, out_dir):
    log = f"{out_dir}/log"
    deliver(spark, folder, arriving, 1, "file_id < 15")
    word_streams.run_update_stream(word_streams.running_word_counts(spark, arriving), log)
    first = word_streams.compact_update_log(spark, log, ["word"], ["cnt"], f"{out_dir}/snapshots")
    deliver(spark, folder, arriving, 2, "file_id >= 15 AND file_id < 30")
    word_streams.run_update_stream(word_streams.running_word_counts(spark, arriving), log)
    second = word_streams.compact_update_log(spark, log, ["word"], ["cnt"], f"{out_dir}/snapshots", previous=first)
    deliver(spark, folder, arriving, 3, "file_id >= 30")
    word_streams.run_update_stream(word_streams.running_word_counts(spark, arriving), log)
    full = rows(word_streams.latest_values(spark, log, ["word"], ["cnt"]))
    assert rows(word_streams.latest_values(spark, log, ["word"], ["cnt"], snapshot=second)) == full
    assert rows(word_streams.latest_values(spark, log, ["word"], ["cnt"], snapshot=first)) == full


def test_rows_of_a_single_batch_are_not_moved(spark, folder, arriving, out_dir):
    def moved(table):
        return "Exchange" in table._jdf.queryExecution().executedPlan().toString()

    deliver(spark, folder, arriving, 1, "file_id < 20")
    first = word_streams.windowed_word_counts(spark, arriving, out_dir=out_dir)
    assert not moved(first)
    before = {(r.window_start, r.word): r.cnt for r in first.collect()}
    assert len(before) == first.count()
    deliver(spark, folder, arriving, 2, "file_id >= 20")
    second = word_streams.windowed_word_counts(spark, arriving, out_dir=out_dir)
    assert moved(second) and rows(second) == rows(word_streams.windowed_word_counts(spark, folder))
    assert any(before.get((r.window_start, r.word), r.cnt) < r.cnt for r in second.collect())


def test_an_update_log_without_rows_is_an_empty_table(spark, out_dir):
    spark.createDataFrame([], "word string, cnt bigint").write.parquet(f"{out_dir}/batch_id=0")
    table = word_streams.latest_values(spark, out_dir, ["word"], ["cnt"])
    assert table.columns == ["word", "cnt"] and table.collect() == []


def test_lines_that_arrive_late_still_count(spark, tiny_folder, out_dir):
    """Made-up lines: the newest file is delivered first, then lines 31 and 90 days older."""
    root = tempfile.mkdtemp(prefix="lexitally-late-")
    spark.read.parquet(f"{tiny_folder}/stopword_lists.parquet").write.parquet(f"{root}/stopword_lists.parquet")
    schema = spark.read.parquet(f"{tiny_folder}/corpus_lines.parquet").schema
    newest = datetime(2026, 4, 10)
    for i, days in enumerate((0, 31, 90)):
        line = [(i, 0, i + 1, "s0", newest - timedelta(days=days), f"day{days}")]
        spark.createDataFrame(line, schema).coalesce(1).write.parquet(f"{root}/corpus_lines.parquet/part={i}")
        counts = word_streams.streaming_word_counts(spark, root, out_dir=f"{out_dir}/all").collect()
        if days <= 31:
            windows = word_streams.windowed_word_counts(spark, root, out_dir=f"{out_dir}/windows").collect()
    assert {r["word"] for r in counts} == {"day0", "day31", "day90"}
    assert {r["word"] for r in windows} == {"day0", "day31"}
