"""Jobs checked against plain-Python versions of themselves on whole small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute
import pytest
from pyspark.sql import functions as F
from conftest import data_folder

from lexitally.plans import experiments, run_log, shards, stored_counts, tokens


@pytest.fixture(scope="module")
def lines(folder):
    return brute.load(folder, "corpus_lines")


def test_cleaned_top_words(spark, folder, lines):
    stops = brute.stop_set(folder)
    counts = Counter(
        w for r in lines for w in brute.words(brute.clean(r["text"])) if w != "'" and w not in stops
    )
    got = [tuple(r) for r in experiments.cleaned_top_words(spark, folder).orderBy("rank").collect()]
    assert got == brute.ranked(counts, 100)
    assert all(set(w) <= set("abcdefghijklmnopqrstuvwxyz'") for _, w, _ in got)


def test_clean_corpus_text(spark, folder, lines):
    expected = sorted((r["line_id"], brute.clean(r["text"])) for r in lines)
    got = sorted(tuple(r) for r in tokens.clean_corpus_text(spark, folder).collect())
    assert got == expected


def _run_counts(folder, lines, run):
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["file_id"]].append(r["text"])
    stops = brute.stop_set(folder, run["stop_list"] or "core")
    lower = True if run["lowercase"] is None else run["lowercase"]
    min_len = run["min_length"] or 0
    counts = Counter()
    for file_id in run["input_files"]:
        for text in by_file.get(file_id, []):
            counts.update(w for w in brute.words(text, lower) if len(w) > min_len and w not in stops)
    return counts


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_run_configured_jobs(spark, scale):
    folder = data_folder(scale)
    lines = brute.load(folder, "corpus_lines")
    expected = []
    for run in brute.load(folder, "job_runs"):
        k = 10 if run["k"] is None else run["k"]
        expected += [(run["run_id"], *row) for row in brute.ranked(_run_counts(folder, lines, run), k)]
    got = [tuple(r) for r in run_log.run_configured_jobs(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_rerunning_a_run_replaces_only_its_output(spark, folder, out_dir):
    first = run_log.run_configured_jobs(spark, folder, out_dir=out_dir)
    before = sorted(tuple(r) for r in first.collect())
    run_ids = sorted({r[0] for r in before})
    again = run_log.run_configured_jobs(spark, folder, out_dir=out_dir, run_ids=run_ids[:1])
    assert sorted(tuple(r) for r in again.collect()) == [r for r in before if r[0] == run_ids[0]]
    assert {r["run_id"] for r in spark.read.text(out_dir).where("value != ''").collect()} == set(run_ids)


def test_a_rerun_without_rows_empties_the_list(spark, folder, out_dir):
    run_id = run_log.run_configured_jobs(spark, folder, out_dir=out_dir).first()["run_id"]
    changed = f"{out_dir}-tables"
    for name in ("corpus_lines", "corpus_files", "stopword_lists", "job_runs"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table = table.withColumn("k", F.lit(0).cast(table.schema["k"].dataType)) if name == "job_runs" else table
        table.write.parquet(f"{changed}/{name}.parquet")
    again = run_log.run_configured_jobs(spark, changed, out_dir=out_dir, run_ids=[run_id])
    assert again.columns == ["run_id", "rank", "word", "cnt"] and again.count() == 0
    assert spark.read.text(out_dir).where(f"run_id = {run_id} AND value != ''").count() == 0


def test_flagged_runs_can_be_left_out(spark, folder):
    flagged = {r["run_id"] for r in run_log.run_config_checks(spark, folder).collect()}
    every = {r["run_id"] for r in run_log.run_configured_jobs(spark, folder).collect()}
    valid = {r["run_id"] for r in run_log.run_configured_jobs(spark, folder, valid_only=True).collect()}
    assert valid == every - flagged


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_stored_counts(spark, scale):
    folder = data_folder(scale)
    lines = brute.load(folder, "corpus_lines")
    runs = {r["run_id"]: r for r in brute.load(folder, "job_runs")}
    stored = Counter()
    for rec in brute.load(folder, "count_records"):
        parsed = brute.parse_record(rec["value"])
        if parsed:
            stored[(rec["run_id"], parsed[0])] += parsed[1]
    fresh = {rid: _run_counts(folder, lines, run) for rid, run in runs.items()}
    expected = []
    for (rid, word), cnt in stored.items():
        true = fresh.get(rid, Counter()).get(word, 0)
        status = "equal" if cnt == true else ("under" if cnt < true else "over")
        expected.append((rid, word, cnt, true, status))
    got = [tuple(r) for r in stored_counts.audit_stored_counts(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_config_checks(spark, scale):
    folder = data_folder(scale)
    lists = {r["list_name"] for r in brute.load(folder, "stopword_lists")}
    files = {r["file_id"] for r in brute.load(folder, "corpus_files")}
    expected = []
    for run in brute.load(folder, "job_runs"):
        problems = set()
        if run["k"] is not None and run["k"] <= 0:
            problems.add("k_not_positive")
        if run["stop_list"] is not None and run["stop_list"] not in lists:
            problems.add("unknown_stop_list")
        if not run["input_files"]:
            problems.add("no_input")
        if any(f not in files for f in run["input_files"]):
            problems.add("missing_input")
        if len(set(run["input_files"])) != len(run["input_files"]):
            problems.add("repeated_input")
        if run["finished_at"] is not None and run["finished_at"] < run["started_at"]:
            problems.add("bad_times")
        if run["status"].strip(" ").lower() not in ("succeeded", "failed", "killed", "running"):
            problems.add("unknown_status")
        if problems:
            expected.append((run["run_id"], sorted(problems)))
    got = [(r.run_id, list(r.problems)) for r in run_log.run_config_checks(spark, folder).collect()]
    assert sorted(got) == sorted(expected)
    flagged = {r for r, _ in expected}
    assert set(run_log.runnable_runs(spark, folder)) == {r["run_id"] for r in brute.load(folder, "job_runs")} - flagged


def test_top100_words_per_stop_list(spark, folder, lines):
    all_words = Counter(w for r in lines for w in brute.words(r["text"]))
    expected = []
    for name in {r["list_name"] for r in brute.load(folder, "stopword_lists")}:
        stops = brute.stop_set(folder, name)
        kept = Counter({w: c for w, c in all_words.items() if w not in stops})
        expected += [(name, *row) for row in brute.ranked(kept, 100)]
    got = [tuple(r) for r in experiments.top100_words_per_stop_list(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("scale,shard_bytes", [("sf0.01", 200_000), ("sf0.01", 536870912), ("odd", 150_000)])
def test_sharded_top_words_report(spark, out_dir, scale, shard_bytes):
    folder = data_folder(scale)
    lines = brute.load(folder, "corpus_lines")
    stops = brute.stop_set(folder)
    offset, merged, first = 0, Counter(), {}
    per_shard = defaultdict(Counter)
    for ordinal, r in enumerate(brute.corpus_order(lines)):
        shard = offset // shard_bytes
        offset += brute.text_bytes(r["text"])
        for pos, w in enumerate(brute.words(r["text"])):
            if w == "'":
                continue
            per_shard[shard][w] += 1
            first.setdefault(w, (ordinal, pos))
    assert len(per_shard) > 1 or shard_bytes > 10**6
    for counts in per_shard.values():
        merged.update({w: (1 if w in stops else c) for w, c in counts.items()})
    expected = brute.ranked(merged, 100, key=lambda item: (-item[1], first[item[0]]))
    got = shards.sharded_top_words_report(spark, folder, out_dir=out_dir, shard_bytes=shard_bytes)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == expected


def test_heavy_hitters_vs_exact_with_pruning(spark, folder, lines):
    from lexitally.operators.sketches import heavy_hitters
    from lexitally.plans.words import corpus_words
    from lexitally.sources.tables import corpus_lines, stop_list

    stops = brute.stop_set(folder)
    exact = Counter(w for r in lines for w in brute.words(r["text"]) if w not in stops)
    n = sum(exact.values())
    support, error = 0.002, 0.002  # 1,000 counters against a far larger vocabulary
    words = corpus_words(corpus_lines(spark, folder).repartition(5), stop_list(spark, folder))
    got = {r.word: r.est_cnt for r in heavy_hitters(words, support=support, error=error).collect()}
    assert len(exact) > 2 * 1000
    for w, c in exact.items():
        if c >= support * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= (support - error) * n
        assert abs(est - exact[w]) <= error * n
