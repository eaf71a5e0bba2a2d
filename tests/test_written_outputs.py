"""What the jobs store: clean and quarantined records, set-aside lines, ordered shards."""

from __future__ import annotations

import glob
import os

import brute
import pyarrow.parquet as pq

from lexitally.plans import shards, stored_counts


def local(path: str) -> str:
    return path.replace("file:", "")


def test_validation_writes_clean_and_quarantine_tables(spark, odd_folder, out_dir):
    stored_counts.count_record_validation(spark, odd_folder, out_dir=out_dir).collect()
    records = brute.load(odd_folder, "count_records")
    ok = {(r["run_id"], r["part_file"], r["line_no"]) for r in records if brute.parse_record(r["value"])}
    clean = spark.read.parquet(f"{out_dir}/clean").collect()
    assert {(r.run_id, r.part_file, r.line_no) for r in clean} == ok
    quarantine = spark.read.parquet(f"{out_dir}/quarantine").collect()
    assert {r.reason for r in quarantine} <= {"bad_count", "malformed"}
    assert len(clean) + len(quarantine) == len(records)
    assert all(r.value.count("\t") != 1 for r in quarantine if r.reason == "malformed")


def test_rerank_sets_malformed_lines_aside(spark, odd_folder, out_dir):
    stored_counts.rerank_stored_counts(spark, odd_folder, out_dir=out_dir).collect()
    records = brute.load(odd_folder, "count_records")
    malformed = {(r["run_id"], r["part_file"], r["line_no"]) for r in records if r["value"].count("\t") != 1}
    aside = spark.read.parquet(f"{out_dir}/malformed").collect()
    assert {(r.run_id, r.part_file, r.line_no) for r in aside} == malformed
    ranked = open(glob.glob(os.path.join(local(out_dir), "ranked", "part-*"))[0], encoding="utf-8").read()
    assert ranked.count("\n") == 100


def test_shard_folders_keep_corpus_order(spark, folder, out_dir):
    shards.reshard_corpus(spark, folder, out_dir=out_dir, shard_bytes=200_000).collect()
    folders = sorted(glob.glob(os.path.join(local(out_dir), "shard=*")), key=lambda p: int(p.rsplit("=", 1)[1]))
    assert len(folders) > 3
    previous_last = None
    for shard_folder in folders:
        keys = []
        for part in sorted(glob.glob(os.path.join(shard_folder, "part-*.parquet"))):
            table = pq.read_table(part, columns=["file_id", "line_no", "line_id"])
            keys += list(zip(*(table.column(c).to_pylist() for c in ("file_id", "line_no", "line_id"))))
        assert keys == sorted(keys)
        if previous_last is not None:
            assert previous_last <= keys[0]
        previous_last = keys[-1]


def test_each_run_list_is_stored_under_its_run_id_in_rank_order(spark, folder, out_dir):
    from lexitally.plans import run_log

    ranked = run_log.run_configured_jobs(spark, folder, out_dir=out_dir).collect()
    by_run = {}
    for r in sorted(ranked, key=lambda r: (r.run_id, r.rank)):
        by_run.setdefault(r.run_id, []).append(f"{r.word}\t{r.cnt}")
    for run_id, lines in by_run.items():
        parts = glob.glob(os.path.join(local(out_dir), f"run_id={run_id}", "part-*"))
        text = "".join(open(p, encoding="utf-8").read() for p in sorted(parts))
        assert text.splitlines() == lines
