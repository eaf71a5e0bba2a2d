"""Merging only the stored counts of runs that succeeded."""

from __future__ import annotations

import datetime

from lexitally.plans.stored_counts import merge_frequency_tables


def test_counts_of_failed_and_unlogged_runs_are_left_out(spark, tmp_path):
    end = datetime.datetime(2026, 3, 1)
    runs = [("done", "succeeded", end), ("broken", "failed", end), ("open", "succeeded", None)]
    spark.createDataFrame(runs, "run_id string, status string, finished_at timestamp").write.parquet(f"{tmp_path}/job_runs.parquet")
    records = [("done", "apple\t3"), ("done", "pear\t1"), ("broken", "apple\t5"), ("unlogged", "fig\t7"), ("open", "pear\t2")]
    spark.createDataFrame(
        [(run, "part-0", n, value) for n, (run, value) in enumerate(records)],
        "run_id string, part_file string, line_no bigint, value string",
    ).write.parquet(f"{tmp_path}/count_records.parquet")

    def merged(**settings):
        return {tuple(r) for r in merge_frequency_tables(spark, str(tmp_path), **settings).collect()}

    assert merged() == {("apple", 8, 2), ("pear", 3, 2), ("fig", 7, 1)}
    assert merged(trusted_only=True) == {("apple", 3, 1), ("pear", 1, 1)}
