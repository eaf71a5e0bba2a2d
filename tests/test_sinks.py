"""Stored outputs: what is written reads back whole, in the promised layout."""

from __future__ import annotations

import glob
import os
from collections import Counter

import brute
from conftest import rows

from lexitally.plans import corpus_quality, experiments
from lexitally.plans.words import word_counts
from lexitally.sources.tables import corpus_lines, stop_list


def local(path: str) -> str:
    return path.replace("file:", "")


def test_frequency_table_files_hold_every_kept_word(spark, folder, out_dir):
    back = experiments.word_frequency_table(spark, folder, out_dir=out_dir)
    stops = brute.stop_set(folder)
    kept = [w for r in brute.load(folder, "corpus_lines") for w in brute.words(r["text"]) if w not in stops]
    assert sorted((r.word, r.cnt) for r in back.collect()) == sorted(Counter(kept).items())


def test_text_output_lines_parse_back_exactly(spark, folder, out_dir):
    lines = experiments.count_records_text_output(spark, folder, out_dir=out_dir)
    counts = word_counts(corpus_lines(spark, folder), stop_list(spark, folder))
    parsed = sorted(tuple(v.value.split("\t")) for v in lines.collect())
    assert parsed == sorted((r.word, str(r.cnt)) for r in counts.collect())


def test_compressed_files_are_snappy_and_lossless(spark, folder, out_dir):
    back = experiments.compressed_word_counts(spark, folder, out_dir=out_dir)
    parts = glob.glob(os.path.join(local(out_dir), "part-*"))
    assert parts and all(p.endswith(".snappy") for p in parts)
    expected = word_counts(corpus_lines(spark, folder), stop_list(spark, folder))
    assert rows(back) == rows(expected)


def test_buckets_hold_each_word_once_and_are_stable(spark, folder, out_dir):
    first = experiments.partitioned_word_counts(spark, folder, out_dir=out_dir)
    got = first.collect()
    assert {r.bucket for r in got} <= set(range(8))
    assert len({r.word for r in got}) == len(got)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(local(out_dir), "bucket=*")))
    assert folders == [f"bucket={b}" for b in sorted({r.bucket for r in got})]
    again = experiments.partitioned_word_counts(spark, folder)
    assert rows(again) == rows(first)


def test_report_file_lines(spark, folder, out_dir):
    report = experiments.top_report_file(spark, folder, out_dir=out_dir).orderBy("line_no").collect()
    (path,) = glob.glob(os.path.join(local(out_dir), "*_TOP_100_WORDS.txt"))
    assert os.path.basename(path) == "corpus_lines_TOP_100_WORDS.txt"
    top = experiments.top100_words(spark, folder).orderBy("rank").collect()
    assert [r.value for r in report] == ["Frequency \t Word "] + [f"{r.cnt}\t\t{r.word}" for r in top]
    assert open(path, encoding="utf-8", newline="").read() == "".join(r.value + "\n" for r in report)


def test_text_file_round_trip_splits_only_at_line_ends(spark, odd_folder, out_dir):
    import re

    expected = Counter()
    for r in brute.load(odd_folder, "corpus_lines"):
        pieces = re.split(r"\r\n|\r|\n", (r["text"] or "") + "\n")
        expected.update(pieces[:-1])
    got = Counter(r.text for r in corpus_quality.text_file_roundtrip(spark, odd_folder, out_dir=out_dir).collect())
    bom = "﻿"
    assert {k.lstrip(bom): v for k, v in got.items()} == {k.lstrip(bom): v for k, v in expected.items()}
