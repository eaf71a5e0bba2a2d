"""Jobs over plain files against plain Python, on the stored files and on bytes made up for the test."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter

import pytest
from conftest import data_folder, rows

from lexitally.__main__ import main
from lexitally.operators.counts import merge_count_tables, sum_counts
from lexitally.plans import text_files
from lexitally.sinks.text import read_count_lines, write_bucketed_counts
from lexitally.sources.file_contents import file_lines, numbered_lines

MARK = "﻿"
# Pieces that files are made of here: text, line ends, and bytes that are no UTF-8.
PIECES = [b"a", b" the ", b"\n", b"\r\n", b"\r", b"\xe9", b"\x92", b"\xe2\x82", b"\xed\xa0\x80", b"\xff", *(
    c.encode() for c in ("é", "�", MARK, "😀", "\x0b", "\x85", " ", "Σ")
)]


def decoded(content: bytes, mark: bool = False) -> str:
    text = content.decode("utf-8", "replace")
    return text if mark or not text.startswith(MARK) else text[1:]


def lines_of(content: bytes) -> list[tuple[int, str, bool]]:
    found = [re.split("\r\n|\r|\n", decoded(c)) for c in (content, content.replace("�".encode(), b"?"))]
    if found[0][-1] == "":
        found = [lines[:-1] for lines in found]
    return [(i + 1, text, "�" in search) for i, (text, search) in enumerate(zip(*found))]


def stored(spark, folder, name):
    return [tuple(row) for row in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def core_words(spark, folder):
    return {text for name, content in stored(spark, folder, "stopword_text_files") if name == "core" for _, text, _ in lines_of(content)}


def ranked(totals, k=100):
    best = sorted(totals.items(), key=lambda item: (-item[1], item[0].encode()))[:k]
    return [(i + 1, word, cnt) for i, (word, cnt) in enumerate(best)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_folder(request.param)


def test_lines_of_any_bytes(spark):
    choose = random.Random(1)
    files = [(i, b"".join(choose.choices(PIECES, k=i % 12))) for i in range(600)]
    found = file_lines(spark.createDataFrame(files, "id int, content binary"), "id")
    assert rows(found) == sorted(((i, *line) for i, content in files for line in lines_of(content)), key=repr)


def test_large_files_are_read_in_pieces(spark):
    """Line numbers go on from one piece of a file to the next."""
    folder = tempfile.mkdtemp(prefix="lexitally-pieces-")
    contents = {"a.txt": b"".join(b"line %d\xe9\r\n" % i for i in range(5000)), "b.txt": (MARK + "x\n\ny").encode(), "c.txt": b""}
    for name, content in contents.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)
    old = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        found = sorted((os.path.basename(path), *line) for path, *line in numbered_lines(spark, folder).collect())
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert found == [(name, *line) for name, content in contents.items() for line in lines_of(content)]


def test_ingest(spark, tables):
    want = sorted(((i, *line) for i, _, content in stored(spark, tables, "corpus_text_files") for line in lines_of(content)), key=repr)
    assert rows(text_files.text_file_ingest(spark, tables)) == want


def restored(content: bytes) -> tuple[str, int]:
    """Characters of a line, byte by byte: well-formed ones as they are, others as Windows-1252."""
    out, damaged, i = "", 0, 0
    while i < len(content):
        for size in (1, 2, 3, 4):
            try:
                out += content[i : i + size].decode()
                break
            except UnicodeDecodeError:
                size = 0
        if not size:
            out, damaged, size = out + content[i : i + 1].decode("cp1252", "replace"), damaged + 1, 1
        i += size
    return out, damaged


def test_repaired_files(spark, out_dir):
    choose = random.Random(2)
    files = [(i, f"f{i}", b"".join(choose.choices([*PIECES, b"\x81"], k=i % 12))) for i in range(400)]
    frame = spark.createDataFrame(files, "text_file_id bigint, path string, content binary").repartition(3)
    want_files, want_lines = [], []
    for i, path, content in files:
        pieces = re.split(b"(\r\n|\r|\n)", content)
        lines = [restored(piece) for piece in pieces]
        want_files.append((i, path, "".join(text for text, _ in lines).encode()))
        want_lines += [
            (i, n + 1, text[1:] if n == 0 and text.startswith(MARK) else text, damaged)
            for n, (text, damaged) in enumerate(lines[::2]) if damaged
        ]
    found = text_files.repair_files(frame, f"{out_dir}/once")
    assert sorted((r.text_file_id, r.path, bytes(r.content)) for r in found.collect()) == want_files
    assert rows(found.selectExpr("text_file_id", "inline(repaired)")) == sorted(want_lines, key=repr)
    again = text_files.repair_files(found, f"{out_dir}/twice")
    assert sorted((r.text_file_id, r.path, bytes(r.content)) for r in again.collect()) == want_files
    assert again.where("size(repaired) > 0").count() == 0


def test_repaired_table(spark, tables, out_dir):
    damaged = {(i, n) for i, _, content in stored(spark, tables, "corpus_text_files") for n, _, bad in lines_of(content) if bad}
    found = text_files.repaired_text_files(spark, tables, out_dir).collect()
    assert {(r.text_file_id, r.line_no) for r in found} == damaged and damaged
    assert text_files.text_file_ingest(spark, out_dir).where("damaged").count() == 0


def test_top_words(spark, tables, out_dir):
    text = " ".join(decoded(content) + " " for _, _, content in stored(spark, tables, "corpus_text_files"))
    stops = core_words(spark, tables)
    want = ranked(Counter(word for word in text.lower().split() if word not in stops))
    found = text_files.top_words_of_text_files(spark, tables, out_dir)
    assert sorted(map(tuple, found.collect())) == want
    assert sorted(map(tuple, read_count_lines(spark, out_dir).collect())) == sorted((word, cnt) for _, word, cnt in want)
    assert text_files.top_words_of_text_files(spark, tables, k=0).collect() == []


def test_rerank_count_files(spark, tables, out_dir):
    totals, bad, stops = Counter(), [], core_words(spark, tables)
    for _, path, content in stored(spark, tables, "count_text_files"):
        lines = decoded(content, mark=True).split("\n")
        for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines):
            word, *rest = line.split("\t")
            if len(rest) == 1 and re.fullmatch(" *[+-]?[0-9]+ *", rest[0]) and -(2**63) <= int(rest[0]) < 2**63:
                if word.lower() not in stops:
                    totals[word] += int(rest[0])
            else:
                bad.append((path, i + 1, line))
    found = text_files.rerank_count_files(spark, tables, out_dir)
    assert dict(found.dtypes)["cnt"] == "decimal(38,0)"
    assert sorted((rank, word, int(cnt)) for rank, word, cnt in found.collect()) == ranked(totals)
    set_aside = spark.read.parquet(f"{out_dir}/bad_lines").select("path", "line_no", "value")
    assert sorted(map(tuple, set_aside.collect())) == sorted(bad)


def test_stop_word_files_beside_stored_lists(spark, tables):
    in_files = {(name, text) for name, content in stored(spark, tables, "stopword_text_files") for _, text, _ in lines_of(content)}
    in_table = {(name, word) for name, _, word in stored(spark, tables, "stopword_lists")}
    want = [(*entry, entry in in_files, entry in in_table) for entry in in_files | in_table]
    assert rows(text_files.stopword_file_load(spark, tables)) == sorted(want, key=repr)


def test_command_line(spark, out_dir, capsys):
    folder = tempfile.mkdtemp(prefix="lexitally-files-")
    for name, content in {"a.txt": f"{MARK}The cat\rthe CAT sat", "b.txt": "a dog\r\n"}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(content)
    stops = os.path.join(tempfile.mkdtemp(prefix="lexitally-stops-"), "stop.txt")
    with open(stops, "w", encoding="utf-8", newline="") as file:
        file.write(f"{MARK}the\r\na")
    assert main(["count", folder, "--stopwords", stops, "--k", "2", "--out", f"{out_dir}/top"]) == 0
    assert sorted(map(tuple, read_count_lines(spark, f"{out_dir}/top").collect())) == [("cat", 2), ("dog", 1)]
    assert main(["rerank", f"{out_dir}/top", "--k", "1", "--out", f"{out_dir}/again"]) == 0
    assert [tuple(row) for row in read_count_lines(spark, f"{out_dir}/again/ranked").collect()] == [("cat", 2)]
    assert main(["ingest", folder, "--out", f"{out_dir}/lines"]) == 0
    assert spark.read.parquet(f"{out_dir}/lines").count() == 3
    assert "cat" in capsys.readouterr().out


def test_totals_beyond_64_bits(spark):
    most = 2**63 - 1
    counts = spark.createDataFrame([("a", most), ("a", 1), ("b", most), ("b", 1), ("b", -1), ("c", 2)], "word string, cnt bigint")
    assert rows(sum_counts(counts)) == rows(merge_count_tables(counts)) == [("a", None), ("b", most), ("c", 2)]
    assert {word: int(cnt) for word, cnt in sum_counts(counts, exact=True).collect()} == {"a": most + 1, "b": most, "c": 2}


def test_buckets_keep_a_byte_order_mark(spark, out_dir):
    words = [(f"{MARK}w{i}", i) for i in range(20)]
    write_bucketed_counts(spark.createDataFrame(words, "word string, cnt bigint").repartition(8), out_dir, 4)
    assert sorted(tuple(row)[:2] for row in read_count_lines(spark, out_dir).select("word", "cnt").collect()) == sorted(words)
