"""Parsing and formatting of stored `word<TAB>count` lines."""

from __future__ import annotations

from lexitally.functions.records import format_record, record_count, record_status, record_word

# (line, expected status, expected word, expected count)
CASES = [
    ("apple\t2", "ok", "apple", 2),
    ("pear\t 7 ", "ok", "pear", 7),
    ("apple\t+5", "ok", "apple", 5),
    ("fig\t-3", "ok", "fig", -3),
    ("Apple\t1", "ok", "Apple", 1),
    ("\t4", "ok", "", 4),
    ("big\t9223372036854775807", "ok", "big", 9223372036854775807),
    ("small\t-9223372036854775808", "ok", "small", -9223372036854775808),
    ("over\t9223372036854775808", "bad_count", "over", None),
    ("plum\t1.5", "bad_count", "plum", None),
    ("plum\tx", "bad_count", "plum", None),
    ("plum\t1_000", "bad_count", "plum", None),
    ("plum\t3e2", "bad_count", "plum", None),
    ("plum\t\u0661\u0662", "bad_count", "plum", None),
    ("plum\t", "bad_count", "plum", None),
    ("plum\t+ 5", "bad_count", "plum", None),
    ("plum\t5\r", "bad_count", "plum", None),
    ("plum\t5\n", "bad_count", "plum", None),
    ("timer: map phase took 0.5 s\t", "bad_count", "timer: map phase took 0.5 s", None),
    ("no tab here", "malformed", None, None),
    ("a\t1\t2", "malformed", None, None),
    ("", "malformed", None, None),
]


def test_record_parsing(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "value string")
    got = df.select(
        "value", record_status("value").alias("s"), record_word("value").alias("w"), record_count("value").alias("c")
    ).collect()
    assert [(r.value, r.s, r.w if r.s != "malformed" else None, r.c) for r in got] == CASES


def test_format_then_parse_round_trip(spark):
    df = spark.createDataFrame([("it's", 3), ('"quoted"', -1), ("", 0)], "word string, cnt bigint")
    lines = df.select(format_record("word", "cnt").alias("value"))
    assert [r.value for r in lines.collect()] == ["it's\t3", '"quoted"\t-1', "\t0"]
    back = lines.select(record_word("value").alias("word"), record_count("value").alias("cnt"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
