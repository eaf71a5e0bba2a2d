"""Plain-Python versions of the jobs, used as independent checks on small tables."""

from __future__ import annotations

import re
from collections import Counter

import duckdb

LETTERS = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


def load(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(f"SELECT * FROM '{folder}/{table}.parquet'")
    names = rel.columns
    return [dict(zip(names, r)) for r in rel.fetchall()]


def words(text, lowercase: bool = True) -> list[str]:
    if text is None:
        return []
    return (text.lower() if lowercase else text).split()


def clean(text):
    """Read from left to right: mentions, links and all but letters, spaces and ' become gaps."""
    if text is None:
        return None
    kept, at = [], 0
    while at < len(text):
        end = at + 1
        if text[at] == "@":
            while end < len(text) and text[end] in LETTERS:
                end += 1
        elif text[at] in LETTERS:
            while end < len(text) and (text[end].isalnum() or text[end] == "_"):
                end += 1
            if text.startswith("://", end) and text[end + 3 : end + 4].strip():
                end += len(text[end:].split(maxsplit=1)[0])
            else:
                end = at + 1
                kept.append(text[at])
                at = end
                continue
        elif text[at] in " '\t":
            kept.append(text[at])
            at = end
            continue
        kept.append(" ")
        at = end
    return " ".join("".join(kept).split())


def stop_set(folder: str, list_name: str = "core") -> set[str]:
    return {r["word"] for r in load(folder, "stopword_lists") if r["list_name"] == list_name}


def ranked(counter: Counter, k: int, key=None) -> list[tuple]:
    key = key or (lambda item: (-item[1], item[0]))
    best = sorted(counter.items(), key=key)[: max(k, 0)]
    return [(i + 1, w, c) for i, (w, c) in enumerate(best)]


def corpus_order(lines: list[dict]) -> list[dict]:
    return sorted(lines, key=lambda r: (r["file_id"], r["line_no"], r["line_id"]))


def text_bytes(text) -> int:
    return (len(text.encode("utf-8")) if text is not None else 0) + 1


def parse_record(value: str):
    parts = value.split("\t")
    if len(parts) != 2:
        return None
    if not re.fullmatch(r" *[+-]?[0-9]+ *", parts[1]):
        return None
    n = int(parts[1].strip(" "))
    if not -(2**63) <= n < 2**63:
        return None
    return parts[0], n
