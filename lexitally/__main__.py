"""Command line: count plain text files, or run one job over a folder of tables.

    python -m lexitally count /corpus/*.txt --stopwords stop.txt --k 100 --out /shared/top100
    python -m lexitally rerank /shared/counts --stopwords stop.txt --k 100 --out /shared/merged
    python -m lexitally ingest /corpus --out /shared/lines.parquet
    python -m lexitally list
    python -m lexitally explain top100_words --tables /data/tables
    python -m lexitally run top100_words --tables /data/tables [--out /shared/out] [--show 20]
        [--save /shared/result.parquet] [--master local[*]] [--set name=value ...]

`--set` passes a keyword argument to the job: `--set k=10`, `--set run_ids=1,4`,
`--set shard_bytes=268435456`.  Numbers become ints; a comma makes a list.

The session's `spark.checkpoint.dir` must name a folder every executor can reach; jobs
that store files write under it unless --out is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lexitally.jobs import JOBS
from lexitally.plans import text_files
from lexitally.session import build_session


def parse_setting(text: str) -> tuple[str, object]:
    """`name=value` with ints and comma-separated lists of ints recognised."""
    name, _, raw = text.partition("=")
    if not name or not _:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")

    def convert(value: str):
        try:
            return int(value)
        except ValueError:
            return value

    value = [convert(v) for v in raw.split(",")] if "," in raw else convert(raw)
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lexitally", description="Word-frequency jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    explain = sub.add_parser("explain", help="print the formatted physical plan of a job's result")
    explain.add_argument("job", choices=sorted(JOBS))
    explain.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    explain.add_argument("--master", help="Spark master, e.g. local[*]")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="folder for the job's stored output, if it stores any")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--save", help="also save the result as Parquet here")
    run.add_argument("--master", help="Spark master, e.g. local[*]")
    run.add_argument("--set", dest="settings", action="append", type=parse_setting, default=[],
                     help="job keyword argument, name=value")
    for name, about in (
        ("count", "rank the most frequent words of text files"),
        ("rerank", "merge stored count files and rank their words"),
        ("ingest", "store text files as a table of numbered lines"),
    ):
        command = sub.add_parser(name, help=about)
        command.add_argument("files", nargs="+", help="files or folders")
        command.add_argument("--out", required=True, help="new folder for the result")
        command.add_argument("--master", help="Spark master, e.g. local[*]")
        command.add_argument("--show", type=int, default=20, help="rows to print")
        if name != "ingest":
            command.add_argument("--stopwords", help="stop-word file, one word per line")
            command.add_argument("--k", type=int, default=100, help="how many words to keep")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34} {doc[0] if doc else ''}")
        return 0

    spark = build_session(master=args.master)
    if args.command == "ingest":
        text_files.ingest_files(spark, args.files, args.out).show(args.show, truncate=False)
        return 0
    if args.command in ("count", "rerank"):
        rank = text_files.count_files if args.command == "count" else text_files.rerank_files
        rank(spark, args.files, args.stopwords, args.k, args.out).orderBy("rank").show(args.show, truncate=False)
        return 0
    if args.command == "explain":
        # Jobs that store files write them first; the plan shown is that of the returned rows.
        JOBS[args.job](spark, args.tables).explain("formatted")
        return 0
    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    kwargs = dict(args.settings)
    unknown = [name for name in kwargs if name not in params]
    if unknown:
        parser.error(f"{args.job} takes no argument {', '.join(unknown)}")
    if args.out:
        for name in ("out_dir", "table_dir"):
            if name in params:
                kwargs[name] = args.out
    result = job(spark, args.tables, **kwargs)
    if args.save:
        result.write.parquet(args.save)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
