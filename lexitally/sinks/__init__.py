"""Sinks: count-record text files, compressed and bucketed variants, report files."""

from lexitally.sinks.text import (
    REPORT_HEADER,
    bucket_of,
    parse_count_lines,
    read_count_lines,
    read_ranked_lines,
    read_report,
    report_lines,
    report_name,
    write_bucketed_counts,
    write_count_lines,
    write_report,
)

__all__ = [
    "REPORT_HEADER",
    "bucket_of",
    "parse_count_lines",
    "read_count_lines",
    "read_ranked_lines",
    "read_report",
    "report_lines",
    "report_name",
    "write_bucketed_counts",
    "write_count_lines",
    "write_report",
]
