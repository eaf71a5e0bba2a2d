"""Sources: stored tables, text corpora, stop-word files and count-record files."""

from lexitally.sources.tables import (
    DEFAULT_STOP_LIST,
    corpus_files,
    corpus_lines,
    count_records,
    job_runs,
    read_table,
    stop_list,
    stopword_lists,
    table_path,
)
from lexitally.sources.text_files import read_lines, read_record_lines, read_stopword_file

__all__ = [
    "DEFAULT_STOP_LIST",
    "corpus_files",
    "corpus_lines",
    "count_records",
    "job_runs",
    "read_lines",
    "read_record_lines",
    "read_stopword_file",
    "read_table",
    "stop_list",
    "stopword_lists",
    "table_path",
]
