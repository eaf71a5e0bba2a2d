"""Native column expressions: tokenizing, cleaning and count-record formats."""

from lexitally.functions.records import (
    format_record,
    record_count,
    record_status,
    record_word,
)
from lexitally.functions.text import (
    ALNUM_WORD_PATTERN,
    NOISE_PATTERN,
    WHITESPACE_CHARS,
    WORD_PATTERN,
    clean_text,
    fold_case,
    is_blank,
    prepare_text,
    split_words,
    text_file_bytes,
    word_count,
)

__all__ = [
    "ALNUM_WORD_PATTERN",
    "NOISE_PATTERN",
    "WHITESPACE_CHARS",
    "WORD_PATTERN",
    "clean_text",
    "fold_case",
    "format_record",
    "is_blank",
    "prepare_text",
    "record_count",
    "record_status",
    "record_word",
    "split_words",
    "text_file_bytes",
    "word_count",
]
