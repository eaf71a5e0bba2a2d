"""Column expressions that read words out of text.

Every function here returns a native Spark column expression, so the work stays
inside the JVM and whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that separate words (the set Python's str.split() uses):
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F, U+3000.  U+200B (zero-width space) and U+FEFF are not white space.
WHITESPACE_CHARS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The same white-space characters as a string, for translate().
WHITESPACE = "".join(
    chr(c)
    for c in [
        *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
        *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    ]
)

# A word: a maximal run of characters that are not white space; punctuation stays attached.
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# A normalized word: a maximal run of Unicode letters, numbers and '_'.
ALNUM_WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Noise blanked out when cleaning text to English letters, tried in this order at each
# position: an @mention, one character other than an ASCII letter, space, apostrophe or
# tab, and a URL (word characters, '://', then non-white-space characters).
NOISE_PATTERN = (
    "@[A-Za-z]+"
    "|[^A-Za-z '\\t]"
    "|[\\p{L}\\p{N}_]+://[^" + WHITESPACE_CHARS + "]+"
)

TOKENIZERS = ("whitespace", "alnum", "clean")


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fold_case(text: str | Column, lowercase: bool | Column = True) -> Column:
    """Lower-case by Unicode rules; `lowercase` may be a per-row boolean column (NULL means true)."""
    text = as_column(text)
    if isinstance(lowercase, Column):
        return F.when(F.coalesce(lowercase, F.lit(True)), F.lower(text)).otherwise(text)
    return F.lower(text) if lowercase else text


def clean_text(text: str | Column) -> Column:
    """Keep plain English letters: blank out noise, then collapse runs of spaces and tabs."""
    blanked = F.regexp_replace(as_column(text), F.lit(NOISE_PATTERN), F.lit(" "))
    return F.trim(F.regexp_replace(blanked, F.lit("[ \\t]+"), F.lit(" ")))


def _split_on_spaces(text: Column) -> Column:
    return F.array_remove(F.split(text, " ", -1), "")


def split_words(text: str | Column, tokenizer: str = "whitespace") -> Column:
    """Array of words of `text` (NULL for NULL text, empty for blank text).

    White space is first mapped to ' ' with translate(), a per-character lookup, and the
    text is then cut at single spaces; this is far cheaper than a regular expression over
    a 29-character class and gives the same words.
    """
    text = as_column(text)
    if tokenizer == "whitespace":
        return _split_on_spaces(F.translate(text, WHITESPACE, " " * len(WHITESPACE)))
    if tokenizer == "alnum":
        return F.regexp_extract_all(text, F.lit(ALNUM_WORD_PATTERN), 0)
    if tokenizer == "clean":
        return _split_on_spaces(text)
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")


def prepare_text(text: str | Column, *, lowercase: bool | Column = True, tokenizer: str = "whitespace") -> Column:
    """The text a tokenizer splits: cleaned first for the 'clean' tokenizer, then case-folded."""
    text = as_column(text)
    if tokenizer == "clean":
        text = clean_text(text)
    return fold_case(text, lowercase)


def word_count(text: str | Column) -> Column:
    """Number of white-space separated words; 0 for NULL text."""
    return F.coalesce(F.size(split_words(text)), F.lit(0))


def is_blank(text: str | Column) -> Column:
    """True for non-NULL text that is empty or made only of white space."""
    text = as_column(text)
    return text.isNotNull() & ~text.rlike(f"[^{WHITESPACE_CHARS}]")


def text_file_bytes(text: str | Column) -> Column:
    """Bytes the line takes in a UTF-8 text file: its bytes plus the newline (NULL as empty)."""
    return F.coalesce(F.octet_length(as_column(text)), F.lit(0)).cast("long") + F.lit(1)
