"""Tokenizers. Each job splits text its own way, and the results differ, so each rule is a
separate function returning an array of non-empty tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separators of a plain word count: space, tab, line feed, carriage return, form feed.
# A non-breaking space is part of a word.
PLAIN_SEPARATORS = r"[ \t\n\r\f]+"

# Every character Python's str.split() treats as whitespace: ASCII space, tab, LF, VT, FF,
# CR, the file/group/record/unit separators U+001C-U+001F, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_SEPARATORS = (
    "[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]+"
)

# ASCII whitespace: space, tab, LF, VT, FF, CR.
ASCII_SPACE = r"[ \t\n\x0B\f\r]+"

# Anything but an ASCII letter, digit or underscore.
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"


def _non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def plain_words(line: Column) -> Column:
    """Tokens between runs of space, tab, LF, CR and form feed; case and punctuation kept."""
    return _non_empty(F.split(line, PLAIN_SEPARATORS))


def unicode_words(line: Column) -> Column:
    """Tokens between runs of any Unicode whitespace, non-breaking space included."""
    return _non_empty(F.split(line, UNICODE_SEPARATORS))


def lower_space_words(line: Column) -> Column:
    """Tokens between runs of ASCII whitespace, lower-cased."""
    return _non_empty(F.split(F.lower(line), ASCII_SPACE))


def lower_ascii_words(line: Column) -> Column:
    """Lower-cased text split on runs of characters other than ASCII letters, digits and
    ``_``; so ``été`` yields ``t``."""
    return _non_empty(F.split(F.lower(line), ASCII_NON_WORD))
