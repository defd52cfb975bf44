"""Text cleaning and tokenization for posts."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
)

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

# Character classes that cleaning removes, keeps and treats as whitespace, respectively.
_EMOJI = r"\x{10000}-\x{10FFFF}\x{2600}-\x{27BF}\x{FE00}-\x{FE0F}"
_ALLOWED_CHARS = r"""\p{L}\p{N}_.,;:\-'"?!#@"""
_BLANK = rf"{SPACE}\x1c-\x1f"


def post_text(caption: Column, text: Column, title: Column, body: Column) -> Column:
    """Coalesce the Instagram caption, X text, and Reddit title and body into a single text column."""
    empty = lit("")
    return coalesce(
        caption, text, concat_ws(" ", coalesce(title, empty), coalesce(body, empty))
    )


def clean_text(text: Column) -> Column:
    """Remove emoji, markup and repeated punctuation from ``text``, returning null if the result is empty.

    Each run of disallowed characters becomes one space, unless it is a single tab, line break or other
    whitespace character. The text is padded so the same pass also handles leading and trailing runs.
    """
    text = regexp_replace(text, f"[{_EMOJI}]", "")
    text = regexp_replace(text, "([!?.])[!?.]+", "$1")
    padded = concat(lit(" "), text, lit(" "))
    cleaned = regexp_replace(
        padded, f"[^{_ALLOWED_CHARS}](?:[^{_ALLOWED_CHARS}]+|(?<![{_BLANK}]))", " "
    )
    return nullif(trim(cleaned), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"\s+", " "))


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all matches of ``pattern`` from ``text``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def lowercase_all(items: Column) -> Column:
    """Lowercase every string in an array."""
    return transform(items, lambda item: lower(item))


def extract_letter_runs(text: Column) -> Column:
    """Extract maximal runs of letters. They are lowercased afterwards, since lowercasing can add combining marks."""
    return lowercase_all(extract_matches(text, r"\p{L}+"))


def might_contain(text: Column, terms: Iterable[str]) -> Column:
    """Build a cheap case-insensitive prefilter for any of the lowercase ``terms``, with occasional false positives.

    It matches a substring in which every ASCII character appears at the same position in some term.
    """
    # Lowercasing preserves letter positions, except that İ becomes an i followed by a combining dot.
    chars_by_position = zip(*(term.replace("\u0307", "") for term in terms))
    char_classes = (
        "".join(sorted(set(chars).intersection(string.ascii_lowercase)))
        for chars in chars_by_position
    )
    return text.rlike(
        "".join(rf"[{letters}{letters.upper()}\P{{ASCII}}]" for letters in char_classes)
    )


def words(text: Column) -> Column:
    """Split ``text`` on whitespace into non-empty tokens."""
    return extract_matches(text, f"{NON_SPACE}+")


def extract_prose_words(text: Column, min_length: int = 3) -> Column:
    """Extract lowercase words of at least ``min_length`` characters, excluding hashtags and mentions."""
    prose = regexp_replace(text, f"[#@](?<!{NON_SPACE}.){NON_SPACE}*", "")
    return F.filter(extract_letter_runs(prose), lambda word: length(word) >= min_length)


def is_longer_than(text: Column, code_points: int) -> Column:
    """Check whether ``text`` is longer than ``code_points`` after trimming whitespace. Returns false for null."""
    pattern = rf"(?s)\A{SPACE}*+.{{{code_points}}}{SPACE}*+{NON_SPACE}"
    return coalesce(text.rlike(pattern), lit(False))
