"""Title normalization and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substring,
    trim,
    when,
)

# Placeholder for a missing title; Turkish for "no title".
UNTITLED = "Başlık Yok"
TURKISH_LETTERS = "çğıöşü"
CAPTION_LENGTH = 80

# Unicode whitespace plus the four separator control characters, as literal characters and as regex character classes.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_CHAR_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
_ASCII_WHITESPACE_CHAR_CLASS = r"\x09-\x0d\x1c-\x20"


def clean_title(title: Column | str, keep_turkish: bool = False) -> Column:
    """Normalize a title to lowercase words of a-z and digits, separated by single spaces. Never returns null.

    URLs are removed first, from ``http`` or ``www`` to the next whitespace, even inside a word. Other characters
    are removed rather than replaced, so "rock-n-roll" becomes "rocknroll".
    """
    letters = "a-z" + (TURKISH_LETTERS if keep_turkish else "")
    # A JVM with a Turkish locale would lowercase "I" to a dotless "i".
    text = lower(replace(coalesce(title, lit("")), lit("I"), lit("i")))
    text = regexp_replace(text, f"(?:http|www)[^{_WHITESPACE_CHAR_CLASS}]+", "")
    text = regexp_replace(text, f"[^{letters}0-9{_ASCII_WHITESPACE_CHAR_CLASS}]+", "")
    return trim(regexp_replace(text, f"[{_ASCII_WHITESPACE_CHAR_CLASS}]+", " "))


def words(cleaned_title: Column | str) -> Column:
    """Split a cleaned title into words. An empty title returns an empty array."""
    return array_remove(split(cleaned_title, " "), "")


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only Unicode whitespace."""
    return ~coalesce(text, lit("")).rlike(r"\P{IsWhite_Space}")


def display_title(title: Column | str) -> Column:
    """Return the title, or a placeholder if it is null."""
    return coalesce(title, lit(UNTITLED))


def format_caption(title: Column | str) -> Column:
    """Truncate the title for use as a chart caption."""
    text = display_title(title)
    truncated = concat(substring(text, 1, CAPTION_LENGTH), lit("..."))
    return when(length(text) > CAPTION_LENGTH, truncated).otherwise(text)


def chart_file_name(video_id: Column | str) -> Column:
    """Return a sanitized file name for a video's rank chart. Names can collide, so never use it as a join key."""
    return concat(regexp_replace(video_id, r"[^\p{L}\p{N}]", "_"), lit("_trend.png"))
