"""String trimming, normalization and name parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    get,
    lit,
    lower,
    ltrim,
    regexp_replace,
    split,
    substring_index,
    trim,
    when,
)

# Code points with the Unicode White_Space property. By default, Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return trim(text, lit(WHITE_SPACE))


def strip_start(text: Column | str) -> Column:
    """Remove leading whitespace."""
    return ltrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return strip_start(text) == ""


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it. Accents are preserved."""
    return trim(regexp_replace(lower(text), r"\p{IsWhite_Space}+", " "))


def extract_first_name(name: Column | str) -> Column:
    """Return the text before the first space, or the whole name if it has no space."""
    return substring_index(name, " ", 1)


def extract_last_name(name: Column | str) -> Column:
    """Return the text after the first space, or an empty string if the name has no space."""
    return coalesce(get(split(name, " ", 2), 1), lit(""))


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space. An empty last name leaves a trailing space."""
    return concat(first, lit(" "), last)


def to_stored_full_name(name: Column | str) -> Column:
    """Append a space to single-word names so that lookups match the stored full name."""
    return concat(name, when(contains(name, lit(" ")), "").otherwise(" "))
