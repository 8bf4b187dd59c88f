"""Text expressions: space trimming, cutting to a width, Unicode white-space handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode character classes: \s is every Unicode white-space character.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"
_WHITESPACE_RUN = r"(?U)\s+"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(c)


def cut(c: Column, width: int) -> Column:
    """Keep the first `width` characters (code points); NULL stays NULL."""
    return F.substring(c, 1, width)


def trim_and_cut(c: Column, width: int) -> Column:
    return cut(trim_spaces(c), width)


def strip_whitespace(c: Column) -> Column:
    """Remove surrounding Unicode white space (tabs, line breaks, no-break spaces, ...)."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def squeeze_whitespace(c: Column) -> Column:
    """Make runs of Unicode white space one space and strip the ends."""
    return strip_whitespace(F.regexp_replace(c, _WHITESPACE_RUN, " "))


def is_blank(c: Column) -> Column:
    """True for NULL or ''."""
    return c.isNull() | (c == "")


def present(c: Column) -> Column:
    """True when the value is neither NULL nor ''; never NULL."""
    return F.coalesce(c.isNotNull() & (c != ""), F.lit(False))
