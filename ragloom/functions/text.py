"""Text expressions shared by every family: white space, tokens and ids.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: every character for which Python's str.isspace is
# true, so stripping here agrees with str.strip.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex class body. With the (?U) flag, \s is the
# Unicode White_Space property; Python also counts \x1c-\x1f as space.
# A property plus one range matches far faster than an enumerated class.
WS_CLASS = r"\s\x1c-\x1f"

# A token is a maximal run of characters that are not white space.
TOKEN_PATTERN = f"(?U)[^{WS_CLASS}]+"

# A token together with the white space in front of it (capture group 1).
# Joining any run of consecutive pieces reproduces the original text between
# their tokens.
PIECE_PATTERN = f"(?U)([{WS_CLASS}]*[^{WS_CLASS}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (Python's ``str.strip``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def lstrip(c: Column | str) -> Column:
    return F.ltrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def count_tokens(c: Column | str) -> Column:
    """Number of white-space separated tokens; null stays null.

    Additive: joining two texts with white space gives the sum of the counts.
    """
    return F.regexp_count(_col(c), F.lit(TOKEN_PATTERN)).cast("int")


def md5_id(c: Column | str) -> Column:
    """BIGINT from the first 15 hexadecimal digits of the MD5 of ``c``.

    Fifteen digits fit a signed 64-bit integer, so the value is never negative.
    """
    return F.conv(F.substring(F.md5(_col(c)), 1, 15), 16, 10).cast("bigint")


def unicode_lower(c: Column | str) -> Column:
    return F.lower(_col(c))
