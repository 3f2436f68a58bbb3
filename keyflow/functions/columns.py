"""Reusable Column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around action names: space, tab, line feed, carriage
# return, vertical tab and form feed.
ACTION_BLANKS = " \t\n\r\x0b\x0c"

# Unicode white space, as used to split text into words.
WHITESPACE_RUN = r"(?U)\s+"

# A token is a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

# A whole number with an optional leading minus and nothing else.
WHOLE_NUMBER = r"^-?[0-9]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_action(c: str | Column = "action") -> Column:
    """Action name with surrounding white space removed, lower-cased."""
    return F.lower(F.trim(col_of(c), F.lit(ACTION_BLANKS)))


def trimmed_lower(c: str | Column) -> Column:
    """Label trimmed of white space and lower-cased; null stays null."""
    return F.lower(F.trim(col_of(c), F.lit(ACTION_BLANKS)))


def trimmed_upper(c: str | Column) -> Column:
    return F.upper(F.trim(col_of(c), F.lit(ACTION_BLANKS)))


def strict_long(c: str | Column) -> Column:
    """The text as a 64-bit integer when it is a whole number in range, else null."""
    text = col_of(c)
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("long"))


def is_strict_long(c: str | Column) -> Column:
    """True when the text is a whole number that fits in 64 bits."""
    text = col_of(c)
    return text.rlike(WHOLE_NUMBER) & text.try_cast("long").isNotNull()


def words(c: str | Column) -> Column:
    """Array of the pieces of a text between runs of Unicode white space."""
    return F.filter(F.split(col_of(c), WHITESPACE_RUN), lambda w: w != F.lit(""))


def tokens(c: str | Column) -> Column:
    """Array of lower-cased runs of letters or digits, in text order."""
    return F.transform(F.regexp_extract_all(col_of(c), F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in microseconds, computed without a time zone."""
    return F.timestamp_diff("MICROSECOND", col_of(earlier), col_of(later))
