"""Parsing raw intake text into numbers.

A value parses when, trimmed of spaces, it is a plain decimal number: optional
sign, digits with an optional fraction, optional exponent.  Everything else
(the ``?`` marker, empty text, ``NA``, ``NaN``, ``inf``, ``1,000``, ``0x1``,
free words) is missing.  The regex guard runs before the cast, so Spark's own
looser parsing (``1d``, ``Infinity``) never applies.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same between spaces, so that a text needs no trimming first.
_PADDED_PATTERN = f"^ *{DECIMAL_PATTERN[1:-1]} *$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Trim leading and trailing space characters only."""
    return F.trim(_col(c))


def is_number_text(c) -> Column:
    """True when the text parses as a plain decimal number (null text is false)."""
    return F.coalesce(trim_spaces(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_number(c) -> Column:
    """Parse text to double; unparseable text and non-finite results are null."""
    v = _col(c).try_cast("double")
    return F.when(_col(c).rlike(_PADDED_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_label(c) -> Column:
    """Parse a label text and truncate it toward zero to an int (null if unparseable)."""
    return parse_number(c).try_cast("int")


def clean_site(c) -> Column:
    """Site code trimmed of spaces and upper-cased."""
    return F.upper(trim_spaces(c))


def finite_or_null(c) -> Column:
    """Map NaN and infinities to null, so they never reach medians or cuts."""
    v = _col(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
