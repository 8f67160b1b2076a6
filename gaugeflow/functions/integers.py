"""Strict integer text as Spark columns.

A field counts as an integer only if it is an optional ``+`` or ``-`` followed
by ASCII digits, with nothing around it, and fits the target width. Spark's
own cast trims whitespace and Java's ``$`` anchor would accept a trailing
carriage return, so the pattern is anchored with ``\\A`` and ``\\z`` and the
range is checked by ``try_cast``, which gives null on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then one or more ASCII digits, and nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_integer_text(text: Column | str) -> Column:
    """True if ``text`` has the strict integer shape (any width)."""
    return F.coalesce(_as_column(text).rlike(INTEGER_PATTERN), F.lit(False))


def parse_int(text: Column | str) -> Column:
    """The 32-bit integer written in ``text``, or null if it is not one."""
    text = _as_column(text)
    return F.when(is_integer_text(text), text.try_cast("int"))


def parse_long(text: Column | str) -> Column:
    """The 64-bit integer written in ``text``, or null if it is not one."""
    text = _as_column(text)
    return F.when(is_integer_text(text), text.try_cast("bigint"))
