"""Exact money arithmetic.

Amounts are two-place decimals.  Sums stay decimal, so they are exact at any
row count, and are converted to double once, at the end.  Shares divide with
``try_divide`` so an empty total gives null instead of an error under ANSI.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(column: str | Column) -> Column:
    """Exact decimal sum of an amount column."""
    return F.sum(column)


def as_double(amount: str | Column) -> Column:
    """Convert an exact amount to double, once."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.cast("double")


def revenue(column: str | Column = "payment_value") -> Column:
    """Exact revenue of a group as a double."""
    return as_double(exact_sum(column))


def total_or_zero(column: str | Column = "payment_value") -> Column:
    """Exact revenue as a double, 0 for an empty input."""
    return F.coalesce(revenue(column), F.lit(0.0))


def share(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` as a double; null when ``whole`` is 0 or null."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), w.cast("double"))
