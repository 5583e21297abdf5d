"""Flags and arithmetic for measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round a double by scaling it, rounding half to even and scaling back.

    ``round`` and ``bround`` convert via a decimal string and differ from this at 3.125 and 1.015.
    """
    scale = 10.0**places
    return rint(value * scale) / scale


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum a column over the rows matching the condition, defaulting to 0."""
    return total(when(condition, col(value) if isinstance(value, str) else value))
