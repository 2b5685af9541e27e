"""Numeric helpers that normalise missing values to null and never fail on division by zero."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.functions.columns import quoted


def finite(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    value = quoted(name)
    return F.expr(f"IF(abs({value}) < DOUBLE('Infinity'), {value}, NULL)")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 where the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def mean_of_non_null(names: Sequence[str]) -> Column:
    """Return the row-wise mean of the named columns, ignoring nulls, or null if all are null."""
    total = " + ".join(f"coalesce(DOUBLE({quoted(name)}), 0D)" for name in names)
    non_null_count = " + ".join(f"DOUBLE({quoted(name)} IS NOT NULL)" for name in names)
    return F.expr(f"try_divide({total}, {non_null_count})")


def as_fraction(value: float) -> Fraction:
    """Convert a decimal literal to an exact fraction, so that 0.7 and 0.1 sum to 0.8 without floating-point error."""
    return Fraction(str(value))
