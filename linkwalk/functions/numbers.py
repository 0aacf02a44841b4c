"""Numeric predicates and rounding helpers for weights and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default relative and absolute tolerances for the ranking convergence check.
RTOL = 1e-5
ATOL = 1e-8
#: Distances and Gini coefficients below this are rounding noise and are reported as 0.
NOISE_FLOOR = 1e-12


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity, so a single comparison excludes both.
    return value.isNotNull() & (F.abs(value) < float("inf"))


def is_amount(value: Column) -> Column:
    """Check that the value is finite and non-negative. Never returns null."""
    return value.isNotNull() & (value >= 0) & (value < float("inf"))


def is_close(
    new: Column, old: Column, rtol: float = RTOL, atol: float = ATOL
) -> Column:
    """Check that ``new`` is within tolerance of ``old``. ``rtol`` is relative to ``old`` only."""
    return F.abs(new - old) <= atol + rtol * F.abs(old)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def denoise(value: Column) -> Column:
    """Replace values below the noise floor with 0, preserving nulls."""
    return F.when(value < NOISE_FLOOR, 0.0).otherwise(value)


def to_significant_digits(value: Column, digits: int = 9) -> Column:
    """Round a score to ``digits`` significant digits so that ties do not depend on summation order."""
    scale = F.pow(10.0, F.least(digits - 1 - F.floor(F.log10(value)), F.lit(308)))
    return F.rint(value * scale) / scale
