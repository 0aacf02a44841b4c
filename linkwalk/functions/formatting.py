"""Text formatting for score reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLION = 1_000_000
# Splitting a fraction at this bit gives two parts that can each be multiplied by a million exactly.
_SPLIT = 2.0**38
_LONG_RANGE = 2.0**63


def _round_to_millionths(fraction: Column) -> Column:
    """Convert a fraction in [0, 1) to an integer number of millionths, rounding half to even."""
    low = fraction % (1 / _SPLIT)
    scaled_high = (fraction - low) * _MILLION
    floored = F.floor(scaled_high)
    midpoint_offset = (scaled_high - floored - 0.5) + low * _MILLION
    return floored + F.when(midpoint_offset == 0, floored % 2).otherwise(
        (midpoint_offset > 0).cast("long")
    )


def format_six_decimals(value: Column) -> Column:
    """Format a finite number >= 0 to six decimal places, rounding its exact binary value half to even.

    Spark's built-in formatters start from the shortest decimal representation of the double, which
    can change the last digit and pads very large numbers with zeros.
    """
    millionths = _round_to_millionths(value % 1.0)
    carry = (millionths == _MILLION).cast("long")
    integer_part = F.when(
        value < _LONG_RANGE, (F.floor(value) + carry).cast("string")
    ).otherwise(F.java_method(F.lit("scala.math.BigDecimal"), F.lit("exact"), value))
    return F.concat(
        integer_part, F.lit("."), F.lpad((millionths % _MILLION).cast("string"), 6, "0")
    )


def format_report_line(label: Column, score: Column) -> Column:
    """Format a report line as ``Node <label>: <score>``."""
    return F.concat(
        F.lit("Node "), label.cast("string"), F.lit(": "), format_six_decimals(score)
    )
