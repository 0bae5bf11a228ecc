"""Parse exact IDs and bounds from numeric strings in master workbooks.

Casting through a double would lose precision for IDs above 2^53 and round some bounds incorrectly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUND_TYPE = "decimal(10,3)"

# Capture groups: sign, integer digits, fractional digits and exponent.
DECIMAL_PATTERN = r"^ *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"


def is_decimal(text: Column) -> Column:
    """Check whether `text` is an ASCII decimal, with optional sign, exponent and space padding."""
    return text.rlike(DECIMAL_PATTERN)


def _approx_magnitude(text: Column) -> Column:
    """Approximate the absolute value so extreme exponents can be handled before exact parsing."""
    return F.when(is_decimal(text), F.abs(text.try_cast("double")))


def to_id(text: Column) -> Column:
    """Truncate a decimal string to a 64-bit integer. Return null if non-numeric or out of range."""
    sign, integer_part, fraction_part, exponent = (
        F.regexp_extract(text, DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    decimal_pos = F.length(integer_part) + F.when(exponent == "", 0).otherwise(
        exponent.try_cast("short")
    )
    truncated = F.concat(
        sign,
        F.lit("0"),
        F.rpad(F.concat(integer_part, fraction_part), decimal_pos, "0"),
    )
    magnitude = _approx_magnitude(text)
    digits = (
        F.when(text.rlike(r"^\d++\z"), text)
        .when(magnitude < 0.5, "0")
        .when(magnitude < 1e19, truncated)
    )
    return digits.try_cast("long")


def to_bound(text: Column) -> Column:
    """Round a decimal string to three places, half away from zero. Return null on overflow."""
    magnitude = _approx_magnitude(text)
    return (
        F.when(magnitude < 1e-4, "0").when(magnitude < 1e8, text).try_cast(BOUND_TYPE)
    )
