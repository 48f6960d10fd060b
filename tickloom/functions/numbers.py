"""Column expressions for numeric strings and for doubles that may be NaN or infinite.

These expressions never raise on invalid input, regardless of ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

# Spark's cast alone would also accept Java literals such as "1d" and "0x1p3".
_AMOUNT_PATTERN = (
    r"^ *+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN) *+\z"
)
_DECIMAL_PARTS_PATTERN = r"^ *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"
_MAX_LONG_DIGITS = 19


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a decimal (optional sign and exponent), NaN or Infinity as a double, else null."""
    text = as_column(text)
    # Fast path: hexadecimal is the only Java-specific format that starts and ends with a digit.
    can_skip_regex = (text >= "0") & F.substring(text, -1, 1).between("0", "9")
    can_skip_regex &= ~text.startswith("0x") & ~text.startswith("0X")
    return F.when(can_skip_regex | text.rlike(_AMOUNT_PATTERN), text.try_cast("double"))


def truncate_to_long(text: ColumnOrName) -> Column:
    """Truncate a decimal string toward zero, returning null if it is invalid or overflows a bigint.

    The decimal point is shifted within the string to avoid floating-point precision loss.
    """
    text = as_column(text)
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    width = F.length(digits) - F.length(fraction) + shift
    # Cap the width at one digit more than a bigint holds, which is enough to fail the cast.
    width = F.least(F.greatest(width, F.lit(0)), F.lit(_MAX_LONG_DIGITS + 1))
    truncated = F.rpad(digits, width.cast("int"), "0")
    return F.when(
        text.rlike(_DECIMAL_PARTS_PATTERN),
        F.concat(sign, F.lit("0"), truncated).try_cast("long"),
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(value), as_column(value))


def is_positive(value: ColumnOrName) -> Column:
    """Check that the value is finite and greater than zero."""
    return (as_column(value) > 0) & is_finite(value)


def is_non_negative(value: ColumnOrName) -> Column:
    """Check that the value is finite and greater than or equal to zero."""
    return (as_column(value) >= 0) & is_finite(value)


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute ``((value - base) / base) * 100`` in that order, or null for a null or zero base."""
    return F.try_divide(as_column(value) - as_column(base), base) * 100


def format_decimal(value: ColumnOrName, scale: int) -> Column:
    """Format the value with exactly ``scale`` decimal places, rounding half up. Nulls stay null."""
    return F.when(as_column(value).isNotNull(), F.format_string(f"%.{scale}f", value))
