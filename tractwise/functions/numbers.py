"""Numeric parsing of raw strings, and arithmetic that handles empty groups safely."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions import ColumnOrName, as_column

# A cast alone is too lenient (it accepts '1d', 'NaN' and tabs) and is slow on invalid input,
# because it throws and catches an exception for every invalid value.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse signed ASCII digits as a bigint, ignoring surrounding spaces. Null if invalid."""
    text = as_column(text)
    return F.when(
        _is_safe_to_cast(text) | text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite number in plain or scientific notation as a double. Null if invalid."""
    text = as_column(text)
    value = F.when(
        _is_safe_to_cast(text) | text.rlike(_DECIMAL_PATTERN), text.try_cast("double")
    )
    # Modulo infinity turns only infinities into NaN. A comparison would parse the text twice.
    return F.nanvl(value % math.inf, F.lit(None))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in floating point, returning null instead of raising on a zero denominator."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no values."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def widen_integer(value: ColumnOrName) -> Column:
    """Cast to ``decimal(38,0)`` so that sums and products of 64-bit integers do not overflow."""
    return as_column(value).cast("decimal(38,0)")


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", numerator, denominator)


def bit_length(value: ColumnOrName) -> Column:
    """Return the number of binary digits in a positive integer, for power-of-two bucketing."""
    return F.length(F.bin(value))


def round_fraction(numerator: Column, denominator: Column, digits: int) -> Column:
    """Round a non-negative ratio of two integers half up, using exact integer arithmetic.

    Rounding the floating-point quotient would let representation error decide exact ties.
    """
    scale = 10**digits
    return (
        integer_divide(numerator * (2 * scale) + denominator, denominator * 2) / scale
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def _is_safe_to_cast(text: Column) -> Column:
    """Check that text starts with 1-9 and ends in a digit, so a cast is as strict as the regex.

    This fast path covers nearly all values, and comparing two bytes is far cheaper than a regex.
    """
    return (
        (text >= "1") & (text < ":") & F.lit(string.digits).contains(text.substr(-1, 1))
    )
