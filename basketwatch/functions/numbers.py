"""Numeric expressions that safely handle NaN, infinities and zero denominators."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwatch.functions.text import SPACE, to_column, empty_to_null

_DECIMAL_NUMBER = rf"^{SPACE}*([+-]?(?>\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){SPACE}*\z"
_INTEGER_PRECISION_THRESHOLD = 2.0**53
_FRACTION_SCALE = 1e9


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    value = to_column(value)
    return F.when(F.abs(value) < math.inf, value)


def is_positive(value: Column | str) -> Column:
    """Check whether ``value`` is finite and positive. Both predicates can be pushed down to a Parquet scan."""
    value = to_column(value)
    return (value > 0) & (value < math.inf)


def positive_or_null(value: Column | str) -> Column:
    """Return ``value`` if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), to_column(value))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even using floating-point arithmetic. Never returns negative zero."""
    value, scale = to_column(value), 10.0**decimals
    return F.when(
        F.abs(value) < _INTEGER_PRECISION_THRESHOLD / scale,
        F.rint(value * scale) / scale + 0.0,
    ).otherwise(value)


def stable_sum(value: Column | str) -> Column:
    """Sum finite values to nine decimal places, independently of row order.

    A plain floating-point sum is order-dependent, so unchanged holdings could appear changed. Integer
    parts and fractions (scaled by 1e9) are summed separately; both are integers, which doubles add exactly.
    """
    value = to_column(value)
    integer_part = F.rint(value)
    return (
        F.sum(integer_part)
        + F.sum(F.rint((value - integer_part) * _FRACTION_SCALE)) / _FRACTION_SCALE
    )


def relative_change(
    new: Column | str, old: Column | str, default: float = 0.0
) -> Column:
    """Return ``(new - old) / old`` if ``old`` is positive, otherwise ``default``."""
    new, old = to_column(new), to_column(old)
    return F.when(old > 0, (new - old) / old).otherwise(default)


def format_percent(fraction: Column | str, decimals: int) -> Column:
    """Format a fraction as a percentage, such as ``-12.50%``."""
    return F.format_string(f"%.{decimals}f%%", to_column(fraction) * 100)


def plain_text(value: Column | str) -> Column:
    """Format a double without scientific notation, where a cast would produce ``1.0E7`` or ``2.5E-4``.

    Only magnitudes above 1e27 or below 1e-20 keep an exponent.
    """
    value = to_column(value)
    fixed_point = F.regexp_replace(F.format_string("%.40f", value), r"(?<!\.)0+$", "")
    has_exponent = F.abs(value).between(1e7, 1e27) | F.abs(value).between(1e-20, 1e-3)
    return F.when(has_exponent, fixed_point).otherwise(value.cast("string"))


def parse_numbers(cells: Column) -> Column:
    """Parse an array of cells such as ``$1,200.50`` or ``5%`` into doubles.

    Anything other than a decimal number becomes null, including ``5d`` and ``NaN``, which a cast would accept.
    """

    def extract_number(cell: Column) -> Column:
        for symbol in ",$%":
            cell = F.replace(cell, F.lit(symbol))
        return F.regexp_extract(cell, _DECIMAL_NUMBER, 1)

    return F.transform(
        F.transform(cells, extract_number),
        lambda text: empty_to_null(text).cast("double"),
    )


def median_of_sorted(values: Column | str) -> Column:
    """Return the median of a sorted array, averaging the two middle values if its length is even."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
