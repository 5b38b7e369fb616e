"""Numeric column expressions for means, percentage changes and rounding with exact tie handling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    call_function,
    greatest,
    least,
    lit,
    signum,
    size,
    struct,
    try_add,
    try_divide,
    try_multiply,
    when,
)

# A mean this small relative to the mean absolute value is floating-point error and is treated as zero.
_CANCELLATION_TOLERANCE = 1e-14


def clamp(value: Column, low: float, high: Column | float) -> Column:
    """Clamp a value to a range. Null becomes ``low``."""
    return least(lit(high), greatest(lit(low), value))


def mean_from_totals(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if the count is zero."""
    return try_divide(total.cast("double"), count)


def price_mean(price: Column) -> Column:
    """Aggregate a decimal column of scale 4 to its mean as a double, or null if it has no values.

    The sum is an exact decimal, so the mean does not depend on row order. ``avg`` would round the result.
    """
    return mean_from_totals(F.sum(price), F.count(price))


def float_mean(value: Column, frame: WindowSpec | None = None) -> Column:
    """Return the mean as a double, as an aggregate or over the window ``frame``, and exactly 0 if the values cancel.

    Formulas treat a zero base specially, and ``avg`` returns 1.9e-17 for 0.1, 0.2 and -0.3.
    """
    mean = avg(value.cast("double"))
    mean_abs = avg(F.abs(value.cast("double")))
    if frame is not None:
        mean = mean.over(frame)
        mean_abs = mean_abs.over(frame)
    return when(F.abs(mean) <= mean_abs * _CANCELLATION_TOLERANCE, 0.0).otherwise(mean)


def exact_mean(total: Column, count: Column) -> Column:
    """Return a decimal mean with enough decimal places to round exactly to the scale of ``total``."""
    return try_divide(total.cast("decimal(22,4)"), count)


def relative_change(value: Column, base: Column) -> Column:
    """Return ``value / base - 1``, or null if the base is zero or null."""
    return try_divide(value, base) - 1


def settled(value: Column) -> Column:
    """Cast a computed double to a decimal to remove floating-point error.

    Scores and percentages carry errors below 1e-12, enough to turn an exact 10 into 10.000000000000009
    or 49.995 into 49.99499999999999. Rounding or comparing the decimal value resolves such ties exactly.
    """
    return value.cast("decimal(38,11)")


def sign_of_sum(fractions: Column) -> Column:
    """Return the exact sign of the sum of an array of fractions.

    Each fraction has an integer numerator ``top`` and a positive integer denominator ``bottom``. Integer parts and
    remainders are summed separately, so only the product of the denominators has to fit in 37 digits. The result
    is null if it does not.
    """

    def to_decimal(value: Column | int) -> Column:
        return lit(value).cast("decimal(38,0)")

    def make_mixed_number(
        integer_part: Column, numerator: Column, denominator: Column
    ) -> Column:
        return struct(
            integer_part.alias("whole"),
            numerator.alias("top"),
            denominator.alias("bottom"),
        )

    def add_fraction(total: Column, fraction: Column) -> Column:
        numerator = to_decimal(fraction.top)
        denominator = to_decimal(fraction.bottom)
        return make_mixed_number(
            total.whole + call_function("div", numerator, denominator),
            try_add(
                try_multiply(total.top, denominator),
                try_multiply(numerator % denominator, total.bottom),
            ),
            try_multiply(total.bottom, denominator),
        )

    def get_sign(total: Column) -> Column:
        # Each fractional part is below 1 in magnitude, so an integer part of at least their count determines the sign.
        numerator = try_add(try_multiply(total.whole, total.bottom), total.top)
        return signum(
            when(F.abs(total.whole) < size(fractions), numerator).otherwise(total.whole)
        )

    return aggregate(
        fractions,
        make_mixed_number(to_decimal(0), to_decimal(0), to_decimal(1)),
        add_fraction,
        get_sign,
    )


def percent_change_half_up(value: Column, previous: Column, places: int) -> Column:
    """The exact percentage change between two ``decimal(15,4)`` values, rounded half away from zero."""
    return F.round(try_divide((value - previous) * 100, previous), places)


def percent_change_half_even(
    value: Column, previous: Column, precision: int, places: int
) -> Column:
    """Return the exact percentage change between two decimals of any scale, rounded half to even.

    The result is null if ``previous`` is zero or the change overflows ``decimal(precision, places)``. Spark keeps
    only six decimal places when dividing high-precision decimals, so ties are resolved from the remainder instead.
    """
    numerator = (value - previous) * 10 ** (places + 2)
    quotient = call_function("div", numerator, previous)
    twice_remainder = F.abs(numerator % previous) * 2
    round_away = (twice_remainder > F.abs(previous)) | (
        (twice_remainder == F.abs(previous)) & (quotient % 2 != 0)
    )
    adjustment = (
        when(~round_away, 0).when((numerator < 0) == (previous < 0), 1).otherwise(-1)
    )
    rounded = (quotient + adjustment) * lit(Decimal(1).scaleb(-places))
    approx_percent = (
        relative_change(value.cast("double"), previous.cast("double")) * 100
    )
    may_fit = F.abs(approx_percent) < 2 * 10 ** (precision - places)
    return when(may_fit, rounded.try_cast(f"decimal({precision},{places})"))
