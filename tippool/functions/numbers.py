"""Rounding and exact summation for money and hours.

Amounts and hours are stored as doubles, and floating-point sums depend on row order. All sums are
therefore computed in decimal and converted to the nearest double at the end.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nanvl,
    rint,
    signum,
    when,
)

CENTS_PER_UNIT = 100.0
MILLIONTHS_PER_UNIT = 1_000_000.0

# A decimal sum gains ten digits of precision, so even ten billion maximum values cannot overflow.
_DECIMAL_PRECISION = 28


def is_finite(value: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return nanvl(value, lit(None))


def round_half_away(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero.

    Equivalent to ``round(value)``, but avoids its per-row string conversion.
    """
    rounded = rint(value)
    is_tie = F.abs(value - rounded) == 0.5
    return when(is_tie, value + signum(value) * 0.5).otherwise(
        _normalize_negative_zero(rounded)
    )


def round_money(amount: Column) -> Column:
    """Apply payout rounding: multiply by 100, round half away from zero, divide by 100."""
    return round_half_away(amount * CENTS_PER_UNIT) / CENTS_PER_UNIT


def round_half_even(value: Column) -> Column:
    """Round a double's exact binary value to two decimal places, with exact ties to even.

    Scaling by 100 can turn a near tie such as 2.675 into a tie, so those few values fall back to
    ``format_number``, which uses the exact value.
    """
    scaled = value * 100.0
    rounded = rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.5) & (F.abs(scaled) < 2.0**52)
    exact = call_function("format_number", value, lit("0.00")).try_cast("double")
    return _normalize_negative_zero(
        when(use_fast_path, rounded / 100.0).otherwise(exact)
    )


def to_cents(rounded_amount: Column) -> Column:
    """Convert an amount already rounded to cents into a whole number of cents, as a double."""
    return rint(rounded_amount * CENTS_PER_UNIT)


def from_cents(cents: Column) -> Column:
    """Convert cents to the nearest double in currency units."""
    return cents / CENTS_PER_UNIT


def as_decimal(value: Column, scale: int) -> Column:
    """Round half up to ``decimal(28, scale)``, returning null on overflow.

    Only values that are large or near a tie use the slow, string-based cast.
    """
    scaled = value * 10.0**scale
    rounded = rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.49) & (F.abs(scaled) < 2.0**44)
    fast_decimal = rounded.cast("bigint") * lit(Decimal(1).scaleb(-scale))
    return when(use_fast_path, fast_decimal).otherwise(
        value.try_cast(f"decimal({_DECIMAL_PRECISION}, {scale})")
    )


def sum_money(
    amount: Column | str = "total_payout", over: WindowSpec | None = None
) -> Column:
    """Sum amounts exactly at cent precision, per group or ``over`` a window."""
    return exact_sum(amount, 2, over)


def sum_hours(
    hours: Column | str = "hours_worked", over: WindowSpec | None = None
) -> Column:
    """Sum hours exactly at six decimal places, per group or ``over`` a window."""
    return exact_sum(hours, 6, over)


def exact_sum(
    value: Column | str, scale: int, over: WindowSpec | None = None
) -> Column:
    """Round each value half up to ``scale`` places and return the sum as the nearest double.

    Values that overflow the decimal type are summed as doubles rather than dropped: they have no
    fractional digits to preserve.
    """
    value = col(value) if isinstance(value, str) else value
    overflow_value = when(
        F.abs(value) >= float(10 ** (_DECIMAL_PRECISION - scale)), value
    )
    sums = F.sum(as_decimal(value, scale)), F.sum(overflow_value)
    decimal_sum, overflow_sum = (
        total if over is None else total.over(over) for total in sums
    )
    return coalesce(
        decimal_sum + overflow_sum, decimal_sum.cast("double"), overflow_sum
    )


def hours_diff(start_hours: Column, end_hours: Column) -> Column:
    """Return ``end_hours - start_hours``, rounding each half up to six decimal places first."""
    return coalesce(
        (as_decimal(end_hours, 6) - as_decimal(start_hours, 6)).cast("double"),
        end_hours - start_hours,
    )


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0
