"""Numeric expressions that avoid floating-point precision loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def null_outside(value: Column, low: float, high: float) -> Column:
    """Replace values outside the inclusive range ``[low, high]`` with null."""
    return F.when(value.between(low, high), value)


def null_below(value: Column, low: float) -> Column:
    """Replace values below ``low`` with null."""
    return F.when(value >= low, value)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("long")


def cents(amount: Column) -> Column:
    """Convert dollars to ``decimal(38,0)`` cents, rounding half away from zero. Null unless finite and below 1e30."""
    return (amount.try_cast("decimal(32,2)") * 100).cast("decimal(38,0)")


def rounded_rate(count: Column, total: Column) -> Column:
    """Return ``count / total`` rounded half up to 4 decimals. Integer arithmetic keeps ties such as 57/800 exact."""
    return F.when(
        total > 0, F.call_function("div", count * 20_000 + total, total * 2) / 10_000
    )


def rounded_rate_sql(count_col: str, total_col: str) -> str:
    """Return the SQL equivalent of ``rounded_rate`` for use in view definitions."""
    return f"if({total_col} > 0, (({count_col} * 20000 + {total_col}) div ({total_col} * 2)) / 10000, NULL)"


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(position, F.lit(WORD_BITS)).cast("int"),
    )
