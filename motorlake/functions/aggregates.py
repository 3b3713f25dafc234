"""Aggregate expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorlake.functions.numbers import cents, is_finite, is_true

AggregationSpec = Mapping[str, Callable[[Column | str], Column]]
"""Maps each partial-result column to the aggregate function that merges it, such as ``F.sum`` or ``F.max``."""


def build_aggregations(spec: AggregationSpec) -> list[Column]:
    """Build one aggregate expression per column, aliased to the column name."""
    return [agg_func(name).alias(name) for name, agg_func in spec.items()]


def exact_mean(value: Column | str) -> Column:
    """Return the mean, avoiding floating-point error when all values in the group are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def finite_sum(column: str) -> Column:
    """Sum only finite values so that NaN and infinity do not propagate. Returns 0 if there are none."""
    return F.zeroifnull(F.sum(F.when(is_finite(column), F.col(column))))


def total_cents(amount: Column) -> Column:
    """Return the exact sum of the finite amounts in integer cents, or 0 if there are none.

    Returns null on 64-bit overflow instead of skipping oversized amounts.
    """
    has_overflow = F.bool_or(is_true(is_finite(amount)) & cents(amount).isNull())
    return F.when(
        ~has_overflow, F.try_sum(F.zeroifnull(cents(amount))).try_cast("long")
    )


def distinct_count(column: str) -> Column:
    """Return the exact distinct count, treating null as a value."""
    return F.count_distinct(F.struct(column))


def has_multiple_values(column: str) -> Column:
    """Check for more than one distinct value, including null, without shuffling the distinct values."""
    is_partially_null = F.count(column).between(1, F.count("*") - 1)
    return ~F.min(column).eqNullSafe(F.max(column)) | is_partially_null
