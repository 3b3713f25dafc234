"""Per-group summary statistics and outlier detection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.numbers import is_finite
from motorlake.operators.joins import broadcast_join_if_small

OUTLIER_SIGMAS = 4.0
# Fallback standard deviation for groups with a single value.
SINGLE_VALUE_STDDEV = 0.01
PROFILE_COLUMNS = ("readings", "mean_val", "std_val", "min_val", "max_val")
HUGE, SCALE_DOWN = 2.0**400, 2.0**-600


def overflow_safe_stat(
    stat_fn: Callable[[float], Column], min_val: Column, max_val: Column
) -> Column:
    """Compute a mean or standard deviation without overflow. ``stat_fn`` takes a factor to scale the values by.

    Very large values are scaled down first, as their squares would overflow. A power-of-two factor preserves precision.
    """
    needs_scaling = F.greatest(F.abs(min_val), F.abs(max_val)) > HUGE
    return F.when(needs_scaling, stat_fn(SCALE_DOWN) / SCALE_DOWN).otherwise(
        stat_fn(1.0)
    )


def build_profile_columns(
    count: Column,
    min_val: Column,
    max_val: Column,
    mean: Callable[[float], Column],
    variance: Callable[[float], Column],
) -> list[Column]:
    """Build the ``PROFILE_COLUMNS`` expressions.

    Constant groups get an exact mean and zero standard deviation. Single-value groups use ``SINGLE_VALUE_STDDEV``.
    """
    stddev = overflow_safe_stat(lambda scale: F.sqrt(variance(scale)), min_val, max_val)
    stats = (
        count,
        F.when(min_val == max_val, min_val).otherwise(
            overflow_safe_stat(mean, min_val, max_val)
        ),
        F.when(count == 1, SINGLE_VALUE_STDDEV)
        .when(min_val == max_val, 0.0)
        .otherwise(stddev),
        min_val,
        max_val,
    )
    return [stat.alias(name) for name, stat in zip(PROFILE_COLUMNS, stats)]


def profile_values(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each group's non-null values."""
    moments = (lambda scale: F.avg(F.col(value_col) * scale)), (
        lambda scale: F.var_samp(F.col(value_col) * scale)
    )
    return df.groupBy(*keys).agg(
        *build_profile_columns(
            F.count(value_col), F.min(value_col), F.max(value_col), *moments
        )
    )


def exceeds_sigma_threshold(value: Column, sigmas: float = OUTLIER_SIGMAS) -> Column:
    """Check whether ``abs(value - mean_val) > sigmas * std_val``. Both sides are halved to avoid overflow."""
    return F.abs(value / 2 - F.col("mean_val") / 2) > sigmas / 2 * F.col("std_val")


def flag_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float = OUTLIER_SIGMAS,
    few_groups: bool = False,
) -> DataFrame:
    """Add a ``<value_col>_outlier`` flag based on the statistics of all values in the row's group.

    The flag is null if the value or any key is null. A group with an infinite value has no usable mean, so all its
    values are flagged. ``df`` is evaluated twice unless ``few_groups`` is set, in which case the statistics and the
    result share one plan and reuse its last shuffle. Set it only if the group profiles are small enough to broadcast.
    """
    profile = profile_values(df, keys, value_col)
    if few_groups:
        # Join on a struct so that Spark does not add a null filter to one side only, which would prevent shuffle reuse.
        group_stats = profile.select(F.struct(*keys).alias("_group"), *PROFILE_COLUMNS)
        profiled = df.withColumn("_group", F.struct(*keys)).join(
            F.broadcast(group_stats), "_group", "left"
        )
    else:
        profiled = broadcast_join_if_small(df, profile, keys)
    has_non_finite = ~(is_finite("min_val") & is_finite("max_val"))
    inputs_not_null = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, value_col))
    )
    is_outlier = F.when(
        inputs_not_null,
        has_non_finite | exceeds_sigma_threshold(F.col(value_col), sigmas),
    )
    return profiled.select(*df.columns, is_outlier.alias(f"{value_col}_outlier"))


def merge_profiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two ``profile_values`` results using the parallel variance algorithm (Chan, Golub and LeVeque, 1979)."""
    count = F.sum("readings")
    readings = F.col("readings")

    def combined_mean(scale: float) -> Column:
        return F.sum(F.col("mean_val") * scale * readings) / count

    def combined_variance(scale: float) -> Column:
        within_sum_sq = F.sum((readings - 1) * (F.col("std_val") * scale) ** 2)
        mean_delta = F.max("mean_val") * scale - F.min("mean_val") * scale
        return F.try_divide(
            within_sum_sq + mean_delta**2 * F.min(readings) * F.max(readings) / count,
            count - 1,
        )

    stats = build_profile_columns(
        count, F.min("min_val"), F.max("max_val"), combined_mean, combined_variance
    )
    return left.unionByName(right).groupBy(*keys).agg(*stats)
