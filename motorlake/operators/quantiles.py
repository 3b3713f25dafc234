"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.ordered import SkewAwareWindow, agg_following, agg_preceding
from motorlake.sources.staging import stage


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_column: str, **percentiles: int
) -> DataFrame:
    """Return nearest-rank percentiles per group: the value at rank ``ceil(percent / 100 * n)`` of n non-null values.

    Spark's built-in exact percentile holds an entire group in one task's memory. This implementation counts rows per
    distinct value first and range-partitions large groups for sorting.
    """
    value = F.col(value_column)
    value_counts_df = stage(
        df.filter(value.isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_copies"))
    )
    window = SkewAwareWindow(value_counts_df, keys, [value])
    ranked_df = window.scan(
        value_counts_df,
        _below=agg_preceding(F.sum, F.col("_copies")),
        _above=agg_following(F.sum, F.col("_copies")),
    )
    cumulative_count = F.zeroifnull("_below") + F.col("_copies")
    total_count = cumulative_count + F.zeroifnull("_above")
    aggregates = (
        F.min(F.when(cumulative_count * 100 >= total_count * percent, value)).alias(
            name
        )
        for name, percent in percentiles.items()
    )
    return ranked_df.groupBy(*keys).agg(*aggregates)
