"""Null-safe comparison of two versions of a table. Rows are pre-aggregated into counts before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.audits import require, union_with_source


def compare_row_counts(a_df: DataFrame, b_df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences in each table, as ``in_a`` and ``in_b``.

    Both tables must have the same columns. Identically bucketed tables are counted per bucket, without a shuffle.
    """
    schema_diff = sorted(set(a_df.dtypes) ^ set(b_df.dtypes))
    require(
        not schema_diff,
        f"both tables have the same columns; they differ in {schema_diff}",
    )
    counts = (
        F.count_if(F.col("_side") == side).alias(side) for side in ("in_a", "in_b")
    )
    # A union preserves its inputs' bucketing only if the columns no longer carry their table qualifiers.
    aliases = [f"_{index}" for index in range(len(a_df.columns))]
    sides = {
        side: df.select(*a_df.columns).toDF(*aliases)
        for side, df in (("in_a", a_df), ("in_b", b_df))
    }
    return (
        union_with_source(sides, "_side")
        .groupBy(*aliases)
        .agg(*counts)
        .toDF(*a_df.columns, *sides)
    )


def count_key_changes(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with the new ``row_count`` and counts of added, changed and removed keys. Keys must be unique."""
    in_before = F.col("in_a") > 0
    in_after = F.col("in_b") > 0
    side_counts = (F.sum(side).alias(side) for side in ("in_a", "in_b"))
    per_key_df = (
        compare_row_counts(before_df, after_df)
        .groupBy(*keys)
        .agg(*side_counts, F.count("*").alias("forms"))
    )
    return per_key_df.agg(
        F.zeroifnull(F.sum("in_b")).alias("row_count"),
        F.count_if(~in_before).alias("added_rows"),
        F.count_if(in_before & in_after & (F.col("forms") > 1)).alias("changed_rows"),
        F.count_if(~in_after).alias("removed_rows"),
    )
