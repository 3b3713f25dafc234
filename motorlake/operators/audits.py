"""Table-level counts and data quality checks. Each runs in a single pass, regardless of the number of columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """Raised when data violates a rule that downstream stages depend on."""


def require(condition: bool, rule: str) -> None:
    """Raise ``DataQualityError`` if the condition is false."""
    if not condition:
        raise DataQualityError(f"check failed: {rule}")


def find_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of ``key``, each with its row ``count``."""
    return rows.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))


def require_unique_key(rows: DataFrame, key: str) -> None:
    """Raise ``DataQualityError`` unless ``key`` is unique and non-null."""
    require(find_key_violations(rows, key).isEmpty(), f"{key} is unique and never null")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables, prepending a column with the name of each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    combined_df = union_all(summaries)
    return combined_df.selectExpr(
        *(f"max({name}) AS {name}" for name in combined_df.columns)
    )


def count_by_key(key: str, **tables: DataFrame) -> DataFrame:
    """Count rows for each value of ``key`` in any table, including null, with one count column per table."""
    keys_df = union_with_source(
        {name: df.select(key) for name, df in tables.items()}, "_table"
    )
    return keys_df.groupBy(key).agg(
        *(F.count_if(F.col("_table") == name).alias(name) for name in tables)
    )


def count_where(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Return one row with the total ``row_count`` and the number of rows matching each condition."""
    return rows.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_with_source(
        {name: count_where(df) for name, df in tables.items()}, "table_name"
    )


def profile_columns(
    rows: DataFrame, columns: Sequence[str], **metrics: str | Mapping[str, str]
) -> DataFrame:
    """Return one row of metrics per column, identified by ``column_name``, even if the input is empty.

    Each metric is a SQL aggregate with ``{0}`` as the column placeholder, or a mapping from column to such an
    aggregate.
    """

    def build_struct_expr(column: str) -> str:
        templates = {
            name: sql if isinstance(sql, str) else sql[column]
            for name, sql in metrics.items()
        }
        fields = ", ".join(
            f"{sql.format(column)} AS {name}" for name, sql in templates.items()
        )
        return f"struct('{column}' AS column_name, {fields})"

    return rows.selectExpr(
        f"array({', '.join(map(build_struct_expr, columns))}) AS report"
    ).selectExpr("inline(report)")
