"""Imputation of missing numeric values. Imputed values are always flagged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def fit_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = MEDIAN_ACCURACY
) -> dict[str, float | None]:
    """Compute each column's approximate median (an observed value) in one pass, or None if it has no values."""
    medians = (
        F.percentile_approx(F.col(name).cast("double"), 0.5, accuracy).alias(name)
        for name in columns
    )
    return df.agg(*medians).first().asDict()


def impute(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in each given column, converting it to double, and flag them in ``<column>_imputed``."""
    filled_columns = {
        name: F.coalesce(name, F.lit(value).cast("double"))
        for name, value in fill_values.items()
    }
    flag_columns = {f"{name}_imputed": F.isnull(name) for name in fill_values}
    return df.withColumns(filled_columns | flag_columns)
