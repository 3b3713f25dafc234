"""Row hashing for change detection in dimension tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

SEPARATOR = "||"
NULL_MARKER = r"\N"


def compute_row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the serialized columns. Hashes match if and only if the values are equal.

    Nulls are encoded and separators escaped, so shifting a value to an adjacent column changes the hash.
    """
    serialized = [
        F.coalesce(_serialize_field(df.schema[name]), F.lit(NULL_MARKER))
        for name in columns
    ]
    return F.sha2(F.concat_ws(SEPARATOR, *serialized), 256)


def _serialize_field(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return F.regexp_replace(value, r"[\\|]", r"\\$0")
    if isinstance(field.dataType, DoubleType):
        # Add zero to normalize -0.0 to 0.0, so that equal values get the same hash.
        return (value + 0.0).cast("string")
    return value.cast("string")
