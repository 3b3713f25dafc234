"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and a text hash to distinguish documents with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def pack_rows(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add the working columns, avoiding name collisions."""
    return rows.select(F.struct("*").alias("row"), *alias_columns(**working_cols))


def unpack_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the original columns from the ``row`` struct and append the result columns."""
    original_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in original_names),
        *alias_columns(**result_cols)
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name."""
    return [column.alias(name) for name, column in columns.items()]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant, non-empty array that adds a single literal to the query plan regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
