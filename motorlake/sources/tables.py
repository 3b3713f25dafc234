"""Read input tables and conform them to their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from motorlake.schemas import INPUT_SCHEMAS, SOURCE_COLUMN_NAMES
from motorlake.sources import files

# By default, the file source skips files more than a week older than the newest one and processes the entire backlog
# in a single micro-batch.
STREAM_OPTIONS = {
    "maxFileAge": "36500d",
    "maxBytesPerTrigger": str(32 * 2**30),
    "ignoreMissingFiles": "false",
}
# Topic retention may delete messages before they are read. For all other inputs, a missing file is an error.
TOPIC_OPTIONS = {"ignoreMissingFiles": "true"}


class MissingColumnError(ValueError):
    """Raised when a source is missing columns declared in its schema."""


def resolve_source_column(columns: Sequence[str], name: str) -> str | None:
    """Find the source column for a declared name, ignoring case and falling back to its source-system name."""
    columns_by_lower_name = {column.lower(): column for column in columns}
    return columns_by_lower_name.get(name) or columns_by_lower_name.get(
        SOURCE_COLUMN_NAMES.get(name)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename, reorder and cast columns to match a schema, raising ``MissingColumnError`` if any are missing.

    Values that cannot be cast become null.
    """
    source_columns = {
        name: resolve_source_column(df.columns, name) for name in schema.names
    }
    if missing := [name for name, source in source_columns.items() if source is None]:
        raise MissingColumnError(f"the source lacks the columns {', '.join(missing)}")

    def build_cast_expr(field: StructField) -> str:
        value_expr = f"`{source_columns[field.name]}`"
        may_have_fraction = isinstance(
            df.schema[source_columns[field.name]].dataType, StringType | FractionalType
        )
        if may_have_fraction and isinstance(field.dataType, IntegralType):
            # Exports often write integer columns that contain nulls as floats, e.g. 45.0.
            decimal_expr = f"try_cast({value_expr} AS decimal(38, 18))"
            value_expr = (
                f"if({decimal_expr} = floor({decimal_expr}), {decimal_expr}, NULL)"
            )
        return (
            f"try_cast({value_expr} AS {field.dataType.simpleString()}) AS {field.name}"
        )

    return df.selectExpr(*map(build_cast_expr, schema))


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), INPUT_SCHEMAS[name]
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a file stream."""
    options = TOPIC_OPTIONS if name == "telemetry_messages" else {}
    return stream_parquet(
        spark, table_path(data_dir, name), INPUT_SCHEMAS[name], **options
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a Parquet file or folder."""
    if files.is_file(spark, path):
        # The file source only accepts folders and globs, so convert the file path to a glob.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder or '.'}/{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**STREAM_OPTIONS | options)
        .parquet(path)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the plan. Using Arrow avoids starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_literal_df(spark, [], schema)


def sql_table_reference(folder: str, table_format: str = "parquet") -> str:
    """Return the SQL identifier for a path-based table."""
    return f"{table_format}.`{folder.replace('`', '``')}`"


def select_from_folder(folder: str | None, schema: StructType) -> str:
    """Return SQL that selects the schema's columns from a Parquet folder, or an empty result if ``folder`` is None."""
    if folder is None:
        return f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}' for f in schema)} LIMIT 0"
    return f"SELECT {', '.join(schema.names)} FROM {sql_table_reference(folder)}"
