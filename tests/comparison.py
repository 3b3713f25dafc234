"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from motorlake.queries.sql import load_statements
from motorlake.schemas import INPUT_SCHEMAS

STATEMENTS = load_statements()


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "**/*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_statement(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL statement in DuckDB and return the result."""
    return connect(data_dir).sql(STATEMENTS[name]).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance because summation order can vary."""
    actual_table = _normalize_table(actual)
    expected_table = _normalize_table(expected)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for name in actual_table.column_names:
        if actual_table[name] != expected_table[name]:
            for i, (a, b) in enumerate(
                zip(actual_table[name].to_pylist(), expected_table[name].to_pylist())
            ):
                assert _is_close(
                    a, b
                ), f"{actual_table.slice(i, 1).to_pylist()} instead of {expected_table.slice(i, 1).to_pylist()}"


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Return a deterministically sorted Arrow table with all timestamps labelled as UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (f.name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
