"""Helpers for building small test tables and collecting results."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motorlake.operators import joins
from motorlake.schemas import BOOLEAN, MESSAGE_BODY_SCHEMA, READINGS_SCHEMA, schema_of
from motorlake.sources.tables import create_literal_df

SILVER_READINGS_SCHEMA = schema_of(*READINGS_SCHEMA, value_outlier=BOOLEAN)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def table(
    spark: SparkSession, schema: StructType, *records: Mapping[str, object]
) -> DataFrame:
    """Create a DataFrame from partial records, filling omitted columns with null."""
    return create_literal_df(
        spark, [tuple(map(record.get, schema.names)) for record in records], schema
    )


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the result, or only the given columns, as sorted tuples with nulls first."""
    records = (result.select(*columns) if columns else result).toArrow().to_pylist()
    return sort_rows(tuple(record.values()) for record in records)


def sort_rows(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def encode_message_body(*reading: object) -> bytes:
    """Encode a reading as a JSON message body."""
    return json.dumps(dict(zip(MESSAGE_BODY_SCHEMA.names, reading))).encode()


def write_parquet(
    path: Path, schema: StructType, records: Sequence[Mapping[str, object]]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the large-table code paths, with a session time zone far from UTC."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(joins, "HOT_ROWS", 10)
        patch.setattr(joins, "BROADCAST_ROWS", 1)
        yield
