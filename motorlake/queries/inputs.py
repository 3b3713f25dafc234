"""Read input tables from a directory and compute their bronze and silver layers on demand."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from motorlake.jobs.nightly import SILVER_READINGS
from motorlake.plans.messages import decode
from motorlake.plans.policies import clean_policies, cast_policies
from motorlake.plans.readings import (
    clean_channels,
    conform_readings,
    deduplicate_readings,
    stage_silver_readings,
)
from motorlake.sources.tables import read_input, stream_input
from motorlake.sources.warehouse import Warehouse
from motorlake.streaming.micro_batches import Publish

# The as-of time and random seed used by the predefined queries. The underlying jobs accept any values.
AS_OF = datetime(2024, 2, 1, tzinfo=UTC)
SEED = 42


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory that contains each input table as ``<name>.parquet``.

    Silver readings already stored in ``warehouse`` are reused instead of recomputed.
    """

    spark: SparkSession
    data_dir: str
    warehouse: Warehouse | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_input(self.spark, self.data_dir, name)

    def stream(self, name: str = "telemetry_messages") -> DataFrame:
        """Read an input table as a stream."""
        return stream_input(self.spark, self.data_dir, name)

    def bronze_policies(self) -> DataFrame:
        """Return the policies with money columns parsed as numbers."""
        return cast_policies(self.table("raw_policies"))

    def silver_policies(self) -> DataFrame:
        """Return the cleaned policies."""
        return clean_policies(self.bronze_policies(), AS_OF.date())

    def bronze_readings(self) -> DataFrame:
        """Return the batch readings with values parsed as numbers."""
        return conform_readings(self.table("raw_telemetry"))

    def silver_readings(self, pids: Collection[str] | None = None) -> DataFrame:
        """Return the cleaned batch readings, optionally filtered to the scalar channels in ``pids``."""
        if self.warehouse and self.warehouse.exists(SILVER_READINGS):
            stored = self.warehouse.read(SILVER_READINGS)
            return stored.filter(stored.pid.isin(*pids)) if pids else stored
        return (
            clean_channels(self.table("raw_telemetry"), pids)
            if pids
            else stage_silver_readings(self.bronze_readings())
        )

    def distinct_readings(self) -> DataFrame:
        """Return the silver readings without outlier flags, which saves a pass when they are not already stored."""
        if self.warehouse and self.warehouse.exists(SILVER_READINGS):
            return self.silver_readings().drop("value_outlier")
        return deduplicate_readings(self.bronze_readings())

    def live_silver_readings(self) -> DataFrame:
        """Return the cleaned readings decoded from all telemetry messages."""
        return stage_silver_readings(decode(self.table("telemetry_messages")))


def resolve_warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    """Return the given warehouse, or a new scratch warehouse if none is provided."""
    return warehouse or Warehouse.scratch(spark)


def resolve_stream_target(
    spark: SparkSession, warehouse: Warehouse | None, name: str
) -> tuple[str, Publish]:
    """Return a stream's state directory and a callback that registers its output in the catalog."""
    warehouse = resolve_warehouse(spark, warehouse)
    return warehouse.folder(name), partial(warehouse.publish, name)
