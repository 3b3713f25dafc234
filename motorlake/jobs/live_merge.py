"""Jobs that merge live and batch readings into a single table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.jobs.gold import write_partitioned_by_date
from motorlake.operators.audits import count_by_key, union_all
from motorlake.operators.joins import broadcast_join_if_small, find_new_rows
from motorlake.plans.readings import device_hour
from motorlake.plans.star import build_telemetry_fact
from motorlake.schemas import READINGS_SCHEMA
from motorlake.sources.staging import stage
from motorlake.sources.warehouse import Warehouse

ALL_READINGS = "all_readings"
DATE_COLUMN = "event_date"


def store_batch_readings(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Overwrite the table with deduplicated bronze readings."""
    return write_partitioned_by_date(warehouse, ALL_READINGS, bronze.distinct())


def merge_live_readings(warehouse: Warehouse, live_readings: DataFrame) -> DataFrame:
    """Append live readings not yet in the table and return counts per ``event_date``. Expects deduplicated input.

    Only the date partitions present in the input are compared. An interrupted merge can be completed by rerunning it.
    """
    target = warehouse.read(ALL_READINGS)
    source = stage(build_telemetry_fact(live_readings))
    matching_date_rows = broadcast_join_if_small(
        target, source.select(DATE_COLUMN).distinct(), [DATE_COLUMN], "left_semi"
    )
    date_overflow_rows = target.filter(F.isnull(DATE_COLUMN) & F.isnotnull("event_ms"))
    new_rows = stage(
        find_new_rows(
            source,
            matching_date_rows.unionByName(date_overflow_rows),
            READINGS_SCHEMA.names,
            near=device_hour(),
        )
    )
    pre_merge_counts = stage(
        count_by_key(DATE_COLUMN, rows_before=target, inserted=new_rows, offered=source)
    )
    merged = warehouse.append(ALL_READINGS, new_rows)
    counts = union_all(
        [pre_merge_counts, count_by_key(DATE_COLUMN, rows_after=merged)]
    ).fillna(0)
    return counts.groupBy(DATE_COLUMN).agg(
        F.sum("rows_before").alias("rows_before"),
        F.sum("inserted").alias("inserted"),
        (F.sum("offered") - F.sum("inserted")).alias("already_present"),
        F.sum("rows_after").alias("rows_after"),
    )
