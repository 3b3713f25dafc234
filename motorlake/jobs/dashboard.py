"""Job that updates the live dashboard tables from one shared, deduplicated stream."""

from functools import partial

from pyspark.sql import DataFrame

from motorlake.concurrency import run_together
from motorlake.sources.warehouse import Warehouse
from motorlake.streaming.event_windows import (
    AlarmBursts,
    AlarmContexts,
    DriveSessions,
    HourlyCounts,
)
from motorlake.streaming.fresh_readings import Arrival, follow_readings
from motorlake.streaming.totals import SensorState

DASHBOARD_TABLES = {
    "stream_alarm_bursts": AlarmBursts,
    "stream_hourly_alarm_counts": HourlyCounts,
    "stream_drive_sessions": DriveSessions,
    "stream_speed_before_alarms": AlarmContexts,
    "stream_latest_sensor_state": SensorState,
}


def refresh_dashboard(
    messages: DataFrame, warehouse: Warehouse, checkpoint_dir: str | None = None
) -> dict[str, DataFrame]:
    """Process all new messages into the five dashboard tables, stop the stream, and return the tables by name.

    Checkpoints are stored per namespace under ``checkpoint_dir`` (default: the warehouse) so the next run can resume.
    """
    spark = warehouse.spark
    path = warehouse.folder("dashboard")
    tables = {
        name: table_cls(spark, path) for name, table_cls in DASHBOARD_TABLES.items()
    }

    def update_table(name: str, batch: Arrival) -> None:
        tables[name].update(batch)
        warehouse.publish(name, tables[name].query())

    def process_batch(batch: Arrival) -> None:
        run_together(spark, *(partial(update_table, name, batch) for name in tables))

    follow_readings(
        messages,
        path,
        process_batch,
        progress=checkpoint_dir and f"{checkpoint_dir}/{warehouse.namespace}/dashboard",
    )
    return {
        name: warehouse.publish(name, table.query()) for name, table in tables.items()
    }
