"""Streaming queries: publish messages, consume them, and maintain results incrementally.

When rerun on the same warehouse, each streaming query processes only the files that arrived since its last run. Its
result is registered in the catalog.
"""

from pyspark.sql import DataFrame, SparkSession

from motorlake.jobs import consumer, live_merge, producer
from motorlake.plans.messages import ENVELOPE_COLUMNS, decode, distinct_readings
from motorlake.plans.sensors import channel_profile
from motorlake.queries.inputs import Inputs, resolve_stream_target, resolve_warehouse
from motorlake.schemas import READINGS_SCHEMA
from motorlake.sources.topics import FolderTopic
from motorlake.sources.warehouse import Warehouse
from motorlake.streaming import event_windows, landing, totals
from motorlake.streaming.fresh_readings import follow_readings
from motorlake.streaming.intake import quarantine_messages


def reading_publish_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the batch readings as JSON messages to a folder-backed topic and read them back."""
    warehouse = resolve_warehouse(spark, warehouse)
    topic = FolderTopic(warehouse.folder("topic"))
    published_df = producer.publish_readings(
        Inputs(spark, data_dir).bronze_readings(), topic, warehouse
    )
    return decode(published_df).select(*READINGS_SCHEMA.names)


def stream_consumer_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the consumer pipeline from ingestion to stored anomalies and return the risk summary per device."""
    return consumer.run_consumer(
        Inputs(spark, data_dir).stream(), resolve_warehouse(spark, warehouse)
    )


def stream_landing(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest every message as a typed reading with its envelope columns. Malformed messages yield null fields."""
    return landing.land_messages(
        Inputs(spark, data_dir).stream(), resolve_warehouse(spark, warehouse)
    ).select(*READINGS_SCHEMA.names, *ENVELOPE_COLUMNS)


def stream_replay(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the topic, replay it from the start, and report per channel that the replay adds no silver rows."""
    messages_df = Inputs(spark, data_dir).stream()
    warehouse = resolve_warehouse(spark, warehouse)
    landing.land_messages(messages_df, warehouse)
    landing.land_messages(messages_df, warehouse, replay="replay")
    return landing.replay_report(
        landing.read_all_landing_tables(warehouse), consumer.refresh_silver(warehouse)
    )


def stream_silver_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the topic and rebuild the silver live readings from all landed data."""
    warehouse = resolve_warehouse(spark, warehouse)
    stream_landing(spark, data_dir, warehouse)
    return consumer.refresh_silver(warehouse)


def stream_gold_anomalies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the topic, refresh silver, and store each live reading with an anomaly flag."""
    warehouse = resolve_warehouse(spark, warehouse)
    stream_silver_refresh(spark, data_dir, warehouse)
    return consumer.refresh_anomalies(warehouse)


def stream_dead_letters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine messages that contain no valid reading, with a rejection reason for each."""
    folder, publish = resolve_stream_target(spark, warehouse, "quarantine")
    return quarantine_messages(Inputs(spark, data_dir).stream(), folder, publish).drop(
        "body"
    )


def live_readings_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert the live readings missing from the stored batch readings and return merge counts per date."""
    inputs = Inputs(spark, data_dir)
    warehouse = resolve_warehouse(spark, warehouse)
    if not warehouse.exists(live_merge.ALL_READINGS):
        live_merge.store_batch_readings(warehouse, inputs.bronze_readings())
    return live_merge.merge_live_readings(
        warehouse, distinct_readings(inputs.table("telemetry_messages"))
    )


def stream_distinct_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the complete live readings and store each exactly once."""
    folder, publish = resolve_stream_target(spark, warehouse, "distinct_readings")
    return follow_readings(Inputs(spark, data_dir).stream(), folder, publish=publish)


def stream_baseline_device_risk(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score incoming readings against the batch baseline and maintain running totals per device."""
    inputs = Inputs(spark, data_dir, warehouse)
    folder, publish = resolve_stream_target(spark, warehouse, "baseline_device_risk")
    return totals.track_device_risk(
        inputs.stream(),
        folder,
        lambda: channel_profile(inputs.silver_readings()),
        publish,
    )


def stream_running_sensor_stats(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain running statistics for each channel."""
    folder, publish = resolve_stream_target(spark, warehouse, "running_sensor_stats")
    return totals.track_channel_statistics(
        Inputs(spark, data_dir).stream(), folder, publish
    )


def stream_latest_sensor_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the latest value for each device and channel."""
    folder, publish = resolve_stream_target(spark, warehouse, "latest_sensor_state")
    return totals.track_sensor_state(Inputs(spark, data_dir).stream(), folder, publish)


def stream_hourly_alarm_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count live readings and high alarms per channel in hourly event-time windows."""
    folder, publish = resolve_stream_target(spark, warehouse, "hourly_alarm_counts")
    return event_windows.track_hourly_counts(
        Inputs(spark, data_dir).stream(), folder, publish
    )


def stream_alarm_bursts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Record an alert for each device that raises three high alarms within ten minutes."""
    folder, publish = resolve_stream_target(spark, warehouse, "alarm_bursts")
    return event_windows.track_alarm_bursts(
        Inputs(spark, data_dir).stream(), folder, publish
    )


def stream_drive_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain each device's driving sessions from the live readings."""
    folder, publish = resolve_stream_target(spark, warehouse, "drive_sessions")
    return event_windows.track_drive_sessions(
        Inputs(spark, data_dir).stream(), folder, publish
    )


def stream_speed_before_alarms(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enrich each live high alarm with the speeds from the preceding minute."""
    folder, publish = resolve_stream_target(spark, warehouse, "speed_before_alarms")
    return event_windows.track_speed_before_alarms(
        Inputs(spark, data_dir).stream(), folder, publish
    )
