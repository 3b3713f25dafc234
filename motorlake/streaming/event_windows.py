"""Event-time window aggregations that incorporate late data with no limit on lateness.

Each micro-batch reads the affected day partitions and writes only the results that changed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlake.functions.aggregates import build_aggregations
from motorlake.functions.times import HOUR_MS, MINUTE_MS, epoch_day, floor_ms
from motorlake.operators.joins import join_salted
from motorlake.operators.time_series import (
    sessions,
    slot_intervals,
    with_slot,
    with_trailing,
)
from motorlake.plans.driving import DEVICE, PAUSE_MS
from motorlake.plans.readings import SPEED, valid_alarm_class
from motorlake.plans.risk import is_high_alarm
from motorlake.schemas import BIGINT, DOUBLE, INT, READINGS_SCHEMA, STRING, schema_of
from motorlake.streaming.fresh_readings import Arrival, keep_current
from motorlake.streaming.micro_batches import BATCH, DAY, Publish, UpsertTable

BURST_WINDOW_MS = 10 * MINUTE_MS
BURST_SLIDE_MS = 5 * MINUTE_MS
BURST_ALARMS = 3
CONTEXT_MS = MINUTE_MS

HOURLY_COUNTS_SCHEMA = schema_of(
    pid=STRING,
    hour_ms=BIGINT,
    readings=BIGINT,
    high_alarms=BIGINT,
    unclassed=BIGINT,
    max_value=DOUBLE,
    event_day=BIGINT,
)
ALARM_BURSTS_SCHEMA = schema_of(
    device_id=STRING,
    window_start_ms=BIGINT,
    high_alarms=BIGINT,
    pids=BIGINT,
    max_alarm_class=INT,
    event_day=BIGINT,
)
SESSION_DAYS_SCHEMA = schema_of(
    device_id=STRING,
    start_ms=BIGINT,
    end_ms=BIGINT,
    readings=BIGINT,
    high_alarms=BIGINT,
    event_day=BIGINT,
)
ALARM_CONTEXTS_SCHEMA = schema_of(
    *READINGS_SCHEMA,
    speed_readings=BIGINT,
    min_speed=DOUBLE,
    max_speed=DOUBLE,
    event_day=BIGINT,
)


class HourlyCounts(UpsertTable):
    """Reading count, high-alarm count and maximum value per channel and hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, f"{folder}/hours", HOURLY_COUNTS_SCHEMA, ["pid", "hour_ms"]
        )

    def update(self, batch: Arrival) -> None:
        """Merge new readings into the hourly aggregates."""
        agg_funcs = {
            "readings": F.sum,
            "high_alarms": F.sum,
            "unclassed": F.sum,
            "max_value": F.max,
            BATCH: F.max,
        }
        new_df = batch.fresh().select(
            "pid",
            floor_ms(F.col("event_ms"), HOUR_MS).alias("hour_ms"),
            F.lit(1).alias("readings"),
            is_high_alarm().cast("long").alias("high_alarms"),
            valid_alarm_class().isNull().cast("long").alias("unclassed"),
            F.col("value").alias("max_value"),
            DAY,
            BATCH,
        )
        existing_df = self.latest(batch.days, before=batch.batch_id)
        totals = (
            existing_df.unionByName(new_df)
            .groupBy(*self.keys, DAY)
            .agg(*build_aggregations(agg_funcs))
        )
        self.upsert(totals.filter(batch.touched()), batch.batch_id)


class AlarmBursts(UpsertTable):
    """One alert per device and ten-minute sliding window with at least ``min_alarms`` high alarms."""

    def __init__(
        self, spark: SparkSession, folder: str, min_alarms: int = BURST_ALARMS
    ):
        super().__init__(
            spark, f"{folder}/alerts", ALARM_BURSTS_SCHEMA, [*DEVICE, "window_start_ms"]
        )
        self.least_alarms = min_alarms

    def update(self, batch: Arrival) -> None:
        """Recompute the windows that contain a new alarm."""
        last_start = floor_ms(F.col("event_ms"), BURST_SLIDE_MS)
        starts = (
            F.try_subtract(last_start, F.lit(offset))
            for offset in range(0, BURST_WINDOW_MS, BURST_SLIDE_MS)
        )
        alarms = batch.with_neighbours(BURST_WINDOW_MS).filter(is_high_alarm())
        windowed_alarms = alarms.withColumn(
            "window_start_ms", F.explode(F.array(*starts))
        )
        windows = windowed_alarms.groupBy(*self.keys).agg(
            F.count("*").alias("high_alarms"),
            F.count_distinct("pid").alias("pids"),
            F.max("alarm_class").alias("max_alarm_class"),
            F.max(BATCH).alias(BATCH),
        )
        changed_alerts = windows.filter(
            batch.touched() & (F.col("high_alarms") >= self.least_alarms)
        )
        self.upsert(
            changed_alerts.withColumn(DAY, epoch_day(F.col("window_start_ms"))),
            batch.batch_id,
        )


class DriveSessions(UpsertTable):
    """Driving sessions per device, including open ones. Late readings can extend or merge sessions.

    Stored sessions are split at midnight, so a micro-batch needs only its own day partitions, and are merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, f"{folder}/session_days", SESSION_DAYS_SCHEMA, [*DEVICE, DAY]
        )

    def update(self, batch: Arrival) -> None:
        """Merge new readings into the sessions for their device and day."""
        counts = F.count("*").alias("readings"), F.count_if(is_high_alarm()).alias(
            "high_alarms"
        )
        new_df = slot_intervals(
            with_slot(batch.fresh(), PAUSE_MS), [*self.keys, BATCH], *counts
        )
        existing_df = self.latest(batch.days, before=batch.batch_id)
        agg_funcs = {"readings": F.sum, "high_alarms": F.sum, BATCH: F.max}
        merged_sessions = sessions(
            existing_df.unionByName(new_df), self.keys, PAUSE_MS, agg_funcs
        )
        daily_sessions = merged_sessions.withColumn(
            BATCH, F.max(BATCH).over(Window.partitionBy(*self.keys))
        )
        self.upsert(daily_sessions.filter(batch.touched()), batch.batch_id)

    def query(self) -> str:
        """Return SQL that merges the daily segments into complete sessions.

        A device has at most one segment per session gap, which bounds the size of its window partition.
        """
        over_clause = "OVER (PARTITION BY device_id ORDER BY start_ms)"
        return f"""
            SELECT device_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms,
                sum(readings) AS readings, sum(high_alarms) AS high_alarms
            FROM (
                SELECT *, count_if(pause IS NULL OR pause > {PAUSE_MS}) {over_clause} AS session_no
                FROM (SELECT *, try_subtract(start_ms, lag(end_ms) {over_clause}) AS pause FROM ({super().query()}))
            )
            GROUP BY device_id, session_no"""


class AlarmContexts(UpsertTable):
    """High alarms enriched with the device's speed statistics for the trailing minute, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            f"{folder}/alarm_contexts",
            ALARM_CONTEXTS_SCHEMA,
            READINGS_SCHEMA.names,
        )

    def update(self, batch: Arrival) -> None:
        """Recompute the statistics for alarms whose trailing minute contains a new speed reading or alarm."""
        join_keys = [*DEVICE, "event_ms"]
        is_speed = F.col("pid") == SPEED
        agg_funcs = {
            "speed_readings": F.sum,
            "min_speed": F.min,
            "max_speed": F.max,
            BATCH: F.max,
        }
        readings = batch.with_neighbours(CONTEXT_MS).filter(is_speed | is_high_alarm())
        speed = F.when(is_speed, F.col("value"))
        speeds = readings.withColumns(
            {
                "speed_readings": is_speed.cast("long"),
                "min_speed": speed,
                "max_speed": speed,
            }
        )
        trailing_stats = with_trailing(
            speeds.groupBy(*join_keys).agg(*build_aggregations(agg_funcs)),
            DEVICE,
            CONTEXT_MS,
            agg_funcs,
        )
        alarms = readings.filter(is_high_alarm()).drop(BATCH)
        self.upsert(
            join_salted(
                alarms, trailing_stats.filter(batch.touched()), join_keys, "inner"
            ),
            batch.batch_id,
        )


def track_hourly_counts(
    messages: DataFrame, folder: str, publish: Publish | None = None
) -> DataFrame:
    """Incrementally update the ``HourlyCounts`` table in ``folder`` and return its rows."""
    return keep_current(
        HourlyCounts(messages.sparkSession, folder), messages, folder, publish
    )


def track_alarm_bursts(
    messages: DataFrame, folder: str, publish: Publish | None = None
) -> DataFrame:
    """Incrementally update the ``AlarmBursts`` table in ``folder`` and return its rows."""
    return keep_current(
        AlarmBursts(messages.sparkSession, folder),
        messages,
        folder,
        publish,
        is_high_alarm(),
    )


def track_drive_sessions(
    messages: DataFrame, folder: str, publish: Publish | None = None
) -> DataFrame:
    """Incrementally update the ``DriveSessions`` table in ``folder`` and return its rows."""
    return keep_current(
        DriveSessions(messages.sparkSession, folder), messages, folder, publish
    )


def track_speed_before_alarms(
    messages: DataFrame, folder: str, publish: Publish | None = None
) -> DataFrame:
    """Incrementally update the ``AlarmContexts`` table in ``folder`` and return its rows."""
    is_speed_or_alarm = (F.col("pid") == SPEED) | is_high_alarm()
    return keep_current(
        AlarmContexts(messages.sparkSession, folder),
        messages,
        folder,
        publish,
        is_speed_or_alarm,
    )
