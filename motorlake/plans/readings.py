"""Transform sensor readings from raw to silver. A reading is one value for a device, time and channel ("pid")."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.numbers import floor_div, null_outside
from motorlake.functions.parsing import is_sensor_value, parse_epoch_seconds
from motorlake.functions.times import HOUR_MS
from motorlake.operators.joins import fits_broadcast
from motorlake.operators.statistics import OUTLIER_SIGMAS, flag_outliers
from motorlake.schemas import READINGS_SCHEMA
from motorlake.sources.staging import stage

# Special channel names. A position report contains "lat,lon,alt".
UNNAMED_PID = "PIDNameNotAvailable"
POSITION = "POSITION"
LATITUDE = "POSITION_LAT"
LONGITUDE = "POSITION_LON"
ALTITUDE = "POSITION_ALT"
POSITION_PARTS = (LATITUDE, LONGITUDE, ALTITUDE)
SPEED = "VEHICLE_SPEED"

LOWEST_ALARM_CLASS, HIGHEST_ALARM_CLASS = 0, 4


def explode_raw_readings(raw: DataFrame, recover_times: bool = True) -> DataFrame:
    """Explode each raw report into readings with unparsed ``value_text``: three for a position, otherwise one."""
    event_ms = F.col("timemili")
    if recover_times:
        event_ms = F.coalesce(
            event_ms, parse_epoch_seconds(F.col("timestamp_text")) * 1000
        )
    is_position = F.col("variable_name") == POSITION
    text = F.col("value_text")
    num_parts = len(POSITION_PARTS)
    padded = F.concat_ws("", text, F.lit("," * num_parts))
    values = F.when(
        is_position, F.slice(F.split(padded, ",", num_parts + 1), 1, num_parts)
    ).otherwise(F.array(text))
    exploded = raw.withColumn("event_ms", event_ms).select(
        "*", F.posexplode_outer(values).alias("part", "piece")
    )
    return exploded.select(
        F.col("deviceid").alias("device_id"),
        "event_ms",
        F.when(is_position, F.get(F.lit(list(POSITION_PARTS)), "part"))
        .otherwise(F.col("variable_name"))
        .alias("pid"),
        F.col("piece").alias("value_text"),
        F.col("alarmclass").alias("alarm_class"),
    )


def conform_readings(raw: DataFrame, recover_times: bool = True) -> DataFrame:
    """Build bronze in one scan, with one numeric reading per row. Drop unnamed channels and unparseable values.

    With ``recover_times``, a missing epoch time falls back to ``timestamp_text``, truncated to whole seconds.
    """
    exploded = explode_raw_readings(
        raw.filter(F.col("variable_name") != UNNAMED_PID), recover_times
    )
    parseable = exploded.filter(is_sensor_value(F.col("value_text")))
    return parseable.withColumn("value", F.col("value_text").try_cast("double")).select(
        *READINGS_SCHEMA.names
    )


def valid_alarm_class() -> Column:
    """Return ``alarm_class``, or null if it is out of range."""
    return null_outside(F.col("alarm_class"), LOWEST_ALARM_CLASS, HIGHEST_ALARM_CLASS)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate on the reading columns, then set invalid alarm classes to null. Other columns are dropped."""
    return (
        readings.select(*READINGS_SCHEMA.names)
        .distinct()
        .withColumn("alarm_class", valid_alarm_class())
    )


def device_hour() -> list[Column]:
    """Return the (device, hour) key shared by all duplicates of a reading, used to narrow the search for them."""
    return [F.col("device_id"), floor_div(F.col("event_ms"), HOUR_MS)]


def clean_readings(
    readings: DataFrame, sigmas: float = OUTLIER_SIGMAS, pids: DataFrame | None = None
) -> DataFrame:
    """Build silver readings: deduplicate, then flag per-channel outliers in ``value_outlier`` without dropping them.

    Use this plan when writing silver: the statistics and the result share one shuffle, with no intermediate writes.
    It requires few enough channels to broadcast. For that check, ``pids`` can supply a cheaper column with the same
    cardinality.
    """
    if not fits_broadcast(
        (readings.select("pid") if pids is None else pids).distinct()
    ):
        return stage_silver_readings(readings, sigmas)
    return flag_outliers(
        deduplicate_readings(readings), ["pid"], "value", sigmas, few_groups=True
    )


def stage_silver_readings(
    readings: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Return the rows of ``clean_readings`` via staging, for plans that filter or reuse them without storing them."""
    return flag_outliers(
        stage(deduplicate_readings(readings)), ["pid"], "value", sigmas
    )


def clean_channels(raw: DataFrame, pids: Collection[str]) -> DataFrame:
    """Return silver readings for the given scalar channels. Cleaning is per channel, which allows filter pushdown."""
    return stage_silver_readings(
        conform_readings(raw.filter(F.col("variable_name").isin(*pids)))
    )


def exclude_outliers(silver: DataFrame) -> DataFrame:
    """Drop readings whose ``value_outlier`` flag is true or null."""
    return silver.filter("NOT value_outlier")


def filter_has_device_and_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null device ID and event time."""
    return readings.filter("device_id IS NOT NULL AND event_ms IS NOT NULL")
