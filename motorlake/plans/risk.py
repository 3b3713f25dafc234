"""Flag anomalous readings and compute per-device risk metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.numbers import is_true, rounded_rate
from motorlake.functions.times import utc_date
from motorlake.plans.readings import filter_has_device_and_time, valid_alarm_class
from motorlake.sources.staging import stage

# Readings at or above this alarm class are anomalies regardless of their value.
HIGH_ALARM_CLASS = 3
WEEK_DAYS = 7


def is_high_alarm(high_alarm_class: int = HIGH_ALARM_CLASS) -> Column:
    """Return whether ``alarm_class`` is valid and at least ``high_alarm_class``; never null."""
    return is_true(valid_alarm_class() >= high_alarm_class)


def flag_anomalies(
    silver: DataFrame, high_alarm_class: int = HIGH_ALARM_CLASS
) -> DataFrame:
    """Add each reading's UTC date and ``is_anomaly``: true for an outlier or a high alarm, and null if unknown."""
    is_anomaly = is_high_alarm(high_alarm_class) | F.col("value_outlier")
    event_columns = (
        F.col("device_id"),
        F.col("event_ms"),
        utc_date(F.col("event_ms")).alias("event_date"),
    )
    return silver.select(
        *event_columns,
        "pid",
        "value",
        "alarm_class",
        "value_outlier",
        is_anomaly.alias("is_anomaly"),
    )


def compute_device_risk(anomalies: DataFrame) -> DataFrame:
    """Aggregate risk metrics per device. Readings with a null flag count as events but are excluded from the rate."""
    anomaly_count = F.count_if("is_anomaly")
    non_null_count = F.count("is_anomaly")
    return anomalies.groupBy("device_id").agg(
        F.count("*").alias("total_events"),
        F.when(non_null_count > 0, anomaly_count).alias("anomaly_count"),
        rounded_rate(anomaly_count, non_null_count).alias("anomaly_rate"),
        F.zeroifnull(F.max("alarm_class")).alias("max_alarm_class"),
        F.max("event_ms").alias("last_event_ms"),
    )


def rank_devices(risk: DataFrame) -> DataFrame:
    """Add ``risk_rank``: 1 plus the number of devices with a higher anomaly rate.

    Rates have 4 decimal places, so there are at most 10,001 distinct values. Only those are sorted and broadcast.
    """
    devices = stage(risk)
    higher_rates_window = Window.orderBy(F.desc("anomaly_rate")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.zeroifnull(F.sum("count").over(higher_rates_window)) + 1
    ranks = (
        devices.groupBy("anomaly_rate")
        .count()
        .select("anomaly_rate", rank.alias("risk_rank"))
    )
    return devices.join(F.broadcast(ranks), "anomaly_rate", "left").select(
        *devices.columns, "risk_rank"
    )


def compute_daily_risk(anomalies: DataFrame) -> DataFrame:
    """Count readings and anomalies per device and day, with rolling totals and a rate over 7 calendar days."""
    daily = (
        filter_has_device_and_time(anomalies)
        .groupBy("device_id", "event_date")
        .agg(
            F.count("*").alias("readings"), F.count_if("is_anomaly").alias("anomalies")
        )
    )
    week_window = (
        Window.partitionBy("device_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    weekly = daily.withColumns(
        {
            f"week_{name}": F.sum(name).over(week_window)
            for name in ("readings", "anomalies")
        }
    )
    return weekly.withColumn(
        "week_rate", F.col("week_anomalies") / F.col("week_readings")
    )
