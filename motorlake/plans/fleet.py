"""Generate synthetic fleet telemetry from the per-channel statistics of observed readings."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.functions.draws import standard_normal, uniform_int
from motorlake.functions.text import numbered_label
from motorlake.functions.times import DAY_MS, epoch_ms
from motorlake.operators.bands import band_arrays, class_bands, label_for
from motorlake.operators.statistics import profile_values
from motorlake.schemas import READINGS_SCHEMA
from motorlake.sources.staging import stage

DECIMALS = 3
# Target number of readings per task and channel. Tasks are made smaller if this would leave cores idle.
READINGS_PER_TASK = 100_000


@dataclass(frozen=True)
class Fleet:
    """Synthetic fleet settings. Each device gets ``readings_per_pid`` readings per channel, within ``span_ms``."""

    devices: int = 500
    readings_per_pid: int = 150
    prefix: str = "SYN"
    span_ms: int = DAY_MS

    def __post_init__(self):
        if min(self.devices, self.readings_per_pid, self.span_ms) < 1:
            raise ValueError(
                "a fleet needs at least one device, reading and millisecond"
            )


def synthesize_fleet(
    observed: DataFrame, as_of: datetime, seed: int, config: Fleet = Fleet()
) -> DataFrame:
    """Generate readings timestamped up to ``as_of`` from the profile of ``observed``, whose values must be finite.

    Values are sampled from a normal distribution and clamped to the observed range. Each gets the highest alarm class
    whose observed band contains it, or 0 if none does. Only the channel profiles are shuffled; readings are generated
    in the tasks that write them.
    """
    bands = band_arrays(
        class_bands(observed, ["pid"], "alarm_class"), ["pid"], "alarm_class"
    )
    channels = profile_values(observed, ["pid"]).join(bands, "pid", "left")
    # Rounding is monotonic, so clamping to the rounded range is equivalent to rounding after clamping.
    channels = stage(
        channels.withColumns(
            {bound: F.round(bound, DECIMALS) for bound in ("min_val", "max_val")}
        )
    )
    max_bands = channels.agg(F.zeroifnull(F.max(F.array_size("bands")))).first()[0]
    series = _expand_per_device(channels, config)
    slots = series.withColumn(
        "slot", F.explode(F.sequence(F.lit(1), F.lit(config.readings_per_pid)))
    )

    sampled = F.col("mean_val") + F.col("std_val") * standard_normal(
        seed, "value", "series", "slot"
    )
    rounded = F.rint(sampled * 10**DECIMALS) / 10**DECIMALS + 0.0
    readings = slots.withColumns(
        {
            "event_ms": epoch_ms(as_of)
            - uniform_int(config.span_ms, seed, "time", "series", "slot"),
            "value": F.greatest("min_val", F.least("max_val", rounded)),
        }
    )
    labelled = readings.withColumn(
        "alarm_class", label_for(F.col("bands"), F.col("value"), max_bands)
    )
    return labelled.select(*READINGS_SCHEMA.names)


def _expand_per_device(channels: DataFrame, config: Fleet) -> DataFrame:
    """Expand to one row per channel and device, distributing devices round-robin across partitions."""
    cores = channels.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        config.devices,
        max(cores, config.devices * config.readings_per_pid // READINGS_PER_TASK),
    )
    partitioned = channels.withColumn(
        "task", F.explode(F.sequence(F.lit(1), F.lit(num_tasks)))
    ).repartitionById(num_tasks, "task")
    devices = partitioned.withColumn(
        "device_no",
        F.explode(F.sequence("task", F.lit(config.devices), F.lit(num_tasks))),
    )
    return devices.withColumns(
        {
            "device_id": numbered_label(config.prefix, F.col("device_no")),
            "series": F.xxhash64("pid", "device_no"),
        }
    )


def fleet_summary(readings: DataFrame) -> DataFrame:
    """Compute the reading count, value statistics and time range per device, channel and alarm class."""
    return readings.groupBy("device_id", "pid", "alarm_class").agg(
        F.count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.greatest(F.min("value"), F.least(F.max("value"), F.avg("value"))).alias(
            "mean_value"
        ),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
    )


def count_by_alarm_class(readings: DataFrame) -> DataFrame:
    """Count the readings per alarm class, sorted by class."""
    return (
        readings.groupBy("alarm_class")
        .agg(F.count("*").alias("readings"))
        .orderBy("alarm_class")
    )
