"""Reports over the run log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.numbers import floor_div
from motorlake.operators.quantiles import exact_percentiles
from motorlake.schemas import STAGE_RUNS_SCHEMA

STAGE_KEY = ["platform", "layer"]
MICROS_PER_CENTISECOND = 10_000


def compare_stage_durations(runs: DataFrame) -> DataFrame:
    """Report mean, median and p95 durations per stage and platform, and rank each stage's platforms by median."""
    micros = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    seconds = (
        floor_div(micros + MICROS_PER_CENTISECOND // 2, MICROS_PER_CENTISECOND) / 100
    )
    valid_runs = (
        runs.select(*STAGE_RUNS_SCHEMA.names).filter("end_ts >= start_ts").distinct()
    )
    durations = valid_runs.select(*STAGE_KEY, seconds.alias("seconds"))
    stats = durations.groupBy(*STAGE_KEY).agg(
        F.count("*").alias("runs"), F.avg("seconds").alias("mean_seconds")
    )
    report = stats.join(
        exact_percentiles(
            durations, STAGE_KEY, "seconds", median_seconds=50, p95_seconds=95
        ),
        STAGE_KEY,
    )
    return report.withColumn(
        "speed_rank",
        F.rank().over(Window.partitionBy("layer").orderBy("median_seconds")),
    )
