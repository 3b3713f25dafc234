"""Checking one build of the warehouse against another, row by row, such as before a change of the cleaning rules."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.concurrency import run_together
from motorlake.functions.times import as_utc
from motorlake.jobs.gold import load_dimension
from motorlake.jobs.nightly import BRONZE_READINGS, SILVER_POLICIES, SILVER_READINGS
from motorlake.operators.audits import require
from motorlake.operators.comparison import compare_row_counts
from motorlake.plans.policies import FROZEN_MEDIANS, clean_policies
from motorlake.plans.readings import clean_readings, conform_readings
from motorlake.plans.star import POLICYHOLDER, VEHICLE
from motorlake.sources.swap_folder import BucketSpec
from motorlake.sources.tables import create_literal_df
from motorlake.sources.warehouse import Warehouse

CLEANED_TABLES = (
    BRONZE_READINGS,
    SILVER_READINGS,
    SILVER_POLICIES,
    POLICYHOLDER.name,
    VEHICLE.name,
)
PARITY_REPORT = "parity_report"
PARITY_SCHEMA = "table_name string, rows_a long, rows_b long, common_rows long, only_a long, only_b long"

# Bucket by every column that cleaning leaves unchanged, to avoid skew from high-volume devices or null timestamps.
BUCKET_COLUMNS = ("device_id", "pid", "event_ms", "value")
BUCKET_ROWS = 2_000_000
# Sample one in this many reports to size the buckets. Bucketing affects only the layout, never the result.
SAMPLE_EVERY = 1_000


def plan_reading_buckets(
    raw_telemetry: DataFrame, recover_times: bool = True
) -> BucketSpec | None:
    """Size buckets for in-memory aggregation. The count is a power of two, so similarly sized builds share it.

    Returns None if the duplicates of one reading would cause a straggler task. Those are better aggregated map-side.
    """
    sample = conform_readings(
        raw_telemetry.sample(1 / SAMPLE_EVERY, seed=0), recover_times
    )
    key_counts = sample.groupBy(*BUCKET_COLUMNS).count()
    total_rows, max_key_rows = (
        (count or 0) * SAMPLE_EVERY
        for count in key_counts.agg(F.sum("count"), F.max("count")).first()
    )
    cores = raw_telemetry.sparkSession.sparkContext.defaultParallelism
    if max_key_rows > max(BUCKET_ROWS, total_rows / cores):
        return None
    return BucketSpec(
        2 ** math.ceil(math.log2(max(cores, total_rows / BUCKET_ROWS))), BUCKET_COLUMNS
    )


def build_cleaned_tables(
    warehouse: Warehouse,
    bronze_policies: DataFrame,
    raw_telemetry: DataFrame,
    as_of: datetime,
    fill_values: Mapping[str, float | None] = FROZEN_MEDIANS,
    recover_times: bool = True,
) -> None:
    """Build the tables that depend on the cleaning rules, using the given settings.

    The readings are shuffled once, into buckets. Deduplicating them needs no further shuffle, nor does comparing them
    against a build with the same bucket count.
    """

    def build_reading_tables() -> None:
        buckets = plan_reading_buckets(raw_telemetry, recover_times)
        bronze = warehouse.replace(
            BRONZE_READINGS,
            conform_readings(raw_telemetry, recover_times),
            buckets=buckets,
        )
        warehouse.replace(SILVER_READINGS, clean_readings(bronze), buckets=buckets)

    def build_policy_tables() -> None:
        silver = warehouse.replace(
            SILVER_POLICIES,
            clean_policies(bronze_policies, as_utc(as_of).date(), fill_values),
        )
        for dimension in (POLICYHOLDER, VEHICLE):
            load_dimension(warehouse, silver, dimension, as_of)

    run_together(warehouse.spark, build_reading_tables, build_policy_tables)


def compare_builds(
    a: Warehouse,
    b: Warehouse,
    target: Warehouse,
    tables: Sequence[str] = CLEANED_TABLES,
) -> DataFrame:
    """Count matched and unmatched rows per table, comparing all columns except ``row_hash``. Neither build is modified.

    Writes the counts to ``target``, plus each differing row with its ``build`` and ``surplus`` as ``<table>_differences``.
    """
    missing = [
        build.table_name(name)
        for build in (a, b)
        for name in tables
        if not build.exists(name)
    ]
    require(
        not missing, f"both builds have all tables; missing are {', '.join(missing)}"
    )

    def compare_table(name: str) -> tuple:
        df_a, df_b = (build.read(name).drop("row_hash") for build in (a, b))
        diff_exprs = "if(in_a > in_b, 'A', 'B') AS build", "abs(in_a - in_b) AS surplus"
        diff_df = (
            compare_row_counts(df_a, df_b)
            .filter("in_a != in_b")
            .selectExpr(*df_a.columns, *diff_exprs)
        )
        unmatched_counts = dict(
            target.replace(f"{name}_differences", diff_df)
            .groupBy("build")
            .sum("surplus")
            .collect()
        )
        rows_a = df_a.count()
        only_a = unmatched_counts.get("A", 0)
        return (
            name,
            rows_a,
            df_b.count(),
            rows_a - only_a,
            only_a,
            unmatched_counts.get("B", 0),
        )

    counts = run_together(
        target.spark, *(partial(compare_table, name) for name in tables)
    )
    return target.replace(
        PARITY_REPORT, create_literal_df(target.spark, counts, PARITY_SCHEMA)
    )
