"""SCD Type 2 history queries: merges, point-in-time lookups, audits and repairs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motorlake.jobs import gold
from motorlake.jobs.history import (
    backfill_vehicles,
    merge_policyholder_extracts,
    repair_history,
    validate_extracts,
)
from motorlake.plans import extracts, history
from motorlake.plans.star import VEHICLE
from motorlake.queries.inputs import (
    AS_OF,
    Inputs,
    resolve_stream_target,
    resolve_warehouse,
)
from motorlake.sources.run_log import logged_stage
from motorlake.sources.warehouse import Warehouse
from motorlake.streaming.vehicle_history import track_vehicle_history

BOOK_MONTHS = 60


def gold_star_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the star schema on top of the existing vehicle history, from the claim feed and the observed readings."""
    inputs = Inputs(spark, data_dir, warehouse)
    warehouse = resolve_warehouse(spark, warehouse)
    gold.import_history(warehouse, VEHICLE, inputs.table("vehicle_history"))
    with logged_stage(warehouse, "gold"):
        claims = inputs.table("claim_feed")
        readings = inputs.distinct_readings()
        gold.load_star(warehouse, inputs.silver_policies(), claims, readings, AS_OF)
    return gold.star_report(warehouse)


def dim_vehicle_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the policies into the vehicle history, adding a version per changed vehicle and keeping prior versions."""
    inputs = Inputs(spark, data_dir)
    warehouse = resolve_warehouse(spark, warehouse)
    gold.import_history(warehouse, VEHICLE, inputs.table("vehicle_history"))
    return gold.load_dimension(warehouse, inputs.silver_policies(), VEHICLE, AS_OF)


def extract_key_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine extract rows with missing or conflicting keys, and count each extract's rows by validation outcome."""
    return validate_extracts(
        resolve_warehouse(spark, warehouse),
        Inputs(spark, data_dir).table("policy_extracts"),
    )


def dim_policyholder_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the nightly extracts and build the policyholder history from the accepted rows."""
    policy_extracts = Inputs(spark, data_dir).table("policy_extracts")
    return merge_policyholder_extracts(
        resolve_warehouse(spark, warehouse), policy_extracts, AS_OF.date()
    )


def vehicle_change_feed_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the vehicle history one nightly extract at a time, and list the versions each load closed or opened."""
    inputs = Inputs(spark, data_dir)
    warehouse = resolve_warehouse(spark, warehouse)
    gold.import_history(warehouse, VEHICLE, inputs.table("vehicle_history"))
    validate_extracts(warehouse, policy_extracts := inputs.table("policy_extracts"))
    change_feed = backfill_vehicles(
        warehouse, extracts.get_extract_times(policy_extracts)
    )
    return change_feed.select(
        "load_ts", "change_type", *VEHICLE.columns, "effective_start", "version_no"
    )


def stream_vehicle_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the vehicle history from a stream of extracts that may arrive out of order."""
    extract_stream = Inputs(spark, data_dir).stream("policy_extracts")
    return track_vehicle_history(
        extract_stream,
        *resolve_stream_target(spark, warehouse, "vehicle_history_stream"),
    )


def extract_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed, unchanged and absent keys per extract and dimension."""
    return extracts.change_report(Inputs(spark, data_dir).table("policy_extracts"))


def vehicle_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each attribute that changed between two stored versions of a vehicle, with its old and new values."""
    return history.get_attribute_changes(
        Inputs(spark, data_dir).table("vehicle_history")
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List policies whose history has gaps, overlaps or incorrect version numbers, or lacks a unique current row."""
    return history.integrity_report(Inputs(spark, data_dir).table("vehicle_history"))


def history_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the vehicle history with intervals made contiguous, versions renumbered and no-op changes removed."""
    return repair_history(
        resolve_warehouse(spark, warehouse),
        Inputs(spark, data_dir).table("vehicle_history"),
    )


def claims_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to the vehicle version in effect on the claim date."""
    inputs = Inputs(spark, data_dir)
    return history.join_vehicle_as_of_claim(
        inputs.table("claim_feed"), inputs.table("vehicle_history")
    )


def vehicle_book_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of insured vehicles per car type at the start of each of the last 60 months."""
    months = (
        divmod(AS_OF.year * 12 + AS_OF.month - 1 - months_ago, 12)
        for months_ago in range(BOOK_MONTHS)
    )
    month_starts = [date(year, month + 1, 1) for year, month in months]
    summary = history.summarize_book_as_of(
        Inputs(spark, data_dir).table("vehicle_history"), month_starts
    )
    return summary.withColumnRenamed("day", "month_start")
