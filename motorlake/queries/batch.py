"""Queries that run the full nightly batch or build its individual tables."""

from pyspark.sql import DataFrame, SparkSession

from motorlake.concurrency import run_together
from motorlake.jobs import gold, nightly, parity
from motorlake.operators.audits import count_table_rows
from motorlake.plans.claims import derive_claims
from motorlake.plans.fleet import fleet_summary, synthesize_fleet
from motorlake.plans.policies import fit_policy_medians
from motorlake.plans.readings import clean_readings, conform_readings, exclude_outliers
from motorlake.plans.star import VEHICLE, build_claims_fact
from motorlake.queries.inputs import AS_OF, SEED, Inputs, resolve_warehouse
from motorlake.sources.warehouse import Warehouse


def nightly_batch_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the four nightly stages and return row counts for the ten output tables."""
    inputs, warehouse, config = (
        Inputs(spark, data_dir),
        resolve_warehouse(spark, warehouse),
        nightly.Night(AS_OF, SEED),
    )
    nightly.run_nightly(
        warehouse, config, inputs.table("raw_policies"), inputs.table("raw_telemetry")
    )
    return count_table_rows({name: warehouse.read(name) for name in nightly.TABLES})


def bronze_policies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write all policies with their money strings parsed as numbers."""
    return resolve_warehouse(spark, warehouse).replace(
        nightly.BRONZE_POLICIES, Inputs(spark, data_dir).bronze_policies()
    )


def bronze_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the sensor reports as one numeric reading per row, splitting positions and recovering missing times."""
    return resolve_warehouse(spark, warehouse).replace(
        nightly.BRONZE_READINGS, Inputs(spark, data_dir).bronze_readings()
    )


def silver_policies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the policies with categories normalized, birth dates parsed, and missing numbers imputed and flagged."""
    return resolve_warehouse(spark, warehouse).replace(
        nightly.SILVER_POLICIES, Inputs(spark, data_dir).silver_policies()
    )


def silver_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the deduplicated readings, with invalid alarm classes set to null and per-channel outliers flagged."""
    raw = Inputs(spark, data_dir).table("raw_telemetry")
    silver = clean_readings(conform_readings(raw), pids=raw.select("variable_name"))
    return resolve_warehouse(spark, warehouse).replace(nightly.SILVER_READINGS, silver)


def derived_claim_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Derive and write dated claim events that add up to each policy's recorded count and totals."""
    claims = derive_claims(
        Inputs(spark, data_dir).bronze_policies(), AS_OF.date(), SEED
    )
    return resolve_warehouse(spark, warehouse).replace(nightly.CLAIM_EVENTS, claims)


def synthetic_fleet(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write 500 synthetic devices based on the observed channels, and summarize by device, channel and alarm class."""
    readings = synthesize_fleet(
        exclude_outliers(Inputs(spark, data_dir, warehouse).silver_readings()),
        AS_OF,
        SEED,
    )
    return fleet_summary(
        resolve_warehouse(spark, warehouse).replace(nightly.SYNTHETIC_FLEET, readings)
    )


def dim_policyholder_first_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the initial load of the policyholder dimension, using attributes from each person's lowest ``policy_id``."""
    return gold.load_policyholders(
        resolve_warehouse(spark, warehouse),
        Inputs(spark, data_dir).silver_policies(),
        AS_OF,
    )


def dim_vehicle_first_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the initial load of the vehicle dimension, with one row per policy."""
    return gold.load_dimension(
        resolve_warehouse(spark, warehouse),
        Inputs(spark, data_dir).silver_policies(),
        VEHICLE,
        AS_OF,
    )


def fact_claims_from_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every claim in the feed, flagging whether it matches a current vehicle and policyholder."""
    inputs = Inputs(spark, data_dir)
    fact = build_claims_fact(
        inputs.table("claim_feed"), inputs.table("vehicle_history")
    )
    return resolve_warehouse(spark, warehouse).replace(gold.FACT_CLAIMS, fact)


def fact_observed_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the cleaned readings partitioned by UTC date, so single-day reads can use partition pruning."""
    readings = Inputs(spark, data_dir, warehouse).distinct_readings()
    return gold.write_partitioned_by_date(
        resolve_warehouse(spark, warehouse), gold.FACT_TELEMATICS, readings
    )


def build_parity_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count differences between the default build and one with refitted medians and no timestamp recovery."""
    inputs, warehouse = Inputs(spark, data_dir), resolve_warehouse(spark, warehouse)
    baseline, variant = (warehouse.within(name) for name in ("build_a", "build_b"))
    sources = inputs.bronze_policies(), inputs.table("raw_telemetry"), AS_OF
    run_together(
        spark,
        lambda: parity.build_cleaned_tables(baseline, *sources),
        lambda: parity.build_cleaned_tables(
            variant, *sources, fit_policy_medians(sources[0]), recover_times=False
        ),
    )
    return parity.compare_builds(baseline, variant, warehouse)
