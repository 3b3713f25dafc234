"""Nightly batch job: load raw policies and telemetry into the bronze, silver, derived and star schema tables.

Stages exchange data only through persisted tables, so each can run independently. Every stage is idempotent.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.concurrency import run_together
from motorlake.functions.times import as_utc
from motorlake.jobs.gold import STAR_TABLES, load_star
from motorlake.jobs.policy_keys import keyed_policies
from motorlake.operators.audits import union_with_source
from motorlake.plans.claims import derive_claims
from motorlake.plans.fleet import Fleet, synthesize_fleet
from motorlake.plans.policies import FROZEN_MEDIANS, clean_policies, cast_policies
from motorlake.plans.readings import clean_readings, conform_readings, exclude_outliers
from motorlake.plans.star import POLICYHOLDER, VEHICLE
from motorlake.schemas import RAW_TELEMETRY_SCHEMA
from motorlake.sources.run_log import last_finished_layer, logged_stage
from motorlake.sources.tables import conform_to_schema
from motorlake.sources.warehouse import Warehouse

STAGES = ("bronze", "silver", "generate", "gold")
BRONZE_POLICIES, BRONZE_READINGS = BRONZE_TABLES = (
    "bronze_policies",
    "bronze_readings",
)
SILVER_POLICIES, SILVER_READINGS = SILVER_TABLES = (
    "silver_policies",
    "silver_readings",
)
CLAIM_EVENTS, SYNTHETIC_FLEET = DERIVED_TABLES = ("claim_events", "synthetic_fleet")
TABLES = (*BRONZE_TABLES, *SILVER_TABLES, *DERIVED_TABLES, *STAR_TABLES)


@dataclass(frozen=True)
class Night:
    """Configuration for one run. The same configuration and sources always produce the same rows."""

    as_of: datetime
    seed: int = 42
    fleet: Fleet = Fleet()
    fill_values: Mapping[str, float] = field(default_factory=FROZEN_MEDIANS.copy)

    @property
    def day(self) -> date:
        """The UTC date of the run."""
        return as_utc(self.as_of).date()

    @property
    def run_id(self) -> str:
        """The identifier of the run in the run log."""
        return f"nightly {as_utc(self.as_of).isoformat()}"


def run_nightly(
    warehouse: Warehouse,
    config: Night,
    policies: DataFrame | None = None,
    telemetry: DataFrame | None = None,
    stages: Collection[str] = STAGES,
) -> None:
    """Run and log the selected stages in order, stopping at the first failure. Only bronze needs the sources.

    A run dated before the latest load of a dimension is rejected before anything is written.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages: {', '.join(sorted(unknown))}")
    if "bronze" in stages and (policies is None or telemetry is None):
        raise ValueError("the bronze stage needs both sources")
    for dimension in (POLICYHOLDER, VEHICLE):
        warehouse.history(dimension.name).require_in_order(config.as_of)
    stage_runners = {
        "bronze": lambda: run_bronze_stage(warehouse, policies, telemetry),
        "silver": lambda: run_silver_stage(warehouse, config),
        "generate": lambda: run_generate_stage(warehouse, config),
        "gold": lambda: run_gold_stage(warehouse, config),
    }
    for stage in STAGES:
        if stage in stages:
            with logged_stage(warehouse, stage, config.run_id):
                stage_runners[stage]()


def get_pending_stages(warehouse: Warehouse, config: Night) -> tuple[str, ...]:
    """Return the stages that a restarted run still has to execute, according to the run log."""
    last_finished = last_finished_layer(warehouse, config.run_id)
    return (
        STAGES if last_finished is None else STAGES[STAGES.index(last_finished) + 1 :]
    )


def run_bronze_stage(
    warehouse: Warehouse, policies: DataFrame, telemetry: DataFrame
) -> None:
    """Overwrite both bronze tables. Fails before writing anything if a source is missing a column."""
    raw_telemetry = conform_to_schema(telemetry, RAW_TELEMETRY_SCHEMA)
    raw_policies = keyed_policies(warehouse, policies)
    run_together(
        warehouse.spark,
        lambda: warehouse.replace(BRONZE_POLICIES, cast_policies(raw_policies)),
        lambda: warehouse.replace(BRONZE_READINGS, conform_readings(raw_telemetry)),
    )


def run_silver_stage(warehouse: Warehouse, config: Night) -> None:
    """Rebuild both silver tables from bronze."""
    policies, readings = map(warehouse.read, BRONZE_TABLES)
    run_together(
        warehouse.spark,
        lambda: warehouse.replace(
            SILVER_POLICIES, clean_policies(policies, config.day, config.fill_values)
        ),
        lambda: warehouse.replace(SILVER_READINGS, clean_readings(readings)),
    )


def run_generate_stage(warehouse: Warehouse, config: Night) -> None:
    """Rebuild the claim events and the synthetic fleet from silver."""
    policies = warehouse.read(SILVER_POLICIES)
    readings = exclude_outliers(warehouse.read(SILVER_READINGS))
    run_together(
        warehouse.spark,
        lambda: warehouse.replace(
            CLAIM_EVENTS, derive_claims(policies, config.day, config.seed)
        ),
        lambda: warehouse.replace(
            SYNTHETIC_FLEET,
            synthesize_fleet(readings, config.as_of, config.seed, config.fleet),
        ),
    )


def run_gold_stage(warehouse: Warehouse, config: Night) -> None:
    """Load the star schema from the silver policies and the derived data."""
    policies, claims, fleet = map(
        warehouse.read, (SILVER_POLICIES, CLAIM_EVENTS, SYNTHETIC_FLEET)
    )
    load_star(warehouse, policies, claims, fleet, config.as_of, gather_days=False)


def warehouse_report(warehouse: Warehouse) -> DataFrame:
    """Return ``row_count`` for each existing table, plus ``current_rows`` and ``max_version`` for dimensions."""

    def compute_table_stats(df: DataFrame) -> DataFrame:
        version_aggs = F.count_if("is_current").alias("current_rows"), F.max(
            "version_no"
        ).alias("max_version")
        return df.agg(
            F.count("*").alias("row_count"),
            *(version_aggs if "version_no" in df.columns else ()),
        )

    return union_with_source(
        {
            name: compute_table_stats(warehouse.read(name))
            for name in TABLES
            if warehouse.exists(name)
        },
        "table_name",
    )
