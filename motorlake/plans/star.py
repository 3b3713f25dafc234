"""The star schema: policyholder and vehicle dimensions, and claim and telemetry fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.functions.hashing import compute_row_hash
from motorlake.functions.times import utc_date
from motorlake.operators.joins import join_salted
from motorlake.operators.scd2 import Dimension, get_current_versions
from motorlake.plans.claims import deduplicate_claims
from motorlake.schemas import READINGS_SCHEMA
from motorlake.sources.staging import stage

# The tracked columns are listed in the order in which they are hashed.
POLICYHOLDER = Dimension(
    name="dim_policyholder",
    key="person_id",
    carried=("birth_date", "age"),
    tracked=(
        "gender",
        "education",
        "occupation",
        "income",
        "home_val",
        "mstatus",
        "parent1",
        "homekids",
        "kidsdriv",
        "urbanicity",
        "yoj",
    ),
)
VEHICLE = Dimension(
    name="dim_vehicle",
    key="policy_id",
    carried=("person_id",),
    tracked=(
        "car_type",
        "car_use",
        "car_age",
        "bluebook",
        "red_car",
        "tif",
        "travtime",
    ),
)
OWNERSHIP_KEY = ["policy_id", "person_id"]
CLAIM_FACT_COLUMNS = (
    *OWNERSHIP_KEY,
    "claim_id",
    "claim_date",
    "claim_amount",
    "claim_type",
)


def deduplicate_people(silver_policies: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per ``person_id`` and ``extra_keys``, with attributes from the lowest ``policy_id``."""
    attributes = F.struct(*POLICYHOLDER.carried, *POLICYHOLDER.tracked)
    grouped = silver_policies.filter("person_id IS NOT NULL").groupBy(
        "person_id", *extra_keys
    )
    return grouped.agg(F.min_by(attributes, "policy_id").alias("lowest")).select(
        "person_id", "lowest.*", *extra_keys
    )


def build_snapshot(silver_policies: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension snapshot from the policies: one row per key, with a ``row_hash`` of the tracked columns."""
    source = (
        deduplicate_people(silver_policies)
        if dimension == POLICYHOLDER
        else silver_policies
    )
    return source.select(
        *dimension.columns,
        compute_row_hash(source, dimension.tracked).alias("row_hash")
    )


def build_claims_fact(claims: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return one row per input claim row, flagged ``matched`` if a current vehicle has the same policy and person."""
    owners = (
        get_current_versions(vehicles)
        .select(*OWNERSHIP_KEY)
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    return join_salted(claims, owners, OWNERSHIP_KEY).select(
        *CLAIM_FACT_COLUMNS, F.isnotnull("matched").alias("matched")
    )


def build_telemetry_fact(readings: DataFrame) -> DataFrame:
    """Return the readings with their UTC ``event_date``. Devices have no link to people, so no dimension is joined."""
    return readings.select(
        *READINGS_SCHEMA.names, utc_date(F.col("event_ms")).alias("event_date")
    )


def find_orphan_claims(feed: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the deduplicated claims that are unmatched in the claims fact table, each with a ``reason``."""
    owners = get_current_versions(vehicles).select(*OWNERSHIP_KEY).distinct()
    unmatched = stage(
        join_salted(
            deduplicate_claims(feed, *OWNERSHIP_KEY),
            owners,
            OWNERSHIP_KEY,
            "left_anti",
            sized_by=feed,
        )
    )
    policies = vehicles.groupBy("policy_id").agg(
        F.bool_or("is_current").alias("has_current")
    )
    reason = (
        F.when(F.isnull("policy_id"), "no_policy_id")
        .when(F.isnull("has_current"), "unknown_policy")
        .when(~F.col("has_current"), "no_current_version")
        .when(F.isnull("person_id"), "no_person_id")
        .otherwise("other_person")
    )
    return join_salted(unmatched, policies, ["policy_id"]).select(
        "claim_id", *OWNERSHIP_KEY, reason.alias("reason")
    )
