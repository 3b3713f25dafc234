"""Checks and reports on the claim feed."""

from pyspark.sql import DataFrame, SparkSession

from motorlake.jobs.claims import reconcile_claims
from motorlake.plans import claim_reports, reserving, star
from motorlake.queries.inputs import (
    AS_OF,
    Inputs,
    resolve_stream_target,
    resolve_warehouse,
)
from motorlake.sources.warehouse import Warehouse
from motorlake.streaming.intake import screen_claims

TOP_CLAIMANTS = 100


def claim_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile past claims with each policy's count and total, write the result and report the largest discrepancy."""
    inputs = Inputs(spark, data_dir)
    return reconcile_claims(
        resolve_warehouse(spark, warehouse),
        inputs.table("claim_feed"),
        inputs.bronze_policies(),
    )


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims that match no current vehicle and policyholder, with the reason for each."""
    inputs = Inputs(spark, data_dir)
    return star.find_orphan_claims(
        inputs.table("claim_feed"), inputs.table("vehicle_history")
    )


def stream_claim_screening(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate streaming claims against the policy table and flag those that need review."""
    inputs, (state_dir, publish) = Inputs(spark, data_dir), resolve_stream_target(
        spark, warehouse, "claim_screening"
    )
    return screen_claims(
        inputs.stream("claim_feed"), inputs.bronze_policies(), state_dir, publish
    )


def claims_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claims and cost per policy by area and car type, with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return claim_reports.segment_report(
        inputs.table("claim_feed"), inputs.silver_policies()
    )


def monthly_claim_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly claim counts and costs, with trailing-year and year-over-year comparisons."""
    return claim_reports.monthly_trend(Inputs(spark, data_dir).table("claim_feed"))


def unreported_claims_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's ultimate claim count and cost, including unreported claims, from past reporting lags."""
    inputs = Inputs(spark, data_dir)
    return reserving.chain_ladder(
        inputs.table("claim_feed"), inputs.table("claim_intake"), AS_OF.date()
    )


def top_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 claimants by total claim amount."""
    inputs = Inputs(spark, data_dir)
    return claim_reports.get_top_claimants(
        inputs.table("claim_feed"), inputs.table("raw_policies"), TOP_CLAIMANTS
    )


def claim_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each claim from the claimant's prior claims, and flag possible duplicate filings."""
    claims = claim_reports.with_claim_history(
        Inputs(spark, data_dir).table("claim_feed")
    )
    return claims.select(
        "claim_id",
        "prior_claims",
        "prior_year_claims",
        "days_since_last",
        "possible_double",
    )


def linked_policyholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the people who claim on each other's policies, as leads for fraud review."""
    inputs = Inputs(spark, data_dir)
    return claim_reports.find_linked_people(
        inputs.table("raw_policies"), inputs.table("claim_feed")
    )
