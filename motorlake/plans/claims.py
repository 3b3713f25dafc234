"""Derive claim events from policy totals, reconcile them against those totals, and screen them for review."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.aggregates import total_cents
from motorlake.functions.draws import uniform, uniform_int
from motorlake.functions.numbers import cents, is_finite, is_true
from motorlake.operators.joins import (
    join_salted,
    broadcast_join_if_small,
    get_max_slices,
)

HISTORICAL, CURRENT = "historical", "current"
# Historical claims are dated within the last five years, current claims within the last 90 days.
HISTORICAL_DAYS, CURRENT_DAYS = 1825, 90
# Added to each claim's squared uniform draw, so that every claim gets a nonzero share of the total.
MIN_WEIGHT = 0.05
# Maximum number of historical claims exploded from a single row.
CLAIMS_PER_CHUNK = 100_000


def derive_claims(policies: DataFrame, as_of: date, seed: int) -> DataFrame:
    """Split each policy's ``oldclaim`` into ``clm_freq`` dated claims, and add its current claim if it has one.

    Slot 0 is the current claim. Random draws are deterministic per policy and slot, so weights can be summed within
    the policy's row before it is exploded, with one scan and no shuffle. Only policies with more than
    ``CLAIMS_PER_CHUNK`` claims are first split into chunks and repartitioned across tasks.
    """

    def claim_weight(slot: Column) -> Column:
        return uniform(seed, "weight", "policy_id", slot) ** 2 + MIN_WEIGHT

    def with_total_weight(chunks: DataFrame) -> DataFrame:
        chunk_weight = F.aggregate(
            F.sequence("first", "last"),
            F.lit(0.0),
            lambda acc, slot: acc + claim_weight(slot),
        )
        return chunks.withColumn("total_weight", chunk_weight)

    num_historical = F.greatest("clm_freq", F.lit(0))
    has_current = F.col("claim_flag") == 1
    slot_ranges = policies.filter(has_current | (F.col("clm_freq") > 0)).withColumns(
        {"first": F.lit(1), "last": num_historical}
    )
    chunks = with_total_weight(slot_ranges.filter(num_historical <= CLAIMS_PER_CHUNK))
    if not (
        oversized := slot_ranges.filter(F.col("clm_freq") > CLAIMS_PER_CHUNK)
    ).isEmpty():
        split = oversized.withColumn(
            "first", F.explode(F.sequence("first", "last", F.lit(CLAIMS_PER_CHUNK)))
        )
        split = split.withColumn(
            "last", F.expr(f"first + least(last - first, {CLAIMS_PER_CHUNK - 1})")
        )
        repartitioned = with_total_weight(
            split.repartition(get_max_slices(split), "policy_id", "first")
        )
        totals = repartitioned.groupBy("policy_id").agg(
            F.sum(F.col("total_weight").cast("decimal(28,12)")).cast("double")
        )
        weighted = broadcast_join_if_small(
            repartitioned.drop("total_weight"),
            totals.toDF("policy_id", "total_weight"),
            ["policy_id"],
        )
        chunks = chunks.unionByName(weighted)
    first_slot = F.when(has_current & (F.col("first") == 1), 0).otherwise(
        F.col("first")
    )
    slots = chunks.withColumn("slot", F.explode(F.sequence(first_slot, "last")))
    slot = F.col("slot")

    def by_claim_type(current: object, historical: object) -> Column:
        return F.when(slot == 0, current).otherwise(historical)

    days_ago = uniform_int(
        by_claim_type(CURRENT_DAYS, HISTORICAL_DAYS), seed, "date", "policy_id", slot
    )
    allocated_amount = F.col("oldclaim") * (claim_weight(slot) / F.col("total_weight"))
    return slots.select(
        "person_id",
        "policy_id",
        F.concat_ws(
            "-", "policy_id", by_claim_type(CURRENT, slot.cast("string"))
        ).alias("claim_id"),
        F.date_sub(F.lit(as_of), days_ago.cast("int")).alias("claim_date"),
        F.round(by_claim_type(F.col("clm_amt"), allocated_amount), 2).alias(
            "claim_amount"
        ),
        by_claim_type(CURRENT, HISTORICAL).alias("claim_type"),
    )


def deduplicate_claims(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``claim_id`` and ``columns`` once per claim. Rows that share an ID are assumed to be exact duplicates."""
    return feed.select("claim_id", *columns).distinct()


def reconcile(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Reconcile each policy's historical claims against its recorded count and total, in whole cents.

    Amounts are rounded individually, so ``balanced`` allows a tolerance of half a cent per claim. A value that
    overflows 64 bits is null, and its policy is not balanced.
    """
    historical = deduplicate_claims(
        claims.filter(F.col("claim_type") == HISTORICAL), "policy_id", "claim_amount"
    )
    totals = historical.groupBy("policy_id").agg(
        F.count("*").alias("claims"),
        total_cents(F.col("claim_amount")).alias("claimed_cents"),
    )
    expected_cents = cents(F.col("oldclaim")).try_cast("long").alias("expected_cents")
    expected = policies.select(
        "policy_id", F.col("clm_freq").alias("expected_claims"), expected_cents
    )
    zero_filled = {
        "claims": F.zeroifnull("claims"),
        "claimed_cents": F.nvl2("claims", "claimed_cents", F.lit(0)),
    }
    joined = expected.join(totals, "policy_id", "left").withColumns(zero_filled)
    gap = F.try_subtract("claimed_cents", "expected_cents")
    is_balanced = (F.col("claims") == F.col("expected_claims")) & (
        F.abs(gap) <= F.col("claims") / 2
    )
    return joined.filter("claims > 0 OR expected_claims > 0").select(
        "policy_id",
        "claims",
        "expected_claims",
        "claimed_cents",
        "expected_cents",
        gap.alias("gap_cents"),
        is_true(is_balanced).alias("balanced"),
    )


def reconciliation_summary(reconciled: DataFrame) -> DataFrame:
    """Return one row with the largest absolute gap and the number of unbalanced policies that have a recorded total."""
    return reconciled.agg(
        F.max(F.abs("gap_cents")).alias("largest_gap_cents"),
        F.count_if(F.isnotnull("expected_cents") & ~F.col("balanced")).alias(
            "unbalanced_policies"
        ),
    )


def with_policy(
    claims: DataFrame,
    policies: DataFrame,
    *columns: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a ``policy`` struct with the policyholder, vehicle value and ``columns``, or null if no policy matches."""
    policy_lookup = policies.select(
        "policy_id", F.struct("person_id", "bluebook", *columns).alias("policy")
    )
    return join_salted(claims, policy_lookup, ["policy_id"], sized_by=sized_by)


def with_screening_flags(claims: DataFrame) -> DataFrame:
    """Add a flag per intake check, and ``needs_review`` if any flag is set. Requires the ``policy`` struct."""
    amount = F.col("claim_amount")
    is_valid_amount = is_true(is_finite(amount) & (amount > 0))
    checks = {
        "unknown_policy": F.isnull("policy"),
        "other_person": is_true(F.col("person_id") != F.col("policy.person_id")),
        "bad_amount": ~is_valid_amount,
        "above_value": is_valid_amount & is_true(amount > F.col("policy.bluebook")),
    }
    return claims.withColumns(checks).withColumn("needs_review", F.greatest(*checks))
