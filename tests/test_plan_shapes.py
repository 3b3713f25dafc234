"""Tests for the physical plan properties the jobs need to scale: scans, shuffles, joins and pruning."""

import re

import pytest

from motorlake.operators.scd2 import merge_snapshot
from motorlake.plans.claims import derive_claims
from motorlake.plans.fleet import synthesize_fleet
from motorlake.plans.messages import distinct_readings
from motorlake.plans.policy_audits import cleaning_report, find_rule_violations
from motorlake.plans.readings import clean_readings
from motorlake.plans.star import VEHICLE, build_claims_fact, build_snapshot
from motorlake.queries import batch, claims
from motorlake.queries.inputs import AS_OF, Inputs
from tests.helpers import physical_plan, session_settings


@pytest.fixture
def inputs(spark, tiny_dir):
    untruncated_plan_conf = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.debug.maxToStringFields": "999",
    }
    with session_settings(spark, untruncated_plan_conf):
        yield Inputs(spark, tiny_dir)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def test_narrow_transformations_use_one_scan_and_no_shuffle(inputs):
    results = (
        inputs.bronze_readings(),
        inputs.silver_policies(),
        derive_claims(inputs.bronze_policies(), AS_OF.date(), 1),
        find_rule_violations(inputs.table("raw_policies")),
    )
    for plan in map(physical_plan, results):
        assert (plan.count("FileScan"), count_shuffles(plan)) == (
            1,
            0,
        ) and "Python" not in plan


def test_cleaning_report_uses_one_scan_for_all_layers(inputs):
    assert (
        physical_plan(
            cleaning_report(inputs.table("raw_policies"), AS_OF.date())
        ).count("FileScan")
        == 1
    )


def test_outlier_flags_use_broadcast_join_without_shuffle(inputs):
    plan = physical_plan(inputs.silver_readings())
    assert "BroadcastHashJoin" in plan and count_shuffles(plan) == 0


def test_top_claimants_prunes_unused_columns(spark, tiny_dir, inputs):
    plan = physical_plan(claims.top_claimants(spark, tiny_dir))
    assert (
        "ReadSchema: struct<policy_id:bigint,person_id:bigint>" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_synthetic_fleet_readings_are_not_shuffled(inputs):
    plan = physical_plan(synthesize_fleet(inputs.bronze_readings(), AS_OF, 1))
    plan_above_last_exchange = plan[: plan.index("Exchange ")]
    assert (
        plan_above_last_exchange.count("Generate") == 2
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )


def test_event_date_filter_prunes_fact_to_one_partition(
    spark, tiny_dir, warehouse, inputs
):
    fact = batch.fact_observed_readings(spark, tiny_dir, warehouse)
    plan = physical_plan(
        fact.filter(fact.event_date == fact.dropna().first().event_date)
    )
    assert (
        "InMemoryFileIndex(1 paths)" in plan
        and "PartitionFilters: [isnotnull(event_date" in plan
    )


def test_silver_statistics_and_rows_share_one_scan_and_shuffle(spark, inputs):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = physical_plan(clean_readings(inputs.bronze_readings()))
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (
        1,
        1,
    ) and "BroadcastHashJoin" in plan


def test_scd2_merge_uses_at_most_four_scans_and_no_join(inputs):
    snapshot = build_snapshot(inputs.silver_policies(), VEHICLE)
    plan = physical_plan(
        merge_snapshot(inputs.table("vehicle_history"), snapshot, VEHICLE, AS_OF)
    )
    assert plan.count("FileScan") <= 4 and "Join" not in plan


def test_salted_join_prunes_unused_columns(spark, rough_dir, inputs, as_if_large):
    rough_inputs = Inputs(spark, rough_dir)
    plan = physical_plan(
        build_claims_fact(
            rough_inputs.table("claim_feed"), rough_inputs.table("vehicle_history")
        ).select("matched")
    )
    assert "_salt" in plan and "claim_amount" not in plan
