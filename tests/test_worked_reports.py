"""Tests for reports on small synthetic datasets, using hand-computed expected results."""

import math
from datetime import date

import pytest

from motorlake.functions.times import epoch_ms
from motorlake.plans import claim_reports, reserving
from motorlake.plans.claims import reconcile, reconciliation_summary
from motorlake.plans.extracts import change_report
from motorlake.plans.messages import lateness_report
from motorlake.plans.policies import clean_policies, cast_policies
from motorlake.plans.star import find_orphan_claims
from motorlake.schemas import (
    CLAIM_FEED_SCHEMA,
    CLAIM_INTAKE_SCHEMA,
    MESSAGES_SCHEMA,
    POLICY_EXTRACTS_SCHEMA,
    RAW_POLICIES_SCHEMA,
    VEHICLE_HISTORY_SCHEMA,
)
from motorlake.sources.tables import create_literal_df
from tests.helpers import SILVER_READINGS_SCHEMA, encode_message_body, rows, table, utc

KM_PER_DEGREE = 6371 * math.pi / 180


def make_position_rows(time, latitude, longitude, outlier=False):
    return [
        ("d", time, "POSITION_LAT", latitude, 0, outlier),
        ("d", time, "POSITION_LON", longitude, 0, False),
    ]


def make_speed_rows(time, value, alarm_class=0, outlier=False):
    return [("d", time, "VEHICLE_SPEED", value, alarm_class, outlier)]


def make_claims_df(spark, columns, *records):
    return table(
        spark,
        CLAIM_FEED_SCHEMA,
        *(dict(zip(["claim_id", *columns.split()], record)) for record in records),
    )


def test_segment_report_uses_area_of_lowest_policy_id_per_policyholder(spark):
    policy_rows = [
        (1, 7, "Van", "Town"),
        (2, 7, "z_SUV", "Country"),
        (3, None, "Van", "Town"),
    ]
    records = (
        dict(zip(["policy_id", "person_id", "car_type", "urbanicity"], policy))
        for policy in policy_rows
    )
    policies = clean_policies(
        cast_policies(table(spark, RAW_POLICIES_SCHEMA, *records)), None
    )
    amounts = [(1, 1, 90.0), (1, 1, 90.0), (2, 2, -30.0), (3, 2, math.nan), (4, 9, 5.0)]
    feed = make_claims_df(spark, "policy_id claim_amount", *amounts)
    assert rows(claim_reports.segment_report(feed, policies)) == [
        ("area", None, None, 1, 0, 0.0, 0.0, 0.0),
        ("area", "Town", None, 2, 3, 60.0, 1.5, 30.0),
        ("segment", None, "Van", 1, 0, 0.0, 0.0, 0.0),
        ("segment", "Town", "SUV", 1, 2, -30.0, 2.0, -30.0),
        ("segment", "Town", "Van", 1, 1, 90.0, 1.0, 90.0),
        ("total", None, None, 3, 3, 60.0, 1.0, 20.0),
    ]


def test_monthly_trend_fills_missing_months_and_uses_12_month_lookback(spark):
    claim_rows = [
        (1, date(2022, 1, 31), 10.0),
        (2, date(2022, 1, 1), 5.0),
        (3, date(2023, 1, 1), 7.0),
        (4, None, 1.0),
    ]
    trend = rows(
        claim_reports.monthly_trend(
            make_claims_df(spark, "claim_date claim_amount", *claim_rows)
        )
    )
    empty_months = [
        (date(2022, month, 1), 0, 0.0, 15.0, None) for month in range(2, 13)
    ]
    assert trend == [
        (date(2022, 1, 1), 2, 15.0, 15.0, None),
        *empty_months,
        (date(2023, 1, 1), 1, 7.0, 7.0, 2),
    ]


def test_lateness_report_assigns_each_message_to_one_category(spark):
    arrival = utc(2024, 2, 1, 9, 30)
    lags = [-1, 0, 60_000, 60_001, 3_600_000, 3_600_001]
    bodies = [encode_message_body("d", epoch_ms(arrival) - lag) for lag in lags] + [
        None
    ]
    messages = [(offset, 0, arrival, body) for offset, body in enumerate(bodies)]
    report = lateness_report(
        create_literal_df(spark, messages + messages[:2], MESSAGES_SCHEMA)
    )
    assert rows(report) == [(utc(2024, 2, 1, 9), 9, 7, 1, 1, 2, 2, 1, 3_600_001)]


def test_orphan_claims_report_first_matching_reason(spark):
    versions = [
        dict(policy_id=1, person_id=7, is_current=True),
        dict(policy_id=2, person_id=7, is_current=False),
    ]
    claim_rows = [
        (0, 1, 7),
        (1, None, None),
        (2, 9, 7),
        (3, 2, 7),
        (4, 1, None),
        (5, 1, 8),
    ]
    feed = make_claims_df(spark, "policy_id person_id", *claim_rows)
    reasons = rows(
        find_orphan_claims(
            feed.union(feed), table(spark, VEHICLE_HISTORY_SCHEMA, *versions)
        ),
        "claim_id",
        "reason",
    )
    expected = [
        "no_policy_id",
        "unknown_policy",
        "no_current_version",
        "no_person_id",
        "other_person",
    ]
    assert reasons == list(enumerate(expected, 1))


def test_key_missing_from_one_extract_is_absent_then_compared_with_last_seen_record(
    spark,
):
    extract_rows = [(1, 1, 5), (1, 2, 5), (2, 1, 6), (2, 3, 5), (3, 2, 5)]
    records = (
        dict(extract_ts=utc(2024, 2, day), policy_id=key, person_id=7, tif=tif)
        for day, key, tif in extract_rows
    )
    counts = [
        (extract_ts.day, *rest)
        for extract_ts, *rest in rows(
            change_report(table(spark, POLICY_EXTRACTS_SCHEMA, *records))
        )
    ]
    assert counts == [
        (1, "policyholder", 1, 0, 0, 0),
        (1, "vehicle", 2, 0, 0, 0),
        (2, "policyholder", 0, 0, 1, 0),
        (2, "vehicle", 1, 1, 0, 1),
        (3, "policyholder", 0, 0, 1, 0),
        (3, "vehicle", 0, 0, 1, 2),
    ]


def test_reconciliation_reports_max_absolute_difference_and_null_on_overflow(spark):
    recorded_totals = {1: "$10.00", 2: "$50.00", 3: "$1", 4: "$1"}
    raw_policies = table(
        spark,
        RAW_POLICIES_SCHEMA,
        *(
            dict(policy_id=n, oldclaim=total, clm_freq=2)
            for n, total in recorded_totals.items()
        ),
    )
    amounts = [(1, 5.0), (1, 5.01), (2, 1.0), (3, 1e17), (3, 1.0), (4, 1e300), (4, 1.0)]
    historical_claims = [(n, *row, "historical") for n, row in enumerate(amounts)]
    feed = make_claims_df(
        spark, "policy_id claim_amount claim_type", *historical_claims
    )
    reconciled = reconcile(feed, cast_policies(raw_policies))
    balances = rows(reconciled, "policy_id", "claimed_cents", "balanced")
    assert balances == [
        (1, 1_001, True),
        (2, 100, False),
        (3, None, False),
        (4, None, False),
    ]
    assert rows(reconciliation_summary(reconciled)) == [(4_900, 3)]


def test_top_claimants_does_not_return_partial_sums_on_overflow(spark):
    amounts = [
        (1, 9e16),
        (1, 9e16),
        (2, 1e17),
        (2, -1e17),
        (2, 3.0),
        (3, 1e300),
        (3, 1.0),
        (4, -1e20),
        (5, None),
    ]
    feed = make_claims_df(
        spark, "person_id claim_amount", *((n, *row) for n, row in enumerate(amounts))
    )
    top_claimants = claim_reports.get_top_claimants(
        feed, table(spark, RAW_POLICIES_SCHEMA), 9
    )
    expected = [(1, 3, None), (2, 1, None), (3, 2, 300), (4, 5, 0), (5, 4, None)]
    assert rows(top_claimants, "place", "person_id", "claimed_cents") == expected


def test_chain_ladder_projects_recent_months_from_historical_development(spark):
    november = date(2023, 11, 30)
    january = date(2024, 1, 5)
    events = [
        (november, (2023, 11, 30), 10.0),
        (november, (2023, 12, 1), 30.0),
        (november, (2024, 1, 31), -5.0),
    ]
    events += [
        (january, (2024, 1, 9), 2.0),
        (january, (2024, 2, 1), 99.0),
        (january, (2024, 1, 4), 99.0),
    ]
    feed = make_claims_df(
        spark,
        "claim_date claim_amount",
        *((n, day, amount) for n, (day, _, amount) in enumerate(events)),
    )
    intake_records = (
        dict(claim_id=n, received_ts=utc(*received, 23))
        for n, (_, received, _) in enumerate(events)
    )
    estimate = reserving.chain_ladder(
        feed.union(feed),
        table(spark, CLAIM_INTAKE_SCHEMA, *intake_records),
        date(2024, 2, 1),
    )
    assert rows(estimate) == [
        (date(2023, 11, 1), 3, 40.0, 3.0, 40.0),
        (date(2023, 12, 1), 0, 0.0, 0.0, 0.0),
        (date(2024, 1, 1), 1, 2.0, 3.0, 8.0),
    ]
