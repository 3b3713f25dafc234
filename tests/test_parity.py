"""Tests for build comparison: readings are shuffled only once, and bucketing never affects results."""

import math
from collections import Counter

import pytest

from motorlake.jobs import parity
from motorlake.jobs.nightly import BRONZE_READINGS, SILVER_READINGS
from motorlake.operators.comparison import compare_row_counts
from motorlake.plans.policies import cast_policies
from motorlake.plans.readings import clean_readings
from motorlake.queries.inputs import AS_OF
from motorlake.schemas import RAW_POLICIES_SCHEMA
from motorlake.sources.swap_folder import BucketSpec
from motorlake.sources.tables import create_literal_df
from tests.helpers import sort_rows, physical_plan, rows, table


def make_speed_reports(spark, count: int, second_expr: str):
    """Generate synthetic speed reports for one device, with a null epoch time at every fourth second."""
    seconds_df = spark.range(count).selectExpr(f"bigint({second_expr}) AS second")
    return seconds_df.selectExpr(
        "'device' AS deviceid",
        "if(second % 4 = 0, NULL, second * 1000) AS timemili",
        "date_format(timestamp_seconds(second), 'yyyy-MM-dd HH:mm:ss.SSSSSS') AS timestamp_text",
        "'VEHICLE_SPEED' AS variable_name",
        "string(second % 101) AS value_text",
        "0 AS alarmclass",
    )


def test_stored_readings_are_deduplicated_and_compared_without_a_shuffle(
    spark, warehouse
):
    a = warehouse.within("a")
    b = warehouse.within("b")
    policies = cast_policies(
        table(spark, RAW_POLICIES_SCHEMA, dict(policy_id=1, person_id=1))
    )
    for build in (a, b):
        parity.build_cleaned_tables(
            build,
            policies,
            make_speed_reports(spark, 900, "id % 500"),
            AS_OF,
            recover_times=build is a,
        )
    assert "Exchange hashpartitioning(device_id" not in physical_plan(
        clean_readings(a.read(BRONZE_READINGS))
    )
    for name, *counts in rows(
        parity.compare_builds(a, b, warehouse, [BRONZE_READINGS, SILVER_READINGS])
    ):
        assert "Exchange" not in physical_plan(
            compare_row_counts(a.read(name), b.read(name))
        )
        in_a, in_b = (Counter(rows(build.read(name))) for build in (a, b))
        assert all(counts) and counts == [
            counter.total()
            for counter in (in_a, in_b, in_a & in_b, in_a - in_b, in_b - in_a)
        ]
        expected = [
            (*row, side, n)
            for side, diff in (("A", in_a - in_b), ("B", in_b - in_a))
            for row, n in diff.items()
        ]
        assert rows(warehouse.read(f"{name}_differences")) == sort_rows(expected)


@pytest.mark.parametrize(
    "other",
    [
        BucketSpec(4, ["x", "y"]),
        BucketSpec(2, ["x", "y"]),
        BucketSpec(4, ["y", "x"]),
        None,
    ],
)
def test_comparison_is_independent_of_bucketing(spark, warehouse, other):
    common_rows = [(float(n), None) for n in range(1, 20)] + [
        (None, None),
        (math.nan, 1.0),
    ]
    left_df = create_literal_df(
        spark, [*common_rows, (0.0, 2.0), (3.0, 4.0), (3.0, 4.0)], "x double, y double"
    )
    right_df = create_literal_df(
        spark, [*common_rows, (-0.0, 2.0), (4.0, 3.0)], left_df.schema
    ).select("y", "x")
    a = warehouse.replace("a", left_df, buckets=BucketSpec(4, ["x", "y"]))
    b = warehouse.replace("b", right_df, buckets=other)
    assert rows(compare_row_counts(a, b).filter("in_a != in_b")) == [
        (3.0, 4.0, 2, 0),
        (4.0, 3.0, 0, 1),
    ]


def test_bucket_spec_updates_on_write_and_persists_after_drop_table(spark, warehouse):
    for count, buckets in enumerate(
        (BucketSpec(4, ["id"]), None, BucketSpec(2, ["id"])), start=100
    ):
        warehouse.replace("numbers", spark.range(count), buckets=buckets)
        assert [
            entry.name
            for entry in spark.catalog.listTables(warehouse.namespace)
            if entry.namespace
        ] == ["numbers"]
    spark.sql(f"DROP TABLE {warehouse.table_name('numbers')}")
    numbers_df = warehouse.read("numbers")
    assert (numbers_df.count(), len(numbers_df.inputFiles())) == (102, 2)
    assert "Exchange" not in physical_plan(numbers_df.distinct())


def test_bucketing_scales_with_row_count_and_is_skipped_for_skewed_data(
    spark, monkeypatch
):
    monkeypatch.setattr(parity, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(parity, "BUCKET_ROWS", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    assert [
        parity.plan_reading_buckets(make_speed_reports(spark, count, "id")).number
        for count in (0, 1_000, 4_000)
    ] == [8, 128, 512]
    assert (
        parity.plan_reading_buckets(
            make_speed_reports(spark, 1_000, "id"), recover_times=False
        ).number
        == 128
    )
    assert (
        parity.plan_reading_buckets(
            make_speed_reports(spark, 1_000, "if(id % 3 = 0, 1, id)")
        )
        is None
    )
