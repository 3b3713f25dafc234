"""Data quality reports on the policy table and the effects of cleaning it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.functions.aggregates import has_multiple_values
from motorlake.functions.numbers import is_true
from motorlake.functions.parsing import parse_short_date
from motorlake.operators.audits import profile_columns
from motorlake.operators.quantiles import exact_percentiles
from motorlake.plans.policies import (
    CATEGORY_PREFIX,
    FROZEN_MEDIANS,
    MONEY_COLUMNS,
    clean_policies,
    cast_policies,
    nullify_invalid_values,
)
from motorlake.plans.star import POLICYHOLDER
from motorlake.schemas import KEYLESS_POLICIES_SCHEMA


def median_report(bronze: DataFrame) -> DataFrame:
    """Report the exact median, frozen median, and non-null and null counts of each imputed column."""
    numeric = nullify_invalid_values(bronze).select(
        *(F.col(name).cast("double") for name in FROZEN_MEDIANS)
    )
    values = numeric.unpivot([], list(FROZEN_MEDIANS), "column_name", "value")
    medians = exact_percentiles(values, ["column_name"], "value", median_value=50)
    counts = profile_columns(
        numeric,
        list(FROZEN_MEDIANS),
        value_count="count({0})",
        missing_count="count(*) - count({0})",
        frozen_value={
            name: f"double({value})" for name, value in FROZEN_MEDIANS.items()
        },
    )
    report = counts.join(medians, "column_name", "left")
    return report.select(
        "column_name", "value_count", "missing_count", "median_value", "frozen_value"
    )


def cleaning_report(raw: DataFrame, born_by: date) -> DataFrame:
    """Count each column's nulls per layer, imputed values and remaining prefixes in one scan of the raw table."""
    columns = KEYLESS_POLICIES_SCHEMA.names
    bronze = cast_policies(raw.selectExpr("*", "struct(*) AS raw"))
    silver = clean_policies(
        bronze.selectExpr("*", f"struct({', '.join(columns)}) AS bronze"), born_by
    )
    string_columns = [name for name, dtype in silver.dtypes if dtype == "string"]
    zero_counts = dict.fromkeys(columns, "0L")
    return profile_columns(
        silver,
        columns,
        row_count="count(*)",
        raw_nulls="count(*) - count(raw.{0})",
        bronze_nulls="count(*) - count(bronze.{0})",
        silver_nulls=dict.fromkeys(columns, "count(*) - count({0})")
        | {"birth": "count(*) - count(birth_date)"},
        imputed=zero_counts | dict.fromkeys(FROZEN_MEDIANS, "count_if({0}_imputed)"),
        prefix_left=zero_counts
        | dict.fromkeys(
            string_columns, f"count_if(startswith({{0}}, '{CATEGORY_PREFIX}'))"
        ),
    )


def grain_report(raw: DataFrame) -> DataFrame:
    """Report total and distinct policy counts and conflicting attributes for each person with multiple policies."""
    tracked = sorted(POLICYHOLDER.tracked)
    distinct_policies = (
        raw.filter("person_id IS NOT NULL")
        .groupBy(*KEYLESS_POLICIES_SCHEMA.names)
        .agg(F.count("*").alias("policies"))
    )
    variants = (
        clean_policies(cast_policies(distinct_policies), born_by=None)
        .groupBy("person_id", *tracked)
        .agg(
            F.sum("policies").alias("policies"), F.count("*").alias("distinct_policies")
        )
    )
    people = variants.groupBy("person_id").agg(
        F.sum("policies").alias("policies"),
        F.sum("distinct_policies").alias("distinct_policies"),
        F.count("*").alias("person_variants"),
        F.concat_ws(
            ",", *(F.when(has_multiple_values(name), name) for name in tracked)
        ).alias("differing_columns"),
    )
    return people.filter("policies >= 2")


def find_rule_violations(raw: DataFrame) -> DataFrame:
    """Check the assumptions of cleaning and claim derivation. Return one row per policy and violated ``rule_name``."""
    non_null_money_count = sum(F.isnotnull(name).cast("int") for name in MONEY_COLUMNS)
    bronze = cast_policies(raw.withColumn("filled_before_typing", non_null_money_count))
    flag, amount, count, total = map(
        F.col, ("claim_flag", "clm_amt", "clm_freq", "oldclaim")
    )
    rules = {
        "no_person": F.isnull("person_id"),
        "bad_claim_flag": ~is_true(flag.isin(0, 1)),
        "flag_without_amount": (flag == 1) & ~is_true(amount > 0),
        "amount_without_flag": (flag == 0) & (amount > 0),
        "bad_claim_count": ~is_true(count >= 0),
        "total_without_count": (count == 0) & (total != 0),
        "count_without_total": (count > 0) & ~is_true(total > 0),
        "negative_car_age": F.col("car_age") < 0,
        "unreadable_money": non_null_money_count < F.col("filled_before_typing"),
        "unreadable_birth": F.isnotnull("birth")
        & parse_short_date(F.col("birth"), None).isNull(),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return bronze.select("policy_id", F.explode(violations).alias("rule_name")).filter(
        "rule_name IS NOT NULL"
    )
