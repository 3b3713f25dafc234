"""Reports on the claim feed. Claims are deduplicated, and only finite amounts are summed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.aggregates import finite_sum, total_cents
from motorlake.functions.numbers import is_true
from motorlake.operators.components import connected_components
from motorlake.operators.joins import HotKeys, join_salted, with_key_totals
from motorlake.plans.claims import deduplicate_claims
from motorlake.sources.staging import stage

YEAR_DAYS, YEAR_MONTHS = 365, 12


def segment_report(feed: DataFrame, silver_policies: DataFrame) -> DataFrame:
    """Report claim frequency and cost by policyholder area and car type, with area subtotals and a grand total."""
    per_policy = (
        deduplicate_claims(feed, "policy_id", "claim_amount")
        .groupBy("policy_id")
        .agg(
            F.count("*").alias("claims"),
            finite_sum("claim_amount").alias("claim_total"),
        )
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("policies", "claims", "claim_total")
    ]
    # Pre-aggregate by person and car type before the window assigns each person the area of their lowest policy ID.
    per_holder = (
        silver_policies.join(per_policy, "policy_id", "left")
        .withColumn("policies", F.lit(1))
        .groupBy("person_id", "car_type")
        .agg(F.min(F.struct("policy_id", "urbanicity")).alias("lowest"), *totals)
    )
    area = F.when(
        F.isnotnull("person_id"),
        F.min("lowest").over(Window.partitionBy("person_id"))["urbanicity"],
    )
    grain = (
        F.when(F.grouping("urbanicity") == 1, "total")
        .when(F.grouping("car_type") == 1, "area")
        .otherwise("segment")
    )
    segments = per_holder.withColumn("urbanicity", area)
    rollup = segments.rollup("urbanicity", "car_type").agg(
        grain.alias("grain"), *totals
    )
    # A rollup of empty input has no grand total row, so add a placeholder.
    total = feed.sparkSession.sql("SELECT 'total' AS grain")
    report = (
        rollup.unionByName(total, allowMissingColumns=True)
        .groupBy("grain", "urbanicity", "car_type")
        .agg(*totals)
    )
    return report.select(
        "*",
        F.try_divide("claims", "policies").alias("claims_per_policy"),
        F.try_divide("claim_total", "policies").alias("cost_per_policy"),
    )


def monthly_trend(feed: DataFrame) -> DataFrame:
    """Report monthly claim count and cost, with the trailing 12-month cost and the claim count 12 months earlier.

    Missing months between the first and last claim are zero-filled, so the windows run over one row per calendar month.
    """
    dated_claims = deduplicate_claims(
        feed.filter("claim_date IS NOT NULL"), "claim_date", "claim_amount"
    )
    monthly_totals = dated_claims.groupBy(
        F.trunc("claim_date", "month").alias("busy_month")
    ).agg(F.count("*").alias("claims"), finite_sum("claim_amount").alias("claim_total"))
    months_to_next = F.months_between(
        F.lead("busy_month").over(Window.orderBy("busy_month")), "busy_month"
    ).cast("int")
    all_months = (
        monthly_totals.withColumn("quiet_months", F.zeroifnull(months_to_next - 1))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "quiet_months")))
        .selectExpr(
            "add_months(busy_month, step) AS month_start",
            "IF(step = 0, claims, 0) AS claims",
            "IF(step = 0, claim_total, 0) AS claim_total",
        )
    )
    month_window = Window.orderBy("month_start")
    return all_months.withColumns(
        {
            "year_total": F.sum("claim_total").over(
                month_window.rowsBetween(1 - YEAR_MONTHS, 0)
            ),
            "claims_year_before": F.lag("claims", YEAR_MONTHS).over(month_window),
        }
    )


def get_top_claimants(feed: DataFrame, policies: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` claimants by total amount claimed, with the number of policies each holds.

    A total in cents that overflows 64 bits is null, and is ranked by its approximate value.
    """
    claims = deduplicate_claims(feed, "person_id", "claim_date", "claim_amount")
    records = claims.unionByName(
        policies.select("person_id", "policy_id"), allowMissingColumns=True
    )
    per_person = (
        records.filter("person_id IS NOT NULL")
        .groupBy("person_id")
        .agg(
            F.count("claim_id").alias("claims"),
            total_cents(F.col("claim_amount")).alias("claimed_cents"),
            F.max("claim_date").alias("last_claim_date"),
            F.count("policy_id").alias("policies_held"),
            F.coalesce(
                total_cents(F.col("claim_amount")), 100 * finite_sum("claim_amount")
            ).alias("magnitude"),
        )
    )
    sort_order = F.desc("magnitude"), F.desc("claimed_cents"), F.asc("person_id")
    top_claimants = per_person.filter("claims > 0").orderBy(*sort_order).limit(top_n)
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("place")
    return top_claimants.select("person_id", rank, *per_person.columns[1:]).drop(
        "magnitude"
    )


def with_claim_history(feed: DataFrame) -> DataFrame:
    """Add the claimant's history before each claim's date, and flag possible duplicates of a claim with a lower ID.

    Claims are pre-aggregated by person and day, which bounds each window partition by the number of calendar days.
    """
    claims = stage(
        deduplicate_claims(feed, "policy_id", "person_id", "claim_date", "claim_amount")
    )
    daily_keys = ["person_id", "claim_date"]
    duplicate_keys = ["policy_id", "claim_date", "claim_amount"]
    day = F.unix_date("claim_date")
    window = Window.partitionBy("person_id").orderBy(day)
    claim_history = (
        claims.dropna(subset=daily_keys)
        .groupBy(*daily_keys)
        .count()
        .select(
            *daily_keys,
            F.zeroifnull(
                F.sum("count").over(window.rangeBetween(Window.unboundedPreceding, -1))
            ).alias("prior_claims"),
            F.zeroifnull(
                F.sum("count").over(window.rangeBetween(-YEAR_DAYS, -1))
            ).alias("prior_year_claims"),
            (day - F.lag(day).over(window)).alias("days_since_last"),
        )
    )
    filings = claims.groupBy(*duplicate_keys).agg(
        F.min("claim_id").alias("first_id"), F.count("*").alias("filings")
    )
    duplicates = filings.filter("filings > 1").drop("filings")
    joined = join_salted(
        join_salted(claims, claim_history, daily_keys),
        duplicates,
        duplicate_keys,
        sized_by=claims,
    )
    return joined.withColumn(
        "possible_double", is_true(F.col("first_id") < F.col("claim_id"))
    ).drop("first_id")


def find_linked_people(policies: DataFrame, feed: DataFrame) -> DataFrame:
    """Find the connected components of people linked by holding or claiming on the same policies.

    Each person is linked to the policy's lowest person ID (its hub), which avoids generating all pairwise edges.
    """
    id_cols = ["policy_id", "person_id"]
    parties = policies.select(*id_cols).unionByName(feed.select(*id_cols)).dropna()
    hot_keys = HotKeys.find(parties, ["policy_id"])
    edges = stage(
        with_key_totals(parties, "policy_id", hot_keys, hub=F.min("person_id"))
        .distinct()
        .drop("policy_id")
    )
    components = connected_components(edges).toDF("person_id", "group_id")
    # A policy belongs to its hub's component, so counting per hub counts each policy once.
    policy_counts = components.join(
        edges.filter("person_id = hub").groupBy("person_id").count(),
        "person_id",
        "left",
    )
    totals = {"group_people": F.count("*"), "group_policies": F.sum("count")}
    return with_key_totals(
        policy_counts, "group_id", HotKeys.find(components, ["group_id"]), **totals
    ).drop("count")
