"""Estimate incurred but not reported (IBNR) claims with the chain-ladder method."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.numbers import is_finite
from motorlake.functions.times import utc_date

# Maps each reported measure to the column holding its expected ultimate value.
MEASURES = {"reported_claims": "expected_claims", "reported_total": "expected_total"}


def chain_ladder(feed: DataFrame, intake: DataFrame, as_of: date) -> DataFrame:
    """Return reported and expected ultimate claim counts and costs for each month before the month of ``as_of``.

    An accident month's age and a claim's reporting lag are in calendar months. The development factor from one lag to
    the next is the growth at that step across sufficiently mature months. Each month is projected using all factors
    from its age onward. The initial aggregation reduces the data to one row per age and lag.
    """
    triangle = _build_development_triangle(feed, intake, F.lit(as_of.replace(day=1)))
    # A cell contributes to its own month's total at step = age, and to the development factors at all earlier steps.
    steps = triangle.withColumn("step", F.explode(F.sequence(F.lit(0), "age")))

    def sum_if(measure: str, condition: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.expr(condition), F.col(measure))))

    def compute_factor(measure: str) -> Column:
        before, after = (
            sum_if(measure, f"age > step AND lag <= step + {offset}")
            for offset in (0, 1)
        )
        return F.coalesce(F.try_divide(after, before), F.lit(1.0)).alias(
            f"{measure}_factor"
        )

    months = steps.groupBy("step").agg(
        *(sum_if(m, "age = step").alias(m) for m in MEASURES),
        *map(compute_factor, MEASURES),
    )
    window = Window.orderBy(F.desc("step"))
    expected = (
        (F.col(m) * F.product(f"{m}_factor").over(window)).alias(name)
        for m, name in MEASURES.items()
    )
    month_start = F.add_months(F.lit(as_of.replace(day=1)), -1 - F.col("step")).alias(
        "month_start"
    )
    return months.select(month_start, *MEASURES, *expected)


def _build_development_triangle(
    feed: DataFrame, intake: DataFrame, cutoff: Column
) -> DataFrame:
    """Count and sum claims by ``age`` and ``lag``, if received on or after the claim date and before ``cutoff``."""

    def month_diff(start: Column | str, end: Column | str) -> Column:
        return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)

    # Rows with the same claim ID are duplicates. Grouping by the ID alone lets the join reuse the partitioning.
    claims = feed.groupBy("claim_id").agg(
        *(F.max(name).alias(name) for name in ("claim_date", "claim_amount"))
    )
    received_dates = intake.groupBy("claim_id").agg(
        utc_date(F.unix_millis(F.max("received_ts"))).alias("received")
    )
    eligible = (
        claims.join(received_dates, "claim_id")
        .filter("claim_date <= received")
        .filter(F.col("received") < cutoff)
    )
    amount = F.when(
        is_finite("claim_amount") & (F.col("claim_amount") > 0), F.col("claim_amount")
    )
    cells = eligible.groupBy(
        (month_diff("claim_date", cutoff) - 1).alias("age"),
        month_diff("claim_date", "received").alias("lag"),
    )
    return cells.agg(
        F.count("*").alias("reported_claims"), F.sum(amount).alias("reported_total")
    )
