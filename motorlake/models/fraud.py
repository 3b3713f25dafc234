"""Claim fraud risk scoring: a rule-based scorecard and a logistic regression trained on closed reviews.

Scorecard points are set by judgement and need no labels; that score is only used to rank claims for review. Both
approaches use only the claim, its policy and earlier claims, so later claims never leak into a score.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.times import utc_date
from motorlake.models.claim_models import HOLDOUT_MODULUS
from motorlake.operators.joins import join_salted
from motorlake.plans.claim_reports import with_claim_history
from motorlake.plans.claims import with_screening_flags, with_policy
from motorlake.sources.tables import create_literal_df

SIGNAL_POINTS = {
    "possible_double": 40,
    "unknown_policy": 35,
    "other_person": 30,
    "above_value": 25,
    "bad_amount": 15,
    "rapid_repeat": 15,
    "frequent_claimant": 10,
    "licence_revoked": 5,
    "even_amount": 5,
}
# Maximum additional points, scaled by the ratio of claim amount to vehicle value.
VALUE_SHARE_POINTS = 10
REVIEW_THRESHOLD_POINTS = 30
# Per-vehicle thresholds. They scale with the claimant's policy count because fleets file claims frequently.
RAPID_DAYS, FREQUENT_CLAIMS = 14, 3
ROUND_AMOUNT_MULTIPLE = 500

# Claim intake channels.
CHANNELS = ("phone", "agent", "web", "app", "letter")
RIDGE_PENALTY = 0.01


def with_signals(claims_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Return one row per claim with the ``SIGNAL_POINTS`` flags and ``value_share`` (amount over vehicle value)."""
    screened_df = with_screening_flags(
        with_policy(
            with_claim_history(claims_df), policies_df, "revoked", sized_by=claims_df
        )
    )
    policy_counts_df = policies_df.groupBy("person_id").agg(
        F.count("*").alias("policies_held")
    )
    vehicle_count = F.coalesce("policies_held", F.lit(1))
    signals_df = join_salted(
        screened_df, policy_counts_df, ["person_id"], sized_by=claims_df
    ).withColumns(
        {
            "rapid_repeat": F.col("days_since_last") * vehicle_count <= RAPID_DAYS,
            "frequent_claimant": F.col("prior_year_claims")
            >= FREQUENT_CLAIMS * vehicle_count,
            "licence_revoked": F.lower("policy.revoked") == "yes",
            "even_amount": ~F.col("bad_amount")
            & (F.col("claim_amount") % ROUND_AMOUNT_MULTIPLE == 0),
        }
    )
    has_valid_amounts = ~F.col("bad_amount") & (F.col("policy.bluebook") > 0)
    value_share = F.when(
        has_valid_amounts,
        F.least(F.lit(1.0), F.col("claim_amount") / F.col("policy.bluebook")),
    ).otherwise(0.0)
    return signals_df.withColumn("value_share", value_share)


def score_claims(
    claims_df: DataFrame,
    policies_df: DataFrame,
    signal_points: Mapping[str, float] = SIGNAL_POINTS,
    review_threshold: float = REVIEW_THRESHOLD_POINTS,
) -> DataFrame:
    """Return one row per claim with ``fraud_score`` (0 to 1), ``needs_review`` and ``reasons``.

    ``policies_df`` is the bronze policy table. The score is 0.5 at ``review_threshold`` points, and each additional
    ``review_threshold`` points halves its distance to 1.
    """
    signals_df = with_signals(claims_df, policies_df)
    flag_points = sum(
        F.when(F.col(signal), points).otherwise(0)
        for signal, points in signal_points.items()
    )
    total_points = flag_points + VALUE_SHARE_POINTS * F.col("value_share")
    return signals_df.select(
        "claim_id",
        "policy_id",
        "person_id",
        (1 - F.pow(0.5, total_points / review_threshold)).alias("fraud_score"),
        (total_points >= review_threshold).alias("needs_review"),
        F.concat_ws(
            ",", *(F.when(F.col(signal), signal) for signal in signal_points)
        ).alias("reasons"),
    )


def get_review_labels(reviews_df: DataFrame) -> DataFrame:
    """Return each claim's ``label`` (1 for fraud) from its latest conclusive closed review. Ties resolve to fraud."""
    decided_df = reviews_df.filter(
        "closed_ts IS NOT NULL AND outcome IN ('fraud', 'cleared')"
    )
    latest_review = F.max(
        F.struct("closed_ts", (F.col("outcome") == "fraud").cast("int").alias("label"))
    )
    return decided_df.groupBy("claim_id").agg(latest_review["label"].alias("label"))


def build_fraud_examples(
    claims_df: DataFrame,
    policies_df: DataFrame,
    intake_df: DataFrame,
    reviews_df: DataFrame,
) -> DataFrame:
    """Return one row per claim with its ``features`` at intake, a nullable ``label`` and a ``held_out`` flag."""
    latest_intake = F.max(F.struct("received_ts", "channel", "police_report")).alias(
        "intake"
    )
    signals_df = with_signals(claims_df, policies_df).join(
        intake_df.groupBy("claim_id").agg(latest_intake), "claim_id", "left"
    )
    features = F.struct(
        *(
            F.zeroifnull(value.cast("double")).alias(name)
            for name, value in _features().items()
        )
    )
    held_out = F.pmod(F.xxhash64("claim_id"), F.lit(HOLDOUT_MODULUS)) == 0
    labelled_df = signals_df.join(get_review_labels(reviews_df), "claim_id", "left")
    return labelled_df.select(
        "claim_id", "label", held_out.alias("held_out"), features.alias("features")
    )


def fit_fraud_model(examples_df: DataFrame) -> DataFrame:
    """Fit a ridge logistic regression and return the ``weight`` of each ``feature``, including the intercept.

    Labels have selection bias: suspicious claims are reviewed more often, so the model estimates the probability of
    fraud among claims similar to those reviewed.
    """
    spark = examples_df.sparkSession
    feature_names = examples_df.schema["features"].dataType.names
    labelled_df = examples_df.filter("label IS NOT NULL AND NOT held_out").selectExpr(
        "label", "array(features.*) AS features"
    )
    # Add an all-zero example per class so that fitting also works for a portfolio with no reviews.
    placeholder_df = spark.range(2, numPartitions=1).select(
        "id", F.array_repeat(F.lit(0.0), len(feature_names))
    )
    training_df = labelled_df.union(placeholder_df).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY).fit(training_df)
    weights = [
        ("intercept", model.intercept),
        *zip(feature_names, model.coefficients.toArray().tolist()),
    ]
    return create_literal_df(spark, weights, "feature string, weight double")


def apply_fraud_model(model_df: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Score the examples, replacing ``features`` with the predicted fraud ``probability``."""
    weights = dict(model_df.collect())
    logit = weights.pop("intercept") + sum(
        F.col("features")[name] * weight for name, weight in sorted(weights.items())
    )
    return examples_df.withColumn("probability", 1 / (1 + F.exp(-logit))).drop(
        "features"
    )


def _features() -> dict[str, Column]:
    delay_days = F.datediff(utc_date(F.unix_millis("intake.received_ts")), "claim_date")
    return {
        **{signal: F.col(signal) for signal in (*SIGNAL_POINTS, "value_share")},
        **{
            f"by_{channel}": F.lower(F.trim("intake.channel")) == channel
            for channel in CHANNELS
        },
        "log_amount": F.when(~F.col("bad_amount"), F.log1p("claim_amount")),
        "log_delay": F.log1p(F.greatest(delay_days, F.lit(0))),
        "received_early": delay_days < 0,
        "no_receipt": F.isnull("intake"),
        "police_report": F.col("intake.police_report"),
    }
