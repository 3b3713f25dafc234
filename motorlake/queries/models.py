"""Queries that fit models, save them with their evaluation metrics, and score the input data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.functions.numbers import is_true
from motorlake.functions.times import epoch_ms
from motorlake.models import (
    alarm_classes,
    claim_models,
    driving_styles,
    fraud,
    rating,
    unusual_minutes,
)
from motorlake.plans.driving import MAIN_CHANNELS, minute_table
from motorlake.plans.readings import exclude_outliers
from motorlake.queries.inputs import SEED, Inputs, resolve_warehouse
from motorlake.schemas import READINGS_SCHEMA
from motorlake.sources.run_log import report
from motorlake.sources.staging import StagingArea, stage
from motorlake.sources.warehouse import Warehouse

# Readings from this time onward form the alarm model's holdout set and are excluded from training.
READINGS_HELD_OUT_FROM = datetime(2024, 1, 25, tzinfo=UTC)


def rating_relativities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save claim-frequency factors for car type, use and area, and return each rating cell's frequency."""
    tariff = rating.fit_tariff(
        rating.rating_cells(Inputs(spark, data_dir).silver_policies())
    )
    resolve_warehouse(spark, warehouse).replace("rating_factors", tariff.factors)
    return tariff.cells


def driving_style_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save four driving-style clusters, and assign each device to a cluster."""
    silver_df = Inputs(spark, data_dir, warehouse).silver_readings(
        driving_styles.FEATURE_CHANNELS.values()
    )
    features_df = stage(driving_styles.build_device_features(silver_df))
    model = resolve_warehouse(spark, warehouse).replace(
        "driving_style_model", driving_styles.fit_styles(features_df, seed=SEED)
    )
    return driving_styles.assign_styles(model, features_df)


def claim_propensity_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save a model that predicts the probability of a current claim, and score every policy."""
    warehouse = resolve_warehouse(spark, warehouse)
    policies_df = claim_models.with_claim_label(
        Inputs(spark, data_dir).silver_policies()
    )
    model = claim_models.save_model(
        claim_models.fit_propensity(policies_df),
        warehouse.folder("claim_propensity_model"),
    )
    predictions_df = claim_models.score_propensity(model, policies_df).select(
        "policy_id", "label", "held_out", "probability"
    )
    scores_df = warehouse.replace("claim_propensity_scores", predictions_df)
    report(
        warehouse,
        "claim_propensity_metrics",
        claim_models.propensity_metrics(scores_df),
    )
    return scores_df


def claim_severity_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save a model that predicts the amount of a current claim, and score every policy."""
    warehouse = resolve_warehouse(spark, warehouse)
    policies_df = claim_models.with_amount_label(
        Inputs(spark, data_dir).silver_policies()
    )
    model = claim_models.save_model(
        claim_models.fit_severity(policies_df), warehouse.folder("claim_severity_model")
    )
    predictions_df = claim_models.score_severity(model, policies_df).select(
        "policy_id", "label", "held_out", "predicted_amount"
    )
    scores_df = warehouse.replace("claim_severity_scores", predictions_df)
    report(
        warehouse, "claim_severity_metrics", claim_models.severity_metrics(scores_df)
    )
    return scores_df


def alarm_class_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save an alarm classifier, and predict the class of every non-outlier reading."""
    warehouse = resolve_warehouse(spark, warehouse)
    is_held_out = is_true(F.col("event_ms") >= epoch_ms(READINGS_HELD_OUT_FROM)).alias(
        "held_out"
    )
    readings_df = exclude_outliers(
        Inputs(spark, data_dir, warehouse).silver_readings()
    ).select(*READINGS_SCHEMA.names, is_held_out)
    model = warehouse.replace(
        "alarm_class_model",
        alarm_classes.fit_alarm_classes(readings_df.filter("NOT held_out")),
    )
    predictions_df = alarm_classes.predict_alarm_classes(model, readings_df)
    warehouse.replace(
        "alarm_class_confusion",
        alarm_classes.confusion_counts(predictions_df.filter("held_out")),
    )
    return predictions_df


def driving_anomaly_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save a covariance model of the main channels, and compute an anomaly score for each device-minute."""
    silver_df = Inputs(spark, data_dir, warehouse).silver_readings(
        [name.upper() for name in MAIN_CHANNELS]
    )
    minutes_df = stage(unusual_minutes.filter_complete_minutes(minute_table(silver_df)))
    model = resolve_warehouse(spark, warehouse).replace(
        "driving_anomaly_model", unusual_minutes.fit_minute_model(minutes_df)
    )
    return unusual_minutes.score_minutes(model, minutes_df)


def claim_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fraud score and its reasons for each claim, using only data available at intake."""
    inputs = Inputs(spark, data_dir)
    return fraud.score_claims(inputs.table("claim_feed"), inputs.bronze_policies())


def claim_fraud_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a fraud model on closed reviews, save it, and score every claim using only data available at intake."""
    inputs = Inputs(spark, data_dir)
    warehouse = resolve_warehouse(spark, warehouse)
    claims_df, intake_df, reviews_df = map(
        inputs.table, ("claim_feed", "claim_intake", "claim_reviews")
    )
    with StagingArea(spark) as staging_area:
        examples_df = staging_area.stage(
            fraud.build_fraud_examples(
                claims_df, inputs.bronze_policies(), intake_df, reviews_df
            )
        )
        model = warehouse.replace(
            "claim_fraud_model", fraud.fit_fraud_model(examples_df)
        )
        scores_df = warehouse.replace(
            "claim_fraud_scores", fraud.apply_fraud_model(model, examples_df)
        )
    report(warehouse, "claim_fraud_metrics", claim_models.propensity_metrics(scores_df))
    return scores_df
