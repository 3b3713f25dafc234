"""Claim propensity and severity models, trained on policyholder, vehicle and history features.

Both are Spark ML pipelines that take silver policies as input, so a saved model needs no separate preprocessing.
Feature hashing keeps the model size independent of the data and handles null or unseen categories automatically.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.numbers import is_finite
from motorlake.sources.staging import temporary_folder

log = logging.getLogger(__name__)

NUMERIC_FEATURES = (
    "kidsdriv",
    "homekids",
    "yoj",
    "travtime",
    "tif",
    "mvr_pts",
    "car_age",
    "age",
)
SKEWED_FEATURES = ("income", "home_val", "bluebook", "oldclaim", "clm_freq")
CATEGORICAL_FEATURES = (
    "parent1",
    "mstatus",
    "gender",
    "education",
    "occupation",
    "car_use",
    "car_type",
    "revoked",
    "urbanicity",
)
NUM_HASHED_FEATURES = 512
# Numeric values are clamped to these limits so that a data entry error cannot dominate training or scoring.
COUNT_LIMIT, MONEY_LIMIT = 150, 1e9
DEFAULT_AGE = 45
PROPENSITY_PENALTY, SEVERITY_PENALTY = 0.02, 0.01
# Fallback claim amount for a portfolio with no claims yet.
PRIOR_AMOUNT = 5_000.0
# One in this many policies is held out of training for evaluation.
HOLDOUT_MODULUS = 5


def with_claim_label(policies: DataFrame) -> DataFrame:
    """Add ``held_out`` and the ``label`` for propensity: the claim flag where it is 0 or 1."""
    return _with_label_and_split(
        policies, F.when(F.col("claim_flag").isin(0, 1), F.col("claim_flag"))
    )


def with_amount_label(policies: DataFrame) -> DataFrame:
    """Add ``held_out`` and the ``label`` for severity: the amount of a current claim."""
    return _with_label_and_split(
        policies,
        F.when((F.col("claim_flag") == 1) & (F.col("clm_amt") > 0), F.col("clm_amt")),
    )


def fit_propensity(labelled_df: DataFrame) -> PipelineModel:
    """Fit an L2-regularised logistic regression on the labelled policies that are not held out."""
    regression = LogisticRegression(
        regParam=PROPENSITY_PENALTY, probabilityCol="chances"
    )
    *feature_stages, classifier = _fit(labelled_df, regression, prior=[0.0, 1.0]).stages
    # Save and reload to drop the training summary: its SparkSession reference cannot always be serialised for tasks.
    model_path = f"{temporary_folder(labelled_df.sparkSession, 'model')}/fitted"
    classifier.save(model_path)
    return PipelineModel([*feature_stages, classifier.load(model_path)])


def score_propensity(model: PipelineModel, policies: DataFrame) -> DataFrame:
    """Add the ``probability`` of a current claim."""
    probability = vector_to_array(F.col("chances"))[1]
    return model.transform(policies).select(
        *policies.columns, probability.alias("probability")
    )


def propensity_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with ``held_out_rows`` and ``area_under_roc`` for the labelled holdout set.

    The AUC is null unless both classes are present.
    """
    holdout_df = scored_df.filter("held_out AND label IS NOT NULL")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        holdout_df
    )
    has_both_classes = F.min("label") < F.max("label")
    return holdout_df.agg(
        F.count("*").alias("held_out_rows"),
        F.when(has_both_classes, auc).alias("area_under_roc"),
    )


def fit_severity(labelled_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on the log amount. This estimates the median cost, which minimises absolute error."""
    log_amount_df = labelled_df.filter(is_finite("label")).withColumn(
        "label", F.log("label")
    )
    return _fit(
        log_amount_df,
        LinearRegression(regParam=SEVERITY_PENALTY, solver="normal"),
        prior=[math.log(PRIOR_AMOUNT)],
    )


def score_severity(model: PipelineModel, policies: DataFrame) -> DataFrame:
    """Add the ``predicted_amount`` of a current claim, clamped between 0.01 and ``MONEY_LIMIT``."""
    amount = F.greatest(F.lit(0.01), F.least(F.lit(MONEY_LIMIT), F.exp("prediction")))
    return model.transform(policies).select(
        *policies.columns, amount.alias("predicted_amount")
    )


def severity_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with ``held_out_rows`` and ``mean_absolute_error`` for the labelled holdout set."""
    return scored_df.filter("held_out").agg(
        F.count("label").alias("held_out_rows"),
        F.avg(F.abs(F.col("label") - F.col("predicted_amount"))).alias(
            "mean_absolute_error"
        ),
    )


def save_model(model: PipelineModel, folder: str) -> PipelineModel:
    """Overwrite the model in ``folder`` and return the reloaded copy, matching what later runs will load."""
    model.write().overwrite().save(folder)
    return PipelineModel.load(folder)


def _with_label_and_split(policies: DataFrame, label: Column) -> DataFrame:
    return policies.withColumns(
        {"label": label, "held_out": F.col("policy_id") % HOLDOUT_MODULUS == 0}
    )


def _numeric_features() -> dict[str, str]:
    """Return the SQL expression for each numeric feature. Nulls are imputed as 0 and set a missing-value indicator."""
    features = {
        f"{name}_clamped": f"double(least(greatest({name}, 0), {COUNT_LIMIT}))"
        for name in NUMERIC_FEATURES
    }
    features |= {
        f"{name}_log": f"log1p(least(greatest({name}, 0), {MONEY_LIMIT}))"
        for name in SKEWED_FEATURES
    }
    features |= {
        f"{name}_missing": f"double({name} IS NULL)"
        for name in (*NUMERIC_FEATURES, *SKEWED_FEATURES)
    }
    return features | {
        "age_squared": f"pow({features['age_clamped']} - {DEFAULT_AGE}, 2)"
    }


def _fit(
    labelled_df: DataFrame, estimator: Estimator, prior: Sequence[float]
) -> PipelineModel:
    """Fit a pipeline on the training split. If the split is empty, fit a constant model on the ``prior`` labels."""
    feature_exprs = _numeric_features()
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    sql_transformer = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=[*feature_exprs, *CATEGORICAL_FEATURES],
        outputCol="features",
    )

    training_df = labelled_df.filter("label IS NOT NULL AND NOT held_out")
    features_df = (
        hasher.transform(sql_transformer.transform(training_df))
        .select("label", "features")
        .persist()
    )
    try:
        if not features_df.isEmpty():
            return PipelineModel([sql_transformer, hasher, estimator.fit(features_df)])
    finally:
        features_df.unpersist()
    log.warning(
        "there are no labelled policies to learn from; %s falls back to its prior",
        type(estimator).__name__,
    )
    prior_rows = [(label, Vectors.sparse(NUM_HASHED_FEATURES, {})) for label in prior]
    constant_model = estimator.fit(
        features_df.sparkSession.createDataFrame(prior_rows, features_df.columns)
    )
    return PipelineModel([sql_transformer, hasher, constant_model])
