"""Multivariate anomaly detection: minutes whose main channels are jointly unusual, even if no single value is."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.plans.driving import MAIN_CHANNELS
from motorlake.sources.tables import create_literal_df

ANOMALY_THRESHOLD = 25.0
# A correlation matrix with an eigenvalue below this is numerically singular in double precision.
MIN_EIGENVALUE = 1e-12
MODEL_SCHEMA = "channel string, mean double, weights array<double>"


def filter_complete_minutes(minutes_df: DataFrame) -> DataFrame:
    """Drop minutes that are missing any main channel."""
    return minutes_df.dropna(subset=list(MAIN_CHANNELS))


def fit_minute_model(minutes_df: DataFrame) -> DataFrame:
    """Return one row per channel with its ``mean`` and its ``weights`` in the whitening matrix.

    The covariance matrix is computed in a single aggregation. The weights are null if it is singular.
    """
    n_channels = len(MAIN_CHANNELS)
    moments_df = filter_complete_minutes(minutes_df).agg(
        F.array(*map(F.avg, MAIN_CHANNELS)),
        F.array(
            *(
                F.covar_samp(a, b)
                for a, b in combinations_with_replacement(MAIN_CHANNELS, 2)
            )
        ),
        F.least(
            F.count("*") > n_channels,
            *(F.min(name) < F.max(name) for name in MAIN_CHANNELS)
        ),
    )
    means, upper_triangle, can_fit = moments_df.first()
    weights = _compute_whitening_matrix(upper_triangle, n_channels) if can_fit else None
    return create_literal_df(
        minutes_df.sparkSession,
        list(zip(MAIN_CHANNELS, means, weights or [None] * n_channels)),
        MODEL_SCHEMA,
    )


def score_minutes(
    model_df: DataFrame, minutes_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each complete minute with its squared Mahalanobis distance as ``score`` and an ``is_unusual`` flag."""
    model_rows = model_df.take(len(MAIN_CHANNELS))
    score = F.lit(None).cast("double")
    if model_rows[0].weights is not None:
        deviations = [F.col(row.channel) - row.mean for row in model_rows]
        components = zip(*(row.weights for row in model_rows))
        score = sum(
            sum(deviation * weight for deviation, weight in zip(deviations, weights))
            ** 2
            for weights in components
        )
    scored_df = filter_complete_minutes(minutes_df).select(
        "device_id", "minute_ms", score.alias("score")
    )
    return scored_df.withColumn("is_unusual", F.col("score") > threshold)


def _compute_whitening_matrix(
    upper_triangle: list[float], n_channels: int
) -> list[list[float]] | None:
    covariance = np.zeros((n_channels, n_channels))
    covariance[np.triu_indices(n_channels)] = upper_triangle
    stddev = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddev.all()):
        return None
    # Use the correlation matrix so that the singularity check does not depend on the channels' units.
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(stddev, stddev), UPLO="U"
    )
    if eigenvalues.min() < MIN_EIGENVALUE:
        return None
    return (eigenvectors / np.sqrt(eigenvalues) / stddev[:, None]).tolist()
