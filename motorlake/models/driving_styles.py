"""Driving styles: k-means clustering of devices by mean speed, RPM and throttle."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.concurrency import run_together
from motorlake.functions.aggregates import exact_mean
from motorlake.plans.driving import channel_value
from motorlake.sources.tables import create_literal_df

FEATURE_CHANNELS = {
    "mean_speed": "VEHICLE_SPEED",
    "mean_rpm": "ENGINE_RPM",
    "mean_throttle": "THROTTLE_PCT",
}
NUM_CLUSTERS = 4
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITS = 3
MAX_ITERATIONS = 200
MODEL_SCHEMA = (
    "style_no int, centre array<double>, means array<double>, deviations array<double>"
)


def build_device_features(silver_df: DataFrame) -> DataFrame:
    """Compute the mean of each feature channel per device, dropping devices that are missing any channel."""
    channel_means = (
        exact_mean(channel_value(pid)).alias(name)
        for name, pid in FEATURE_CHANNELS.items()
    )
    return silver_df.groupBy("device_id").agg(*channel_means).dropna()


def fit_styles(
    features_df: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Fit k-means and return one row per driving style, ordered by ascending speed.

    Each row holds the cluster ``centre`` and the ``means`` and ``deviations`` used to standardise the features.
    Fewer than ``num_clusters`` styles are returned only if there are fewer distinct feature vectors.
    ``features_df`` is scanned many times.
    """
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_samp(name)).otherwise(0.0)
        for name in FEATURE_CHANNELS
    )
    device_count, means, stddevs = features_df.agg(
        F.count("*"), F.array(*map(F.avg, FEATURE_CHANNELS)), F.array(*stddev_exprs)
    ).first()
    centres = []
    if device_count:
        vectors_df = features_df.select(
            array_to_vector(F.array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        kmeans_params = dict(
            k=num_clusters, initSteps=num_clusters, tol=0.0, maxIter=MAX_ITERATIONS
        )
        estimators = (KMeans(seed=seed + i, **kmeans_params) for i in range(NUM_INITS))
        models = run_together(
            features_df.sparkSession,
            *(partial(estimator.fit, vectors_df) for estimator in estimators)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centres = sorted(centre.tolist() for centre in best_model.clusterCenters())
    rows = [
        (style_no, centre, means, stddevs)
        for style_no, centre in enumerate(centres, start=1)
    ]
    return create_literal_df(features_df.sparkSession, rows, MODEL_SCHEMA)


def assign_styles(model: DataFrame, features_df: DataFrame) -> DataFrame:
    """Add the ``style_no`` of the nearest cluster centre."""
    candidates = []
    for style in model.collect():
        squared_distance = sum(
            (feature - coord) ** 2
            for feature, coord in zip(
                _standardize_features(style.means, style.deviations), style.centre
            )
        )
        candidates.append(
            F.struct(
                squared_distance.alias("distance"),
                F.lit(style.style_no).alias("style_no"),
            )
        )
    nearest_style = (
        F.array_min(F.array(*candidates))["style_no"]
        if candidates
        else F.lit(None).cast("int")
    )
    return features_df.withColumn("style_no", nearest_style)


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    feature_stats = zip(FEATURE_CHANNELS, means, stddevs)
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in feature_stats
    ]
