"""Predict alarm classes from channel and value to impute missing or invalid classes.

Each channel's range is split into equal-width bins, and each bin predicts its most frequent class. Fitting takes two
aggregation passes, and the model is a table with one row per channel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.operators.joins import broadcast_join_if_small
from motorlake.plans.readings import LOWEST_ALARM_CLASS

# A channel with n training rows gets ceil(BIN_FACTOR * cbrt(n)) bins, capped at MOST_BINS.
BIN_FACTOR, MOST_BINS = 4, 256


def fit_alarm_classes(readings: DataFrame) -> DataFrame:
    """Fit the model on readings, which must have finite values. Empty bins use the nearest non-empty bin's class."""
    labelled_df = readings.filter("alarm_class IS NOT NULL")
    num_bins = F.least(
        F.ceil(BIN_FACTOR * F.cbrt(F.count("*"))), F.lit(MOST_BINS)
    ).cast("int")
    ranges_df = labelled_df.groupBy("pid").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        num_bins.alias("bins"),
    )
    channel_bins_df = (
        broadcast_join_if_small(labelled_df, ranges_df, ["pid"], "inner")
        .groupBy(*ranges_df.columns, _bin_index().alias("bin"), "alarm_class")
        .count()
        .groupBy(*ranges_df.columns, "bin")
        .agg(F.expr("min_by(alarm_class, (-count, alarm_class)) AS winner"))
        .groupBy(*ranges_df.columns)
        .agg(F.collect_list(F.struct("bin", "winner")).alias("winners"))
    )

    def get_nearest_bin_class(bin_index: Column) -> Column:
        candidates = F.transform(
            "winners",
            lambda entry: F.struct(F.abs(entry["bin"] - bin_index), entry.alias("won")),
        )
        return F.array_min(candidates)["won"]["winner"]

    classes = F.transform(
        F.sequence(F.lit(0), F.col("bins") - 1), get_nearest_bin_class
    )
    return channel_bins_df.select(*ranges_df.columns, classes.alias("classes"))


def predict_alarm_classes(model: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``predicted_class``, defaulting to the lowest class for channels not seen in training."""
    predicted_class = F.coalesce(
        F.get("classes", _bin_index()), F.lit(LOWEST_ALARM_CLASS)
    )
    return broadcast_join_if_small(readings, model, ["pid"]).select(
        *readings.columns, predicted_class.alias("predicted_class")
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count labelled ``readings`` by actual and predicted class."""
    labelled_df = predictions.filter("alarm_class IS NOT NULL")
    return labelled_df.groupBy("alarm_class", "predicted_class").agg(
        F.count("*").alias("readings")
    )


def _bin_index() -> Column:
    position = F.try_divide(
        F.col("value") - F.col("low"), F.col("high") - F.col("low")
    ) * F.col("bins")
    return F.least(F.greatest(position, F.lit(0.0)), F.col("bins") - 1).cast("int")
