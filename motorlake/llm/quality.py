"""Quality filtering: two fixed rules, followed by outlier detection per language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.llm.robust_covariance import (
    chi_square_quantile,
    fit_estimates,
    squared_distance,
)
from motorlake.llm.rows import alias_columns
from motorlake.llm.text_statistics import COUNTS, text_statistics
from motorlake.operators.joins import broadcast_join_stored_if_small
from motorlake.sources.staging import StagingArea, stage

# Each feature's SQL expression and resolution, below which differences are negligible. The log and square root
# transforms make the features roughly normal. Document length is excluded because long texts are not lower quality.
FEATURE_AXES = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "marks": ("sqrt(n_marks / word_chars)", 0.03),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.04),
    "digits": ("sqrt(n_digits / word_chars)", 0.08),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.12),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.12),
}
# Features are quantised to this many steps per unit of resolution.
QUANTISATION_STEPS = 32
# Documents are compared within their language and source. Small groups fall back to the language, then the corpus.
SCOPES = {"source": ("lang", "source"), "language": ("lang",), "corpus": ()}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    ``support`` is the fraction of a group used to fit its estimate; the rest can be arbitrary outliers without
    affecting it. ``false_alarms`` is the false positive rate for normally distributed documents. It is set very low
    because real features have much heavier tails.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    support: float = 0.6
    false_alarms: float = 1e-9
    least_group: int = 100


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text statistics and the filter result for each row of ``doc_id, text, lang, source``.

    ``base_failed`` flags texts that are too short (including null and empty ones) or too repetitive. All other rows
    get the robust Mahalanobis ``distance`` from their group and that group's ``scope``. ``kept`` is false if a fixed
    rule failed or the distance exceeds the threshold.

    A null language or source is treated as a separate value. Texts are deduplicated within each group before fitting,
    so exact duplicates cannot dominate the estimate. If the whole corpus has fewer than ``least_group`` distinct texts
    to fit on, distance and scope are null and only the fixed rules apply. Other columns are ignored.
    """
    spark = documents.sparkSession
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > rules.most_repeated_percent * F.col("n_words")
    group_cols = alias_columns(
        lang=F.col("lang").cast("string"), source=F.col("source").cast("string")
    )
    metric_cols = alias_columns(
        text_hash=F.xxhash64("text"), counts=text_statistics(F.col("text"))
    )
    features = documents.select("doc_id", *group_cols, *metric_cols)
    features = stage(
        features.select("doc_id", "lang", "source", "text_hash", "counts.*")
        .withColumn(
            "base_failed",
            (F.col("n_words") < max(1, rules.least_words)) | too_repetitive,
        )
        .withColumns(
            {axis: _quantise_statistic(*spec) for axis, spec in FEATURE_AXES.items()}
        )
    )
    with StagingArea(spark) as staging:
        estimates = fit_estimates(
            staging.stage(_aggregate_feature_points(features)),
            list(FEATURE_AXES),
            staging,
            support=rules.support,
            least_spread=QUANTISATION_STEPS,
            least_points=rules.least_group,
            weight="texts",
        )
        selected_estimates = stage(_select_most_specific_estimates(features, estimates))
    with_estimates = broadcast_join_stored_if_small(
        features.withColumn("own_group", _group_key("source")),
        selected_estimates,
        ["own_group"],
    )
    distance = F.sqrt(squared_distance(list(FEATURE_AXES)))
    is_inlier = F.coalesce(
        distance
        <= chi_square_quantile(1 - rules.false_alarms, len(FEATURE_AXES)) ** 0.5,
        F.lit(True),
    )
    base_passed = ~F.col("base_failed")
    result_cols = alias_columns(
        kept=base_passed & is_inlier,
        distance=distance,
        scope=F.when(base_passed, F.col("scope")),
    )
    return with_estimates.select("doc_id", *COUNTS, "base_failed", *result_cols)


def _quantise_statistic(statistic: str, resolution: float) -> Column:
    return F.when(
        ~F.col("base_failed"),
        F.rint(F.expr(statistic) * (QUANTISATION_STEPS / resolution)).cast("int"),
    )


def _group_key(scope: str) -> Column:
    group_cols = {
        name: F.col(name) if name in SCOPES[scope] else F.lit(None).cast("string")
        for name in SCOPES["source"]
    }
    return F.struct(*alias_columns(scope=F.lit(scope), **group_cols))


def _aggregate_feature_points(features: DataFrame) -> DataFrame:
    """Count the distinct ``texts`` for each group and feature vector."""
    groups = F.explode(F.array(*map(_group_key, SCOPES))).alias("group")
    deduplicated = (
        features.filter("NOT base_failed")
        .select(groups, "text_hash", *FEATURE_AXES)
        .distinct()
    )
    return deduplicated.groupBy("group", *FEATURE_AXES).agg(F.count("*").alias("texts"))


def _select_most_specific_estimates(
    features: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Select the estimate from the most specific scope available for each language and source."""
    ranked_groups = F.posexplode(F.array(*map(_group_key, SCOPES))).alias(
        "width", "group"
    )
    candidates = (
        features.select("lang", "source")
        .distinct()
        .select(_group_key("source").alias("own_group"), ranked_groups)
    )
    most_specific = F.min_by(F.struct("group.scope", "estimate"), "width").alias(
        "first"
    )
    matched = broadcast_join_stored_if_small(candidates, estimates, ["group"], "inner")
    return (
        matched.groupBy("own_group").agg(most_specific).select("own_group", "first.*")
    )
