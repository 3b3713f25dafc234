"""Minimum covariance determinant (MCD) estimates for many groups at once (Rousseeuw and Van Driessen, 1999).

A concentration step (C-step) refits a group on the rows nearest to its previous estimate, which never increases the
determinant. Each step is one aggregation over all rows: moments are summed per shell (a narrow distance bucket), and
shells are selected by increasing distance until the support fraction is reached. A task holds only a group's bounded
list of shells, never all of its rows.

Coordinates and weights are integers, so sums are exact and estimates are independent of partitioning.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.operators.joins import broadcast_join_stored_if_small
from motorlake.sources.staging import StagingArea

SHELLS_PER_DOUBLING = 16
MAX_ITERATIONS = 20
# A fit has converged when a step reduces its log-determinant by less than this.
CONVERGENCE_TOLERANCE = 0.05
REWEIGHTING_QUANTILE = 0.975
# The interquartile range of a normal distribution, in standard deviations.
STANDARD_NORMAL_IQR = 1.349

ESTIMATE_SCHEMA = (
    "center array<double>, whitening array<double>, log_determinant double"
)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3


def consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the factor that scales the covariance of a normal distribution's central fraction to the full one."""
    dof = dimensions + 2
    cutoff = chi_square_quantile(fraction, dimensions)
    variance = 2 / (9 * dof)
    return fraction / NormalDist(1 - variance, variance**0.5).cdf(
        (cutoff / dof) ** (1 / 3)
    )


def squared_distance(axes: Sequence[str]) -> Column:
    """Compute the squared Mahalanobis distance of a row's point from its ``estimate``."""
    centred = [f"({axis} - estimate.center[{j}])" for j, axis in enumerate(axes)]
    dimensions = len(axes)
    terms = (
        [
            f"estimate.whitening[{i * dimensions + j}] * {centred[j]}"
            for j in range(i + 1)
        ]
        for i in range(dimensions)
    )
    return F.expr(
        " + ".join(f"pow({' + '.join(coordinate)}, 2)" for coordinate in terms)
    )


def fit_estimates(
    points: DataFrame,
    axes: Sequence[str],
    staging: StagingArea,
    *,
    support: float,
    least_spread: float,
    least_points: int,
    weight: str | None = None,
) -> DataFrame:
    """Fit and stage a reweighted ``estimate`` for each ``group`` with at least ``least_points`` points.

    ``points`` is a materialized table with a non-null ``group`` and the ``axes`` columns. C-steps run on the
    ``support`` fraction of each group from two initializations, the classical estimate and the median ball, and the
    fit with the smaller determinant is selected. ``least_spread`` squared is added to every variance, so the
    covariance stays nonsingular when a feature is constant.

    ``weight`` names a column of positive integer frequency weights. If omitted, every row has weight 1.
    """
    points = points.select(
        "group",
        *axes,
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("_weight"),
    )
    fit_keys = ["group", "start"]
    c_step_udf = _make_estimator(
        len(axes), support, consistency_factor(support, len(axes)), least_spread
    )
    fits = staging.stage(
        _compute_initial_estimates(points, axes, least_spread, least_points)
    )
    for _ in range(MAX_ITERATIONS):
        unconverged = fits.filter("NOT settled")
        if unconverged.isEmpty():
            break
        shells = _aggregate_shell_moments(
            broadcast_join_stored_if_small(points, unconverged, ["group"], "inner"),
            fit_keys,
            axes,
        )
        updated_fits = shells.withColumn("estimate", c_step_udf("shells"))
        has_converged = (
            F.col("log_determinant") - F.col("estimate.log_determinant")
            < CONVERGENCE_TOLERANCE
        )
        updated_fits = updated_fits.select(
            *fit_keys, "estimate", has_converged.alias("settled")
        )
        fits = staging.stage(
            fits.filter("settled").unionByName(updated_fits), instead_of=fits
        )

    sort_key = F.struct("estimate.log_determinant", "start")
    best_fits = staging.stage(
        fits.groupBy("group").agg(F.min_by("estimate", sort_key).alias("estimate")),
        instead_of=fits,
    )
    cutoff = chi_square_quantile(REWEIGHTING_QUANTILE, len(axes))
    inliers = broadcast_join_stored_if_small(
        points, best_fits, ["group"], "inner"
    ).filter(squared_distance(axes) <= cutoff)
    reweight_udf = _make_estimator(
        len(axes),
        1.0,
        consistency_factor(REWEIGHTING_QUANTILE, len(axes)),
        least_spread,
    )
    final_fits = _aggregate_shell_moments(inliers, ["group"], axes).select(
        "group", reweight_udf("shells").alias("estimate")
    )
    return staging.stage(final_fits, instead_of=best_fits)


def _compute_initial_estimates(
    points: DataFrame, axes: Sequence[str], least_spread: float, least_points: int
) -> DataFrame:
    """Build two initial estimates per group.

    Start 0 has an all-zero whitening matrix, so all distances tie and its first step yields the classical estimate.
    """
    quartiles = points.groupBy("group").agg(
        F.sum("_weight").alias("points"),
        *(
            F.percentile(axis, [0.25, 0.5, 0.75], F.col("_weight")).alias(axis)
            for axis in axes
        ),
    )
    scales = {
        axis: f"start / hypot(({axis}[2] - {axis}[0]) / {STANDARD_NORMAL_IQR}, {least_spread})"
        for axis in axes
    }
    estimate = F.struct(
        F.array(*(F.col(axis)[1] for axis in axes)).alias("center"),
        F.expr(
            f"array({', '.join(scales[a] if a == b else '0D' for a in axes for b in axes)})"
        ).alias("whitening"),
        F.lit(float("inf")).alias("log_determinant"),
    )
    initializations = quartiles.filter(F.col("points") >= least_points).withColumn(
        "start", F.explode(F.lit([0, 1]))
    )
    return initializations.select(
        "group", "start", estimate.alias("estimate"), F.lit(False).alias("settled")
    )


def _aggregate_shell_moments(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Sum the weighted moments of order 0 to 2 per fit and shell, with shells sorted by increasing distance."""
    factors = ["1L", *(f"bigint({axis})" for axis in axes)]
    sums = F.array(
        *(
            F.expr(f"sum(_weight * {a} * {b})")
            for i, a in enumerate(factors)
            for b in factors[i:]
        )
    )
    shell = F.floor(F.log2(1 + squared_distance(axes)) * SHELLS_PER_DOUBLING).alias(
        "shell"
    )
    shell_moments = points.groupBy(*keys, "estimate.log_determinant", shell).agg(
        sums.alias("sums")
    )
    sorted_sums = F.sort_array(F.collect_list(F.struct("shell", "sums")))["sums"]
    return shell_moments.groupBy(*keys, "log_determinant").agg(
        sorted_sums.alias("shells")
    )


def _make_estimator(
    dimensions: int, fraction: float, correction: float, least_spread: float
):
    """Build a UDF that fits an estimate to the nearest ``fraction`` of points, prorating the last shell used."""

    def estimate_from_shells(shells: np.ndarray) -> dict:
        counts = shells[:, 0]
        shell_weights = np.clip(
            (fraction * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
        )
        moments = np.zeros((dimensions + 1, dimensions + 1))
        moments[np.triu_indices(dimensions + 1)] = (
            shell_weights @ shells / (shell_weights @ counts)
        )
        moments += np.triu(moments, 1).T
        center = moments[0, 1:]
        covariance = correction * (
            moments[1:, 1:] - np.outer(center, center)
        ) + least_spread**2 * np.eye(dimensions)
        cholesky = np.linalg.cholesky(covariance)
        log_determinant = 2 * np.log(np.diag(cholesky)).sum()
        return {
            "center": center,
            "whitening": np.linalg.inv(cholesky).ravel(),
            "log_determinant": log_determinant,
        }

    def estimate_batch(fits: pa.Array) -> pa.Array:
        return pa.array(
            [estimate_from_shells(np.array(shells.as_py(), float)) for shells in fits]
        )

    return F.arrow_udf(estimate_batch, ESTIMATE_SCHEMA)
