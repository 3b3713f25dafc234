"""Multiplicative claim-frequency factors that balance on every level of every rating column (Bailey, 1963).

Balancing is equivalent to Poisson regression and needs only the policy totals per cell (a combination of levels).
Tariffs of any size are fitted with Newton's method, using conjugate gradients to solve each step. All aggregations
over cells run on the cluster; the driver collects only a few numbers per level, on the order of the model size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.operators.audits import union_with_source
from motorlake.operators.joins import broadcast_join_if_small
from motorlake.sources.staging import StagingArea, stage

RATING_COLUMNS = ("car_type", "car_use", "urbanicity")
NEWTON_STEPS, TOLERANCE = 500, 1e-9
GRADIENT_STEPS, GRADIENT_TOLERANCE = 200, 1e-3
# Number of most frequent levels whose Hessian block is used as the preconditioner. Affects only convergence speed.
CORE_LEVELS = 1_000
# Factors can be rescaled across columns without changing any product, so damping is needed for an invertible Hessian.
DAMPING = 1e-13


class Tariff(NamedTuple):
    """A fitted tariff: ``cells`` with their ``fitted_frequency``, and the ``factors`` that multiply to give it."""

    cells: DataFrame
    factors: DataFrame


def rating_cells(
    silver_policies_df: DataFrame, columns: Sequence[str] = RATING_COLUMNS
) -> DataFrame:
    """Count the ``policies`` and historical ``claims`` for each observed combination of levels."""
    valid_df = silver_policies_df.dropna(subset=list(columns)).filter("clm_freq >= 0")
    return valid_df.groupBy(*columns).agg(
        F.count("*").alias("policies"), F.sum("clm_freq").alias("claims")
    )


def fit_tariff(cells_df: DataFrame, columns: Sequence[str] = RATING_COLUMNS) -> Tariff:
    """Fit the rating factors. Levels with no claims get a factor of 0.

    Some tariffs balance only in the limit as certain cells tend to 0. Those cells depend only on which cells have any
    claims, so they are identified first by fitting that well-scaled indicator, and then fixed at 0.
    """
    spark = cells_df.sparkSession
    index_columns = [f"{column}_number" for column in columns]
    with StagingArea(spark) as staging:
        indexed_df = staging.stage(cells_df)
        aggregates = (
            F.count("*").alias("cells"),
            F.count_if(F.col("claims") > 0),
            F.sum("claims"),
            F.sum("policies"),
        )
        level_totals = {
            name: indexed_df.groupBy(F.col(name).alias("level")).agg(*aggregates)
            for name in columns
        }
        levels = union_with_source(level_totals, "rating_column").toArrow()
        levels = levels.sort_by(
            [
                ("cells", "descending"),
                ("rating_column", "ascending"),
                ("level", "ascending"),
            ]
        )
        level_keys = levels.select(["rating_column", "level"])
        level_index_df = spark.createDataFrame(
            level_keys.append_column("number", [np.arange(len(levels), dtype=np.int32)])
        )
        for column, index_column in zip(columns, index_columns):
            lookup_df = (
                level_index_df.filter(F.col("rating_column") == column)
                .drop("rating_column")
                .toDF(column, index_column)
            )
            indexed_df = broadcast_join_if_small(indexed_df, lookup_df, [column])
        design = _DesignMatrix(stage(indexed_df), index_columns, len(levels))

    n_cells, n_cells_with_claims, claims, policies = (
        totals.to_numpy() for totals in levels.columns[2:]
    )
    _, last_step = design.balance(
        F.lit(1),
        n_cells_with_claims,
        (n_cells_with_claims / n_cells) ** (1 / len(columns)),
    )
    nonzero_mask = (sum(design.at_levels(last_step)) >= -0.1).cast("int")
    factors, _ = design.balance(
        F.col("policies") * nonzero_mask,
        claims,
        (claims / policies) ** (1 / len(columns)),
    )
    fitted_df = design.cells.select(
        *cells_df.columns,
        design.product(nonzero_mask, factors).alias("fitted_frequency"),
    )
    return Tariff(
        fitted_df, spark.createDataFrame(level_keys.append_column("factor", [factors]))
    )


@dataclass(frozen=True)
class _DesignMatrix:
    """A sparse design matrix: ``cells`` with their level indices in the columns named by ``members``."""

    cells: DataFrame
    members: Sequence[str]
    n_levels: int

    def at_levels(self, values: np.ndarray) -> list[Column]:
        lookup_array = F.split(
            F.lit(",".join(map(repr, values.tolist() or [0]))), ","
        ).cast("array<double>")
        return [lookup_array[F.col(index_column)] for index_column in self.members]

    def product(self, exposure: Column, factors: np.ndarray) -> Column:
        for factor in self.at_levels(factors):
            exposure = exposure * factor
        return exposure

    def balance(
        self, exposure: Column, targets: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return factors that match each level's expected total to its target, and the next log-space Newton step."""
        for _ in range(NEWTON_STEPS):
            residual, step = self._newton_step(self.product(exposure, factors), targets)
            if (np.abs(residual) <= TOLERANCE * targets).all():
                return factors, step
            factors = factors * np.exp(step / max(1.0, step.max()))
        raise ArithmeticError(
            f"the rating factors did not balance in {NEWTON_STEPS} steps"
        )

    def _newton_step(
        self, expected: Column, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_core = min(CORE_LEVELS, self.n_levels)
        row_idx, col_idx, entries = self._sums(
            expected, list(combinations_with_replacement(self.members, 2)), n_core
        )
        totals = np.bincount(row_idx, entries * (row_idx == col_idx), self.n_levels)
        off_diagonal = row_idx != col_idx
        scale = np.divide(
            1, np.sqrt(totals), out=np.zeros(self.n_levels), where=totals > 0
        )
        block = np.zeros((n_core, n_core))
        block[row_idx[off_diagonal], col_idx[off_diagonal]] = (
            entries * scale[row_idx] * scale[col_idx]
        )[off_diagonal]
        eigenvalues, eigenvectors = np.linalg.eigh(block + block.T + np.eye(n_core))

        def precondition(residual: np.ndarray) -> np.ndarray:
            return np.append(
                eigenvectors
                @ (residual[:n_core] @ eigenvectors / (np.abs(eigenvalues) + DAMPING)),
                residual[n_core:],
            )

        def apply_hessian(direction: np.ndarray) -> np.ndarray:
            derivative = expected * sum(self.at_levels(scale * direction))
            level_idx, _, sums = self._sums(
                derivative, [(column, column) for column in self.members], n_core
            )
            return (
                scale * np.bincount(level_idx, sums, self.n_levels)
                + DAMPING * direction
            )

        return targets - totals, scale * _solve_conjugate_gradient(
            apply_hessian, precondition, scale * (targets - totals)
        )

    def _sums(
        self, amount: Column, column_pairs: Sequence[tuple[str, str]], n_core: int
    ) -> list[np.ndarray]:
        """Sum ``amount`` over cells by level, and by pair of levels among the ``n_core`` most frequent."""
        level_pairs = F.inline(
            F.array(
                *(
                    F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
                    for a, b in column_pairs
                )
            )
        )
        pairs_df = self.cells.withColumn("amount", amount).select("amount", level_pairs)
        sums_df = (
            pairs_df.filter(f"a = b OR greatest(a, b) < {n_core}")
            .groupBy("a", "b")
            .sum("amount")
        )
        return [column.to_numpy() for column in sums_df.toArrow().columns]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    residual: np.ndarray,
) -> np.ndarray:
    solution = np.zeros_like(residual)
    direction = precondition(residual)
    rho = residual @ direction
    # A residual below 1e-12 is just rounding error from the sums.
    tolerance = max(GRADIENT_TOLERANCE * np.linalg.norm(residual), 1e-12)
    for _ in range(GRADIENT_STEPS):
        if (
            np.linalg.norm(residual) <= tolerance
            or (curvature := direction @ (product := matvec(direction))) <= 0
        ):
            break
        solution = solution + rho / curvature * direction
        residual = residual - rho / curvature * product
        preconditioned = precondition(residual)
        direction = preconditioned + (residual @ preconditioned) / rho * direction
        rho = residual @ preconditioned
    return solution
