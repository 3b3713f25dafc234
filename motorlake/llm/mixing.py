"""Mix sources to target weights with token-level precision.

Each source is repeated in full as many times as its target allows. To fill the remaining budget, its documents are
counted by exact length, a bounded knapsack sets a quota per length, and a seeded random draw selects the documents.

Planning uses only sizes and draws, and produces one sampling cutoff per source and length. The documents themselves
are therefore never sorted, and are not shuffled either as long as the cutoff table is small enough to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.draws import uniform
from motorlake.llm.knapsack import fit_budget
from motorlake.llm.rows import pack_rows, get_shuffle_partitions, unpack_rows
from motorlake.operators.joins import broadcast_join_stored_if_small
from motorlake.operators.ordered import SkewAwareWindow, agg_preceding
from motorlake.sources.staging import StagingArea, stage

LENGTH_KEY = ["source", "size"]


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a data mixture.

    ``weights`` maps source names to weights; unlisted sources get zero weight. A sequence of weights is assigned
    round-robin to the sources in code point order, nulls last. The total target is ``volume`` times the corpus size.
    Each source is capped at ``most_repeats`` times its own size; the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    most_repeats: int = 2
    seed: int = 0

    def weight(self, name: Column) -> Column:
        """Return the weight expression for a DataFrame with one row per source."""
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(name.eqNullSafe(source), float(weight))
                for source, weight in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        source_idx = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in self.weights])[
            source_idx % len(self.weights)
        ]


def plan_mixture(
    documents: DataFrame, size: Column, config: MixtureConfig
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to rows of ``doc_id, source, ...``.

    ``size`` is a row's token count. Null or non-positive sizes become 0, and such rows are included only in full passes
    over their source. A null source is treated as its own source. Per source, the sum of ``copies * size`` matches the
    target as closely as the document lengths allow. Rows are sampled by id, or by their values if the id is null;
    duplicates are selected individually. The result depends on the rows and the seed, not on partitioning.
    """
    packed = pack_rows(
        documents,
        source=F.struct(F.col("source").cast("string").alias("name")),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=uniform(
            config.seed,
            "mixture",
            "doc_id",
            F.when(F.isnull("doc_id"), F.struct("*").cast("string")),
        ),
    )
    with StagingArea(documents.sparkSession) as staging:
        cutoffs = stage(
            _compute_sampling_cutoffs(
                staging.stage(packed.drop("row")), config, staging
            )
        )
    flagged = broadcast_join_stored_if_small(packed, cutoffs, LENGTH_KEY).withColumn(
        "drawn", F.col("draw") < F.col("cutoff")
    )
    if not cutoffs.filter("ties > 0").isEmpty():
        is_tied = F.expr("draw = cutoff AND ties > 0")
        flagged = flagged.filter(~is_tied).unionByName(
            _break_ties(flagged.filter(is_tied))
        )
    plan_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_rows(
        flagged, **plan_cols, copies=F.col("passes") + F.col("drawn").cast("int")
    )


def mix_sources(documents: DataFrame, size: Column, config: MixtureConfig) -> DataFrame:
    """Return the mixed corpus with its original columns, repeating each row as often as ``plan_mixture`` specifies."""
    packed = pack_rows(
        documents, doc_id=F.col("doc_id"), source=F.col("source"), size=size
    )
    plan = plan_mixture(packed, F.col("size"), config)
    return unpack_rows(
        plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def compute_source_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a ``target`` column to a DataFrame with one row per ``source`` and its ``source_size``.

    Uses water-filling: sources saturate in ascending order of limit per unit of weight. Assuming the first k are
    saturated, the remaining volume divided by the remaining weight gives a candidate level. The true level is the
    maximum over all k.
    """
    limit = F.col("source_size") * float(config.most_repeats)
    weight = F.col("weight")
    saturation_order = Window.orderBy(
        F.try_divide(limit, weight).asc_nulls_last(), "source"
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_volume = config.volume * F.sum("source_size").over(
        all_rows
    ) - F.zeroifnull(F.sum(limit).over(preceding_rows))
    remaining_weight = F.sum(weight).over(all_rows) - F.zeroifnull(
        F.sum(weight).over(preceding_rows)
    )
    return (
        sources.withColumn("weight", config.weight(F.col("source.name")))
        .withColumn(
            "level",
            F.when(weight > 0, F.try_divide(remaining_volume, remaining_weight)),
        )
        .withColumn(
            "target",
            F.least(limit, weight * F.zeroifnull(F.max("level").over(all_rows))),
        )
        .drop("weight", "level")
    )


def _compute_sampling_cutoffs(
    draws: DataFrame, config: MixtureConfig, staging: StagingArea
) -> DataFrame:
    """Compute the sampling ``cutoff`` and the number of ``ties`` to select for each source and length.

    Rows with a draw below ``cutoff`` get one extra copy, as do ``ties`` of the rows equal to it. Draws are counted per
    bucket, so only the bucket containing the quota boundary has to be sorted.
    """
    bucketed = draws.withColumn(
        "slice", F.floor(F.col("draw") * get_shuffle_partitions(draws))
    )
    bucket_counts = staging.stage(bucketed.groupBy(*LENGTH_KEY, "slice").count())
    quotas = staging.stage(_compute_length_quotas(bucket_counts, config))
    boundary_buckets = _find_quota_boundary(
        bucket_counts.join(quotas.select(*LENGTH_KEY, "quota"), LENGTH_KEY), "slice"
    )
    boundary_draws = broadcast_join_stored_if_small(
        bucketed, staging.stage(boundary_buckets), [*LENGTH_KEY, "slice"], "inner"
    )
    cutoffs = _find_quota_boundary(
        boundary_draws.groupBy(*LENGTH_KEY, "quota", "draw").count(), "draw"
    )
    cutoffs = cutoffs.withColumnsRenamed({"draw": "cutoff", "quota": "ties"})
    return (
        quotas.drop("quota")
        .join(cutoffs, LENGTH_KEY, "left")
        .fillna({"cutoff": 1.0, "ties": 0})
    )


def _find_quota_boundary(counts: DataFrame, order_col: str) -> DataFrame:
    """Return the first row per source and length whose cumulative count exceeds ``quota``, with the remaining quota."""
    preceding_rows = (
        Window.partitionBy(*LENGTH_KEY)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_quotas = counts.withColumn(
        "quota", F.col("quota") - F.zeroifnull(F.sum("count").over(preceding_rows))
    )
    return remaining_quotas.filter("quota >= 0 AND quota < count").drop("count")


def _break_ties(tied_rows: DataFrame) -> DataFrame:
    """Rank the rows that share the id at a cutoff deterministically by value, marking the first ``ties`` ``drawn``."""
    # Positions distinguish identical rows so that they too can be ranked in parallel. They are non-deterministic
    # unless materialised.
    staged = stage(tied_rows.withColumn("position", F.monotonically_increasing_id()))
    row_hash = F.shiftrightunsigned(F.xxhash64(F.col("row").cast("string")), 32)
    window = SkewAwareWindow(
        staged,
        LENGTH_KEY,
        [row_hash + uniform(0, "ties", "position"), F.col("position")],
    )
    ranked = window.scan(staged, rank=agg_preceding(F.sum, F.lit(1)))
    return ranked.withColumn("drawn", F.zeroifnull("rank") < F.col("ties")).drop(
        "position", "rank"
    )


def _compute_length_quotas(
    bucket_counts: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute the full ``passes`` over each source and the ``quota`` of documents per length that get an extra copy.

    A task only loads a source's distinct lengths, whose count is bounded by the square root of twice its token count.
    """

    @F.arrow_udf("array<long>")
    def solve_quotas(
        lengths: pa.Array, counts: pa.Array, budgets: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        def solve_source(
            sizes: np.ndarray, available: np.ndarray, budget: int, seed: int
        ) -> np.ndarray:
            allocation = np.zeros_like(available)
            has_tokens = sizes > 0
            allocation[has_tokens] = fit_budget(
                sizes[has_tokens],
                available[has_tokens],
                budget,
                np.random.default_rng(seed % 2**64),
            )
            return allocation

        problems = zip(lengths, counts, budgets.to_pylist(), seeds.to_pylist())
        return pa.array(
            [
                solve_source(
                    sizes.values.to_numpy(), available.values.to_numpy(), *rest
                )
                for sizes, available, *rest in problems
            ]
        )

    length_counts = bucket_counts.groupBy(*LENGTH_KEY).agg(
        F.sum("count").alias("count")
    )
    sources = length_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    histograms = length_counts.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("size", "count"))).alias("bins")
    )
    passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int")
    budget = F.rint(F.col("target") - passes * F.col("source_size")).cast("long")
    quotas = histograms.join(
        compute_source_targets(sources, config), "source"
    ).withColumns(
        {
            "passes": passes,
            "size": F.col("bins.size"),
            "quota": solve_quotas(
                "bins.size",
                "bins.count",
                budget,
                F.xxhash64(F.lit(config.seed), "source"),
            ),
        }
    )
    return quotas.select(
        "source",
        "source_size",
        "target",
        "passes",
        F.inline_outer(F.arrays_zip("size", "quota")),
    )
