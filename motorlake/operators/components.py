"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step at least halves path lengths. A node's neighbours are only aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.joins import HOT_ROWS, HotKeys, get_max_slices, with_key_totals
from motorlake.sources.staging import StagingArea


def connected_components(
    pairs_df: DataFrame,
    staging: StagingArea | None = None,
    degree_threshold: int = HOT_ROWS,
) -> DataFrame:
    """Return each connected ``node`` with the minimum id in its ``component``, given two columns of non-null ids.

    The result is backed by a table in ``staging``; tables from earlier iterations are released as they are replaced.
    Edges of nodes whose degree exceeds ``degree_threshold`` are aggregated map-side instead of shuffled to one task.
    """
    staging = staging or StagingArea(pairs_df.sparkSession)
    endpoints = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).filter("high != low")
    edges_df = staging.stage(edges_df.distinct())
    while True:
        converged, hot_keys = _check_convergence_and_skew(edges_df, degree_threshold)
        if converged:
            return (
                _explode_endpoints(edges_df)
                .select("node", F.col("low").alias("component"))
                .distinct()
            )
        # Large-star never increases a node's number of lower-id neighbours, so both steps can use the same hot keys.
        edges_df = staging.stage(
            _small_star(_large_star(edges_df, hot_keys), hot_keys), instead_of=edges_df
        )


def _large_star(edges_df: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Reconnect each node's higher-id neighbours to the minimum id in its neighbourhood."""
    neighbourhood_df = with_key_totals(
        _explode_endpoints(edges_df), "node", hot_keys, least=F.min("low")
    )
    return neighbourhood_df.filter("node = low").select(
        "high", F.col("least").alias("low")
    )


def _small_star(edges_df: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        with_key_totals(edges_df, "high", hot_keys, least=F.min("low"))
        .distinct()
        .select(new_high, "least")
        .toDF("high", "low")
    )


def _explode_endpoints(edges_df: DataFrame) -> DataFrame:
    return edges_df.withColumn("node", F.explode(F.array("high", "low")))


def _check_convergence_and_skew(
    edges_df: DataFrame, degree_threshold: int
) -> tuple[bool, HotKeys | None]:
    """Return whether the graph has converged to stars, and its hot nodes, from a single per-node aggregation.

    In a star, a node with a lower-id neighbour has no other neighbours.
    """
    max_slices = get_max_slices(edges_df)
    is_unconverged = (F.min("low") < F.col("node")) & (F.min("low") < F.max("low"))
    nodes_df = (
        _explode_endpoints(edges_df)
        .groupBy("node")
        .agg(F.count("*").alias("links"), is_unconverged.alias("unsettled"))
    )
    flagged_df = nodes_df.withColumn("busy", F.col("links") > degree_threshold).filter(
        "busy OR unsettled"
    )
    top_nodes = (
        flagged_df.select(F.xxhash64("node").alias("hash"), "busy", "unsettled")
        .orderBy(F.desc("links"))
        .take(max_slices)
    )
    converged = not any(node.unsettled for node in top_nodes) and (
        len(top_nodes) < max_slices or nodes_df.filter("unsettled").isEmpty()
    )
    hot_hashes = [node.hash for node in top_nodes if node.busy]
    return converged, (
        HotKeys(["node"], [edges_df.schema["low"].dataType], {max_slices: hot_hashes})
        if hot_hashes
        else None
    )
