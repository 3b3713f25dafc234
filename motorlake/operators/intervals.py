"""A point-in-time join against intervals that may overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.operators.joins import HotKeys, join_salted


def with_best_interval(
    points_df: DataFrame, intervals_df: DataFrame, key: str
) -> DataFrame:
    """Add ``best``: the minimum ``choice`` among the key's intervals that contain the point, or null if none do.

    ``points_df`` has distinct rows with an integer ``point``. ``intervals_df`` has ``key``, ``choice`` and the integer
    bounds ``low`` (inclusive) and ``high`` (exclusive, null if open-ended).

    Normally a point is joined to every interval of its key. For a hot key that would be close to a cross join, so its
    intervals are first reduced to the best one per node of a segment tree over the points' range. Each point is then
    joined only to the nodes on its leaf-to-root path.
    """
    ranges_df = intervals_df.select(key, "low", "high", "choice")
    hot_keys = HotKeys.find(ranges_df, [key])
    if hot_keys is None:
        candidates_df = join_salted(points_df, ranges_df, [key])
    else:
        candidates_df = _join_via_segment_tree(points_df, ranges_df, key, hot_keys)
    contains_point = (F.col("low") <= F.col("point")) & (
        F.col("high").isNull() | (F.col("point") < F.col("high"))
    )
    return candidates_df.groupBy(*points_df.columns).agg(
        F.min(F.when(contains_point, F.col("choice"))).alias("best")
    )


def _join_via_segment_tree(
    points_df: DataFrame, ranges_df: DataFrame, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Join points to candidate intervals. Nodes are heap-indexed from root 1; node 0 holds non-hot keys' intervals."""
    min_point, max_point = points_df.agg(
        F.zeroifnull(F.min("point")), F.zeroifnull(F.max("point"))
    ).first()
    depth = (max_point - min_point).bit_length()
    levels = range(depth + 1)
    is_hot = hot_keys.holds()

    def to_leaf_index(position: Column) -> Column:
        return position.cast("long") - min_point + 2**depth

    start = to_leaf_index(F.greatest("low", F.lit(min_point)))
    stop = to_leaf_index(F.least("high", F.lit(max_point + 1)))
    covering_nodes = F.array_compact(
        F.array(
            *(
                node
                for level in levels
                for node in _covering_nodes_at_level(level, start, stop)
            )
        )
    )
    hot_df = ranges_df.filter(is_hot).withColumn("_node", F.explode(covering_nodes))
    best_per_node_df = hot_df.groupBy(key, "_node").agg(
        F.min(F.struct("choice", "low", "high")).alias("_winner")
    )
    non_hot_df = ranges_df.filter(~is_hot).withColumn("_node", F.lit(0))
    nodes_df = best_per_node_df.select(key, "_node", "_winner.*").unionByName(
        non_hot_df
    )

    path_to_root = F.array(
        *(F.shiftright(to_leaf_index(F.col("point")), level) for level in levels)
    )
    probes_df = points_df.withColumn(
        "_node", F.explode(F.when(is_hot, path_to_root).otherwise(F.lit([0])))
    )
    return join_salted(probes_df, nodes_df, [key, "_node"])


def _covering_nodes_at_level(
    level: int, start: Column, stop: Column
) -> tuple[Column, Column]:
    """Return the nodes at ``level`` that lie within the leaf range ``[start, stop)`` but whose parents do not."""
    left = F.shiftright(start + (2**level - 1), level)
    right = F.shiftright(stop, level)
    return F.when((left < right) & (left % 2 == 1), left), F.when(
        (left < right) & (right % 2 == 1), right - 1
    )
