"""Per-key running aggregates that avoid shuffling a hot key to a single task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.operators.joins import HotKeys, get_max_slices


class WindowAggregate(NamedTuple):
    """An aggregate of ``value`` over the rows preceding or following the current row; null if there are none.

    ``merge`` must also be able to combine partial results, as ``sum``, ``min``, ``max`` and ``bit_or`` can. Summing
    ones gives the row position, and the maximum of a struct led by the sort columns gives the previous row.
    """

    merge: Callable[[str], Column]
    value: Column
    forward: bool


def agg_preceding(merge: Callable[[str], Column], value: Column) -> WindowAggregate:
    """Aggregate over the preceding rows with the same key."""
    return WindowAggregate(merge, value, True)


def agg_following(merge: Callable[[str], Column], value: Column) -> WindowAggregate:
    """Aggregate over the following rows with the same key."""
    return WindowAggregate(merge, value, False)


class SkewAwareWindow:
    """An ordered per-key window that keeps tasks balanced under skew.

    Hot keys are range-partitioned into buckets at quantiles of the first ``order_by`` column, which must be numeric or
    temporal and non-null. Buckets are sorted independently. Each gets two boundary rows carrying the aggregates of all
    preceding and all following buckets of its key. Other keys use a regular window.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
    ):
        self.keys, self.order = list(keys), list(order_by)
        self.hot = HotKeys.find(rows, keys)
        if self.hot is not None:
            self.span = _quantile_bucket(
                rows.filter(self.hot.holds()), order_by[0].cast("double")
            )

    def scan(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add a column per aggregate. ``rows`` must be the DataFrame this window was built for, or derived from it."""
        values_df = rows.withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )
        if self.hot is None:
            return _apply_window_aggregates(
                values_df, aggregates, self.keys, self.order
            )
        bucketed_df = values_df.withColumn("_span", F.when(self.hot.holds(), self.span))
        boundary_df = self._edges(bucketed_df.filter(self.hot.holds()), aggregates)
        padded_df = bucketed_df.withColumn("_edge", F.lit(0)).unionByName(
            boundary_df, allowMissingColumns=True
        )
        aggregated_df = _apply_window_aggregates(
            padded_df, aggregates, [*self.keys, "_span"], [F.col("_edge"), *self.order]
        )
        return aggregated_df.filter("_edge = 0").drop("_span", "_edge")

    def _edges(
        self, hot_df: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        bucket_totals_df = hot_df.groupBy(*self.keys, "_span").agg(
            *(agg.merge(name).alias(name) for name, agg in aggregates.items())
        )
        running_totals_df = _apply_window_aggregates(
            bucket_totals_df, aggregates, self.keys, [F.col("_span")]
        )
        return running_totals_df.withColumn("_edge", F.explode(F.lit([-1, 1])))


def _quantile_bucket(rows: DataFrame, sort_value: Column) -> Column:
    """Return the number of approximate quantiles below ``sort_value``. Poor estimates only make buckets uneven."""
    n_buckets = get_max_slices(rows)
    probabilities = [index / n_buckets for index in range(1, n_buckets)]
    quantiles = rows.select(sort_value.alias("position")).approxQuantile(
        "position", probabilities, 0.25 / n_buckets
    )
    boundaries = F.split(F.lit(",".join(map(repr, sorted(quantiles)))), ",").cast(
        "array<double>"
    )

    def binary_search(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, offset + step - 1) < sort_value, offset + step
        ).otherwise(offset)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(n_buckets.bit_length()))]),
        F.lit(0),
        binary_search,
    )


def _apply_window_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, WindowAggregate],
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    # Reverse the sort order to aggregate following rows, since Spark takes quadratic time over a shrinking frame.
    preceding = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    windows = {
        True: preceding.orderBy(*order_by),
        False: preceding.orderBy(*(column.desc() for column in order_by)),
    }
    return rows.withColumns(
        {
            name: agg.merge(name).over(windows[agg.forward])
            for name, agg in aggregates.items()
        }
    )
