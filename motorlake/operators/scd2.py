"""Slowly changing dimension (SCD) Type 2 transformations that take a history and return its updated state.

A version is valid over ``[effective_start, effective_end)``, with a null ``effective_end`` while it is open. A change
closes one version and opens the next at the same timestamp. Comparisons are null-safe. Keys missing from a snapshot
are left unchanged.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.numbers import is_true
from motorlake.functions.times import as_utc
from motorlake.operators.audits import union_all
from motorlake.operators.joins import HotKeys, with_key_totals

VERSION_COLUMNS = ("effective_start", "effective_end", "is_current", "version_no")
CHANGE_TYPE = "change_type"


@dataclass(frozen=True)
class Dimension:
    """An SCD2 dimension. Changes to ``tracked`` columns open a version; ``carried`` columns are fixed per version."""

    name: str
    key: str
    carried: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The key and attribute column names."""
        return (self.key, *self.carried, *self.tracked)

    def state(self) -> Column:
        """Return the tracked columns as a struct for null-safe comparison."""
        return F.struct(*self.tracked)


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the versions flagged as current."""
    return history.filter("is_current")


def open_versions(snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Convert snapshot rows to open versions starting at ``as_of``, as in a dimension's initial load."""
    initial_values = (
        F.lit(as_utc(as_of)),
        F.lit(None).cast("timestamp"),
        F.lit(True),
        F.lit(1),
    )
    return snapshot.withColumns(dict(zip(VERSION_COLUMNS, initial_values)))


def compute_version_changes(
    current: DataFrame,
    closed: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    as_of: datetime,
) -> DataFrame:
    """Apply a snapshot with one row per non-null key to the current versions, and return them with any new versions.

    ``change_type`` is 'closed', 'opened' or null. The history may be corrupt, so each current row is compared
    independently and a new version is numbered above the key's maximum. Closed versions only supply version numbers.
    """
    key = dimension.key
    is_new = is_true(F.col("_new"))
    candidates = (
        open_versions(snapshot, as_of)
        .select(*current.columns, F.lit(True).alias("_new"))
        .drop("version_no")
    )
    max_versions = closed.groupBy(key).agg(F.max("version_no").alias("version_no"))
    df = union_all([current, candidates, max_versions])
    hot_keys = HotKeys.find(current, [key])
    incoming_state = F.max(F.when(is_new, dimension.state()))
    df = with_key_totals(
        df, key, hot_keys, _incoming=incoming_state, _highest=F.max("version_no")
    ).filter("is_current")
    is_stale = is_true(F.col("_incoming") != dimension.state())
    df = with_key_totals(
        df, key, hot_keys, _served=F.bool_or(~is_new & ~is_stale)
    ).filter(~(is_new & F.col("_served")))
    updates = {
        "effective_end": F.when(is_stale, F.lit(as_utc(as_of))).otherwise(
            F.col("effective_end")
        ),
        "is_current": ~is_stale,
        "version_no": F.when(is_new, F.zeroifnull("_highest") + 1).otherwise(
            F.col("version_no")
        ),
        CHANGE_TYPE: F.when(is_stale, "closed").when(is_new, "opened"),
    }
    return df.withColumns(updates).select(*current.columns, CHANGE_TYPE)


def merge_snapshot(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, as_of: datetime
) -> DataFrame:
    """Return the full history after ``compute_version_changes``. The merge is idempotent and never deletes rows."""
    closed = history.filter("NOT is_current")
    return closed.unionByName(
        compute_version_changes(
            get_current_versions(history), closed, snapshot, dimension, as_of
        ).drop(CHANGE_TYPE)
    )


def mark_changes(
    snapshots: DataFrame, dimension: Dimension, time_col: str
) -> DataFrame:
    """Add ``change``: 'new' for a key's first row, then 'changed' or 'unchanged' relative to its previous row.

    Requires one row per key and snapshot time, which bounds each window partition by the number of snapshots.
    """
    previous = F.lag(dimension.state()).over(
        Window.partitionBy(dimension.key).orderBy(time_col)
    )
    change = (
        F.when(previous.isNull(), "new")
        .when(previous != dimension.state(), "changed")
        .otherwise("unchanged")
    )
    return snapshots.withColumn("change", change)


def apply_snapshots(
    history: DataFrame | None, snapshots: DataFrame, dimension: Dimension, time_col: str
) -> DataFrame:
    """Apply any number of snapshots in one pass, extending a consistent history or building one if it is None.

    ``snapshots`` must have one row per key and ``time_col``. Rows at or before the start of their key's current
    version are ignored, which makes the operation idempotent.
    """
    timeline = snapshots.select(
        *dimension.columns,
        F.col(time_col).alias("effective_start"),
        F.lit(None).cast("int").alias("version_no")
    )
    key_window = Window.partitionBy(dimension.key)
    if history is not None:
        timeline = (
            get_current_versions(history)
            .select(*timeline.columns)
            .unionByName(timeline)
        )
        is_stored = F.col("version_no").isNotNull()
        stored_start = F.max(F.when(is_stored, F.col("effective_start"))).over(
            key_window
        )
        should_keep = is_stored | ~is_true(F.col("effective_start") <= stored_start)
        timeline = timeline.withColumn("_wanted", should_keep).filter("_wanted")

    time_window = key_window.orderBy("effective_start")
    next_start = F.lead("effective_start").over(time_window)
    version_no = (
        F.coalesce(F.first("version_no").over(time_window), F.lit(1))
        + F.row_number().over(time_window)
        - 1
    )
    changes = mark_changes(timeline, dimension, "effective_start").filter(
        "change != 'unchanged'"
    )
    versions = changes.withColumns(
        {
            "effective_end": next_start,
            "is_current": next_start.isNull(),
            "version_no": version_no,
        }
    ).select(*dimension.columns, *VERSION_COLUMNS)
    return (
        versions
        if history is None
        else versions.unionByName(history.filter("NOT is_current"))
    )


def rewind_history(history: DataFrame, cutoff: Column) -> DataFrame:
    """Roll a consistent history back to just before ``cutoff``, so that snapshots from then on can be replayed."""
    end = F.when(F.col("effective_end") < cutoff, F.col("effective_end"))
    prior_versions = history.filter(F.col("effective_start") < cutoff)
    return prior_versions.withColumns(
        {"effective_end": end, "is_current": end.isNull()}
    )


def compute_corrections(
    history: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    time_col: str,
    since: Column,
) -> DataFrame:
    """Roll a consistent history back to ``since``, replay all snapshots from then on, and return the changed versions.

    A deleted version is null except for its key and version number. Versions that ended before ``since`` are skipped.
    """
    join_keys = [dimension.key, "version_no"]
    values = F.struct(*(name for name in history.columns if name not in join_keys))
    affected = history.filter(~is_true(F.col("effective_end") < since))
    reopened = rewind_history(affected, since).withColumn("is_current", F.lit(True))
    replayed = apply_snapshots(reopened, snapshots, dimension, time_col).select(
        *join_keys, values.alias("_new")
    )
    compared = replayed.join(
        affected.select(*join_keys, values.alias("_old")), join_keys, "full"
    )
    return (
        compared.filter("_new IS DISTINCT FROM _old")
        .select(*join_keys, "_new.*")
        .select(*history.columns)
    )
