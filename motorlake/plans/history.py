"""Query, audit and repair stored SCD2 vehicle history, which earlier loads may have corrupted in any way."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.aggregates import finite_sum
from motorlake.functions.numbers import is_true
from motorlake.functions.times import EPOCH, first_midnight
from motorlake.operators.audits import union_all
from motorlake.operators.intervals import with_best_interval
from motorlake.operators.ordered import SkewAwareWindow, agg_following, agg_preceding
from motorlake.plans.claims import deduplicate_claims
from motorlake.plans.star import VEHICLE
from motorlake.schemas import DOUBLE, STRING, VEHICLE_HISTORY_SCHEMA, schema_of

POLICY_KEY = ["policy_id"]
ATTRIBUTE_CHANGE_SCHEMA = schema_of(
    attribute=STRING,
    old_text=STRING,
    new_text=STRING,
    old_number=DOUBLE,
    new_number=DOUBLE,
)
# Each pass over the history encodes its dates as a bitmask, which must fit in a positive 64-bit integer.
DATES_PER_PASS = 62


def find_ambiguous_policies(history: DataFrame) -> DataFrame:
    """Find policies whose versions cannot be ordered because different rows share an ``effective_start``."""
    return (
        _deduplicate_starts(history).filter("ambiguous").select(*POLICY_KEY).distinct()
    )


def get_attribute_changes(history: DataFrame) -> DataFrame:
    """Return one row per tracked attribute that changed from the policy's previous version, with old and new values."""

    def build_change(name: str) -> Column:
        old, new = F.col("previous")[name], F.col(name)
        null_text = F.lit(None).cast("string")
        null_number = F.lit(None).cast("double")
        is_text = VEHICLE_HISTORY_SCHEMA[name].dataType == STRING
        values = (
            (old, new, null_number, null_number)
            if is_text
            else (null_text, null_text, old, new)
        )
        return F.when(
            ~old.eqNullSafe(new),
            F.struct(F.lit(name), *values).cast(ATTRIBUTE_CHANGE_SCHEMA),
        )

    updates = _sequence_versions(history, _window_by_start(history)).filter(
        "previous IS NOT NULL"
    )
    changes = updates.withColumn(
        "change", F.explode(F.array(*map(build_change, VEHICLE.tracked)))
    ).filter("change IS NOT NULL")
    return changes.select(
        *POLICY_KEY, F.col("effective_start").alias("changed_at"), "change.*"
    )


def repair(history: DataFrame) -> DataFrame:
    """Rebuild the history with contiguous intervals and sequential version numbers, dropping unchanged versions.

    The last version inherits the open or closed state of the policy's latest stored row. Policies reported by
    ``find_ambiguous_policies`` are excluded.
    """
    window = _window_by_start(history)
    changed = _sequence_versions(history, window).filter(
        ~is_true(F.col("previous") == VEHICLE.state())
    )
    sequenced = window.scan(
        changed,
        earlier=agg_preceding(F.sum, F.lit(1)),
        next_start=agg_following(F.min, F.col("effective_start")),
    )
    return sequenced.select(
        *VEHICLE.columns,
        "effective_start",
        F.coalesce("next_start", "ending.effective_end").alias("effective_end"),
        (F.isnull("next_start") & F.col("ending.is_current")).alias("is_current"),
        (F.zeroifnull("earlier") + 1).cast("int").alias("version_no"),
    )


def integrity_report(history: DataFrame) -> DataFrame:
    """Report policies that have gaps, overlaps or misnumbered versions, or do not have exactly one current row."""
    start, end, version_no, row_count = map(
        F.col, ("effective_start", "effective_end", "version_no", "copies")
    )
    intervals = history.groupBy(*POLICY_KEY, start, end, version_no).agg(
        F.count("*").alias("copies"), F.count_if("is_current").alias("current_rows")
    )
    window = SkewAwareWindow(
        history, POLICY_KEY, [start, end.isNull(), end, version_no]
    )
    sequenced = window.scan(
        intervals,
        earlier=agg_preceding(F.sum, row_count),
        next_start=agg_following(F.min, start),
    )

    def count_violations(predicate: Callable[[Column], Column]) -> Column:
        """Count the rows for which the next row's start satisfies ``predicate``.

        Each duplicate of an interval is followed by the same interval, except the last, which precedes the next one.
        """
        return F.sum(
            F.when(predicate(start), row_count - 1).otherwise(0)
            + is_true(predicate(F.col("next_start"))).cast("long")
        )

    is_in_sequence = (version_no - F.zeroifnull("earlier")).between(1, row_count)
    report = sequenced.groupBy(*POLICY_KEY).agg(
        F.sum(row_count).alias("stored_rows"),
        F.sum("current_rows").alias("current_rows"),
        count_violations(lambda next_start: end < next_start).alias("gap_count"),
        count_violations(
            lambda next_start: next_start.isNotNull() & ~is_true(end <= next_start)
        ).alias("overlap_count"),
        F.sum(row_count - is_in_sequence.cast("long")).alias("misnumbered"),
    )
    return report.filter(
        "current_rows != 1 OR gap_count + overlap_count + misnumbered > 0"
    )


def join_vehicle_as_of_claim(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Join each claim to the vehicle version in effect at 00:00 UTC on its claim date (a point-in-time join)."""
    claims = deduplicate_claims(feed, *POLICY_KEY, "claim_date", "claim_amount")
    versions = history.select(
        *POLICY_KEY,
        first_midnight(F.col("effective_start")).alias("low"),
        first_midnight(F.col("effective_end")).alias("high"),
        _ranked_version_struct(
            "version_no", "effective_start", "car_type", "bluebook"
        ).alias("choice"),
    )
    matched = with_best_interval(
        claims.withColumn("point", F.unix_date("claim_date")), versions, *POLICY_KEY
    )
    return matched.select(*claims.columns, "best.version.*")


def summarize_book_as_of(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute the policy count and total insured value per car type as of 00:00 UTC on each of ``dates``."""
    return union_all(
        _summarize_book_as_of(history, batch)
        for batch in batched(sorted(set(dates)), DATES_PER_PASS)
    )


def _summarize_book_as_of(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Summarize one batch of dates, using bitmasks to avoid a cross join of versions and dates.

    Each version sets a bit for every date on which it is valid, then clears those set by higher-ranked versions. Only
    the top-ranked version per bitmask is sorted, so a policy has under 2,000 rows regardless of its version count.
    """
    days = [(day - EPOCH.date()).days for day in dates]

    def mask_before(day_col: str) -> str:
        """Build SQL for the bitmask of the dates before ``day_col``, or of all dates if it is null."""
        branches = " ".join(
            f"WHEN {day_col} <= {epoch_day} THEN {2**bit - 1}L"
            for bit, epoch_day in enumerate(days)
        )
        return f"CASE {branches} ELSE {2 ** len(days) - 1}L END"

    start = first_midnight(F.col("effective_start"))
    end = first_midnight(F.col("effective_end"))
    valid_mask = F.expr(f"{mask_before('high')} & ~{mask_before('low')}")
    versions = (
        history.withColumns({"low": start, "high": end})
        .groupBy(*POLICY_KEY, valid_mask.alias("valid"))
        .agg(F.min(_ranked_version_struct("car_type", "bluebook")).alias("best"))
    )
    higher_rank_window = (
        Window.partitionBy(*POLICY_KEY)
        .orderBy("best")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    version_masks = versions.select(
        "valid",
        "best.version.*",
        F.bit_or("valid").over(higher_rank_window).alias("taken"),
    )
    mask_totals = version_masks.groupBy(
        "car_type", F.expr("valid & ~zeroifnull(taken) AS won")
    ).agg(F.count("*").alias("policies"), finite_sum("bluebook").alias("insured_value"))
    by_date = mask_totals.select(
        "*",
        F.posexplode(F.expr(f"array({', '.join(map(str, days))})")).alias("bit", "day"),
    )
    return (
        by_date.filter("getbit(won, bit) = 1")
        .groupBy(F.date_from_unix_date("day").alias("day"), "car_type")
        .agg(
            F.sum("policies").alias("policies"),
            F.sum("insured_value").alias("insured_value"),
        )
    )


def _ranked_version_struct(*columns: str) -> Column:
    """Pair a sort key with a ``version`` struct of ``columns``, so that the preferred overlapping version sorts first.

    Versions are ranked by latest start, highest version number, highest vehicle value, then car type, with nulls last.
    """
    sort_key = F.struct(
        -F.unix_micros("effective_start"),
        -F.col("version_no").cast("long"),
        F.isnull("bluebook"),
        ~F.isnan("bluebook"),
        -F.col("bluebook"),
        F.isnull("car_type"),
        F.col("car_type"),
    )
    return F.struct(sort_key, F.struct(*columns).alias("version"))


def _window_by_start(history: DataFrame) -> SkewAwareWindow:
    return SkewAwareWindow(history, POLICY_KEY, [F.col("effective_start")])


def _deduplicate_starts(history: DataFrame) -> DataFrame:
    """Deduplicate by policy and ``effective_start``, setting ``ambiguous`` where the stored rows conflict."""
    keys = [*POLICY_KEY, "effective_start"]
    values = F.struct(
        *(name for name in VEHICLE_HISTORY_SCHEMA.names if name not in keys)
    )
    deduped = history.groupBy(*keys).agg(
        F.min(values).alias("row"), (F.min(values) != F.max(values)).alias("ambiguous")
    )
    return deduped.select(*keys, "row.*", "ambiguous")


def _sequence_versions(history: DataFrame, window: SkewAwareWindow) -> DataFrame:
    """Return the deduplicated versions of unambiguous policies.

    Adds ``previous`` (the prior version's tracked values) and ``ending`` (the last version's validity columns).
    """
    is_ambiguous = F.col("ambiguous")
    validity = F.struct("effective_start", "effective_end", "is_current")
    sequenced = window.scan(
        _deduplicate_starts(history),
        previous=agg_preceding(
            F.max, F.struct("effective_start", VEHICLE.state().alias("state"))
        ),
        ending=agg_following(F.max, validity),
        ambiguous_before=agg_preceding(F.max, is_ambiguous),
        ambiguous_after=agg_following(F.max, is_ambiguous),
    )
    unambiguous = sequenced.filter(
        ~F.greatest(is_ambiguous, "ambiguous_before", "ambiguous_after")
    )
    return unambiguous.withColumns(
        {"previous": F.col("previous.state"), "ending": F.coalesce("ending", validity)}
    )
