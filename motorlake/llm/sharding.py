"""Sharding by histogram sort (Kale and Krishnan, 1993), implemented with DataFrame operations only.

Each row gets a pseudo-random sort key. Successive passes over the keys count the exact bytes and rows below candidate
boundaries, refining the histogram around each splitter that is not yet within tolerance. The rows are then shuffled
once. Additional splitters divide each shard into ranges that are sorted by separate tasks; the exact row counts of
these ranges determine each row's slot.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.llm.rows import (
    long_array,
    pack_rows,
    get_shuffle_partitions,
    text_or_empty,
    unpack_rows,
)
from motorlake.operators.joins import HOT_ROWS
from motorlake.sources.staging import StagingArea, stage

TEXT_BITS, ID_BITS = 36, 24
KEY_BITS = TEXT_BITS + ID_BITS
# Each pass splits an interval into 2 ** PROBE_BITS buckets.
PROBE_BITS = 6

RANGE_BYTES = 256 * 2**20
RANGES_PER_TASK = 4
# Together with PROBE_BITS, this bounds the size of the histogram collected per pass, regardless of input size.
MAX_RANGES = 2**14
# Splitters within a shard only balance tasks, so they may deviate by this fraction of a range.
RANGE_TOLERANCE = 0.25


class Boundary(NamedTuple):
    """A sort key with the exact cumulative byte and row counts below it."""

    key: int
    bytes: int
    rows: int


class Interval(NamedTuple):
    """A half-open key range between two boundaries. ``only_key`` is set if all its rows share one key."""

    low: Boundary
    high: Boundary
    only_key: int | None = None


class SplitTarget(NamedTuple):
    """The target byte count below a splitter and the allowed deviation in bytes."""

    bytes: float
    tolerance: float


def assign_shards(
    documents: DataFrame, num_shards: int, *, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add ``size``, ``shard`` and a consecutive per-shard ``slot`` (both zero-based) to ``doc_id, text, ...`` rows.

    The size is the text's UTF-8 byte length plus 1, so a null text has size 1. Each shard boundary deviates from its
    target byte offset by at most ``tolerance`` of a shard, or else is as close as possible without splitting a
    document. Identical texts are adjacent and are split across shards only when needed to meet a target. Small inputs
    may leave some shards empty.

    The result depends on the rows and the seed, not on partitioning. The exception is a row duplicated thousands of
    times, including its id: if this hot key blocks a splitter, the duplicates are salted by row position.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = pack_rows(
        documents,
        key=_sort_key(seed),
        size=F.octet_length(text_or_empty()).cast("long") + 1,
    )
    targets, brackets = _find_splitters(rows, num_shards, tolerance)
    if hot_keys := {
        bracket.only_key
        for bracket in brackets
        if bracket.high.rows - bracket.low.rows > HOT_ROWS
    } - {None}:
        # Row positions are nondeterministic, so materialize the rows with their salted keys.
        salted_key = F.col("key").bitwiseXOR(
            _leading_bits(F.xxhash64(F.monotonically_increasing_id()), ID_BITS)
        )
        rows = stage(
            rows.withColumn(
                "key",
                F.when(F.col("key").isin(*hot_keys), salted_key).otherwise(
                    F.col("key")
                ),
            )
        )
        targets, brackets = _find_splitters(rows, num_shards, tolerance)

    splitters = list(map(_nearest_boundary, targets, brackets))
    ranges_per_shard = len(targets) // num_shards
    shard_starts = sorted(splitters[::ranges_per_shard])
    range_starts = sorted(set(splitters))
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.rows - shard_starts[shard_id].rows
        for start, shard_id in zip(range_starts, shard_ids)
    ]
    with_range = rows.withColumn(
        "range", _search_floor([start.key for start in range_starts], F.col("key"))
    )
    position = (
        F.row_number().over(
            Window.partitionBy("range").orderBy("key", "row.doc_id", "row.text")
        )
        - 1
    )
    shard = long_array(shard_ids)[F.col("range")].cast("int")
    slot = long_array(slot_offsets)[F.col("range")] + position
    return unpack_rows(with_range, size=F.col("size"), shard=shard, slot=slot)


def _find_splitters(
    rows: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[SplitTarget], list[Interval]]:
    """Return the split targets (the same number per shard) and, for each, the interval with its splitter at one end."""
    with StagingArea(rows.sparkSession) as staging:
        keys = staging.stage(rows.select("key", "size"))
        end = Boundary(
            2**KEY_BITS, *keys.agg(F.zeroifnull(F.sum("size")), F.count("*")).first()
        )
        desired_ranges = min(
            MAX_RANGES,
            max(
                RANGES_PER_TASK * get_shuffle_partitions(rows), end.bytes / RANGE_BYTES
            ),
        )
        ranges_per_shard = math.ceil(desired_ranges / num_shards)
        bytes_per_range = end.bytes / (num_shards * ranges_per_shard)
        targets = [
            SplitTarget(
                i * bytes_per_range,
                bytes_per_range
                * (
                    RANGE_TOLERANCE
                    if i % ranges_per_shard
                    else tolerance * ranges_per_shard
                ),
            )
            for i in range(num_shards * ranges_per_shard)
        ]
        return targets, _refine_intervals(keys, targets, end)


def _refine_intervals(
    keys: DataFrame, targets: Sequence[SplitTarget], end: Boundary
) -> list[Interval]:
    """Narrow the interval around each target, given a ``key, size`` table whose totals are in ``end``."""
    brackets = [Interval(Boundary(0, 0, 0), end)] * len(targets)
    for width_bits in range(KEY_BITS, 0, -PROBE_BITS):
        unresolved = [
            i
            for i, (target, bracket) in enumerate(zip(targets, brackets))
            if bracket.only_key is None
            and abs(_nearest_boundary(target, bracket).bytes - target.bytes)
            > target.tolerance
        ]
        if not unresolved:
            break
        buckets_by_start = _probe_intervals(
            keys, {brackets[i].low for i in unresolved}, width_bits
        )
        for i in unresolved:
            buckets = buckets_by_start[brackets[i].low]
            brackets[i] = next(
                bucket for bucket in buckets if bucket.high.bytes >= targets[i].bytes
            )
    return brackets


def _nearest_boundary(goal: SplitTarget, bracket: Interval) -> Boundary:
    return min(
        bracket.low, bracket.high, key=lambda boundary: abs(boundary.bytes - goal.bytes)
    )


def _probe_intervals(
    keys: DataFrame, starts: set[Boundary], width_bits: int
) -> dict[Boundary, list[Interval]]:
    """Bucket the ``2 ** width_bits``-wide intervals at ``starts``, counting bytes and rows per bucket in one pass."""
    bucket_bits = width_bits - PROBE_BITS
    starts_by_prefix = {low.key >> width_bits: low for low in starts}
    histogram = (
        keys.filter(
            f"shiftright(key, {width_bits}) IN ({', '.join(f'{prefix}L' for prefix in starts_by_prefix)})"
        )
        .groupBy(F.shiftright("key", bucket_bits))
        .agg(
            F.sum("size"),
            F.count("*"),
            F.when(F.min("key") == F.max("key"), F.min("key")),
        )
    )
    buckets_by_start = defaultdict(list)
    for prefix, size, count, only_key in sorted(histogram.collect()):
        start = starts_by_prefix[prefix >> PROBE_BITS]
        low = (
            buckets_by_start[start][-1].high if buckets_by_start[start] else start
        )._replace(key=prefix << bucket_bits)
        high = Boundary((prefix + 1) << bucket_bits, low.bytes + size, low.rows + count)
        buckets_by_start[start].append(Interval(low, high, only_key))
    return buckets_by_start


def _sort_key(seed: int) -> Column:
    text_hash = _leading_bits(F.xxhash64(F.lit(seed), text_or_empty()), TEXT_BITS)
    return F.shiftleft(text_hash, ID_BITS) + _leading_bits(
        F.xxhash64(F.lit(seed), "doc_id"), ID_BITS
    )


def _leading_bits(digest: Column, num_bits: int) -> Column:
    return F.shiftrightunsigned(digest, 64 - num_bits)


def _search_floor(starts: Sequence[int], key: Column) -> Column:
    """Binary search for the index of the last start <= ``key``. Requires sorted ``starts`` and ``starts[0] <= key``."""
    starts_array = long_array(starts)
    steps = F.lit([2**power for power in reversed(range(len(starts).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(starts_array, idx + step) <= key, idx + step
        ).otherwise(idx),
    )
