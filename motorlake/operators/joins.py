"""Joins that handle key skew and avoid shuffling large tables where possible."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from motorlake.functions.numbers import single_bit_mask

BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Rows up to this size are collected during the size check. Wider rows are collected once the table is known to fit.
NARROW_ROW_BYTES = 256

# A key with fewer rows than this is never worth splitting, however small the table is.
HOT_ROWS = 1_000
# Expected number of sampled rows for a key with HOT_ROWS rows during hot key detection.
SAMPLED_ROWS = 16
SLICES_PER_TASK = 8

# Maximum number of 64-bit words in a broadcast Bloom filter; 32 MB including their indices.
BLOOM_FILTER_WORDS = 2**21


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload a shuffle task. They affect only partitioning, never results.

    Each accounts for more than 1 / ``get_max_slices`` of all rows, which bounds their number. Keys are stored as
    hashes, grouped by the number of slices they need.
    """

    keys: Sequence[str]
    types: Sequence[DataType]
    hashes: Mapping[int, Sequence[int]]

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> Self | None:
        """Estimate row counts per key, including null, from a sample. Return the hot keys, or None if there are none."""
        fraction = min(1.0, SAMPLED_ROWS / HOT_ROWS)
        max_slices = get_max_slices(rows)
        sample_df = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .select(F.xxhash64(*keys).alias("hash"))
        )
        counts = dict(
            sample_df.rollup("hash")
            .count()
            .orderBy(F.desc("count"))
            .limit(max_slices + 1)
            .collect()
        )
        rows_per_slice = max(HOT_ROWS * fraction, counts.pop(None, 0) / max_slices)
        hashes = defaultdict(list)
        for key_hash, count in counts.items():
            if count > rows_per_slice:
                hashes[2 ** math.ceil(math.log2(count / rows_per_slice))].append(
                    key_hash
                )
        return (
            cls(keys, [rows.schema[key].dataType for key in keys], hashes)
            if hashes
            else None
        )

    def slices(self, *columns: str) -> Column:
        """Return the slice count for the key in ``columns`` (default: ``self.keys``), or 1 if it is not hot."""
        key_hash = F.xxhash64(
            *(
                F.col(name).try_cast(dtype)
                for name, dtype in zip(columns or self.keys, self.types)
            )
        )
        return F.coalesce(
            *(
                F.when(key_hash.isin(*hashes), n_slices)
                for n_slices, hashes in self.hashes.items()
            ),
            F.lit(1),
        )

    def holds(self, *columns: str) -> Column:
        """Return whether the key in ``columns`` is hot."""
        return self.slices(*columns) > 1


def get_max_slices(rows: DataFrame) -> int:
    """Return the maximum number of slices to split a table into, enough to balance load across shuffle tasks."""
    return SLICES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is within the broadcast limits, collecting only its size. It should be cheap to scan."""
    row_count, size_bytes = table.agg(
        F.count("*"), F.zeroifnull(F.sum(_row_bytes()))
    ).first()
    return row_count <= BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES


def materialize_if_small(table: DataFrame) -> DataFrame | None:
    """Materialize the table in memory, or return None if it exceeds the broadcast limits."""
    sized_df = table.select(_row_bytes().alias("bytes"), F.struct("*").alias("row"))
    head = sized_df.withColumn(
        "row", F.when(F.col("bytes") <= NARROW_ROW_BYTES, F.col("row"))
    )
    head = head.limit(BROADCAST_ROWS + 1).toArrow()
    if (
        head.num_rows > BROADCAST_ROWS
        or pc.sum(head["bytes"], min_count=0).as_py() > MAX_BROADCAST_BYTES
    ):
        return None
    arrow_table = (
        table.toArrow()
        if head["row"].null_count
        else pa.table(head["row"].flatten(), table.columns)
    )
    return table.sparkSession.createDataFrame(arrow_table, table.schema)


def _row_bytes() -> Column:
    return F.octet_length(F.struct("*").cast("string"))


def broadcast_join_if_small(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a table that is usually small, such as per-channel sensor statistics, to avoid a shuffle.

    The table's size is checked first. Falls back to ``join_salted`` if it exceeds the broadcast limits.
    """
    small_df = materialize_if_small(table)
    if small_df is None:
        return join_salted(rows, table, keys, how)
    return rows.join(F.broadcast(small_df), list(keys), how)


def broadcast_join_stored_if_small(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``broadcast_join_if_small``, for a stored table: it is sized by a scan and never collected into Python."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return join_salted(rows, table, keys, how)


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows`` to spread them across tasks.

    Only the hot-key rows of ``table`` are replicated. Adaptive query execution cannot handle this skew when ``table``
    comes from an aggregation on the join keys, which is the usual case here. If ``rows`` is expensive to compute,
    pass a cheaper DataFrame with the same hot keys as ``sized_by``.
    """
    hot_keys = HotKeys.find(rows if sized_by is None else sized_by, keys)
    if hot_keys is None:
        return rows.join(table, list(keys), how)
    # Salt by partition id: it separates identical rows, reads no columns and is stable across task retries.
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % hot_keys.slices())
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot_keys.slices() - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_key_totals(
    rows: DataFrame, key: str, hot_keys: HotKeys | None, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row. Hot keys are aggregated map-side and joined back by broadcast."""
    window_columns = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    if hot_keys is None:
        return rows.withColumns(window_columns)
    hot_df = rows.filter(hot_keys.holds(key))
    totals_df = hot_df.groupBy(F.col(key).alias("_key")).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    joined_df = hot_df.join(
        F.broadcast(totals_df), F.col(key).eqNullSafe(F.col("_key"))
    ).drop("_key")
    return (
        rows.filter(~hot_keys.holds(key))
        .withColumns(window_columns)
        .unionByName(joined_df)
    )


def bloom_prefilter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Keep rows whose keys occur in ``build_df``, plus a few false positives, so a later exact step shuffles less.

    Uses a single-hash Bloom filter of bounded size. A larger ``build_df`` only raises the false positive rate.
    """
    if [dtype for _, dtype in rows.select(*keys).dtypes] != [
        dtype for _, dtype in build_df.select(*keys).dtypes
    ]:
        raise TypeError("keys of different types hash differently")
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    bit_mask = single_bit_mask(key_hash)
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def find_new_rows(
    rows: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    near: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the rows whose keys are missing from a much larger stored table, using a null-safe anti join.

    Only stored rows that pass a Bloom filter on ``near`` are shuffled. ``near`` is a coarser, lower-cardinality form
    of the keys and defaults to the keys themselves.
    """
    candidates_df = bloom_prefilter(stored_df, rows, near or keys).select(
        *(F.col(key).alias(f"_stored_{key}") for key in keys)
    )
    return rows.join(
        candidates_df,
        [F.col(key).eqNullSafe(F.col(f"_stored_{key}")) for key in keys],
        "left_anti",
    )
