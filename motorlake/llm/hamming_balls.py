"""Connect 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Every fingerprint emits all its variants within half the radius, and two fingerprints are within the radius exactly
when they share a variant. Half of an odd radius is rounded up for fingerprints with an even number of set bits and down
for the others. No pairs are missed, because fingerprints at an odd distance differ in parity.

Variants are partitioned by their leading bits, called their cell. All variants of a fingerprint in one cell are packed
into one row and expanded after the shuffle: at radius 3 that is 163 rows for 1,073 variants on average. To avoid skew,
variants in dense cells are expanded first and partitioned by all their bits. Only fingerprints in the Hamming ball
around a variant can emit it, so the number of rows per shuffle key is bounded regardless of the data.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.llm.batches import chunk_by_size, concat_ranges
from motorlake.llm.rows import long_array, alias_columns, get_shuffle_partitions
from motorlake.operators.joins import broadcast_join_stored_if_small
from motorlake.sources.staging import StagingArea

CELL_BITS = 24
TAIL_BITS = 64 - CELL_BITS
# A cell is dense if it, or any single cell that can emit variants into it, holds more than this many fingerprints.
CROWD = 4_096
VARIANTS_PER_CHUNK = 2**18
EDGES_PER_FOREST = 2**20
# Beyond this radius a Hamming ball has tens of thousands of variants.
MAX_RADIUS = 4


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, staging: StagingArea
) -> DataFrame:
    """Return verified edges ``a, b`` with the same connected components as the graph of all pairs within ``radius``.

    ``fingerprints`` must be a materialised table of distinct fingerprints. Those that share a variant are connected to
    the one nearest to it rather than pairwise, so the edge count is linear in the size of a near-duplicate cluster.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    max_flips = (radius + 1) // 2
    flip_budget = F.when(F.bit_count("fingerprint") % 2 == 0, max_flips).otherwise(
        radius // 2
    )
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    variants = repartitioned.select(
        "fingerprint", *alias_columns(variant=F.col("fingerprint"), spare=flip_budget)
    )
    variants = _expand_bit_flips(variants, range(TAIL_BITS, 64), max_flips).withColumn(
        "place", _cell(F.col("variant"))
    )
    dense_cells = staging.stage(_find_dense_cells(fingerprints, max_flips))
    if not dense_cells.isEmpty():
        sparse_variants = broadcast_join_stored_if_small(
            variants, dense_cells, ["place"], "left_anti"
        )
        dense_variants = _expand_bit_flips(
            broadcast_join_stored_if_small(
                variants, dense_cells, ["place"], "left_semi"
            ),
            range(TAIL_BITS),
            max_flips,
        )
        variants = sparse_variants.unionByName(
            dense_variants.withColumns({"place": F.col("variant"), "spare": F.lit(0)})
        )
    # Shuffle the flip mask instead of the fingerprint: it carries the same information and compresses far better.
    payload = variants.selectExpr(
        "variant", "variant ^ fingerprint AS flips", "spare", "place = variant AS alone"
    )
    shuffle_key = F.when(F.col("alone"), F.col("variant")).otherwise(
        _cell(F.col("variant"))
    )
    shuffled = (
        payload.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .select(shuffle_key, "variant", "flips", "spare")
    )
    return shuffled.mapInArrow(
        partial(_find_partition_edges, radius=radius), "a long, b long"
    )


def flip_masks(positions: range, max_flips: int) -> np.ndarray:
    """Return every mask that flips at most ``max_flips`` of the bits at ``positions``, ordered by number of flips."""
    subsets = (
        subset
        for n_flips in range(max_flips + 1)
        for subset in combinations(positions, n_flips)
    )
    return np.array(
        [sum(1 << position for position in subset) for subset in subsets], np.uint64
    ).view(np.int64)


def _expand_bit_flips(
    variants: DataFrame, positions: range, max_flips: int
) -> DataFrame:
    """Explode each row into one row per way of flipping up to ``spare`` bits of its ``variant`` at ``positions``."""
    masks = F.array(
        *(
            long_array(flip_masks(positions, n_flips))
            for n_flips in range(max_flips + 1)
        )
    )
    updated_cols = {
        "variant": F.expr("variant ^ mask"),
        "spare": F.col("spare") - F.bit_count("mask"),
    }
    return (
        variants.withColumn("mask", F.explode(masks[F.col("spare")]))
        .withColumns(updated_cols)
        .drop("mask")
    )


def _find_dense_cells(fingerprints: DataFrame, max_flips: int) -> DataFrame:
    hot_cells = (
        fingerprints.groupBy(_cell(F.col("fingerprint")).alias("variant"))
        .count()
        .filter(F.col("count") > CROWD)
    )
    reachable_cells = _expand_bit_flips(
        hot_cells.withColumn("spare", F.lit(max_flips)), range(TAIL_BITS, 64), max_flips
    )
    return reachable_cells.select(F.col("variant").alias("place")).distinct()


def _cell(bits: Column) -> Column:
    return bits.bitwiseAND(F.lit(-1 << TAIL_BITS))


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of one partition, pruning duplicate and redundant edges before the next shuffle."""
    buffer = np.empty((2, 0), np.int64)
    for edges in _find_collisions(batches, radius):
        buffer = np.hstack([buffer, _build_spanning_forest(edges)])
        if buffer.shape[1] >= EDGES_PER_FOREST:
            yield pa.record_batch(list(_build_spanning_forest(buffer)), ["a", "b"])
            buffer = buffer[:, :0]
    yield pa.record_batch(list(_build_spanning_forest(buffer)), ["a", "b"])


def _find_collisions(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[np.ndarray]:
    """Expand packed variants in chunks of whole shuffle keys and yield edges between fingerprints that share one."""
    masks = flip_masks(range(TAIL_BITS), (radius + 1) // 2)
    ball_sizes = np.cumsum(np.bincount(_popcount(masks)))
    for keys, bases, flips, remaining_flips in _rebatch_by_key(batches):
        sizes = ball_sizes[remaining_flips]
        key_offsets = np.append(np.flatnonzero(_run_start_mask(keys)), len(keys))
        for chunk in chunk_by_size(
            np.add.reduceat(sizes, key_offsets[:-1]), VARIANTS_PER_CHUNK
        ):
            rows = slice(key_offsets[chunk.start], key_offsets[chunk.stop])
            variants = (
                np.repeat(bases[rows], sizes[rows])
                ^ masks[concat_ranges(np.zeros_like(sizes[rows]), sizes[rows])]
            )
            yield _link_shared_variants(
                variants, np.repeat(bases[rows] ^ flips[rows], sizes[rows]), radius
            )


def _rebatch_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by its first column into column arrays, so that no key is split across batches."""
    buffer = None
    for batch in batches:
        columns = np.array([column.to_numpy() for column in batch.columns], np.int64)
        buffer = columns if buffer is None else np.hstack([buffer, columns])
        if last_key_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_key_start]
            buffer = buffer[:, last_key_start:]
    if buffer is not None:
        yield buffer


def _link_shared_variants(
    variants: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Connect the fingerprints that share a variant to a hub, the fingerprint nearest to that variant.

    This preserves connectivity, because the hub is at least as close to the variant as any other match.
    """
    sorted_variants = np.sort(variants)
    is_shared = pc.is_in(
        variants, pa.array(sorted_variants[~_run_start_mask(sorted_variants)])
    ).to_numpy(zero_copy_only=False)
    variants = variants[is_shared]
    fingerprints = fingerprints[is_shared]
    order = np.lexsort((fingerprints, _popcount(variants ^ fingerprints), variants))
    fingerprints = fingerprints[order]
    is_hub = _run_start_mask(variants[order])
    hubs = fingerprints[is_hub][np.cumsum(is_hub) - 1]
    return np.array([fingerprints, hubs])[
        :, ~is_hub & (_popcount(fingerprints ^ hubs) <= radius)
    ]


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce the edges to a spanning forest that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
