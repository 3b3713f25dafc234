"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from motorlake.llm.batches import (
    TextBatch,
    ascii_lower,
    apply_text_kernel,
    concat_ranges,
)
from motorlake.llm.hamming_balls import find_spanning_edges
from motorlake.llm.rows import document_key, alias_columns, pack_rows, unpack_rows
from motorlake.operators.components import connected_components
from motorlake.operators.joins import join_salted, broadcast_join_stored_if_small
from motorlake.sources.staging import StagingArea, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
HASHES_PER_BLOCK = 2**16
# Most fingerprints have only one or two edges, so this degree threshold catches the hub of even a modest cluster.
BUSY_LINKS = 128


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed long.

    ASCII letters are lowercased, and the words of each shingle are joined with spaces and hashed with XXH64. A bit is
    set if it is set in more than half of the hashes, including duplicates. A text with fewer than ``shingle_words``
    words forms a single shingle. A text without words has fingerprint 0.
    """
    return apply_text_kernel(
        partial(fingerprint_texts, shingle_words=shingle_words), "long", text
    )


def fingerprint_texts(texts: TextBatch, shingle_words: int) -> pa.Array:
    """Compute the fingerprint of each text in a batch."""
    word_mask = texts.in_words()
    words = texts.runs(word_mask)
    # Normalize to exactly one space after each word, so every shingle is a slice of the same buffer.
    keep_mask = word_mask.copy()
    keep_mask[words.ends] = True
    normalized = np.where(word_mask, ascii_lower(texts).data, np.uint8(0x20))[
        keep_mask
    ].tobytes()
    word_starts = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])

    n_words = texts.tally(words.owners)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = n_words - np.maximum(widths, 1) + 1
    first_word_idx = concat_ranges(np.cumsum(n_words) - n_words, n_shingles)
    bounds = zip(
        memoryview(word_starts[first_word_idx]),
        memoryview(word_starts[first_word_idx + np.repeat(widths, n_shingles)] - 1),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(normalized[start:end], HASH_SEED) for start, end in bounds),
        "<u8",
        len(first_word_idx),
    )

    bit_counts = np.zeros((texts.size, 64), np.int64)
    for doc_bit_counts, doc_hashes in zip(
        bit_counts, np.split(hashes, np.cumsum(n_shingles)[:-1])
    ):
        for start in range(0, len(doc_hashes), HASHES_PER_BLOCK):
            bits = np.unpackbits(
                doc_hashes[start : start + HASHES_PER_BLOCK].view(np.uint8)
            )
            doc_bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return pa.array(np.packbits(bit_counts > n_shingles[:, None] // 2).view("<i8"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``doc_id, text``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and the component id is the minimum non-null
    ``doc_id`` in the connected component. Texts without words all have fingerprint 0, so they belong to the same
    group. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        documents, shingle_words, max_distance, StagingArea(documents.sparkSession)
    )
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each group from ``near_duplicate_groups`` to the row with the minimum id, keeping all columns.

    Exact duplicate rows are also reduced to one. Ties on the minimum id are broken deterministically by row values.
    """
    with StagingArea(documents.sparkSession) as staging:
        grouped = _assign_duplicate_groups(
            documents, shingle_words, max_distance, staging
        )
        key_counts = grouped.groupBy(
            "key", (F.col("key") == F.col("keeper")).alias("stays")
        ).count()
        duplicate_keys = stage(
            key_counts.filter("NOT stays OR count > 1").drop("count")
        )
    rows = pack_rows(documents, key=document_key())
    deduplicated = broadcast_join_stored_if_small(
        rows, duplicate_keys, ["key"], "left_anti"
    )
    if not (repeated_canonical_keys := duplicate_keys.filter("stays")).isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduplicated = deduplicated.unionByName(
            broadcast_join_stored_if_small(
                rows, repeated_canonical_keys, ["key"], "left_semi"
            )
            .groupBy("key")
            .agg(canonical_row)
        )
    return unpack_rows(deduplicated)


def _assign_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    result_staging: StagingArea,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``keeper``, the key of its group's canonical document.

    Identical fingerprints collapse into one node before the search, so exact duplicates add no search cost.
    """
    fingerprint_cols = alias_columns(
        key=document_key(), fingerprint=fingerprint(F.col("text"), shingle_words)
    )
    fingerprints = result_staging.stage(documents.select(*fingerprint_cols))
    with StagingArea(documents.sparkSession) as staging:
        sort_key = F.struct(F.isnull("key.doc_id").alias("nameless"), "key")
        nodes = staging.stage(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("claim"))
        )
        edges = find_spanning_edges(nodes.select("fingerprint"), max_distance, staging)
        roots = connected_components(edges, staging, BUSY_LINKS).toDF(
            "fingerprint", "root"
        )
        with_roots = nodes.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        with_roots = staging.stage(with_roots)
        canonical_keys = with_roots.groupBy("root").agg(
            F.min("claim")["key"].alias("keeper")
        )
        canonical_lookup = result_staging.stage(
            join_salted(with_roots, canonical_keys, ["root"], "inner").select(
                "fingerprint", "keeper"
            )
        )
    return join_salted(fingerprints, canonical_lookup, ["fingerprint"], "inner")
