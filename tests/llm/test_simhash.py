"""Test SimHash fingerprints and near-duplicate groups against brute-force reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from xxhash import xxh64_intdigest

from motorlake.llm import hamming_balls, queries
from motorlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint_texts,
    near_duplicate_groups,
)
from motorlake.sources.staging import StagingArea
from motorlake.sources.tables import create_literal_df
from tests.helpers import sort_rows, rows, session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_text_batch,
    ascii_lowercase,
    texts,
    split_words,
)


def reference_fingerprint(text) -> int:
    words = split_words(ascii_lowercase(text))
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_hamming_pairs(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


@settings(deadline=None)
@given(texts)
def test_fingerprints_match_reference(strings):
    assert fingerprint_texts(make_text_batch(strings), 3).to_pylist() == [
        to_signed_int64(reference_fingerprint(text)) for text in strings
    ]


@pytest.mark.parametrize(
    ("radius", "crowd"),
    [(0, 4_096), (1, 4_096), (2, 2), (3, 4_096), (3, 2), (4, 4_096)],
)
def test_spanning_edge_components_match_brute_force(spark, monkeypatch, radius, crowd):
    monkeypatch.setattr(hamming_balls, "CROWD", crowd)
    rng, values = random.Random(radius), set()
    for value in [
        0,
        2**64 - 1,
        2**63,
        5 << 40,
        *(rng.getrandbits(64) for _ in range(80)),
    ]:
        bits = rng.choice([range(64), range(40), range(40, 64), range(36, 44)])
        for _ in range(6):
            values.add(to_signed_int64(value))
            value ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
    df = create_literal_df(spark, [(value,) for value in values], "fingerprint long")
    with StagingArea(spark) as staging, session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "997"}
    ):
        edges = rows(hamming_balls.find_spanning_edges(df, radius, staging))
    assert connected_components(values, edges) == connected_components(
        values, brute_force_hamming_pairs(values, radius)
    )


def test_edge_count_is_linear_for_a_dense_cluster(spark):
    cluster = [
        (int(mask) ^ 0x1234_5678_9ABC_DEF0,)
        for mask in hamming_balls.flip_masks(range(30, 50), 3)
    ]
    with StagingArea(spark) as staging:
        edges = hamming_balls.find_spanning_edges(
            create_literal_df(spark, cluster, "fingerprint long"), 3, staging
        )
        assert edges.count() < 8 * len(cluster)


def test_sample_groups_match_brute_force(spark, data_dir, sample):
    fingerprints = {
        document["doc_id"]: reference_fingerprint(document["text"])
        for document in sample("documents")
    }
    components = connected_components(
        fingerprints.values(), brute_force_hamming_pairs(set(fingerprints.values()), 3)
    )
    min_ids = {
        components[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_ids[components[value]])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert rows(queries.simhash_groups(spark, data_dir)) == expected


def test_edge_case_rows_are_assigned_expected_groups(odd_documents, no_documents):
    group_ids = [1, 1, 1, 4, 5, 6, 7, 7, 7, 9, 9, None, 7, -(2**63)]
    expected = [
        (row[0], to_signed_int64(reference_fingerprint(row[1])), group_id)
        for row, group_id in zip(EDGE_CASE_ROWS, group_ids)
    ]
    assert rows(near_duplicate_groups(odd_documents)) == sort_rows(expected)
    assert near_duplicate_groups(no_documents).isEmpty()


def test_deduplication_keeps_one_row_per_group(odd_documents, at_any_size):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, -(2**63), 1, 4, 5, 6, 7, 9, 9)
    ]
