"""Test decontamination and the positional index against a brute-force scan."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from motorlake.llm import queries
from motorlake.llm.decontamination import measure_contamination, drop_contaminated
from motorlake.llm.positional_index import PositionalIndex
from motorlake.sources.staging import StagingArea
from motorlake.sources.tables import create_literal_df
from tests.helpers import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, ascii_lowercase, random_prose

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_terms(text) -> tuple:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text)))


def reference_contamination(records, items, width=10) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(
            max(1, len(extract_terms(text)) - width + 1) if extract_terms(text) else 0
        ):
            items_by_ngram[extract_terms(text)[start : start + width]].add(item_id)
    results = []
    for doc_id, text, *_ in records:
        terms = extract_terms(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(terms) - length + 1):
                if terms[start : start + length] in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[terms[start : start + length]]
        results.append(
            (
                doc_id,
                len(terms),
                len(matched_positions),
                sorted(matched_ids - {None}),
                bool(matched_positions),
            )
        )
    return sort_rows(results)


def random_text(rng: random.Random, max_words: int) -> str:
    length = rng.randint(0, max_words)
    return "".join(
        rng.choice("aaaAbbcÉé") + rng.choice([" ", "-", ",\n"]) for _ in range(length)
    )


def test_contamination_matches_brute_force_when_all_terms_are_frequent(
    spark, at_any_size
):
    rng = random.Random(4)
    records = [(n, random_text(rng, 40)) for n in range(200)]
    items = [(n // 2, random_text(rng, 9)) for n in range(30)] + [
        (40, None),
        (41, "?!"),
        (42, "a b never c a"),
    ]
    result_df = measure_contamination(
        documents(spark, records),
        create_literal_df(spark, items, BENCHMARK_SCHEMA),
        window_words=5,
    )
    assert rows(result_df) == reference_contamination(records, items, width=5)


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_finds_phrases_within_slop(spark, tmp_path, slop):
    rng = random.Random(slop)
    records = [(n, random_text(rng, 12)) for n in range(120)]
    phrases = [phrase.split() for phrase in ("a b c", "c a a b", "é", "b b", "c é a É")]
    PositionalIndex.build(documents(spark, records), str(tmp_path / "index"))
    phrases_df = create_literal_df(
        spark, list(enumerate(phrases)), "phrase_id int, terms array<string>"
    )
    with StagingArea(spark) as staging:
        matches = PositionalIndex.open(spark, str(tmp_path / "index")).search(
            phrases_df, staging, slop
        )
        actual = set(
            rows(matches, "document.doc_id", "phrase_id", "start", "end", "gap")
        )
    valid_matches = {
        (doc_id, phrase_id, positions[0], positions[-1] + 1, gap)
        for doc_id, text in records
        for phrase_id, phrase in enumerate(phrases)
        for positions in combinations(range(len(extract_terms(text))), len(phrase))
        if (gap := positions[-1] + 1 - positions[0] - len(positions)) <= slop
        and [extract_terms(text)[i] for i in positions] == phrase
    }
    assert (
        {match for match in valid_matches if not match[-1]} <= actual <= valid_matches
    )
    assert {match[:2] for match in actual} == {match[:2] for match in valid_matches}


def test_sample_contamination_matches_brute_force(spark, data_dir, sample):
    records, items = (
        [tuple(row.values()) for row in sample(name)]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in reference_contamination(records, items)
    ]
    assert any(row[-1] for row in expected)
    assert rows(queries.benchmark_contamination(spark, data_dir)) == expected


def test_edge_case_rows_are_searched_independently_without_truncation(
    spark, odd_documents, no_documents
):
    items = [
        (1, EDGE_CASE_ROWS[5][1][-200:]),
        (2, random_prose("copy", 30)),
        (None, random_prose("same id", 12)),
        (3, "ALONE!"),
    ]
    benchmark = create_literal_df(spark, items, BENCHMARK_SCHEMA)
    expected = reference_contamination(EDGE_CASE_ROWS, items)
    assert rows(measure_contamination(odd_documents, benchmark)) == expected
    clean_df = drop_contaminated(odd_documents, benchmark)
    assert clean_df.dtypes == odd_documents.dtypes
    assert rows(clean_df, "doc_id") == [row[:1] for row in expected if not row[-1]]
    assert measure_contamination(no_documents, benchmark).isEmpty()
    assert drop_contaminated(odd_documents, benchmark.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
