"""Test text statistics against reference counts, and robust estimates against known distributions and labels."""

import json
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings

from motorlake.llm import queries
from motorlake.llm.quality import evaluate_quality
from motorlake.llm.robust_covariance import fit_estimates
from motorlake.llm.text_statistics import count_texts
from motorlake.sources.staging import StagingArea
from motorlake.sources.tables import create_literal_df
from tests.helpers import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_text_batch,
    documents,
    random_prose,
    texts,
    split_words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, max_examples=300)
@given(texts)
def test_counts_match_reference(strings):
    strings = [*strings, *(f"{text}\n{text} {text}" for text in strings)]
    actual = count_texts(make_text_batch(strings)).to_pylist()
    assert [
        tuple(counts[name] for name in BASE_METRIC_COLUMNS) for counts in actual
    ] == list(map(plain_counts, strings))


def test_estimates_ignore_a_large_cluster_of_outliers(spark, at_any_size):
    rng = np.random.default_rng(1)
    covariance = np.array([[900.0, 600.0], [600.0, 1600.0]])
    samples_by_group = {
        "clean": rng.multivariate_normal([-500, 0], covariance, 3_000),
        "dirty": [
            *rng.multivariate_normal([100, 50], covariance, 3_000),
            *rng.normal([400, -300], 40, (1_200, 2)),
        ],
        "tiny": rng.normal(0, 1, (5, 2)),
    }
    points = [
        (group, round(x), round(y), 7)
        for group, samples in samples_by_group.items()
        for x, y in samples
    ]
    df = create_literal_df(spark, points, "group string, x int, y int, constant int")
    with StagingArea(spark) as staging:
        estimates_df = fit_estimates(
            df,
            ["x", "y", "constant"],
            staging,
            support=0.6,
            least_spread=1,
            least_points=10,
        )
        estimates = dict(rows(estimates_df.selectExpr("group", "to_json(estimate)")))
    assert estimates.keys() == {"clean", "dirty"}
    for group, center in {"clean": [-500, 0, 7], "dirty": [100, 50, 7]}.items():
        estimate = json.loads(estimates[group])
        whitening = np.reshape(estimate["whitening"], (3, 3))
        assert estimate["center"] == pytest.approx(center, abs=3)
        assert np.linalg.inv(whitening.T @ whitening)[:2, :2] == pytest.approx(
            covariance, rel=0.15
        )


def test_weights_are_equivalent_to_repeated_rows(spark):
    rng = np.random.default_rng(2)
    weighted = [
        (round(x), round(y), int(rng.integers(1, 30)) if x > 0 else 1)
        for x, y in rng.normal(0, 50, (80, 2))
    ]
    repeated = [("repeated", x, y, 1) for x, y, n in weighted for _ in range(n)]
    points = [("weighted", *point) for point in weighted] + repeated
    df = create_literal_df(spark, points, "group string, x int, y int, n int")
    with StagingArea(spark) as staging:
        estimates_df = fit_estimates(
            df,
            ["x", "y"],
            staging,
            support=0.6,
            least_spread=1,
            least_points=100,
            weight="n",
        )
        estimates = dict(rows(estimates_df.selectExpr("group", "to_json(estimate)")))
    assert estimates["weighted"] == estimates["repeated"]


def test_outliers_are_detected_per_source_despite_many_duplicates(spark):
    plain = [(n, random_prose(n, 60 + n), "en", "plain") for n in range(150)]
    uppercase = [
        (1_000 + n, random_prose(-n, 60 + n).upper(), "en", None) for n in range(150)
    ]
    duplicates = [
        (2_000 + n, random_prose("junk", 80).replace(" ", " $$$ "), "en", "plain")
        for n in range(400)
    ]
    outliers = [
        (-1, random_prose("a", 100).upper(), "en", "plain"),
        (-2, random_prose("b", 100), "en", None),
    ]
    results = rows(
        evaluate_quality(documents(spark, plain + uppercase + duplicates + outliers)),
        "doc_id",
        "kept",
        "scope",
    )
    assert [doc_id for doc_id, kept, _ in results if kept] == [
        row[0] for row in plain + uppercase
    ]
    assert {scope for *_, scope in results} == {"source"}


def shuffle_words(text, seed):
    return " ".join(np.random.default_rng(seed).permutation(text.split()))


def test_distinct_texts_with_equal_statistics_are_not_deduplicated(spark):
    # Synthetic data: 900 clean texts sharing 30 feature vectors, plus 300 junk texts with symbols between words.
    clean = [(n, shuffle_words(random_prose(n % 30, 100), n)) for n in range(900)]
    junk = [
        (1_000 + n, random_prose(-n, 100).replace(" ", "$$$ ", 40 + n % 50))
        for n in range(300)
    ]
    results = rows(
        evaluate_quality(documents(spark, clean + junk)),
        "doc_id",
        "kept",
        "base_failed",
    )
    assert not any(base_failed for *_, base_failed in results)
    assert [doc_id for doc_id, kept, _ in results if kept] == list(range(900))


def test_group_size_counts_distinct_texts(spark):
    distinct_texts = [shuffle_words(random_prose("shared", 100), n) for n in range(100)]
    originals = [(n, text, "en", "enough") for n, text in enumerate(distinct_texts)]
    duplicates = [
        (100 + n, text, "de", f"mirror {n // 99}")
        for n, text in enumerate(distinct_texts[:99] * 2)
    ]
    results = rows(
        evaluate_quality(documents(spark, originals + duplicates)), "doc_id", "scope"
    )
    assert [scope for _, scope in results] == ["source"] * 100 + ["corpus"] * 198


def test_sample_matches_reference_counts_and_quality_labels(spark, data_dir, sample):
    results = {
        row["doc_id"]: row
        for row in queries.quality_outliers(spark, data_dir).toArrow().to_pylist()
    }
    for document in sample("documents"):
        row, counts = results[document["doc_id"]], plain_counts(document["text"])
        assert tuple(row[name] for name in BASE_METRIC_COLUMNS) == counts
        assert row["base_failed"] == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row["base_failed"] and row["kept"])
    passed = [
        label
        for label in sample("labels")
        if not results[label["doc_id"]]["base_failed"]
    ]
    junk_keep_rate, good_keep_rate = (
        np.mean(
            [results[x["doc_id"]]["kept"] for x in passed if x["quality"] == quality]
        )
        for quality in (0, 1)
    )
    assert good_keep_rate >= 0.97 and junk_keep_rate <= 0.1


def test_edge_case_rows_get_counts_but_are_too_few_to_fit_an_estimate(
    odd_documents, no_documents
):
    expected = [
        (doc_id, *plain_counts(text), len(split_words(text)) >= 50, None)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert rows(
        evaluate_quality(odd_documents),
        "doc_id",
        *BASE_METRIC_COLUMNS,
        "kept",
        "distance",
    ) == sort_rows(expected)
    assert evaluate_quality(no_documents).isEmpty()
