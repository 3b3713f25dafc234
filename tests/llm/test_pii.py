"""Test PII patterns against reference regexes, the CRF against path enumeration, and the tagger on unseen lines.

All names, numbers, addresses and passwords here are synthetic.
"""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motorlake.llm import queries
from motorlake.llm.crf import Crf
from motorlake.llm.pii import SpanTagger, detect_pii, redact_spans
from motorlake.llm.pii_examples import build_example_table, generate_synthetic_examples
from motorlake.llm.pii_patterns import find_pattern_spans
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_text_batch, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_.@-+ (é0",
    "a@b.c",
    "1.2.",
    "0255",
    "256",
    "4111111111111111",
    "+1 555 0100 99",
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid_match(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], list(PATTERNS).index(span[0])))


@pytest.fixture(scope="module")
def tagger(spark):
    return SpanTagger.fit(build_example_table(spark))


@settings(max_examples=2_000)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_linear_time_patterns_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_long_runs_are_searched_in_linear_time():
    text = f"{'a' * 500_000} {'7' * 500_000}.1.1.1 {'1' * 500_000} a@b.c"
    assert find_pattern_spans(text) == [("email", len(text) - 5, len(text))]


@pytest.mark.parametrize("background_bonus", [0, 2, 5])
def test_crf_decoding_and_marginals_match_brute_force(background_bonus):
    rng = np.random.default_rng(background_bonus)
    lengths = rng.integers(1, 6, 150)
    emissions = rng.normal(size=(lengths.sum(), 3)) + [background_bonus, 0, 0]
    model = Crf(emissions, rng.normal(size=(3, 3)))
    best_labels = []
    token_marginals = []
    pair_marginals = np.zeros((3, 3))
    for sequence in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(sequence)))
        transitions = [list(pairwise([0, *path, 0])) for path in paths]
        scores = sequence[range(len(sequence)), paths].sum(axis=1) + [
            sum(model.transitions[t] for t in ts) for ts in transitions
        ]
        probs = np.exp(scores) / np.exp(scores).sum()
        best_labels += paths[probs.argmax()]
        token_marginals.append(np.tensordot(probs, np.eye(3)[paths], 1))
        for prob, path_transitions in zip(probs, transitions):
            np.add.at(pair_marginals, tuple(zip(*path_transitions)), prob)
    assert model.decode([np.arange(len(emissions))], lengths).tolist() == best_labels
    actual_tokens, actual_pairs = model.marginals(emissions, lengths)
    assert actual_tokens == pytest.approx(
        np.vstack(token_marginals)
    ) and actual_pairs == pytest.approx(pair_marginals)


def test_tagger_precision_and_recall_on_unseen_examples(tagger):
    lines, spans = zip(*generate_synthetic_examples(1_500, seed=99))
    predictions = tagger.tag(make_text_batch(lines))
    expected, actual = (
        {(n, span) for n, line_spans in enumerate(per_line) for span in line_spans}
        for per_line in (spans, predictions)
    )
    assert len(expected & actual) >= 0.95 * max(len(expected), len(actual))


def test_redacts_both_tagger_and_pattern_spans(spark, tagger):
    lines = [
        "Größe 🙂 checked by Dr. Ada Quill, born 1971-03-09 and insured since 2019.",
        "Write to ada@mail.example or call 415-555-0133 today.",
        "The car is kept at 221 Harbor Road, abroad use +1 (017) 555-7713 instead.",
        "Licensed under the Apache License, Version 2.0.",
    ]
    pii_df = detect_pii(documents(spark, [(1, "\n".join(lines))]), tagger)
    assert pii_df.select(redact_spans(F.col("text"), F.col("spans"))).first()[0].split(
        "\n"
    ) == [
        "Größe 🙂 checked by Dr. [NAME], born [BIRTH_DATE] and insured since 2019.",
        "Write to [EMAIL] or call [PHONE] today.",
        "The car is kept at [ADDRESS], abroad use [PHONE] instead.",
        lines[-1],
    ]


def test_sample_includes_all_pattern_spans_with_few_false_positives(
    spark, data_dir, sample
):
    results = {
        doc_id: rest for doc_id, *rest in rows(queries.personal_data(spark, data_dir))
    }
    assert len(results) == len(sample("documents"))
    false_positives = 0
    for document in sample("documents"):
        (*counts, digest, detected), spans = results[
            document["doc_id"]
        ], reference_spans(document["text"] or "")
        span_keys = [":".join(map(str, span)) for span in spans]
        assert counts == [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert digest == hashlib.sha256(
            ",".join(span_keys).encode()
        ).hexdigest() and set(span_keys) <= set(detected.split(","))
        false_positives += bool(detected) and not re.search("[0-9@]", document["text"])
    assert false_positives <= 0.002 * len(results)


def test_edge_case_rows_have_no_spans_with_trained_or_untrained_tagger(
    spark, tagger, odd_documents, no_documents
):
    for model in (tagger, SpanTagger.fit(build_example_table(spark, 0))):
        assert rows(detect_pii(odd_documents, model), "spans", "row") == [
            ([], "row")
        ] * len(EDGE_CASE_ROWS)
        assert model.tag(make_text_batch([None, " "])) == [[], []]
    assert detect_pii(no_documents, tagger).isEmpty()
