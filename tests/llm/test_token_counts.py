"""Test token counts against full tokenization by the ``tokenizers`` library's unigram model."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from motorlake.llm import queries
from motorlake.llm.token_counts import count_tokens
from motorlake.llm.unigram import PieceCounter
from tests.helpers import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_ROWS


def build_tokenizer_with_special_tokens(
    scores: dict[str, float], byte_fallback: bool
) -> Unigram:
    special_tokens = ["<unk>", *(f"<0x{value:02X}>" for value in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in special_tokens), *scores.items()], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def plain_count(tokenizer):
    sp = SentencePieceProcessor(model_proto=tokenizer.model)
    normal_ids = [
        n
        for n in range(len(sp))
        if not (sp.is_byte(n) or sp.is_control(n) or sp.is_unknown(n))
    ]
    model = build_tokenizer_with_special_tokens(
        {sp.id_to_piece(n): sp.get_score(n) for n in normal_ids}, byte_fallback=True
    )
    return lambda text: len(model.tokenize(sp.normalize(text or "")))


@settings(deadline=None, max_examples=1_000)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0, -30.0]),
        min_size=1,
    ),
    st.text("aaabb▁é🙂", max_size=25),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, text, byte_fallback
):
    assert PieceCounter(scores, byte_fallback).count(text) == len(
        build_tokenizer_with_special_tokens(scores, byte_fallback).tokenize(text)
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert PieceCounter(scores, byte_fallback=False).count("abcd") == 3


def test_sample_token_counts_match_reference(spark, data_dir, sample, plain_count):
    expected = [
        (document["doc_id"], plain_count(document["text"]))
        for document in sample("documents")
    ]
    assert rows(queries.token_counts(spark, data_dir), "doc_id", "n_tokens") == sorted(
        expected
    )


def test_edge_case_rows_are_counted_without_truncation(
    tokenizer, plain_count, odd_documents, no_documents
):
    expected = [
        (doc_id, plain_count(text), len((text or "").encode()), "row")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert rows(
        count_tokens(odd_documents, tokenizer), "doc_id", "n_tokens", "n_bytes", "row"
    ) == sort_rows(expected)
    assert count_tokens(no_documents, tokenizer).isEmpty()
