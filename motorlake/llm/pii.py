"""Detect PII with regex patterns, plus a conditional random field over word shapes for what the patterns miss."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.llm.batches import TextBatch, between, apply_text_kernel
from motorlake.llm.crf import BACKGROUND_LABEL, Crf
from motorlake.llm.pii_patterns import Span, find_pattern_spans
from motorlake.llm.rows import pack_rows, unpack_rows
from motorlake.llm.word_shapes import N_FEATURES, Tokens

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SpanTagger:
    """A CRF tagger with BIO labels: ``2k + 1`` begins a span of the ``k``-th kind, and ``2k + 2`` continues it."""

    kinds: Sequence[str]
    crf: Crf

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, *, max_texts: int = 4_000, max_chars: int = 500
    ) -> Self:
        """Train on a DataFrame of ``text`` and ``spans`` (``kind, start, end``), with offsets in code points.

        Samples by hash up to ``max_texts`` distinct rows of at most ``max_chars`` characters. Null ``spans`` are
        treated as empty. An empty DataFrame produces a tagger that finds nothing.
        """
        candidates = (
            labelled_df.select("text", "spans")
            .filter(F.length("text") <= max_chars)
            .distinct()
        )
        examples = (
            candidates.orderBy(F.xxhash64("text", "spans")).limit(max_texts).collect()
        )
        return cls.fit_texts(
            [
                (text, [Span(s.kind, s.start, s.end) for s in spans or []])
                for text, spans in examples
            ]
        )

    @classmethod
    def fit_texts(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> Self:
        """Train on ``(text, spans)`` pairs."""
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        texts = TextBatch.of(pa.array([text for text, _ in examples] or [""]))
        tokens = Tokens.of(texts)
        labels = np.full(len(tokens.spans.starts), BACKGROUND_LABEL)
        for (text, spans), offset in zip(examples, texts.offsets):
            for kind, *bounds in spans:
                start, stop = np.searchsorted(
                    tokens.spans.starts,
                    [offset + len(text[:bound].encode()) for bound in bounds],
                )
                labels[start:stop] = (
                    2 * kinds.index(kind) + 1 + (np.arange(start, stop) > start)
                )
        return cls(
            kinds,
            Crf.fit(
                tokens.features,
                labels,
                tokens.line_lengths,
                (N_FEATURES, 2 * len(kinds) + 1),
            ),
        )

    def tag(self, texts: TextBatch) -> list[list[Span]]:
        """Predict the spans of each text in a batch. Each line is decoded as a separate sequence."""
        tokens = Tokens.of(texts)
        labels = self.crf.decode(tokens.features, tokens.line_lengths)
        kind_ids = (labels - 1) // 2
        is_continuation = (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        is_continuation[np.cumsum(tokens.line_lengths) - tokens.line_lengths] = False
        first_tokens = np.flatnonzero((labels != BACKGROUND_LABEL) & ~is_continuation)
        last_tokens = np.flatnonzero(
            (labels != BACKGROUND_LABEL) & ~np.roll(is_continuation, -1)
        )
        text_indices = tokens.spans.owners[first_tokens]
        byte_offsets = np.array(
            [
                texts.offsets[text_indices],
                tokens.spans.starts[first_tokens],
                tokens.spans.ends[last_tokens],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            np.flatnonzero(between(texts.data, 0x80, 0xBF)), byte_offsets
        )
        spans_by_text = [[] for _ in range(texts.size)]
        for text_idx, kind_id, start, end in zip(
            text_indices,
            kind_ids[first_tokens],
            starts - text_starts,
            ends - text_starts,
        ):
            spans_by_text[text_idx].append(
                Span(self.kinds[kind_id], int(start), int(end))
            )
        return spans_by_text


def detect_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``spans`` column with the PII in each row's full ``text``, sorted by start. Null and empty texts have none.

    Every pattern match is kept and flagged ``by_pattern``. Tagger spans are added only if they overlap no such match.
    """

    def find_spans(texts: TextBatch) -> pa.Array:
        candidate_mask = texts.marked(
            between(texts.data, ord("0"), ord("9")) | (texts.data == ord("@"))
        )
        pattern_spans = (
            find_pattern_spans(text) if is_candidate else []
            for text, is_candidate in zip(texts.strings(), candidate_mask)
        )
        merged = (
            sorted(_merge_spans(*pair), key=lambda span: span[1])
            for pair in zip(pattern_spans, tagger.tag(texts))
        )
        return pa.array(list(merged), pa.list_(ARROW_SPAN_TYPE))

    return unpack_rows(
        pack_rows(
            documents, spans=apply_text_kernel(find_spans, SPANS_TYPE, F.col("text"))
        ),
        spans=F.col("spans"),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, such as ``[EMAIL]``. Overlapping spans are merged and use the first's kind."""

    def redact(raw_text: str, text_spans: list[dict]) -> Iterator[str]:
        cursor = 0
        for span in text_spans:
            if span["start"] >= cursor:
                yield f"{raw_text[cursor : span['start']]}[{span['kind'].upper()}]"
            cursor = max(cursor, span["end"])
        yield raw_text[cursor:]

    @F.arrow_udf("string")
    def redact_all(texts: pa.Array, spans_by_text: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans_by_text.to_pylist())
        return pa.array(
            [
                "".join(redact(raw_text, text_spans)) if text_spans else raw_text
                for raw_text, text_spans in pairs
            ],
            pa.string(),
        )

    return redact_all(text, spans)


def _merge_spans(
    pattern_spans: Sequence[Span], tagger_spans: Sequence[Span]
) -> Iterator[tuple]:
    yield from ((*span, True) for span in pattern_spans)
    starts = [span.start for span in pattern_spans]
    max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
    yield from (
        (*span, False)
        for span in tagger_spans
        if max_ends[bisect_left(starts, span.end)] <= span.start
    )
