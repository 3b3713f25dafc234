"""Vectorised tokenisation and word-shape feature extraction for batches of text.

A token is an alphanumeric run or a single symbol. Its shape encodes its character classes, its length and the
separator before it. A small set of keywords also serve as context cues that personal data (PII) may follow.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motorlake.llm.batches import Spans, TextBatch, ascii_lower, between

# Keywords that often appear near PII, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof dear herr frau monsieur madame mme señor señora sra",
    "name": "name named signed author patient nom nombre",
    "street": "street road avenue lane drive boulevard straße strasse rue calle",
    "phone": "phone tel telephone mobile fax call telefon téléphone teléfono",
    "birth": "born birth birthday dob geboren naissance nacimiento",
    "account": "ssn passport iban account konto compte cuenta",
    "secret": "password passwd pwd token secret key apikey passwort contraseña",
}
# Minimum byte length of each length class.
LENGTH_CLASSES = (1, 2, 3, 4, 5, 6, 9, 13, 20)
SMALL = 1
CAPITAL = 2
DIGIT = 4
NOT_ASCII = 8
LEADING_CAPITAL = 16
GLUED, SPACED, LINE_START = range(3)

N_FORMS = 2 * LEADING_CAPITAL + 128
N_SHAPES = 3 * N_FORMS * len(LENGTH_CLASSES)
N_CUES = 2 * len(CUES) + 1
# Maps each token property to its cardinality and the relative token offsets at which it is extracted.
FEATURE_TEMPLATES = {
    "shape": (N_SHAPES, (-2, -1, 0, 1, 2)),
    "cue": (N_CUES, (-2, -1, 0, 1, 2)),
    "cued_form": (N_CUES * N_FORMS, (-1, 0, 1)),
}
N_FEATURES = sum(
    (cardinality + 1) * len(offsets)
    for cardinality, offsets in FEATURE_TEMPLATES.values()
)
CONTEXT_RADIUS = 2
# A cue affects the ``cued_form`` of up to this many subsequent tokens on the same line.
CUE_LOOKBACK = 5


class Tokens(NamedTuple):
    """A tokenised batch: token spans, the token count of each non-blank line, and features by template."""

    spans: Spans
    line_lengths: np.ndarray
    features: list[np.ndarray]

    @classmethod
    def of(cls, texts: TextBatch) -> Self:
        """Tokenise a batch, treating non-ASCII bytes as letters."""
        data = texts.data
        byte_classes = _build_byte_class_table()[data]
        is_alnum = byte_classes != 0
        is_symbol = texts.in_words() & ~is_alnum
        starts = np.flatnonzero(is_symbol | (is_alnum & ~np.roll(is_alnum, 1)))
        spans = texts.spans(
            starts, np.flatnonzero(is_symbol | (is_alnum & ~np.roll(is_alnum, -1))) + 1
        )
        line_ends = np.unique(
            np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        )
        line_lengths = np.diff(line_ends[line_ends > 0], prepend=0)

        byte_classes[starts[byte_classes[starts] == CAPITAL]] = LEADING_CAPITAL
        form = np.where(
            is_symbol[starts],
            2 * LEADING_CAPITAL + data[starts],
            np.bitwise_or.reduceat(byte_classes, starts),
        )
        length_to_class = (
            np.searchsorted(LENGTH_CLASSES, np.arange(LENGTH_CLASSES[-1] + 1), "right")
            - 1
        )
        separator = np.where(starts == np.roll(spans.ends, 1), GLUED, SPACED)
        separator[np.cumsum(line_lengths) - line_lengths] = LINE_START
        shape = (separator * N_FORMS + form) * len(
            LENGTH_CLASSES
        ) + length_to_class.take(spans.ends - starts, mode="clip")
        cue = _lookup_cue_classes(ascii_lower(texts).cut(spans))
        # Capitalised cues get a separate class: "Miss" is a title but "miss" is not.
        cue += len(CUES) * (
            (cue > 0) & (form & ~np.uint8(NOT_ASCII) == LEADING_CAPITAL | SMALL)
        )
        properties = {
            "shape": shape,
            "cue": cue,
            "cued_form": _find_preceding_cues(cue, separator) * N_FORMS + form,
        }
        return cls(spans, line_lengths, _extract_features(properties, line_lengths))


def _build_byte_class_table() -> np.ndarray:
    byte_values = np.arange(256, dtype=np.uint8)
    ranges = {SMALL: b"az", CAPITAL: b"AZ", DIGIT: b"09", NOT_ASCII: b"\x80\xff"}
    return sum(
        byte_class * between(byte_values, *bounds)
        for byte_class, bounds in ranges.items()
    ).astype(np.uint8)


def _lookup_cue_classes(words: pa.Array) -> np.ndarray:
    """Return each word's cue class ID, or 0 if it is not a cue."""
    class_by_word = {
        word.encode(): class_id
        for class_id, keywords in enumerate(CUES.values(), 1)
        for word in keywords.split()
    }
    indices = (
        pc.index_in(words, pa.array(class_by_word, pa.large_binary()))
        .fill_null(-1)
        .to_numpy()
    )
    return np.array([*class_by_word.values(), 0])[indices]


def _find_preceding_cues(cue: np.ndarray, separator: np.ndarray) -> np.ndarray:
    """Return each token's nearest preceding cue class within ``CUE_LOOKBACK`` tokens on the same line, or 0."""
    preceding_cues = np.zeros_like(cue)
    cue_positions = np.flatnonzero(cue)
    continues_line = np.append(separator != LINE_START, False)
    for distance in range(1, CUE_LOOKBACK + 1):
        cue_positions = cue_positions[continues_line[cue_positions + distance]]
        cue_positions = cue_positions[preceding_cues[cue_positions + distance] == 0]
        preceding_cues[cue_positions + distance] = cue[cue_positions]
    return preceding_cues


def _extract_features(
    properties: dict[str, np.ndarray], line_lengths: np.ndarray
) -> list[np.ndarray]:
    """Return feature indices per template and offset. Lines are padded so that out-of-line offsets read a sentinel."""
    positions = np.arange(line_lengths.sum()) + CONTEXT_RADIUS * np.repeat(
        np.arange(len(line_lengths)), line_lengths
    )
    features, base_index = [], 0
    for name, (cardinality, offsets) in FEATURE_TEMPLATES.items():
        padded = np.full(
            len(positions) + CONTEXT_RADIUS * (len(line_lengths) + 1),
            cardinality,
            np.int32,
        )
        padded[CONTEXT_RADIUS:][positions] = properties[name]
        for offset in offsets:
            features.append(
                padded[CONTEXT_RADIUS + offset :].take(positions) + np.int32(base_index)
            )
            base_index += cardinality + 1
    return features
