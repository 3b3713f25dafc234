"""Exact full-text statistics used to assess document quality."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from motorlake.llm.batches import (
    Spans,
    TextBatch,
    between,
    factorize,
    apply_text_kernel,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a window of REPEAT_WINDOW words that occurs more than once",
    "n_lines": "lines with a word",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_marks": "ASCII characters in words that are neither letters nor digits",
}


def text_statistics(text: Column) -> Column:
    """Return a struct column of the statistics in ``COUNTS``. All are 0 for null or empty text."""
    return apply_text_kernel(
        count_texts, ", ".join(f"{name} long" for name in COUNTS), text
    )


def count_texts(texts: TextBatch) -> pa.StructArray:
    """Compute the statistics in ``COUNTS`` for each text in a batch."""
    data, in_words = texts.data, texts.in_words()
    words = texts.runs(in_words)
    lines = _non_blank_lines(texts, words)
    line_codes, _ = factorize(texts.cut(lines))
    distinct_line_text_ids = (
        np.unique(line_codes * texts.size + lines.owners) % texts.size
    )
    is_upper = between(data, ord("A"), ord("Z"))
    is_digit = between(data, ord("0"), ord("9"))
    is_letter = is_upper | between(data, ord("a"), ord("z")) | (data >= 0x80)
    counts = {
        "n_words": texts.tally(words.owners),
        "word_chars": texts.marked(in_words & ~between(data, 0x80, 0xBF)),
        "n_symbols": texts.marked(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": texts.tally(lines.owners) - texts.tally(distinct_line_text_ids),
        "n_repeat_words": texts.tally(words.owners[_in_repeated_window(texts, words)]),
        "n_lines": texts.tally(lines.owners),
        "n_capitals": texts.marked(is_upper),
        "n_digits": texts.marked(is_digit),
        "n_marks": texts.marked(in_words & ~is_letter & ~is_digit),
    }
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], list(COUNTS))


def _non_blank_lines(texts: TextBatch, words: Spans) -> Spans:
    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    return Spans(*(field[has_words] for field in lines))


def _in_repeated_window(texts: TextBatch, words: Spans) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram repeated within the same text.

    N-gram IDs start from the text index and are factorized one word at a time, so they cannot collide.
    """
    word_codes, vocabulary = factorize(texts.cut(words))
    last_offset = REPEAT_WINDOW - 1
    ngram_starts = np.flatnonzero(
        words.owners[:-last_offset] == words.owners[last_offset:]
    )
    ngram_ids = words.owners[ngram_starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = factorize(
            ngram_ids * len(vocabulary) + word_codes[ngram_starts + offset]
        )
    repeated_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(word_codes), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return in_repeated_ngram
