"""Text batches as NumPy arrays, for operators that run in Python workers."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate bytes per kernel call, to bound worker memory. A longer text is still processed whole.
BATCH_BYTES = 2**20


class Spans(NamedTuple):
    """Sorted, end-exclusive byte ranges in a batch. ``owners`` holds the index of the text containing each range."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class TextBatch(NamedTuple):
    """UTF-8 texts concatenated in ``data``, each terminated by a newline so that no word crosses a text boundary."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build a batch from a string or binary array, treating nulls as empty strings."""
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), newline, empty
        )
        _, offsets, data = terminated.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        return cls(np.frombuffer(data, np.uint8, offsets[-1]), offsets)

    @property
    def size(self) -> int:
        """The number of texts."""
        return len(self.offsets) - 1

    def strings(self) -> Iterator[str]:
        """Decode each text to a string. Invalid UTF-8 bytes become replacement characters."""
        return (
            str(self.data[start : end - 1], "utf-8", "replace")
            for start, end in pairwise(self.offsets)
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Pair each of the sorted byte ranges with the index of the text containing it."""
        return Spans(
            starts,
            ends,
            np.repeat(
                np.arange(self.size), np.diff(np.searchsorted(starts, self.offsets))
            ),
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the spans of consecutive bytes selected by the mask."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        return self.spans(boundaries[0::2], boundaries[1::2])

    def in_words(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ~between(self.data, 0x09, 0x0D)

    def cut(self, spans: Spans) -> pa.Array:
        """Extract the bytes of each span. The spans must not overlap."""
        boundaries = np.zeros(2 * len(spans.starts) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = spans.starts, spans.ends
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).take(np.arange(1, len(boundaries), 2))

    def marked(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by the mask in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def tally(self, text_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text index."""
        return np.bincount(text_indices, minlength=self.size)


def between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a mask of the bytes with values from ``low`` to ``high``, inclusive."""
    return data - np.uint8(low) <= high - low


def ascii_lower(batch: TextBatch) -> TextBatch:
    """Return the batch with ASCII letters lowercased."""
    return batch._replace(
        data=batch.data | between(batch.data, ord("A"), ord("Z")) * np.uint8(0x20)
    )


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values, returning an integer code for each and the distinct values in code order."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive chunks whose total size, excluding the last item, is below ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    chunk_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)]))


def iter_text_batches(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[TextBatch]:
    """Split an array of texts into batches of bounded size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    return (TextBatch.of(texts[chunk]) for chunk in chunk_by_size(sizes, limit))


def apply_text_kernel(
    kernel: Callable[[TextBatch], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply a kernel to a text column as an Arrow UDF. The kernel takes whole texts and returns one value per text."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield from map(kernel, iter_text_batches(array))

    return F.arrow_udf(apply, result_type)(text.cast("string").cast("binary"))
