"""Represent a batch of texts as one byte buffer, with words stored as offsets into it."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import ranges_to_mask, sizes_to_offsets, find_runs

SPANS_TYPE = "array<struct<start: long, end: long>>"


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching ``pattern`` to 1 and others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and its byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group ``values`` into ``n_rows`` lists by ``parent_indices``, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data[offsets[i]:offsets[i + 1]]`` holds text ``i`` and a trailing newline. Its word indices
    run from ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends`` are per-word byte offsets.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split texts into maximal runs of ``word_bytes``. Null texts have no words."""
        text_bytes, offsets = flatten_bytes(texts)
        data = np.insert(text_bytes, offsets[1:], ord("\n")).tobytes()
        offsets = offsets + np.arange(len(offsets))
        in_word = np.frombuffer(b"\0" + data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def values(self, lower: bool = False) -> pa.Array:
        """Return the words as byte strings, optionally ASCII-lowercased."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = binary_array(
            self.data.lower() if lower else self.data, boundaries
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def numbered(self, vocabulary: pa.Array, lower: bool = False) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is out of vocabulary."""
        return pc.index_in(self.values(lower), vocabulary).fill_null(-1).to_numpy()

    def single_spaced(self) -> "Words":
        """Normalize to one space after each word, so that equal phrases have identical bytes."""
        boundaries = np.column_stack([self.starts, self.ends + 1]).ravel()
        data = np.frombuffer(self.data, np.uint8)[self._between(boundaries)]
        boundaries = sizes_to_offsets(self.ends - self.starts + 1)
        data[boundaries[1:] - 1] = ord(" ")
        return Words(
            data.tobytes(),
            boundaries[self.bounds],
            boundaries[:-1],
            boundaries[1:] - 1,
            self.bounds,
        )

    def flags(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the words in ``spans``, given as word ranges relative to each text."""
        span_counts = pc.list_value_length(spans).fill_null(0).to_numpy()
        first_word = np.repeat(self.bounds[:-1], span_counts)
        starts, ends = (
            first_word + field.to_numpy() for field in spans.flatten().flatten()
        )
        return ranges_to_mask(starts, ends, len(self))

    def cut(self, mask: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Remove each run of words selected by ``mask``, from its first byte to its last.

        Returns, per text, the number of words removed, the removed spans as word positions, and the
        cleaned text. The cleaned text is null if unchanged, to avoid serializing it back to Spark.
        """
        starts, ends = find_runs(mask, self.bounds)
        text_indices = self.text_of(starts)
        first_word = self.bounds[text_indices]
        spans = pa.StructArray.from_arrays(
            [starts - first_word, ends - first_word], ["start", "end"]
        )
        spans = list_array(spans, text_indices, len(self.counts))
        byte_ranges = np.column_stack([self.starts[starts], self.ends[ends - 1]])
        span_offsets = spans.offsets.to_numpy()
        cleaned = [None] * len(spans)
        for i in np.unique(text_indices):
            removed = (
                byte_ranges[span_offsets[i] : span_offsets[i + 1]].ravel().tolist()
            )
            retained = [self.offsets[i], *removed, self.offsets[i + 1] - 1]
            cleaned[i] = b"".join(
                self.data[a:b] for a, b in zip(retained[::2], retained[1::2])
            )
        return (
            np.diff(sizes_to_offsets(mask)[self.bounds]),
            spans,
            pa.array(cleaned, pa.string()),
        )

    def _between(self, boundaries: np.ndarray) -> np.ndarray:
        sizes = np.diff(boundaries, prepend=0, append=len(self.data))
        return np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
