"""Vectorized word tokenization for a batch of texts, with n-gram hashing and span removal."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from isopleth.llm.arrays import (
    lengths_to_offsets,
    group_into_lists,
    offsets_to_segment_ids,
    run_offsets,
    splitmix64,
)
from isopleth.llm.tasks import make_struct_array

WHITE_SPACE = b" \t\n\v\f\r"
# Spans are zero-based word indices within a document, with an exclusive end.
WORD_SPANS_TYPE = "array<struct<start: int, end: int>>"

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Words:
    """A tokenized batch of texts. A word is a maximal run of bytes that are not ASCII ``separators``.

    Words are indexed across the whole batch: word i is ``data[starts[i]:ends[i]]``, and text t contains the words
    from ``bounds[t]`` up to, but not including, ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self._text_bounds = bytes_and_offsets(texts)
        translation_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(translation_table), bool)
        is_boundary = np.zeros(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self._text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_segments = np.flatnonzero(in_word[boundaries[:-1]])
        self.values = _binary_array(self.data, boundaries).take(word_segments)
        self.starts = boundaries[word_segments]
        self.ends = boundaries[word_segments + 1]
        self.bounds = np.searchsorted(self.starts, self._text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]

    @cached_property
    def _prefix_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(len(self), _HASH_BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(
            np.full(len(self), _INVERSE_HASH_BASE, np.uint64)
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that does not cross a text boundary."""
        return np.flatnonzero(
            np.arange(length, len(self) + length)
            <= np.repeat(self.bounds[1:], self.counts)
        )

    def run_hashes(
        self, word_starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each n-gram, which depends only on its words and their order."""
        prefix_sums, inverse_powers = self._prefix_hashes
        return splitmix64(
            (prefix_sums[word_starts + lengths] - prefix_sums[word_starts])
            * inverse_powers[word_starts]
        )

    def excerpts(self, word_starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the original text of each n-gram."""
        data = self.data.tobytes()
        byte_ranges = zip(
            self.starts[word_starts].tolist(),
            self.ends[word_starts + lengths - 1].tolist(),
        )
        return pa.array([data[start:end] for start, end in byte_ranges], pa.string())

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall in any of the given word ranges, which may overlap."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def ranges_of(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text span lists, which may be null, to batch-level start and end word indices."""
        word_offsets = np.repeat(
            self.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        flat_spans = spans.flatten()
        return (
            word_offsets + flat_spans.field("start").to_numpy(),
            word_offsets + flat_spans.field("end").to_numpy(),
        )

    def spans_of(self, mask: np.ndarray) -> pa.ListArray:
        """Return the maximal spans of words selected by ``mask``, as one list per text."""
        starts, ends = self._marked_runs(mask)
        text_ids = self.owners[starts]
        offsets = self.bounds[text_ids]
        spans = make_struct_array(
            start=(starts - offsets).astype(np.int32),
            end=(ends - offsets).astype(np.int32),
        )
        return group_into_lists(text_ids, spans, len(self.counts))

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(mask)[self.bounds])

    def texts_without(self, mask: np.ndarray) -> pa.Array:
        """Remove every span of words selected by ``mask``, preserving the surrounding text and separators."""
        word_starts, word_ends = self._marked_runs(mask)
        starts = self.starts[word_starts]
        ends = self.ends[word_ends - 1]
        segment_lengths = np.diff(
            np.concatenate(
                [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
            )
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self._text_bounds)
        ]
        return _binary_array(
            self.data[keep_mask], self._text_bounds - removed_before
        ).cast(pa.string())

    def _marked_runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = run_offsets(mask, self.owners)
        run_mask = mask[offsets[:-1]]
        return offsets[:-1][run_mask], offsets[1:][run_mask]
