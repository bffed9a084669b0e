"""NumPy helpers for ragged arrays: many short sequences stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all columns are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = run_offsets(*columns)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On integers this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def group_into_lists(
    segment_ids: np.ndarray, values: pa.Array, n_segments: int
) -> pa.ListArray:
    """Group values into one list per segment. ``segment_ids`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_ids, np.arange(n_segments + 1)).astype(np.int32), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
