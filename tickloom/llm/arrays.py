"""NumPy and Arrow helpers for vectorised, memory-bounded processing within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants, used as odd multipliers: its increment and its two finaliser constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def chunk_slices(sizes: np.ndarray | pa.Array, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``, excluding each last item."""
    return run_slices(sizes_to_offsets(np.asarray(sizes))[:-1] // limit)


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``0 <= j < counts[i]`` as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(counts)[group_ids]
