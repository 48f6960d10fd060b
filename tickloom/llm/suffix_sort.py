"""Blockwise suffix sorting using a difference cover.

A difference cover modulo ``v`` is a small set of residues such that, for any two positions, some
shift below ``v`` maps both to residues in the set. The suffixes at those residues, the *sample*,
are ranked first. Two suffixes with a common prefix of hundreds of bytes can then be compared using
``v`` bytes at each end and two sample ranks, so no suffix is copied or scanned in full (Kärkkäinen,
"Fast BWT in small space by blockwise suffix sorting", 2007).
"""

from collections.abc import Callable
from math import isqrt

import numpy as np

from tickloom.llm.arrays import sliding_byte_view, is_run_start

MIN_DEPTH = 8

_MAX_PERIOD = 64


def difference_cover(period: int) -> np.ndarray:
    """Return a boolean mask selecting a difference cover of about ``1.5 * sqrt(period)`` residues."""
    step, residues = isqrt(period), np.arange(period)
    return (residues < step) | (
        (residues % step == 0) & (residues < period // 2 + step)
    )


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, ordered by bucket and first ``depth`` bytes.

    Tied suffixes share the lowest of their ranks. Buckets are numbered from 0, and at least
    ``depth`` bytes must follow every start offset.
    """
    bucket_bits = int(buckets.max(initial=1)).bit_length()
    prefixes = sliding_byte_view(data, ">u8")[starts].astype(np.uint64) >> bucket_bits
    ranks = _rank_keys(buckets.astype(np.uint64) << (64 - bucket_bits) | prefixes)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    compare = _build_comparator(data, starts[tied], depth)

    # Quicksort all tied groups at once. Each group's pivot is its last member in a random order.
    np.random.default_rng(0).shuffle(tied)
    pivots = np.empty(len(starts), np.int64)
    while len(tied):
        pivots[ranks[tied]] = np.arange(len(tied))
        pivot = pivots[ranks[tied]]
        side = compare(starts[tied], starts[tied[pivot]]) + 1
        sizes = np.bincount(3 * pivot + side, minlength=3 * len(tied)).reshape(-1, 3)
        ranks[tied] += (side > 0) * sizes[pivot, 0] + (side > 1) * sizes[pivot, 1]
        tied = tied[(side != 1) & (sizes[pivot, side] > 1)]
    return ranks


def _build_comparator(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Rank the sample suffixes near ``starts`` and return a three-way suffix comparator."""
    period = min(_MAX_PERIOD, depth // 2)
    in_cover = difference_cover(period)
    residues = np.arange(period)
    shifted_in_cover = in_cover[(residues[:, None] + residues) % period]
    shifts = (shifted_in_cover[:, None] & shifted_in_cover).argmax(axis=2)

    last_start = np.full(len(data), -period)
    last_start[starts] = starts
    candidates = np.flatnonzero(
        np.arange(len(data)) - np.maximum.accumulate(last_start) < period
    )
    sample = candidates[in_cover[candidates % period]]
    sample_ranks = np.zeros(len(data), np.int32)
    sample_ranks[sample] = _rank_keys(
        sliding_byte_view(data, f"S{depth - period}")[sample]
    )
    windows = sliding_byte_view(data, f"S{period}")

    def compare(left_starts: np.ndarray, right_starts: np.ndarray) -> np.ndarray:
        signs = np.zeros(len(left_starts), np.int64)
        tied = np.flatnonzero(left_starts != right_starts)
        # A sample rank covers bytes that start in the first period and extend into the last.
        for keys, shift in (
            (windows, 0),
            (sample_ranks, None),
            (windows, depth - period),
        ):
            left = left_starts[tied]
            right = right_starts[tied]
            if shift is None:
                shift = shifts[left % period, right % period]
            left = keys[left + shift]
            right = keys[right + shift]
            differs = left != right
            signs[tied[differs]] = np.where(left[differs] < right[differs], -1, 1)
            tied = tied[~differs]
        return signs

    return compare


def _rank_keys(keys: np.ndarray) -> np.ndarray:
    """Return each key's rank, defined as the number of strictly smaller keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.maximum.accumulate(
        np.arange(len(keys)) * is_run_start(keys[order])
    )
    return ranks
