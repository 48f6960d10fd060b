"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Each hash maps to one of 256 buckets. A bucket stores its minimum hash as a compact floating-point
number: the leading zero count and the mantissa bits after the leading one. A register takes 16 bits
instead of MinHash's 64. Different hashes occasionally produce the same register value, so the
Jaccard similarity estimate subtracts the expected number of collisions.

To support LSH banding of short texts, each empty bucket copies the register of a non-empty one,
using a probe order common to all sketches (Shrivastava, "Optimal Densification", 2017).
"""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import is_run_start, mix64

BUCKETS = 256
REGISTER_DTYPE = np.dtype("<u2")

_BUCKET_BITS = 8
_MAX_LEADING_ZEROS = 30
# Register layout: this flag, five bits for the leading zero count plus one, ten mantissa bits.
_DENSIFIED_FLAG = 1 << 15
_MANTISSA_FIELD_BITS = 10
# Estimates up to this many standard errors below the threshold are still verified.
_MARGIN = 5
_CORRECTION_STEPS = 3
_FRACTION_GRID = np.linspace(0, 1, 17)
# Column b is the probe order used to densify bucket b.
_DONOR_BUCKETS = (
    mix64(np.arange(BUCKETS**2, dtype=np.uint64))
    .reshape(BUCKETS, -1)
    .argsort(0)
    .astype("u1")
)


@dataclass(frozen=True)
class HyperMinHash:
    mantissa_bits: int = _MANTISSA_FIELD_BITS

    def __post_init__(self) -> None:
        if not 0 <= self.mantissa_bits <= _MANTISSA_FIELD_BITS:
            raise ValueError(
                f"a register holds 0 to {_MANTISSA_FIELD_BITS} mantissa bits"
            )

    def sketch(
        self, n_sets: int, set_ids: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Build one row of registers per set from its ascending hashes; empty sets get zeros."""
        flat_indices = set_ids * BUCKETS + (hashes >> (64 - _BUCKET_BITS)).view(
            np.int64
        )
        is_bucket_min = is_run_start(flat_indices)
        fraction = (hashes[is_bucket_min] << _BUCKET_BITS >> 11) / 2.0**53
        mantissa, exponent = np.frexp(
            np.maximum(fraction, 0.5 ** (_MAX_LEADING_ZEROS + 1))
        )
        bits = ((2 * mantissa - 1) * 2**self.mantissa_bits).astype(np.int32)
        registers = np.zeros(n_sets * BUCKETS, REGISTER_DTYPE)
        registers[flat_indices[is_bucket_min]] = (
            1 - exponent
        ) << _MANTISSA_FIELD_BITS | bits
        return _densify(registers.reshape(n_sets, BUCKETS))

    def similarity(
        self,
        matches: np.ndarray,
        n_filled: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Estimate the collision-corrected Jaccard similarity.

        Takes the counts from :func:`count_register_matches` and the sizes of both sets.
        """
        # Minimum hashes are log-uniform, so a set that is a fraction x of the union matches the
        # union's register with probability sum(log2(1 + x / m)) over mantissas m, rather than x.
        mantissas = np.arange(2**self.mantissa_bits, 2 ** (self.mantissa_bits + 1))
        excess_prob = (
            np.log2(1 + _FRACTION_GRID[:, None] / mantissas).sum(axis=1)
            - _FRACTION_GRID
        )
        estimate = matches / n_filled
        for _ in range(_CORRECTION_STEPS):
            union_size = (left_size + right_size) / (1 + estimate)
            collidable_buckets = (
                BUCKETS * np.expm1(-union_size / BUCKETS / np.sqrt(2)) ** 2
            )
            collision_prob = sum(
                np.interp(size / union_size, _FRACTION_GRID, excess_prob)
                for size in (left_size, right_size)
            )
            estimate = np.clip(
                (matches - collidable_buckets * collision_prob) / n_filled, 0, 1
            )
        return estimate

    def may_reach(
        self,
        threshold: float,
        registers: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the (left, right) pairs that may meet the threshold, to be verified."""
        matches, n_filled = count_register_matches(registers[left], registers[right])
        # Apply two exact bounds first: the symmetric difference is at least the number of
        # mismatched buckets, and at least the difference between the set sizes.
        left_sizes = sizes[left, None]
        right_sizes = sizes[right]
        min_difference = np.maximum(
            n_filled - matches, np.abs(left_sizes - right_sizes)
        )
        is_candidate = (
            min_difference * (1 + threshold)
            <= (left_sizes + right_sizes) * (1 - threshold) + 1e-6
        )
        rows, columns = pairs = np.nonzero(is_candidate)
        n_filled = n_filled[pairs]
        estimate = self.similarity(
            matches[pairs], n_filled, sizes[left[rows]], sizes[right[columns]]
        )
        std_error = np.sqrt(threshold * (1 - threshold) / n_filled)
        is_candidate[pairs] = estimate >= threshold - _MARGIN * std_error
        return is_candidate


def count_register_matches(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the matching registers and the buckets filled in either sketch, for each pair."""
    left_empty = left >= _DENSIFIED_FLAG
    right_empty = right >= _DENSIFIED_FLAG
    matches = np.array(
        [(row == right).sum(axis=1) for row in np.where(left_empty, 0, left)]
    )
    both_empty = left_empty.astype(np.float32) @ right_empty.astype(np.float32).T
    return matches, BUCKETS - both_empty.astype(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for donors in _DONOR_BUCKETS:
        if not len(rows):
            break
        donor_registers = registers[rows, donors[buckets]]
        dense[rows, buckets] = donor_registers | _DENSIFIED_FLAG
        rows = rows[donor_registers == 0]
        buckets = buckets[donor_registers == 0]
    return dense
