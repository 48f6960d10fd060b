"""Pairwise Pearson statistics for rows of two matrices with NaNs, mergeable across columns."""

from typing import NamedTuple, Self

import numpy as np

# A variance this far below the raw sum of squares has lost too much precision to cancellation.
_CANCELLATION_TOLERANCE = 1e-5


class PairMoments(NamedTuple):
    """Count, means and sums of centred products over each row pair's shared non-NaN columns."""

    count: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray

    @classmethod
    def of_nothing(cls, n_left: int, n_right: int) -> Self:
        return cls(*np.zeros((len(cls._fields), n_left, n_right)))

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray) -> Self:
        """Compute pairwise moments using matrix products. NaN marks a missing value."""
        (mask_x, raw_x, x), (mask_y, raw_y, y) = _centre_rows(left), _centre_rows(right)
        count = mask_x @ mask_y.T
        divisor = np.maximum(count, 1)
        sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
        sum_sq_x = (x * x) @ mask_y.T
        sum_sq_y = mask_x @ (y * y).T
        moments = cls(
            count,
            raw_x @ mask_y.T / divisor,
            mask_x @ raw_y.T / divisor,
            sum_sq_x - sum_x**2 / divisor,
            sum_sq_y - sum_y**2 / divisor,
            x @ y.T - sum_x * sum_y / divisor,
        )
        unstable = moments.xx <= _CANCELLATION_TOLERANCE * sum_sq_x
        unstable |= moments.yy <= _CANCELLATION_TOLERANCE * sum_sq_y
        unstable &= count > 1
        for row in np.flatnonzero(unstable.any(axis=1)):
            columns = mask_x[row] > 0
            stable = _compute_stable_moments(
                left[row, columns], right[unstable[row]][:, columns]
            )
            for matrix, values in zip(moments[1:], stable):
                matrix[row, unstable[row]] = values
        return moments

    def merge(self, other: Self) -> Self:
        """Combine the moments of two disjoint column sets (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        fraction = other.count / np.maximum(count, 1)
        delta_x = other.mean_x - self.mean_x
        delta_y = other.mean_y - self.mean_y
        weight = self.count * fraction
        return type(self)(
            count,
            self.mean_x + delta_x * fraction,
            self.mean_y + delta_y * fraction,
            self.xx + other.xx + delta_x * delta_x * weight,
            self.yy + other.yy + delta_y * delta_y * weight,
            self.xy + other.xy + delta_x * delta_y * weight,
        )

    def correlation(self, min_count: int) -> np.ndarray:
        """Return Pearson correlations, with NaN for too few observations or zero variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            correlation = np.clip(self.xy / np.sqrt(self.xx * self.yy), -1, 1)
        return np.where(self.count >= min_count, correlation, np.nan)


def _centre_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-NaN mask, raw values and row-centred values, all zero where missing."""
    mask = (~np.isnan(matrix)).astype(float)
    raw = np.nan_to_num(matrix)
    means = raw.sum(axis=1, keepdims=True) / np.maximum(
        mask.sum(axis=1, keepdims=True), 1
    )
    return mask, raw, (raw - means) * mask


def _compute_stable_moments(
    left_row: np.ndarray, right_rows: np.ndarray
) -> list[np.ndarray]:
    """Compute numerically stable moments for pairs with a (nearly) constant side in the overlap."""
    means, centred = [], []
    for values in (np.where(np.isnan(right_rows), np.nan, left_row), right_rows):
        # Subtract the minimum first so that a constant row becomes exactly zero.
        row_min = np.nanmin(values, axis=1, keepdims=True)
        shifted_mean = np.nanmean(values - row_min, axis=1, keepdims=True)
        means.append((row_min + shifted_mean)[:, 0])
        centred.append(np.nan_to_num(values - row_min - shifted_mean))
    x, y = centred
    return [*means, (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)]
