"""Trailing means and deviations of one site's values, worked out on whole columns at once."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np

# Values are summed as integers of this many decimals, so that a mean on a rounding tie is seen as one.
DECIMALS = 9
# Up to here a value times 10**9 is an exact double, and hundreds of them add up in 64 bits.
LARGEST_PLAIN = 9e6
# From here on a window's mean is that of the doubles.
LARGEST_EXACT = 1e19


def _as_integers(values: np.ndarray) -> np.ndarray:
    """Finite values below ``LARGEST_EXACT`` as whole numbers of 10**-9, others as 0."""
    size = np.abs(values)
    if not (size >= LARGEST_PLAIN).any():
        return np.rint(values * 10**DECIMALS).astype(np.int64)
    exact = [
        int(Decimal(repr(v)).scaleb(DECIMALS).to_integral_value(ROUND_HALF_UP)) if abs(v) < LARGEST_EXACT else 0
        for v in values.ravel().tolist()
    ]
    return np.array(exact, dtype=object).reshape(values.shape)


def trailing_stats(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of each row's last ``n`` values, rounded half to even at 4 decimals.

    ``values`` has one line per metric, in time order, with NaN for a missing value.
    Missing values don't count; a result that has too few values is NaN.
    """
    length = values.shape[1]
    present = ~np.isnan(values)
    known = np.where(present, values, 0.0)

    def earlier(a: np.ndarray) -> list[np.ndarray]:
        padded = np.concatenate([np.zeros((len(a), n - 1), a.dtype), a], axis=1)
        return [padded[:, k : k + length] for k in range(n)]

    def window_sum(a: np.ndarray) -> np.ndarray:
        running = np.cumsum(a, axis=1)
        running[:, n:] = running[:, n:] - running[:, :-n]
        return running

    count = window_sum(present.astype(np.int64))
    shifted = earlier(known)
    with np.errstate(all="ignore"):
        middle, squares, off = np.zeros((3, *values.shape))
        for value in shifted:
            middle += value
        middle /= np.maximum(count, 1)
        for value, counts in zip(shifted, earlier(present), strict=True):
            np.subtract(value, middle, out=off)
            off *= off
            off *= counts
            squares += off
        deviation = np.where(count > 1, np.rint(np.sqrt(squares / np.maximum(count - 1, 1)) * 1e4) / 1e4, np.nan)

        whole = np.maximum(count, 1) * 10 ** (DECIMALS - 4)
        total = window_sum(_as_integers(known))
        floor = total // whole
        rest = 2 * (total - floor * whole)
        up = (rest > whole) | ((rest == whole) & (floor % 2 == 1))
        mean = ((floor + up) / 10**4).astype(float)
        huge = window_sum((np.abs(known) >= LARGEST_EXACT).astype(np.int64)) > 0
        mean = np.where(count > 0, np.where(huge, middle, mean), np.nan)
    return mean, deviation
