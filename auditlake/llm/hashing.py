"""Hashes of many ranges of one text at once."""

from __future__ import annotations

import numpy as np

_draw = np.random.default_rng(5)
BYTE_VALUES = _draw.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 2**64)


class _Powers:
    """Powers of one odd number and of its inverse modulo 2^64, grown as texts need them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = 1 << n.bit_length()
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]).cumprod(dtype=np.uint64)
                for base in (_STEP, _INVERSE)
            )


_powers = _Powers()


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spreads hashes evenly over all 64 bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(31))


def range_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each ``first`` to each ``end``, from two running sums."""
    _powers.reach(len(data))
    products = BYTE_VALUES[data] * _powers.up[: len(data)]
    sums = np.concatenate([[np.uint64(0)], products.cumsum(dtype=np.uint64)])
    return _mixed((sums[end] - sums[first]) * _powers.down[first])
