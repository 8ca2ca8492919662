"""A keyed permutation of the integers below a given size, computed independently for each index.

A Feistel network permutes all integers of an even bit width. Cycle walking re-encrypts an out-of-range
result until it is in range (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
It is suitable for shuffling, but is not cryptographically secure.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

_ROUNDS = 8


class FeistelPermutation:
    """A permutation of the integers from 0 to `size` - 1, determined by `key`."""

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._half_mask = np.uint64(2**self._half_bits - 1)
        self._round_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._encipher)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._decipher)

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in self._round_keys:
            left, right = right, left ^ self._scramble(right, key)
        return left << self._half_bits | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in self._round_keys[::-1]:
            left, right = right ^ self._scramble(left, key), left
        return left << self._half_bits | right

    def _scramble(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        """Apply the round function, which is the SplitMix64 finaliser."""
        mixed = half + key
        mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
        return (mixed ^ mixed >> 31) & self._half_mask
