"""A fixed-size cache for memoising an expensive function of 64-bit keys."""

from collections.abc import Callable
from functools import cache

import numpy as np

_SLOT_MULTIPLIER = 0xD6E8FEB86659FD93


class DirectMappedCache:
    """A cache in which each slot stores the computed columns followed by their key.

    A collision evicts the previous key. Evicted keys are recomputed, so size affects only speed.
    """

    def __init__(self, num_columns: int, slot_bits: int):
        self._table = np.zeros((2**slot_bits, num_columns + 1), np.uint64)
        # To avoid false hits, empty slots hold a key that hashes elsewhere. Key 0 hashes to slot 0.
        self._table[0, -1] = 1
        self._whole_row = np.dtype((np.void, self._table.strides[0]))

    def rows_for(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], list[np.ndarray]]
    ) -> np.ndarray:
        slots = hash_to_slots(keys, 0, len(self._table))
        rows = self._table.take(slots, axis=0, mode="clip")
        miss_indices = np.flatnonzero(rows[:, -1] != keys)
        keys = keys.take(miss_indices)
        # Write each row as a single value so that colliding keys cannot mix their columns.
        computed_rows = np.stack([*compute(keys), keys], axis=1).view(self._whole_row)
        rows.view(self._whole_row).put(miss_indices, computed_rows)
        self._table.view(self._whole_row).put(slots.take(miss_indices), computed_rows)
        return rows


def hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Map keys to ``[0, size)`` with multiply-shift hashing. ``size`` must be a power of two."""
    hashes = keys * _hash_multiplier(level)
    hashes >>= 65 - size.bit_length()
    return hashes.view(np.int64)


@cache
def _hash_multiplier(level: int) -> np.uint64:
    return np.uint64(pow(_SLOT_MULTIPLIER, level + 1, 2**64))
