"""Count and filter duplicate 64-bit keys with small hash tables to minimise sorting.

NumPy's sort is several times slower on CPUs without certain SIMD instructions, and a large hash
table is bound by memory latency. A cache-sized table therefore handles the frequent keys, and the
rest fall back to a sort. Table size affects performance but not correctness.
"""

import numpy as np

from tippool.llm.memo import hash_to_slots

_HASH_SLOT_BITS = 18
_MAX_FILTER_BITS = 22
_KEYS_PER_BATCH = 2**14
# Stop assigning slots after this many keys per slot have been added. Frequent keys appear early.
_EARLY_KEYS = 4


class Tally:
    """Counts occurrences of each key. ``unsorted`` is the number of table misses left to sort."""

    def __init__(self, slot_bits: int = _HASH_SLOT_BITS):
        # Zero marks an empty slot, except in slot 0, which is reserved for the key zero.
        self._keys = np.zeros(2**slot_bits, np.uint64)
        self._visits = np.zeros(2**slot_bits, np.int64)
        self._others = [np.empty(0, np.uint64)]
        self._added = self.unsorted = 0

    def add(self, keys: np.ndarray) -> None:
        slots = hash_to_slots(keys, 0, len(self._keys))
        if self._added < _EARLY_KEYS * len(self._keys):
            (free,) = (
                (self._keys.take(slots, mode="wrap") == 0) & (slots > 0)
            ).nonzero()
            self._keys[slots.take(free)] = keys.take(free)
        np.add.at(self._visits, slots, 1)
        (misses,) = (self._keys.take(slots, mode="wrap") != keys).nonzero()
        self._others.append(keys.take(misses, mode="wrap"))
        self._added += len(keys)
        self.unsorted += len(misses)

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys in ascending order, and their counts."""
        self._others = [np.concatenate(self._others)]
        self._others[0].sort()
        run_starts = find_run_starts(self._others[0])
        overflow_keys = self._others[0][run_starts]
        overflow_counts = np.diff(run_starts, append=self.unsorted)
        counts = self._visits.copy()
        np.subtract.at(
            counts, hash_to_slots(overflow_keys, 0, len(counts)), overflow_counts
        )
        occupied = np.flatnonzero(counts)
        occupied = occupied[np.argsort(self._keys[occupied])]
        insert_at = np.searchsorted(overflow_keys, self._keys[occupied])
        return np.insert(overflow_keys, insert_at, self._keys[occupied]), np.insert(
            overflow_counts, insert_at, counts[occupied]
        )


class RecentKeyFilter:
    """Drops most duplicates from a stream of keys, always keeping each key's first occurrence."""

    def __init__(self, slot_bits: int = _HASH_SLOT_BITS):
        self._keys = np.zeros(2**slot_bits, np.uint64)
        # An empty slot must hold a key that hashes to a different slot, and zero hashes to slot 0.
        self._keys[0] = 1

    def fresh(self, keys: np.ndarray) -> np.ndarray:
        """Return the keys not seen recently.

        Duplicates within a lookup batch are not detected, so batches are kept small.
        """
        batches = np.array_split(keys, len(keys) // _KEYS_PER_BATCH + 1)
        return np.concatenate([*map(self._unmet, batches)])

    def _unmet(self, keys: np.ndarray) -> np.ndarray:
        slots = hash_to_slots(keys, 0, len(self._keys))
        (misses,) = (self._keys.take(slots, mode="wrap") != keys).nonzero()
        keys = keys.take(misses, mode="wrap")
        self._keys[slots.take(misses, mode="wrap")] = keys
        return keys


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all duplicated hashes, possibly with false positives."""
    slot_bits = min(len(hashes).bit_length() + 3, _MAX_FILTER_BITS)
    slots = (hashes >> 64 - slot_bits).view(np.int64)
    indices = np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
    table = np.empty(2**slot_bits, indices.dtype)
    table[slots] = indices
    stored_indices = table.take(slots, mode="wrap")
    has_collision = stored_indices != indices
    has_collision[stored_indices.compress(has_collision).astype(np.intp)] = True
    return np.flatnonzero(has_collision)
