"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger 2009)."""

from __future__ import annotations

import numpy as np

from plumewatch.llm.arrays import GOLDEN_RATIO_64, distinct, mix64


class PerfectHash:
    """Maps n distinct 64-bit keys to slots 0 to n - 1 without collisions. Unknown keys map to an arbitrary slot.

    A bucket with multiple keys stores a seed that hashes them to unique slots. A single-key bucket stores the slot
    directly, encoded as a negative number.
    """

    def __init__(self, keys: np.ndarray) -> None:
        if not 0 < len(keys) == len(distinct(keys)):
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        self.size = len(keys)
        self.seeds = np.zeros(self.size, np.int32)
        buckets = self._buckets(keys)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_occupied = np.zeros(self.size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            pending = pending[np.argsort(buckets[pending])].reshape(-1, bucket_size)
            while len(pending):
                self.seeds[buckets[pending[:, 0]]] += 1
                slots = self.slots(keys[pending])
                slot_counts = (
                    np.bincount(slots.reshape(-1), minlength=self.size) + is_occupied
                )
                is_collision_free = (slot_counts[slots] == 1).all(axis=1)
                is_occupied[slots[is_collision_free]] = True
                pending = pending[~is_collision_free]
        self.seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        seeds = self.seeds[self._buckets(keys)]
        return np.where(
            seeds < 0,
            ~seeds,
            self._buckets(mix64(keys + seeds.astype(np.uint64) * GOLDEN_RATIO_64)),
        )

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(self.size)).astype(np.int64)
