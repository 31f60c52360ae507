"""A vectorized cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher 2014) for arrays of 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from plumewatch.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
_EMPTY = 0


@dataclass
class CuckooFilter:
    """A filter with four 16-bit tags per bucket, no false negatives and a false positive rate of about 1 in 10,000."""

    table: np.ndarray

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct keys, with a load factor of at most 75%."""
        n_buckets = 1 << (len(keys) // 3).bit_length()
        while not (
            cuckoo_filter := cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2"))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, tags = self._homes(keys)
        return (
            self._matches(buckets, tags)
            | self._matches(self._others(buckets, tags), tags)
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert the keys. Return False if the filter is too full; it has then lost a key and must be rebuilt."""
        buckets, tags = self._homes(keys)
        for kick in range(MAX_KICKS):
            if not len(tags):
                break
            targets, first_idx = np.unique(buckets, return_index=True)
            free = self.table[targets] == _EMPTY
            slots = np.where(
                free.any(axis=1),
                free.argmax(axis=1),
                (tags[first_idx] + kick) % SLOTS_PER_BUCKET,
            )
            tags[first_idx], self.table[targets, slots] = (
                self.table[targets, slots],
                tags[first_idx],
            )
            pending = tags != _EMPTY
            buckets = self._others(buckets[pending], tags[pending])
            tags = tags[pending]
        return not len(tags)

    def delete(self, keys: np.ndarray) -> None:
        """Remove previously inserted keys."""
        buckets, tags = self._homes(keys)
        while len(tags):
            buckets = np.where(
                self._matches(buckets, tags).any(axis=1),
                buckets,
                self._others(buckets, tags),
            )
            targets, first_idx = np.unique(buckets, return_index=True)
            matches = self._matches(targets, tags[first_idx])
            if not matches.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            self.table[targets, matches.argmax(axis=1)] = _EMPTY
            buckets = np.delete(buckets, first_idx)
            tags = np.delete(tags, first_idx)

    def _homes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        return self._bucket(keys), ((keys >> 48) % 0xFFFF + 1).astype(np.uint16)

    def _others(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket(mix64(tags.astype(np.uint64)))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _matches(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return self.table[buckets] == tags[:, None]
