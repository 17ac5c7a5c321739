"""Vectorised cuckoo filter that operates on arrays of hashes.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014). Each key is stored as a 16-bit fingerprint
in one of two buckets. Either bucket can be derived from the other and the fingerprint, so fingerprints can be
relocated and deleted without their keys. There are no false negatives; the false positive rate is about 1 in 10,000.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from porchlight.llm.arrays import mix

_SLOTS = 4
_MAX_MOVES = 500


@dataclass(frozen=True)
class CuckooFilter:
    """Cuckoo filter with a power-of-two number of fixed-size buckets. A zero fingerprint marks a free slot."""

    buckets: np.ndarray

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct 64-bit hashes, with capacity for at least twice as many."""
        n_buckets = 1 << (len(hashes) // 2 + 4).bit_length()
        while not (
            cuckoo_filter := cls(np.zeros((n_buckets, _SLOTS), np.uint16))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, content: bytes) -> CuckooFilter:
        return cls(np.frombuffer(content, "<u2").reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.astype("<u2").tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, bucket_ids = self._locate(hashes)
        slots = np.hstack(
            [
                self.buckets[bucket_ids],
                self.buckets[self._other_home(bucket_ids, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert keys. Return False if the filter overflowed and lost a fingerprint, so it must be rebuilt."""
        fingerprints, bucket_ids = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_MOVES):
            if len(fingerprints) == 0:
                return True
            # Insert one fingerprint per bucket, evicting a random entry if the bucket is full.
            targets, first_idx = np.unique(bucket_ids, return_index=True)
            is_free = self.buckets[targets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS, size=len(targets)),
            )
            self.buckets[targets, slots], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self.buckets[targets, slots],
            )
            fingerprints, bucket_ids = (
                fingerprints[fingerprints != 0],
                bucket_ids[fingerprints != 0],
            )
            bucket_ids = self._other_home(bucket_ids, fingerprints)
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted keys. Each removes one copy of its fingerprint, preserving colliding keys."""
        fingerprints, bucket_ids = self._locate(hashes)
        for _ in range(2):
            for slot in range(_SLOTS):
                matches = np.flatnonzero(self.buckets[bucket_ids, slot] == fingerprints)
                targets, first_idx = np.unique(bucket_ids[matches], return_index=True)
                self.buckets[targets, slot] = 0
                fingerprints = np.delete(fingerprints, matches[first_idx])
                bucket_ids = np.delete(bucket_ids, matches[first_idx])
            bucket_ids = self._other_home(bucket_ids, fingerprints)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(hashes >> 48, 1).astype(np.uint16), hashes & np.uint64(
            len(self.buckets) - 1
        )

    def _other_home(
        self, bucket_ids: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return bucket_ids ^ (
            mix(fingerprints.astype(np.uint64)) & np.uint64(len(self.buckets) - 1)
        )
