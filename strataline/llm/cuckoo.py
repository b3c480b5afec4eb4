"""A cuckoo filter (Fan et al., 2014): a compact probabilistic set of 64-bit hashes that supports deletion."""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np

BUCKET_SLOTS = 4
MAX_EVICTIONS = 500
# Maximum load factor of a new filter, leaving headroom for inserts. Inserts only start to fail at about 95%.
INITIAL_LOAD_FACTOR = 0.8


def _alternate_bucket(bucket, fingerprint, n_buckets: int):
    """Return a fingerprint's other candidate bucket. Accepts scalars or arrays.

    The mapping is symmetric, so a fingerprint can be relocated without its original hash.
    """
    return bucket ^ ((fingerprint * 0x5BD1E995 >> 8) & (n_buckets - 1))


@dataclass(frozen=True)
class CuckooFilter:
    """A cuckoo filter with a power-of-two number of buckets, each holding four 16-bit fingerprints (0 means empty).

    It has no false negatives and a false positive rate of about 1 in 10,000.
    """

    slots: np.ndarray

    @classmethod
    def of(cls, hashes: list[int]) -> CuckooFilter:
        n_buckets = (
            1 << int(len(hashes) / (BUCKET_SLOTS * INITIAL_LOAD_FACTOR)).bit_length()
        )
        while True:
            cuckoo_filter = cls(np.zeros((n_buckets, BUCKET_SLOTS), "<u2"))
            if all(map(cuckoo_filter.insert, hashes)):
                return cuckoo_filter
            n_buckets *= 2

    @classmethod
    def from_bytes(cls, buffer: bytes | bytearray) -> CuckooFilter:
        """Return a zero-copy view of serialized slots. The filter is mutable if `buffer` is a `bytearray`."""
        return cls(np.frombuffer(buffer, "<u2").reshape(-1, BUCKET_SLOTS))

    def _places(self, hashes):
        """Return the fingerprint and both candidate buckets for a hash or an array of hashes."""
        fingerprints = (hashes >> 32) % 0xFFFF + 1
        buckets = hashes & (len(self.slots) - 1)
        return (
            fingerprints,
            buckets,
            _alternate_bucket(buckets, fingerprints, len(self.slots)),
        )

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self.slots[bucket].tolist()
        if old in fingerprints:
            self.slots[bucket, fingerprints.index(old)] = new
        return old in fingerprints

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, primary, alternate = self._places(hashes)
        return (
            (self.slots[primary] == fingerprints[:, None])
            | (self.slots[alternate] == fingerprints[:, None])
        ).any(axis=1)

    def insert(self, value: int) -> bool:
        """Insert a hash, returning False if the filter is too full.

        A failed insert loses a fingerprint, so the filter must then be rebuilt from the exact set of members.
        """
        fingerprint, primary, bucket = self._places(value)
        if self._replace(primary, 0, fingerprint) or self._replace(
            bucket, 0, fingerprint
        ):
            return True
        rng = random.Random(value)
        for _ in range(MAX_EVICTIONS):
            slot = rng.randrange(BUCKET_SLOTS)
            fingerprint, self.slots[bucket, slot] = (
                int(self.slots[bucket, slot]),
                fingerprint,
            )
            bucket = _alternate_bucket(bucket, fingerprint, len(self.slots))
            if self._replace(bucket, 0, fingerprint):
                return True
        return False

    def delete(self, value: int) -> bool:
        """Delete a member.

        Callers must verify membership exactly, because deleting a non-member can remove a member's fingerprint.
        """
        fingerprint, primary, alternate = self._places(value)
        return self._replace(primary, fingerprint, 0) or self._replace(
            alternate, fingerprint, 0
        )
