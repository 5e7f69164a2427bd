"""A vectorised cuckoo filter (Fan et al., 2014) that operates on arrays of 64-bit hashes."""

from math import ceil, log2

import numpy as np

from pingloom.llm.words import mix64

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500
# Maximum load factor of a newly built filter. Later inserts can raise it to about 0.95.
INITIAL_LOAD_FACTOR = 0.8

_EMPTY_SLOT = 0


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The filter has lost an entry and must be rebuilt."""


class CuckooFilter:
    """An approximate membership filter with deletion, no false negatives and about one false positive in 8,000."""

    def __init__(self, content: bytes):
        self._buckets = np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from the given hashes, doubling its capacity until they all fit."""
        num_buckets = 1 << ceil(
            log2(max(len(hashes) / SLOTS_PER_BUCKET / INITIAL_LOAD_FACTOR, 8))
        )
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
            try:
                cuckoo_filter.insert(hashes)
            except FilterFullError:
                num_buckets *= 2
            else:
                return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask indicating which hashes may be in the filter."""
        fingerprints, bucket_ids = self._locate(hashes)
        slots = np.hstack(
            [
                self._buckets[bucket_ids],
                self._buckets[self._other_home(bucket_ids, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes. If both candidate buckets are full, evict an existing entry to its alternate bucket."""
        self._buckets = self._buckets.copy()
        fingerprints, bucket_ids = self._locate(hashes)
        rng = np.random.default_rng(0)
        for attempt in range(MAX_EVICTIONS):
            pending = self._replace(
                bucket_ids, np.full_like(fingerprints, _EMPTY_SLOT), fingerprints
            )
            fingerprints = fingerprints[pending]
            bucket_ids = bucket_ids[pending]
            if not len(bucket_ids):
                return
            if attempt:
                full_ids, first_idx = np.unique(bucket_ids, return_index=True)
                slots = rng.integers(SLOTS_PER_BUCKET, size=len(full_ids))
                fingerprints[first_idx], self._buckets[full_ids, slots] = (
                    self._buckets[full_ids, slots],
                    fingerprints[first_idx],
                )
            bucket_ids = self._other_home(bucket_ids, fingerprints)
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes, each of which must have been inserted."""
        self._buckets = self._buckets.copy()
        fingerprints, bucket_ids = self._locate(hashes)
        for _ in range(2):
            not_found = self._replace(
                bucket_ids, fingerprints, np.full_like(fingerprints, _EMPTY_SLOT)
            )
            fingerprints = fingerprints[not_found]
            bucket_ids = self._other_home(bucket_ids[not_found], fingerprints)

    def _replace(
        self, bucket_ids: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace one ``old`` value with ``new`` in each given bucket. Return a mask of entries with no match."""
        failed = np.ones(len(bucket_ids), bool)
        pending = np.arange(len(bucket_ids))
        while len(pending):
            matches = self._buckets[bucket_ids[pending]] == old[pending, None]
            has_match = matches.any(axis=1)
            pending = pending[has_match]
            slots = matches[has_match].argmax(axis=1)
            unique_ids, first_idx = np.unique(bucket_ids[pending], return_index=True)
            self._buckets[unique_ids, slots[first_idx]] = new[pending[first_idx]]
            failed[pending[first_idx]] = False
            pending = np.delete(pending, first_idx)
        return failed

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix64(hashes.view(np.uint64))
        fingerprints = np.maximum(mixed >> np.uint64(48), 1).astype(np.uint16)
        return fingerprints, mixed.view(np.int64) & (len(self._buckets) - 1)

    def _other_home(
        self, bucket_ids: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return bucket_ids ^ (
            (mix64(fingerprints.astype(np.uint64)).view(np.int64) | 1)
            & (len(self._buckets) - 1)
        )
