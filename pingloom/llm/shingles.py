"""Word shingling for batches of texts: MinHash LSH half keys to find candidates, and exact Jaccard verification."""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from pingloom.llm.words import (
    TokenizedTexts,
    deduplicate_pairs,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    build_suffix_array,
    hash_windows,
)

# A shingle is rare if it occurs in at most this fraction of the texts being compared.
_RARE_SHARE = 0.1


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    Each text gets several half keys of ``half_hashes`` MinHash values each. Every pair of half keys forms
    the key of one LSH table, so m half keys act as m(m-1)/2 bands. The number of half keys is chosen so that
    the false negative rate for a pair exactly at the threshold is at most ``miss_rate``.
    """

    percent: int = 80
    shingle_words: int = 5
    half_hashes: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100 or not self.miss_rate > 0:
            raise ValueError(
                "The similarity must be from 1 to 100 percent, and the miss rate positive"
            )

    @property
    def halves(self) -> int:
        """The number of half keys per text. A pair is missed if fewer than two of them match."""
        match_prob = (self.percent / 100) ** self.half_hashes
        return next(
            m
            for m in count(2)
            if (1 - match_prob) ** (m - 1) * (1 + (m - 1) * match_prob)
            <= self.miss_rate
        )

    def hashed_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted, distinct 64-bit hashes of each text's shingles."""
        words = split_words(pc.ascii_lower(texts))
        tokens, starts, counts = self._padded(words, words.hashes())
        hashes = mix64(hash_windows(tokens, self.shingle_words)[starts])
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.diff(hashes, prepend=hashes[:1]) != 0
        is_first[offsets[:-1][counts > 0]] = True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_first)[offsets].astype(np.int32),
            hashes[is_first].view(np.int64),
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the size, 128-bit digest and half keys of each text's shingle set."""
        sets = self.hashed_sets(texts)
        hashes = sets.values.to_numpy()
        offsets = sets.offsets.to_numpy()
        sizes = np.diff(offsets).astype(np.int64)
        digests = list(map(xxh3_128_digest, np.split(hashes, offsets[1:-1])))

        n_keys = self.halves
        non_empty = np.flatnonzero(sizes)
        multipliers = (
            mix64(np.arange(1, n_keys * self.half_hashes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        hashes32 = hashes.astype(np.uint32) | 1
        keys = np.tile(
            np.arange(n_keys, dtype=np.uint64) << np.uint64(32), (len(texts), 1)
        )
        for row in multipliers.reshape(self.half_hashes, n_keys):
            minhashes = [
                np.minimum.reduceat(hashes32 * multiplier, offsets[non_empty])
                for multiplier in row
            ]
            keys[non_empty] = mix64(keys[non_empty] + np.column_stack(minhashes))
        half_keys = pa.FixedSizeListArray.from_arrays(
            keys.view(np.int64).ravel(), n_keys
        ).cast(pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [sizes, digests, half_keys], ["n_shingles", "digest", "halves"]
        )

    def link(
        self, texts: pa.Array, half_keys: np.ndarray, labels: np.ndarray, n_probes: int
    ) -> np.ndarray:
        """Compare the first ``n_probes`` texts with all later ones, merging matches under their minimum label.

        Shingle sets are compared exactly, on words rather than hashes. A pair is skipped if its labels are
        already equal, it shares no LSH key, or its overlap upper bound is below the threshold.
        """
        words = split_words(pc.ascii_lower(texts))
        tokens, starts, counts = self._padded(words, words.codes + 1)
        _, ranks = build_suffix_array(tokens, self.shingle_words)
        sets = _ShingleSets(counts, ranks[starts])
        labels = labels.copy()
        sizes = sets.sizes

        eligible = np.flatnonzero(
            (100 * sets.shared >= self.percent * sizes) & (sizes > 0)
        )
        for i, probe in enumerate(eligible[eligible < n_probes]):
            candidates = eligible[i + 1 :]
            candidates = candidates[labels[candidates] != labels[probe]]
            if not len(candidates):
                continue
            candidates = candidates[
                self._suffices(sets.overlap_bounds(probe), sizes + sizes[probe])[
                    candidates
                ]
            ]
            candidates = candidates[
                np.count_nonzero(half_keys[candidates] == half_keys[probe], axis=1) >= 2
            ]
            if len(candidates):
                matches = candidates[
                    self._suffices(
                        sets.overlaps(probe, candidates),
                        sizes[candidates] + sizes[probe],
                    )
                ]
                labels_to_merge = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _suffices(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlap.astype(np.int64) >= self.percent * (size_sums - overlap)

    def _padded(
        self, words: TokenizedTexts, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token values zero-padded after each text, shingle start offsets, and shingle counts per text.

        A non-empty text shorter than the shingle size therefore produces a single zero-padded shingle.
        """
        lengths = words.counts
        offsets = lengths_to_offsets(lengths + self.shingle_words - 1)
        tokens = np.zeros(offsets[-1], values.dtype)
        tokens[concat_ranges(offsets[:-1], lengths)] = values
        counts = np.maximum(lengths - self.shingle_words + 1, np.sign(lengths))
        return tokens, concat_ranges(offsets[:-1], counts), counts


class _ShingleSets:
    """Sets of shingle ids, with an inverted index of the rare shingles."""

    def __init__(self, counts: np.ndarray, shingles: np.ndarray):
        n_sets = len(counts)
        set_ids, self._members = deduplicate_pairs(
            np.repeat(np.arange(n_sets, dtype=np.int32), counts), shingles
        )
        doc_freqs = np.bincount(self._members)
        self.sizes = np.bincount(set_ids, minlength=n_sets)
        self.shared = np.bincount(
            set_ids[(doc_freqs > 1)[self._members]], minlength=n_sets
        )
        self._offsets = lengths_to_offsets(self.sizes)
        self._marks = np.zeros(len(doc_freqs), np.int32)

        self._listed = np.where(
            (doc_freqs > 1) & (doc_freqs <= _RARE_SHARE * n_sets), doc_freqs, 0
        )
        is_indexed = (self._listed > 0)[self._members]
        self._postings = deduplicate_pairs(
            self._members[is_indexed], set_ids[is_indexed]
        )[1]
        self._first_posting = lengths_to_offsets(self._listed)
        self._common = self.shared - np.bincount(self._postings, minlength=n_sets)

    def overlap_bounds(self, probe: int) -> np.ndarray:
        """Return an upper bound on the probe's overlap with each set, assuming frequent shingles overlap maximally."""
        shingles = self._of(probe)
        set_ids = self._postings[
            concat_ranges(self._first_posting[shingles], self._listed[shingles])
        ]
        return np.bincount(set_ids, minlength=len(self.sizes)) + np.minimum(
            self._common, self._common[probe]
        )

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the probe's exact intersection size with each candidate set. Candidate sets must be non-empty."""
        self._marks[self._of(probe)] = 1
        in_probe = self._marks[
            self._members[
                concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        self._marks[self._of(probe)] = 0
        return np.add.reduceat(
            in_probe, lengths_to_offsets(self.sizes[candidates])[:-1]
        )

    def _of(self, probe: int) -> np.ndarray:
        return self._members[self._offsets[probe] : self._offsets[probe + 1]]
