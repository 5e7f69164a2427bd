"""Bloom filter cascade for exact membership tests over a known universe of keys, using a few bits per listed key.

The first level stores the listed keys. The second stores the first level's false positives from the
universe, the third stores the second level's false positives from the listed keys, and so on until a level
has none. A key is listed if it passes an odd number of levels. See Larisch et al., "CRLite" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or, count
from xxhash import xxh3_128_digest

from pingloom.llm.frames import checkpoint_with_metrics
from pingloom.llm.words import mix64
from pingloom.llm.workers import distribute_package
from pingloom.scratch import release

# Cap the size because the cascade is broadcast. This fits about 100 million listed keys.
MAX_CASCADE_BYTES = 512 << 20


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter with ``size`` 64-bit words and ``probes`` hash functions, salted per level."""

    number: int
    probes: int
    size: int
    words: np.ndarray | None = None

    def bits_of(self, digests: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bit mask of each digest for one hash function."""
        salted = (
            mix64(digests[:, 0] + np.uint64(self.number << 8 | probe)) + digests[:, 1]
        )
        positions = mix64(salted) % np.uint64(64 * self.size)
        return (positions >> np.uint64(6)).view(np.int64), np.uint64(1) << (
            positions & np.uint64(63)
        )

    def accepted(self, digests: np.ndarray) -> np.ndarray:
        """Return the indices of the digests that pass this filter."""
        candidates = np.arange(len(digests))
        for probe in range(self.probes):
            word_indices, bit_masks = self.bits_of(digests[candidates], probe)
            candidates = candidates[self.words[word_indices] & bit_masks != 0]
        return candidates


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for its listed keys and universe, and approximate for any other key."""

    levels: tuple[BloomLevel, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask indicating which keys are listed."""
        digests = _hash_keys(keys)
        candidates = np.arange(len(keys))
        is_listed = np.zeros(len(keys), bool)
        for level in self.levels:
            candidates = candidates[level.accepted(digests[candidates])]
            is_listed[candidates] = level.number % 2 == 0
        return is_listed


def build_cascade(listed_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
    """Build a cascade that separates the ``key`` values in ``listed_df`` from all others in ``universe_df``.

    Nulls are ignored. The universe may contain duplicates. It is scanned twice, and only the keys that pass
    the first level are shuffled.
    """
    distribute_package(listed_df.sparkSession)
    included_df, included_count = _checkpoint_keys(
        listed_df.select("key").dropna().distinct()
    )
    excluded_df = universe_df.select("key").dropna()
    # Using this false positive rate for the first level and 0.5 for the rest minimises the cascade's size.
    fp_rate = included_count / (
        2**0.5 * max(excluded_df.agg(approx_count_distinct("key")).first()[0], 1)
    )
    levels: list[BloomLevel] = []
    while included_count:
        probes = 1 if levels else max(round(-log2(fp_rate)), 1)
        level = BloomLevel(
            len(levels),
            probes,
            max(ceil(included_count * probes / log(2) / 64), 128 if levels else 1),
        )
        if 8 * sum(lvl.size for lvl in [*levels, level]) > MAX_CASCADE_BYTES:
            raise ValueError(
                "The list is too long for one cascade; divide it and filter by each part"
            )
        levels.append(_populate_level(level, included_df))
        accepted_df = _filter_by_level(levels[-1], excluded_df).distinct()
        fp_df, fp_count = _checkpoint_keys(
            accepted_df if level.number else accepted_df.subtract(included_df)
        )
        release(excluded_df)
        included_df, included_count, excluded_df = fp_df, fp_count, included_df
    release(included_df, excluded_df)
    return BloomCascade(tuple(levels))


def _checkpoint_keys(keys_df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = checkpoint_with_metrics(keys_df, keys=count("*"))
    return checkpointed_df, metrics["keys"]


def _populate_level(level: BloomLevel, keys_df: DataFrame) -> BloomLevel:
    """Compute the level's bits on the executors, collecting only the aggregated words to the driver."""

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = _hash_keys(batch["key"])
            for probe in range(level.probes):
                word_indices, bit_masks = level.bits_of(digests, probe)
                yield pa.record_batch(
                    {"word": word_indices, "bits": bit_masks.view(np.int64)}
                )

    merged = (
        keys_df.mapInArrow(compute_bit_masks, "word bigint, bits bigint")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(level.size, np.int64)
    words[merged[0].to_numpy()] = merged[1].to_numpy()
    return BloomLevel(level.number, level.probes, level.size, words.view(np.uint64))


def _filter_by_level(level: BloomLevel, keys_df: DataFrame) -> DataFrame:
    level_bc = keys_df.sparkSession.sparkContext.broadcast(level)
    return keys_df.mapInArrow(
        lambda batches: (
            batch.take(level_bc.value.accepted(_hash_keys(batch["key"])))
            for batch in batches
        ),
        "key string",
    )


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Return each key's 128-bit hash as two 64-bit words."""
    encoded = keys.cast(pa.large_binary()).dictionary_encode()
    distinct_digests = b"".join(
        map(xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(distinct_digests, "<u8").reshape(-1, 2)[
        encoded.indices.to_numpy()
    ]
