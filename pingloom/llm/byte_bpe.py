"""Linear-time byte-level BPE encoding, and the matching decoder.

A token sequence is the result of rank-ordered BPE merging if and only if every adjacent pair is
compatible, meaning that merging the pair's bytes reproduces the pair. So instead of merging the input, the
encoder takes the longest Aho-Corasick match at each position and backtracks to shorter tokens when one is
incompatible with its predecessor. Bytes are represented as Latin-1 characters because the automaton takes strings.

Null text is treated as empty and produces no tokens. Each row is encoded independently and without truncation,
so duplicate rows and null ids pass through. Input columns with the same name as an output column are overwritten.
Empty input produces no rows.
"""

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from pingloom import files
from pingloom.llm.words import lengths_to_offsets
from pingloom.llm.workers import distribute_package, make_text_udf

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation into separately encoded pieces: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum number of entries in each per-worker cache, such as those for pieces and token pairs.
MEMO_ENTRIES = 400_000
# Longer pieces rarely recur and are not cached, which also bounds the cache's size in bytes.
MAX_CACHED_PIECE_LENGTH = 48

_NONE = -1
_SLICE_BYTES = 1 << 20


class _BoundedCache(dict):
    """Caches a function's results. When full, it evicts the newest half, as early keys tend to be the common ones."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if isinstance(key, str) and len(key) > MAX_CACHED_PIECE_LENGTH:
            return self.function(key)
        if len(self) >= MEMO_ENTRIES:
            for _ in range(MEMO_ENTRIES // 2):
                self.popitem()
        value = self[key] = self.function(key)
        return value


class Vocabulary:
    """A BPE vocabulary in which each token's rank is also its id. All 256 single bytes must be tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = regex.compile(pattern)
        self.ids = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self.spellings: list[str | None] = [None] * (max(ranks.values()) + 1)
        for token, token_id in self.ids.items():
            self.spellings[token_id] = token

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split_text = self.pattern.findall
        get_packed_ids = self._packed_ids.__getitem__
        packed = [
            b"".join(map(get_packed_ids, split_text(text, concurrent=False)))
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains an invalid id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        offsets = lengths_to_offsets(
            pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ).astype(np.int32)
        token_bytes = self._token_bytes.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null()), b""
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids and the bytes they decode to."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _encode_piece(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        if latin1_piece in self.ids:
            return array("i", [self.ids[latin1_piece]]).tobytes()
        longest_matches = [_NONE] * (len(latin1_piece) + 1)
        for match_end, (token_id, end_offset) in self._automaton.iter(latin1_piece):
            longest_matches[match_end - end_offset] = token_id

        # Only one compatible sequence leads to each position, so no position is reached twice.
        id_to_token = self.spellings
        longest_prefix = self._shorter
        compatible = self._compatible
        token_ids = [_NONE]
        position = 0
        end = len(latin1_piece)
        token_id = longest_matches[0]
        while position < end:
            if token_id == _NONE:
                rejected_id = token_ids.pop()
                position -= len(id_to_token[rejected_id])
                token_id = longest_prefix[rejected_id]
            elif compatible[token_ids[-1], token_id]:
                token_ids.append(token_id)
                position += len(id_to_token[token_id])
                token_id = longest_matches[position]
            else:
                token_id = longest_prefix[token_id]
        return array("i", token_ids[1:]).tobytes()

    def _survive_merging(self, pair: tuple[int, int]) -> bool:
        """Return whether merging the pair's bytes, lowest rank first, reproduces the same tokens."""
        expected = [self.spellings[token_id] for token_id in pair if token_id != _NONE]
        parts = list("".join(expected))
        get_rank = self.ids.get
        no_merge_rank = len(self.spellings)
        ranks = [
            get_rank(left + right, no_merge_rank)
            for left, right in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            idx = ranks.index(min_rank)
            parts[idx] += parts.pop(idx + 1)
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank(parts[idx - 1] + parts[idx], no_merge_rank)
            if idx < len(ranks):
                ranks[idx] = get_rank(parts[idx] + parts[idx + 1], no_merge_rank)
        return parts == expected

    def _longest_proper_prefix(self, token_id: int) -> int:
        token = self.spellings[token_id]
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self.ids[prefix] for prefix in prefixes if prefix in self.ids), _NONE
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, token_id in self.ids.items():
            automaton.add_word(token, (token_id, len(token) - 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array(
            [token and token.encode("latin-1") for token in self.spellings], pa.binary()
        )

    @cached_property
    def _packed_ids(self) -> _BoundedCache:
        return _BoundedCache(self._encode_piece)

    @cached_property
    def _compatible(self) -> _BoundedCache:
        return _BoundedCache(self._survive_merging)

    @cached_property
    def _shorter(self) -> _BoundedCache:
        return _BoundedCache(self._longest_proper_prefix)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }


def read_vocabulary(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read base64 tokens and their ranks from a local path or URI, defaulting to the file in ``$TOKENIZER_DIR``."""
    path = str(path or files.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
    file_system, hadoop_path = files.resolve_hadoop_path(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    )
    with closing(file_system.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    entries = (line.rsplit(b" ", 1) for line in content.splitlines() if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. Special token strings are treated as ordinary text."""
    encode_udf = make_text_udf(
        docs_df.sparkSession, Vocabulary.encode, vocabulary, "array<int>", _SLICE_BYTES
    )
    return docs_df.withColumn("token_ids", encode_udf("text"))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is null for a null list or an unknown id."""
    distribute_package(rows.sparkSession)
    vocabulary_bc = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary_bc.value.decode, batches)

    return rows.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply the equivalent of :func:`encode` and then :func:`decode` in a single Python UDF call."""
    return_type = "struct<token_ids: array<int>, decoded: binary>"
    result = make_text_udf(
        docs_df.sparkSession,
        Vocabulary.round_trip,
        vocabulary,
        return_type,
        _SLICE_BYTES,
    )("text")
    return docs_df.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )
