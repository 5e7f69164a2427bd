"""Text preprocessing for the toxicity models: sentence splitting and removal of common word obfuscations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pingloom.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# Longer words and sentences are scored in chunks of these lengths, with 50% overlap.
MAX_PIECE_LETTERS = 24
MAX_PIECE_WORDS = 12

_MIN_SPACED_LETTERS = 4


class Sentences(NamedTuple):
    """Sentences as ``[start, end)`` ranges into ``words``. ``offsets[i]`` indexes the first sentence of text ``i``."""

    words: TokenizedTexts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the selected sentences as strings of space-separated words."""
        lengths = (self.ends - self.starts)[indices]
        words = self.words.vocabulary.take(
            self.words.codes[concat_ranges(self.starts[indices], lengths)]
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), words),
            pa.scalar(" ", words.type),
        )


def normalise_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase, letters-only words, merging spaced-out letters and chunking long words."""
    return _deobfuscate_words(split_words(texts))[0]


def split_normalised_sentences(texts: pa.Array) -> Sentences:
    """Split normalised words into sentences at text boundaries and after words ending in ``.``, ``!`` or ``?``."""
    raw_words = split_words(texts)
    words, word_offsets = _deobfuscate_words(raw_words)
    is_sentence_end = pc.is_in(
        pc.utf8_slice_codeunits(raw_words.vocabulary, -1),
        pa.array(list(".!?"), raw_words.vocabulary.type),
    )
    boundaries = np.union1d(
        words.offsets,
        word_offsets[1:][
            is_sentence_end.to_numpy(zero_copy_only=False)[raw_words.codes]
        ],
    )

    stride = MAX_PIECE_WORDS // 2
    chunk_counts = np.maximum((np.diff(boundaries) - 1) // stride, 1)
    starts = np.repeat(boundaries[:-1], chunk_counts) + stride * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    ends = np.minimum(starts + MAX_PIECE_WORDS, np.repeat(boundaries[1:], chunk_counts))
    return Sentences(words, starts, ends, np.searchsorted(starts, words.offsets))


def _deobfuscate_words(raw_words: TokenizedTexts) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the normalised words and each raw word's start offset into them."""
    vocab = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pM]+", ""
    )
    codes = raw_words.codes.copy()

    single_letter_positions = np.flatnonzero(
        (pc.utf8_length(vocab).to_numpy() == 1)[codes]
    )
    text_ids = np.searchsorted(raw_words.offsets, single_letter_positions, "right")
    run_starts = np.flatnonzero(
        np.diff(single_letter_positions + text_ids, prepend=-2) != 1
    )
    run_lengths = np.diff(run_starts, append=len(single_letter_positions))
    starts = single_letter_positions[run_starts[run_lengths >= _MIN_SPACED_LETTERS]]
    lengths = run_lengths[run_lengths >= _MIN_SPACED_LETTERS]
    spaced_letters = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), vocab.take(codes[concat_ranges(starts, lengths)])
    )
    codes[starts] = len(vocab) + np.arange(len(starts))
    vocab = pa.concat_arrays(
        [vocab, pc.binary_join(spaced_letters, pa.scalar("", vocab.type))]
    )

    word_lengths = pc.utf8_length(vocab).to_numpy()
    stride = MAX_PIECE_LETTERS // 2
    long_words = np.flatnonzero(word_lengths > MAX_PIECE_LETTERS)
    chunks = [
        [
            word[start : start + MAX_PIECE_LETTERS]
            for start in range(0, len(word) - stride, stride)
        ]
        for word in vocab.take(long_words).to_pylist()
    ]
    chunk_starts = np.arange(len(vocab))
    chunk_counts = np.sign(word_lengths)
    chunk_counts[long_words] = [len(word_chunks) for word_chunks in chunks]
    chunk_starts[long_words] = (
        len(vocab) + lengths_to_offsets(chunk_counts[long_words])[:-1]
    )
    extended_vocab = pa.concat_arrays(
        [vocab, pa.array(chunks, pa.list_(vocab.type)).flatten()]
    )
    is_valid = np.append(
        (word_lengths > 0) & (word_lengths <= MAX_PIECE_LETTERS),
        np.ones(len(extended_vocab) - len(vocab), bool),
    )
    encoded = extended_vocab.filter(is_valid).dictionary_encode()
    new_codes = np.zeros(len(extended_vocab), np.int32)
    new_codes[is_valid] = encoded.indices.to_numpy()
    chunks_per_word = chunk_counts[codes]
    word_offsets = lengths_to_offsets(chunks_per_word)
    return (
        TokenizedTexts(
            encoded.dictionary,
            new_codes[concat_ranges(chunk_starts[codes], chunks_per_word)],
            word_offsets[raw_words.offsets],
        ),
        word_offsets,
    )
