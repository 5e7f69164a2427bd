"""Executor-side helpers for substring deduplication: sample suffixes, then build and query each group's subtrees.

Out of every ``stride`` consecutive suffixes, the one with the smallest prefix hash is sampled (Schleimer et al.,
"Winnowing", 2003). The selection depends only on the words in one window, so every copy of a window selects the same
suffix. Each suffix is stored with its *lead*: the words between the start of the window and the start of the suffix.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pingloom.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    hash_windows,
)

# ``[begin, end)`` covers the windows that selected the suffix at ``start``. ``prefix`` hashes the suffix's first
# words. ``before`` hashes its left context, the window starting just before ``begin``, and is null if there is none.
SAMPLED_SUFFIXES_SCHEMA = (
    "array<struct<begin int, start int, end int, prefix bigint, before bigint>>"
)

_POSITION_MASK = np.uint64(2**32 - 1)
_NO_DOC_ID = np.iinfo(np.int64).max


def compute_stride(min_words: int) -> int:
    """Return the largest power of two that leaves at least a third of the window for the prefix."""
    return 1 << max((2 * min_words // 3).bit_length() - 1, 0)


def choose_suffixes(min_words: int, texts: pa.Array) -> pa.Array:
    """Sample the suffixes of each text by winnowing over windows of ``min_words`` words."""
    stride = compute_stride(min_words)
    words = split_words(texts)
    prefix_length = min_words - stride + 1
    prefix_hashes = mix64(hash_windows(words.hashes(), prefix_length))
    rolling_min = prefix_hashes & ~_POSITION_MASK | np.arange(
        len(prefix_hashes), dtype=np.uint64
    )
    for level in range(stride.bit_length() - 1):
        rolling_min = np.minimum(
            rolling_min[: -(1 << level)], rolling_min[1 << level :]
        )

    windows = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    selected = (rolling_min[windows] & _POSITION_MASK).astype(np.int64)
    is_first = np.diff(selected, prepend=-1) != 0
    is_last = np.diff(selected, append=-1) != 0
    begins = windows[is_first]
    starts = selected[is_first]
    ends = windows[is_last] + min_words
    context_hashes = (starts - begins).astype(np.uint64)
    for shift in (*range(0, stride - 1, prefix_length), stride - 1):
        context_hashes = mix64(context_hashes + prefix_hashes[begins - 1 + shift])

    list_offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(list_offsets))
    positions = [
        pa.array(position - text_starts, pa.int32())
        for position in (begins, starts, ends)
    ]
    hashes = [
        pa.array(prefix_hashes[starts].view(np.int64)),
        pa.array(context_hashes.view(np.int64), mask=begins == text_starts),
    ]
    suffixes = pa.StructArray.from_arrays(
        [*positions, *hashes], ["begin", "start", "end", "prefix", "before"]
    )
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), suffixes)


class SuffixTree(NamedTuple):
    """Array-backed suffix tree. Leaf ``i`` is suffix ``i``; the root (its own parent) and internal nodes follow."""

    parent: np.ndarray
    # String depth of each node, in words.
    depth: np.ndarray
    # Minimum document id among the leaves of each node's subtree.
    first_doc: np.ndarray

    def climb(self, can_ascend: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor (including itself) where ``can_ascend`` is false, or the root."""
        ancestors = np.where(can_ascend, self.parent, np.arange(len(self.parent)))
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors


class Repeats(NamedTuple):
    """Indices of suffixes inside a repeat, with the repeat's extent in words left and right of each suffix start."""

    suffixes: np.ndarray
    left: np.ndarray
    right: np.ndarray


def build_suffix_tree(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc_ids: np.ndarray
) -> SuffixTree:
    """Build the tree of the suffixes ``codes[start:end]``, inserting them in sorted order along the rightmost path."""
    sort_keys = [
        codes[start:end].tobytes() for start, end in zip(starts.tolist(), ends.tolist())
    ]
    order = sorted(range(len(sort_keys)), key=sort_keys.__getitem__)
    lcp_array = _compute_lcp_array(codes, starts[order], ends[order]).tolist()

    root = len(order)
    parent = [root] * (root + 1)
    depth = [*(ends - starts).tolist(), 0]
    first_doc = [*doc_ids.tolist(), _NO_DOC_ID]
    path = [root]

    def attach(child: int) -> None:
        parent[child] = path[-1]
        first_doc[path[-1]] = min(first_doc[path[-1]], first_doc[child])

    for node, lcp in zip(order, [*lcp_array, 0]):
        while depth[path[-1]] > lcp:
            attach(node)
            node = path.pop()
        if depth[path[-1]] < lcp:
            path.append(len(parent))
            parent.append(root)
            depth.append(lcp)
            first_doc.append(_NO_DOC_ID)
        attach(node)
    return SuffixTree(
        *(np.array(column, np.int64) for column in (parent, depth, first_doc))
    )


def find_maximal_repeats(
    excerpts: TokenizedTexts,
    lead_lengths: np.ndarray,
    doc_ids: np.ndarray,
    min_words: int,
) -> Repeats:
    """Find repeats of at least ``min_words`` words that suffixes share with suffixes from earlier documents.

    Each excerpt is a lead followed by its suffix. A repeat extends right to the deepest node containing an earlier
    document, and left as far as the leads of a node's leaves match. Each matching lead word lowers the required
    depth by one.
    """
    starts = excerpts.offsets[:-1] + lead_lengths
    leaves = np.arange(len(lead_lengths))
    tree = build_suffix_tree(excerpts.codes, starts, excerpts.offsets[1:], doc_ids)
    parent_depth = tree.depth[tree.parent]
    match_lengths = parent_depth[
        tree.climb(tree.first_doc[tree.parent] == tree.first_doc)[leaves]
    ]
    left = np.zeros_like(match_lengths)
    right = np.where(match_lengths >= min_words, match_lengths, 0)

    nodes = tree.climb(parent_depth >= min_words)[leaves]
    lead_ids = np.zeros_like(leaves)
    for lead_length in range(lead_lengths.max(initial=0) + 1):
        group_ids = _factorize_pairs(nodes, lead_ids)
        min_doc_ids = np.full(len(leaves), _NO_DOC_ID)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[leaves])
        duplicates = leaves[min_doc_ids[group_ids] < doc_ids[leaves]]
        left[duplicates], right[duplicates] = lead_length, np.maximum(
            right[duplicates], min_words - lead_length
        )

        can_extend = lead_lengths[leaves] > lead_length
        leaves = leaves[can_extend]
        nodes = nodes[can_extend]
        nodes = np.where(
            parent_depth[nodes] >= min_words - lead_length - 1,
            tree.parent[nodes],
            nodes,
        )
        lead_ids = _factorize_pairs(
            lead_ids[can_extend], excerpts.codes[starts[leaves] - lead_length - 1]
        )
    matched = np.flatnonzero(right)
    return Repeats(matched, left[matched], right[matched])


def _compute_lcp_array(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each pair of adjacent suffixes."""
    lengths = np.minimum((ends - starts)[:-1], (ends - starts)[1:])
    is_mismatch = (
        codes[concat_ranges(starts[:-1], lengths)]
        != codes[concat_ranges(starts[1:], lengths)]
    )
    mismatches = np.flatnonzero(np.append(is_mismatch, True))
    pair_offsets = lengths_to_offsets(lengths)[:-1]
    return np.minimum(
        mismatches[np.searchsorted(mismatches, pair_offsets)] - pair_offsets, lengths
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense, zero-based id to each distinct ``(first, second)`` pair."""
    return np.unique(first << 32 | second, return_inverse=True)[1]
