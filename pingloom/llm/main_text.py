"""Main text extraction for web pages, based on detecting boilerplate shared by the pages of a host.

Each page is tokenized into a stream of tags and words. A host's streams are concatenated, and a suffix array
finds long substrings that occur on many distinct pages. Blocks covered by these substrings are the host's
boilerplate; unique runs are kept. Markup heuristics also apply, because repetition alone would keep an ad that
changes on every page and drop an article that was published twice:

* Blocks marked up as page chrome (``Zone.FURNITURE``) are dropped, as is anything outside the article, if one is marked.
* Multiple short articles without a headline are treated as teasers if the page also has a unique headline and body.
* Every unique run in the content zone is kept. Of multiple articles, the first with substantial unique text is chosen.
* Between unique runs, and in the container with most of them, text is dropped only if it occurs on nearly every
  page, or if it is repeated and its class or id suggests page chrome.
* A page with little unique text is treated as a duplicate and keeps its least repeated text.

Page frequencies are computed per host and per *section*: the host's pages that share a layout fingerprint.
Either count can mark a substring as repeated, so boilerplate specific to a small section of a large host is also
removed. A page left with less than one window of unique words is a duplicate, and only host-level counts apply to it.

Large hosts are split into shards of bounded size. A substring that meets the host's threshold must meet a
proportional threshold in at least one shard, so per-shard suffix arrays generate candidates, which are then
counted across the whole host. The result is independent of the sharding.

Null or empty html produces an empty text. Pages without a host are grouped as one host. Every input row
produces one output row, regardless of its id, and pages are never truncated. Other columns are dropped.
Empty input produces no rows.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pingloom.llm.frames import checkpoint_to_storage
from pingloom.llm.markup import INLINE_TAGS, VOID_TAGS, Block, Zone, split_blocks
from pingloom.llm.urls import url_host
from pingloom.llm.words import (
    deduplicate_pairs,
    lengths_to_offsets,
    mix64,
    split_words,
    build_suffix_array,
    hash_windows,
)
from pingloom.llm.workers import distribute_package
from pingloom.operators.joins import lookup, salt

# Minimum length, in tokens, of a substring that counts as a repeat.
MIN_REPEAT_TOKENS = 8
# A block is boilerplate if repeats cover at least this fraction of its words.
MIN_COVERED_SHARE = 0.8
SHARD_BYTES = 4 << 20

# The Block fields that follow tags and text.
_LAYOUT_DTYPE = np.dtype([(name, np.int32) for name in Block._fields[2:]])
_SHARD_KEY = ["host", "shard"]
# The host or section a window is counted over, and its shard count. ``section`` is null for host-level counts.
_SCOPE_COLUMNS = ["host", "shards", "section", "section_shards"]
_WINDOW_SCHEMA = (
    "host string, shards int, section bigint, section_shards int, window array<string>"
)
_THRESHOLD_COLUMNS = ["repeated_from", "prevalent_from", "template_from"]
# Sections are split into chunks, sized so that this many fill a shard, to keep the shards balanced.
_PIECES_PER_SHARD = 8

# Tags that vary with page content are excluded from the layout fingerprint.
_CONTENT_TAGS = (
    INLINE_TAGS
    | VOID_TAGS
    | set(
        "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre script style title ul".split()
    )
)
_TAG_RUN = rf"(?i)(?:<(?!(?:{'|'.join(sorted(_CONTENT_TAGS))})[\s/>])[a-z][^<>]*+>\s*+){{1,64}}"
_TAG_AND_CLASS = (
    r"""(?i)(<[^\s>]++)(?:[^>]*?(\s)class\s*+=\s*+["']?([\w-]*+))?[^>]*+>\s*+"""
)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Minimum count and share of a host's pages for a substring to be *repeated* or part of the *template*.

    A repeat that meets ``template_share`` but not ``template_pages`` is *prevalent*: it is not used to locate the
    main text, but is not removed from it. The shares also apply per section, to substrings on at least
    ``template_pages`` of its pages, because a small section may consist solely of duplicates of one article.
    """

    repeated_pages: int = 2
    repeated_share: float = 0.1
    template_pages: int = 5
    template_share: float = 0.8


def extract_main_text(
    pages: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Extract the main text from each page's ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``repeated_blocks``, the number of repeated blocks removed as boilerplate.
    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.
    """
    distribute_package(pages.sparkSession)
    keyed_pages = pages.select(
        "page_id",
        "url",
        "html",
        url_host("url").alias("host"),
        _layout_fingerprint("html").alias("section"),
    )
    section_stats = _compute_section_stats(keyed_pages, thresholds, shard_bytes)
    id_schema = f"page_id {dict(pages.dtypes)['page_id']}, url string"
    parsed_pages = keyed_pages.mapInArrow(
        _parse_pages,
        f"{id_schema}, host string, section bigint, layout binary, stream binary",
    )
    salt_key = struct("page_id", "url", "stream")
    pages_with_stats = lookup(
        parsed_pages,
        section_stats.drop("count"),
        ["host", "section"],
        salt_key,
        key_counts=section_stats,
    )

    def group_by_shard(df: DataFrame, shard_offset: Column):
        shard = (coalesce("section", lit(0)) + col("piece")) % col("shards")
        return (
            df.withColumn("piece", shard_offset)
            .withColumn("shard", shard)
            .drop("piece")
            .groupBy(*_SHARD_KEY)
        )

    def replicate_to_shards(windows: DataFrame):
        return group_by_shard(
            windows, explode(sequence(lit(0), coalesce("section_shards", "shards") - 1))
        )

    pages_by_shard = group_by_shard(
        pages_with_stats, salt(salt_key, col("section_shards"))
    )
    candidates = pages_by_shard.applyInArrow(
        _find_candidate_windows, _WINDOW_SCHEMA
    ).distinct()
    partial_counts = pages_by_shard.cogroup(
        replicate_to_shards(candidates)
    ).applyInArrow(_count, f"{_WINDOW_SCHEMA}, pages bigint")
    repeats = partial_counts.groupBy(*_SCOPE_COLUMNS, "window").agg(
        F.sum("pages").alias("pages")
    )
    return pages_by_shard.cogroup(replicate_to_shards(repeats)).applyInArrow(
        _remove_boilerplate, f"{id_schema}, text string, repeated_blocks bigint"
    )


def _layout_fingerprint(html_col: str) -> Column:
    """Return a non-negative hash of a page's distinct start-tag runs.

    Each tag is reduced to its name and first class, with numbers of three or more digits removed.
    """
    tag_runs = array_distinct(regexp_extract_all(html_col, lit(_TAG_RUN), 0))
    stripped_runs = transform(
        tag_runs, lambda run: regexp_replace(run, _TAG_AND_CLASS, "$1$2$3")
    )
    normalized_runs = transform(
        stripped_runs, lambda run: regexp_replace(run, "[0-9]{3,}", "")
    )
    return shiftrightunsigned(xxhash64(sort_array(array_distinct(normalized_runs))), 2)


def _compute_section_stats(
    pages: DataFrame, thresholds: BoilerplateThresholds, shard_bytes: int
) -> DataFrame:
    """Compute each section's page ``count``, plus shard counts and page thresholds for the section and its host."""

    def build_threshold_columns(prefix: str, lower_bound: int) -> dict[str, Column]:
        min_counts = (
            thresholds.repeated_pages,
            thresholds.repeated_pages,
            thresholds.template_pages,
        )
        min_shares = (
            thresholds.repeated_share,
            thresholds.template_share,
            thresholds.template_share,
        )
        return {
            prefix + name: _page_threshold(max(min_count, lower_bound), min_share)
            for name, min_count, min_share in zip(
                _THRESHOLD_COLUMNS, min_counts, min_shares
            )
        }

    page_bytes = coalesce(octet_length("html"), lit(0)) + 256
    section_sizes = checkpoint_to_storage(
        pages.groupBy("host", "section").agg(
            count("*").alias("count"), F.sum(page_bytes).alias("bytes")
        )
    )
    num_shards = ceil(F.sum("bytes") / shard_bytes).cast("int").alias("shards")
    host_stats = (
        section_sizes.groupBy("host")
        .agg(F.sum("count").alias("count"), num_shards)
        .withColumns(build_threshold_columns("", 0))
    )
    num_chunks = ceil(col("bytes") * _PIECES_PER_SHARD / shard_bytes)
    return checkpoint_to_storage(
        lookup(
            section_sizes,
            host_stats.withColumnRenamed("count", "host_pages"),
            ["host"],
            "section",
        )
        .withColumns(build_threshold_columns("section_", thresholds.template_pages))
        .withColumn("section_shards", least(num_chunks, "shards").cast("int"))
        .withColumn(
            "counted_apart",
            col("count").between(col("section_repeated_from"), col("host_pages") - 1),
        )
        .drop("bytes", "host_pages")
    )


def _page_threshold(min_pages: int, min_share: float) -> Column:
    return greatest(lit(min_pages), ceil(col("count") * min_share))


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``html`` with its block layout and a compressed stream of alternating tag and text lines."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        layouts, streams = [], []
        for html in batch["html"]:
            blocks = split_blocks(html.as_py() or "")
            layouts.append(
                array("i", [value for block in blocks for value in block[2:]]).tobytes()
            )
            streams.append(
                compress(
                    "".join(
                        f"{block.tags}\n{block.text}\n" for block in blocks
                    ).encode()
                )
            )
        page_metadata = batch.drop_columns("html")
        yield page_metadata.append_column("layout", pa.array(layouts)).append_column(
            "stream", pa.array(streams)
        )


class _TokenStreams:
    """The concatenated token streams of a shard. A window is ``MIN_REPEAT_TOKENS`` consecutive tokens of one page."""

    def __init__(self, shard: pa.Table):
        decompress = zstandard.ZstdDecompressor().decompress
        concatenated = b"".join(map(decompress, shard["stream"].to_pylist()))
        self.lines = pc.split_pattern(
            pa.array([concatenated], pa.string()), "\n"
        ).flatten()[:-1]
        self.first_block = lengths_to_offsets(
            pc.binary_length(shard["layout"]).to_numpy() // _LAYOUT_DTYPE.itemsize
        )
        self.tokens = split_words(self.lines)
        self.page_of = np.repeat(
            np.arange(len(shard)), np.diff(self.tokens.offsets[2 * self.first_block])
        )
        self.sections = shard["section"].to_numpy()
        window_end_pages = self.page_of[MIN_REPEAT_TOKENS - 1 :]
        self.is_start = np.zeros(len(self.page_of), bool)
        self.is_start[: len(window_end_pages)] = (
            self.page_of[: len(window_end_pages)] == window_end_pages
        )

    def windows_at(self, starts: np.ndarray) -> pa.ListArray:
        """Return the tokens of the windows at the given start offsets."""
        tokens = self.tokens.vocabulary.take(
            self.tokens.codes[starts[:, None] + np.arange(MIN_REPEAT_TOKENS)].ravel()
        )
        return pa.FixedSizeListArray.from_arrays(tokens, MIN_REPEAT_TOKENS).cast(
            pa.list_(pa.string())
        )

    def find(self, windows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and window index of every occurrence of the given distinct windows.

        A window with a non-null ``section`` only matches within that section.
        """

        def compute_hashes(codes: np.ndarray) -> np.ndarray:
            return hash_windows(
                mix64(codes.astype(np.uint64) + 1), MIN_REPEAT_TOKENS
            ).view(np.int64)

        def find_matches(
            query_mask: np.ndarray, query_keys: np.ndarray, stream_keys: np.ndarray
        ) -> np.ndarray:
            match_indices = pd.Index(query_keys[query_mask]).get_indexer(stream_keys)
            starts = np.flatnonzero(
                (match_indices >= 0) & self.is_start[: len(match_indices)]
            )
            return np.stack([starts, np.flatnonzero(query_mask)[match_indices[starts]]])

        codes = pc.fill_null(
            pc.index_in(pc.list_flatten(windows["window"]), self.tokens.vocabulary), -1
        ).to_numpy()
        in_vocabulary = (codes.reshape(-1, MIN_REPEAT_TOKENS) >= 0).all(axis=1)
        query_hashes = compute_hashes(codes)[::MIN_REPEAT_TOKENS]
        stream_hashes = compute_hashes(self.tokens.codes)
        sections = pc.fill_null(windows["section"], -1).to_numpy()
        matches = [
            find_matches(in_vocabulary & (sections < 0), query_hashes, stream_hashes)
        ]
        if (section_mask := in_vocabulary & (sections >= 0)).any():
            matches.append(
                find_matches(
                    section_mask,
                    query_hashes ^ sections,
                    stream_hashes ^ self.sections[self.page_of[: len(stream_hashes)]],
                )
            )
        return tuple(np.hstack(matches))

    def covered_blocks(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of blocks with at least ``MIN_COVERED_SHARE`` of their words in the windows at ``starts``."""
        coverage_deltas = np.zeros(len(self.page_of) + 1, np.int8)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + MIN_REPEAT_TOKENS] -= 1
        covered_counts = np.diff(
            lengths_to_offsets(np.cumsum(coverage_deltas[:-1], dtype=np.int8) > 0)[
                self.tokens.offsets
            ]
        )
        return (covered_counts >= MIN_COVERED_SHARE * self.tokens.counts)[1::2]


def _find_candidate_windows(shard: pa.Table) -> pa.Table:
    """Return the windows frequent enough in this shard that they may meet the host or section threshold."""
    streams = _TokenStreams(shard)
    suffix_array, ranks = build_suffix_array(streams.tokens.codes, MIN_REPEAT_TOKENS)
    suffix_array = suffix_array[streams.is_start[suffix_array]]

    def select_frequent_windows(
        starts: np.ndarray, group_ids: np.ndarray, prefix: str
    ) -> pa.Table:
        page_counts = np.bincount(
            deduplicate_pairs(group_ids, streams.page_of[starts])[0]
        )
        group_offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
        shard_thresholds = (
            shard[f"{prefix}repeated_from"].to_numpy()
            / shard[f"{prefix}shards"].to_numpy()
        )
        frequent_starts = starts[group_offsets][
            page_counts[group_ids[group_offsets]]
            >= shard_thresholds[streams.page_of[starts[group_offsets]]]
        ]
        return (
            shard.select(_SCOPE_COLUMNS)
            .take(streams.page_of[frequent_starts])
            .append_column("window", streams.windows_at(frequent_starts))
        )

    host_candidates = select_frequent_windows(
        suffix_array, ranks[suffix_array], ""
    ).drop_columns(["section", "section_shards"])
    suffix_array = suffix_array[
        shard["counted_apart"].to_numpy()[streams.page_of[suffix_array]]
    ]
    keys = (
        ranks[suffix_array] << 32
        | pd.factorize(streams.sections)[0][streams.page_of[suffix_array]]
    )
    sort_order = np.argsort(keys, kind="stable")
    section_candidates = select_frequent_windows(
        suffix_array[sort_order],
        np.cumsum(np.diff(keys[sort_order], prepend=-1) != 0),
        "section_",
    )
    return pa.concat_tables(
        [section_candidates, host_candidates], promote_options="default"
    )


def _count(shard: pa.Table, nominees: pa.Table) -> pa.Table:
    """Count the pages in this shard that contain each candidate window."""
    streams = _TokenStreams(shard if len(nominees) else shard[:0])
    starts, window_indices = streams.find(nominees)
    matched_indices, page_counts = np.unique(
        deduplicate_pairs(window_indices, streams.page_of[starts])[0],
        return_counts=True,
    )
    return (
        nominees.select([*_SCOPE_COLUMNS, "window"])
        .take(matched_indices)
        .append_column("pages", pa.array(page_counts))
    )


def _remove_boilerplate(shard: pa.Table, repeats: pa.Table) -> pa.Table:
    streams = _TokenStreams(shard)
    starts, window_indices = streams.find(repeats)
    page_counts = repeats["pages"].to_numpy()[window_indices]
    is_host_level = repeats["section"].is_null().to_numpy()[window_indices]
    page_indices = streams.page_of[starts]

    def flag_blocks(threshold_col: str, include_sections: bool) -> np.ndarray:
        frequent_in_host, frequent_in_section = (
            page_counts >= shard[name].to_numpy()[page_indices]
            for name in (threshold_col, f"section_{threshold_col}")
        )
        return streams.covered_blocks(
            starts[
                np.where(
                    is_host_level,
                    frequent_in_host,
                    frequent_in_section & include_sections,
                )
            ]
        )

    host_masks, combined_masks = (
        np.stack([flag_blocks(name, include_sections) for name in _THRESHOLD_COLUMNS])
        for include_sections in (False, True)
    )
    block_texts = streams.lines.to_numpy(zero_copy_only=False)[1::2]
    layout = np.frombuffer(b"".join(shard["layout"].to_pylist()), _LAYOUT_DTYPE)
    word_counts = streams.tokens.counts[1::2]

    texts, removed_counts = [], []
    for page_slice in map(slice, streams.first_block, streams.first_block[1:]):
        is_unique = ~combined_masks[0, page_slice] & (
            layout["zone"][page_slice] != Zone.FURNITURE
        )
        is_duplicate = word_counts[page_slice] @ is_unique < MIN_REPEAT_TOKENS
        is_repeated, is_prevalent, is_template = (
            host_masks if is_duplicate else combined_masks
        )[:, page_slice]
        is_eligible = layout["zone"][page_slice] == _select_content_zone(
            layout[page_slice], word_counts[page_slice], is_repeated
        )
        is_main = _select_main_blocks(
            layout[page_slice],
            word_counts[page_slice] * is_eligible,
            is_repeated,
            is_prevalent,
            is_template,
        )
        texts.append(" ".join(block_texts[page_slice][is_main]))
        removed_counts.append(np.count_nonzero(is_eligible & is_repeated & ~is_main))
    result = shard.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
    return result.append_column("repeated_blocks", pa.array(removed_counts, pa.int64()))


def _select_content_zone(
    layout: np.ndarray, word_counts: np.ndarray, is_repeated: np.ndarray
) -> int:
    """Return the page's highest-ranked zone, or its headline's zone if its articles are only teasers."""
    zones = layout["zone"]
    best_zone = zones.max(initial=Zone.UNMARKED)
    headline_indices = np.flatnonzero(layout["is_headline"] * zones)
    if (
        best_zone != Zone.ARTICLE
        or not len(headline_indices)
        or best_zone in zones[headline_indices]
        or is_repeated[headline_indices[-1]]
    ):
        return best_zone
    article_word_counts = np.bincount(
        layout["container"], word_counts * (zones == best_zone)
    )
    after_headline = slice(headline_indices[-1] + 1, None)
    is_body = (
        (zones[after_headline] == zones[headline_indices[-1]])
        & ~is_repeated[after_headline]
        & (np.cumsum(zones[after_headline] == best_zone) == 0)
    )
    return (
        zones[headline_indices[-1]]
        if np.count_nonzero(article_word_counts) > 1
        and word_counts[after_headline] @ is_body > article_word_counts.max()
        else best_zone
    )


def _select_main_blocks(
    layout: np.ndarray,
    word_counts: np.ndarray,
    is_repeated: np.ndarray,
    is_prevalent: np.ndarray,
    is_template: np.ndarray,
) -> np.ndarray:
    """Return a mask of a page's main text blocks. Blocks excluded by markup must have a word count of zero."""

    def drop_repeats_unless_majority(
        block_mask: np.ndarray, repeats: np.ndarray
    ) -> np.ndarray:
        return (
            block_mask
            if 2 * word_counts @ (block_mask & repeats) > word_counts @ block_mask
            else block_mask & ~repeats
        )

    is_eligible = word_counts > 0
    containers = layout["container"][is_eligible]
    if not is_repeated[is_eligible].any() and (containers == containers[:1]).all():
        return is_eligible
    is_candidate = (
        is_eligible if is_prevalent[is_eligible].all() else is_eligible & ~is_prevalent
    )
    unique_indices = np.flatnonzero(
        drop_repeats_unless_majority(is_candidate, is_repeated)
    )
    first_headline = unique_indices[layout["is_headline"][unique_indices] == 1][:1]
    body_indices = unique_indices[unique_indices >= first_headline.max(initial=0)]
    container_word_counts = np.bincount(
        layout["container"][body_indices], word_counts[body_indices]
    )[layout["container"][body_indices]]
    lead_block = layout[
        body_indices[
            np.argmax(2 * container_word_counts >= container_word_counts.max())
        ]
    ]

    start = first_headline.min(initial=lead_block["scope_start"])
    end = lead_block["scope_end"]
    is_unstructured = lead_block["zone"] == Zone.UNMARKED and end - lead_block[
        "scope_start"
    ] == len(layout)
    if is_unstructured:
        start = unique_indices[0]
        end = unique_indices[-1] + 1
    elif lead_block["zone"] != Zone.ARTICLE:
        start = min(start, unique_indices[0])
        end = max(end, unique_indices[-1] + 1)
    is_main = np.zeros_like(is_eligible)
    is_main[start:end] = is_eligible[start:end]
    # Everything repeats in a duplicated article, so repetition there is no evidence that a suspect block is boilerplate.
    is_suspect = layout["is_suspect"] == 1
    if 2 * word_counts @ (is_main & ~is_suspect & is_repeated) < word_counts @ (
        is_main & ~is_suspect
    ):
        is_main &= ~(is_suspect & is_repeated)
    if is_template[is_main].all() or lead_block["zone"] == Zone.ARTICLE:
        return drop_repeats_unless_majority(is_main, is_template)
    return is_main & ~is_template
