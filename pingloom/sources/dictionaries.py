"""Distributed reader for files that each contain one JSON dictionary of any size.

Spark's JSON reader would load such a file into one row and parse it in one task. Instead, the text reader distributes
the file across tasks and splits it into fragments at every comma. Running totals identify the commas that separate
members: quote parity shows whether a comma is inside a string, and brackets outside strings give its nesting depth.

One member can dominate its file, as a summary's most frequent key does. The same totals split such a member further:
between the *fields* of its value, and between the *entries* of a field that is itself an object or an array.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    repeat,
    right,
    sign,
    sort_array,
    struct,
    translate,
    when,
)

from pingloom import scratch
from pingloom.functions.strict_json import parse_object_entries
from pingloom.operators.joins import lookup
from pingloom.sources.tables import read_text, source_modified_at, source_path

# Files up to this size are not worth splitting.
WHOLE_FILE_BYTES = 1 << 20

_SPLIT = ["source", "split"]
_MEMBER = ["source", "part"]
# An opening bracket, optionally preceded by its JSON key.
_CONTAINER_START_PATTERN = r'\s*+(?:"(?:[^"\\]++|\\.)*+"\s*+:\s*+)?[\[{]'
# No comma may follow an opening bracket, or precede a closing one or another comma.
_DANGLING_COMMA_PATTERN = r"\A\s*+(?:[\]}]|\z)|[\[{]\s*+\z"


def read_dictionaries(
    spark: SparkSession, path: str, piece_entries: int | None = None
) -> DataFrame:
    """Read dictionaries from a file, directory or glob as ``source``, ``saved_at``, ``part``, ``piece`` and ``body``.

    A small file yields one part. A larger one yields a part per member, numbered in order, each a standalone
    dictionary. Either way, a file that is not exactly one JSON object yields a single part that is not a valid object.

    A member with more than ``piece_entries`` entries is split into rows with ascending ``piece``. Each is a dictionary
    with the member's key, one of its fields, and at most ``piece_entries`` entries. Other rows have a null ``piece``.
    """
    if piece_entries is not None and piece_entries < 1:
        raise ValueError(f"A piece must hold at least 1 entry, not {piece_entries}")
    file_cols = (source_path().alias("source"), source_modified_at().alias("saved_at"))
    is_small = col("_metadata.file_size") <= WHOLE_FILE_BYTES
    small_files = read_text(spark, path, whole_files=True).filter(is_small)
    unsplit_df = small_files.select(
        *file_cols,
        expr("0L AS part"),
        expr("bigint(NULL) AS piece"),
        col("value").alias("body"),
    )
    fragments = read_text(spark, path, separator=",").filter(~is_small)
    if fragments.isEmpty():
        return unsplit_df
    position_cols = (
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
    )
    return unsplit_df.unionByName(
        _validate_members(
            _members(
                fragments.select(*file_cols, *position_cols, "value"), piece_entries
            )
        )
    )


def _members(bits: DataFrame, piece_entries: int | None) -> DataFrame:
    """Materialize one row per member or piece, with ``body`` wrapped as a standalone dictionary."""
    indexed_df, materialized_dfs = _index_fragments(bits)
    if (large_members := _find_large_members(indexed_df, piece_entries)) is None:
        text_df = _reassemble_fragments(indexed_df, lit(None)).withColumns(
            {"before": lit(None), "after": lit(None)}
        )
    else:
        # Both terms are non-decreasing within a file, so their sum changes whenever either does.
        piece = when(
            col("count").isNotNull(), expr(f"field + entry div {piece_entries}")
        )
        reassembled_df = scratch.materialize(
            _reassemble_fragments(
                lookup(
                    indexed_df,
                    large_members,
                    _MEMBER,
                    "serial",
                    key_counts=large_members,
                ),
                piece,
            )
        )
        pieces = reassembled_df.filter(col("piece").isNotNull())
        enclosed_df = pieces.join(_get_enclosing_syntax(pieces), ["source", "piece"])
        text_df = enclosed_df.unionByName(
            reassembled_df.filter(col("piece").isNull()), allowMissingColumns=True
        )
        materialized_dfs += [large_members, reassembled_df]

    part = col("part")
    num_parts = col("total_part")
    prefix = coalesce("before", when(part > 0, "{").otherwise(""))
    suffix = coalesce("after", when(part < num_parts - 1, "}").otherwise(""))
    has_valid_boundaries = col("piece").isNull() | ~col("text").rlike(
        _DANGLING_COMMA_PATTERN
    )
    is_valid = (
        col("is_balanced")
        & has_valid_boundaries
        & (array_size(parse_object_entries("body")) >= sign(num_parts - 1))
    )
    body_df = text_df.withColumn("body", concat(prefix, "text", suffix))
    members = scratch.materialize(
        body_df.select(
            *_MEMBER, "saved_at", "piece", "body", is_valid.alias("is_sound")
        )
    )
    scratch.release(*materialized_dfs)
    return members


def _index_fragments(bits: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Add per-file ``part``, ``field`` and ``entry`` indexes to fragments. Also return the DataFrames to release."""
    structural_chars = col("marks")
    quotes = col("quotes")
    depth = col("depth")
    structure_df = bits.withColumn(
        "marks", regexp_replace("value", r'(?s)\\.|[^"\\\[\]{}]+', "")
    )
    quotes_df, quotes_scratch = _add_running_totals(
        structure_df, quotes=_count_chars(structural_chars, '"')
    )

    starts_in_string = (quotes - _count_chars(structural_chars, '"')) % 2
    unquoted = regexp_replace(
        concat(repeat(lit('"'), starts_in_string.cast("int")), structural_chars),
        '"[^"]*"?',
        "",
    )
    depth_df, depth_scratch = _add_running_totals(
        quotes_df, depth=_count_chars(unquoted, "[{") - _count_chars(unquoted, "]}")
    )

    # An unclosed string or bracket would make the rest of the file one member, so keep only the file's first fragment.
    is_balanced = (col("total_quotes") % 2 == 0) & (col("total_depth") == 0)
    end_flags = {
        name: (((quotes % 2 == 0) & (depth <= level)) | ~is_balanced).cast("int")
        for level, name in enumerate(("part", "field", "entry"), start=1)
    }
    counts_df, counts_scratch = _add_running_totals(depth_df, **end_flags)
    indexed_df = counts_df.withColumns(
        {"is_balanced": is_balanced}
        | {name: col(name) - end_flags[name] for name in end_flags}
    )
    return indexed_df.filter(col("is_balanced") | (col("part") == 0)), [
        quotes_scratch,
        depth_scratch,
        counts_scratch,
    ]


def _find_large_members(bits: DataFrame, piece_entries: int | None) -> DataFrame | None:
    """Materialize members exceeding ``piece_entries``, with their fragment ``count``. Return None if there are none."""
    if piece_entries is None:
        return None
    member_sizes = bits.groupBy(*_MEMBER).agg(
        count("*").alias("count"), (F.max("entry") - F.min("entry")).alias("commas")
    )
    oversized_df = member_sizes.filter(col("commas") >= piece_entries).drop("commas")
    large_members, metrics = scratch.materialize_with_metrics(
        oversized_df, members=count("*")
    )
    if metrics["members"]:
        return large_members
    scratch.release(large_members)
    return None


def _reassemble_fragments(bits: DataFrame, piece: Column) -> DataFrame:
    """Rebuild the ``text`` of each member or piece by concatenating its fragments with commas."""
    text = array_join(
        sort_array(collect_list(struct("split", "serial", "value")))["value"], ","
    )
    grouped = bits.groupBy(
        *_MEMBER,
        piece.cast("bigint").alias("piece"),
        "saved_at",
        "total_part",
        "is_balanced",
    )
    return grouped.agg(text.alias("text"), F.min("field").alias("field"))


def _get_enclosing_syntax(pieces: DataFrame) -> DataFrame:
    """Return the keys and brackets to restore ``before`` and ``after`` each piece; null at member boundaries.

    They come from the start of the first piece of the member and of the field. Only those prefixes are shuffled.
    """
    member_window, field_window = (
        Window.partitionBy(*keys).orderBy("piece")
        for keys in (_MEMBER, [*_MEMBER, "field"])
    )
    prefix_pattern = (
        rf"\A\s*+\{{?({_CONTAINER_START_PATTERN})({_CONTAINER_START_PATTERN})?"
    )
    prefixes_df = pieces.select(
        *_MEMBER,
        "field",
        "piece",
        regexp_extract("text", prefix_pattern, 1).alias("of_member"),
        regexp_extract("text", prefix_pattern, 2).alias("of_first_field"),
        regexp_extract("text", rf"\A{_CONTAINER_START_PATTERN}", 0).alias(
            "of_later_field"
        ),
    )

    def when_not_null(
        column: Column, value: Column, otherwise: Column | str | None = None
    ) -> Column:
        return when(column.isNotNull(), value).otherwise(otherwise)

    prev_piece = lag("piece")
    next_piece = lead("piece")
    field_prefix = when_not_null(
        prev_piece.over(member_window), col("of_later_field"), col("of_first_field")
    )
    member_open = first("of_member").over(member_window)
    field_open = first("of_field").over(field_window)
    member_close, field_close = (
        translate(right(opening, lit(1)), "[{", "]}")
        for opening in (member_open, field_open)
    )
    prefix = concat(
        lit("{"),
        member_open,
        when_not_null(prev_piece.over(field_window), field_open, ""),
    )
    suffix = concat(
        when_not_null(next_piece.over(field_window), field_close, ""),
        member_close,
        lit("}"),
    )
    return prefixes_df.withColumn("of_field", field_prefix).select(
        "source",
        "piece",
        when_not_null(prev_piece.over(member_window), prefix).alias("before"),
        when_not_null(next_piece.over(member_window), suffix).alias("after"),
    )


def _validate_members(members: DataFrame) -> DataFrame:
    """Keep the parts of files whose members are all valid, and emit one part with a null body per invalid file."""
    file_stats = scratch.materialize(
        members.groupBy("source", "saved_at").agg(
            count("*").alias("count"),
            bool_and(col("is_sound").eqNullSafe(True)).alias("is_readable"),
        )
    )
    invalid_df = file_stats.filter(~col("is_readable")).select(
        "source", "saved_at", lit(0).cast("bigint").alias("part")
    )
    position = struct("part", "piece")
    valid_df = lookup(
        members,
        invalid_df.select("source"),
        ["source"],
        position,
        "left_anti",
        key_counts=file_stats,
    )
    return valid_df.select(*invalid_df.columns, "piece", "body").unionByName(
        invalid_df, allowMissingColumns=True
    )


def _add_running_totals(
    bits: DataFrame, /, **increments: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a per-file inclusive running total of each increment, and the file total as ``total_<name>``.

    Splits are summed independently and only their subtotals are combined. Also returns the DataFrame to release.
    """
    materialized_df = scratch.materialize(bits.withColumns(increments))
    file_window = Window.partitionBy("source")
    offsets = struct(
        *(
            (F.sum(name).over(file_window.orderBy("split")) - col(name)).alias(name)
            for name in increments
        )
    )
    file_totals = (
        F.sum(name).over(file_window).alias(f"total_{name}") for name in increments
    )
    split_stats = scratch.materialize(
        materialized_df.groupBy(*_SPLIT)
        .agg(
            count("*").alias("count"), *(F.sum(name).alias(name) for name in increments)
        )
        .select(*_SPLIT, "count", offsets.alias("earlier"), *file_totals)
    )
    running_window = (
        Window.partitionBy(*_SPLIT)
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col("earlier")[name] + F.sum(name).over(running_window)
        for name in increments
    }
    joined_df = lookup(
        materialized_df, split_stats, _SPLIT, "serial", key_counts=split_stats
    )
    return (
        joined_df.withColumns(running_totals).drop("count", "earlier"),
        materialized_df,
    )


def _count_chars(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))
