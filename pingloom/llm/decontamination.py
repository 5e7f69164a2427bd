"""Detect benchmark items in documents, even with changed numbers, names or units. Uses only Spark built-ins.

Each text is normalised to a *template*: its lowercase words without punctuation, with a typed placeholder in
the *slot* of each number, name and unit. Document and item template windows are joined on their hash.
Matching windows with the same offset form an alignment, which counts only if its slots are consistent:
a value repeated in the item is also repeated in the document, and distinct names stay distinct.

A window made up mostly of slots matches too many texts, so alignments start from *seeds*: windows with half a
window's worth of literal (non-slot) tokens, or all the item has if that is fewer, extended as needed to cover them.
The item's remaining windows are then compared with the document at each seed's offset. At other offsets, or
in an item with no literal tokens, they match only if their values are identical.

Joining a window that repeats in an item (in a table, for example) to its repeats in a document would produce a
cross product. Instead, occurrences are paired in order, counting from both the first and the last. They also
match on identical values, and at the offset of any seed.

Capitalisation marks names but also appears in headlines, so items and documents are compared twice: in their
original case and in lowercase. A template with fewer than ``MIN_TEMPLATE_TOKENS`` tokens is not selective enough,
so such items, however short, are matched word for word. In scripts without spaces, each character is a token.

Null texts, texts with no words or numbers, and rows with a null id never match. Texts are not truncated.
Duplicate rows do not change the result. Extra columns are ignored. Empty input produces no matches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from pingloom.llm.frames import checkpoint_to_storage, checkpoint_with_metrics
from pingloom.operators.joins import lookup

MIN_TEMPLATE_TOKENS = 5
# Broadcast the 8-byte hashes of up to this many item windows, so that only matching windows are shuffled.
MAX_BROADCAST_WINDOWS = 16_000_000

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()
# Units with a regular "s" plural, followed by symbols, abbreviations and irregular plurals.
REGULAR_UNITS = (
    "second minute hour day week month year millimeter centimeter meter kilometer millimetre centimetre metre "
    "kilometre yard mile milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre pint quart "
    "gallon acre hectare degree cent dollar euro rupee peso"
).split()
OTHER_UNITS = "% $ € £ ¥ ° percent yen inch inches foot feet mm cm m km ft mi mg g kg oz lb lbs ml mph kph".split()
UNITS = [*REGULAR_UNITS, *(f"{unit}s" for unit in REGULAR_UNITS), *OTHER_UNITS]
# Words that are capitalised at the start of a sentence but should not be treated as names.
FUNCTION_WORDS = (
    "after an and are as at before but by calculate can did do does each every find for from he her his how if in is "
    "it its of on she so that the their then there these they this to was we what when where which who why with you"
).split()

# Thai, Lao, Burmese, Khmer, kana and Han characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{20000}-\x{323AF}"
)
# The first range is only a fast path that lets most letters skip the script range checks.
_LETTERS = rf"[\p{{L}}\p{{M}}&&[\x00-\x{{0DFF}}[^{_UNSPACED_SCRIPT_RANGES}]]]++"
_CAPITALISED = rf"\p{{Lu}}(?:['’](?=\p{{Lu}}))?+{_LETTERS}(?:-\p{{Lu}}{_LETTERS})?+"
_NUMERAL = r"[0-9]++(?:[.,:/][0-9]++){0,8}"
_TOKEN = rf"{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}+|{_LETTERS}|\p{{L}}\p{{M}}*+|{_NUMERAL}|[%$€£¥°]"
_TOKEN_ARRAY_COLUMNS = ["tokens", "template"]
_DOC_ITEM_KEY = ["doc_id", "item_id", "cased", "item_tokens"]
_ALIGNMENT_KEY = [*_DOC_ITEM_KEY, "shift"]


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A document matches if consistent alignments cover at least ``min_tokens`` or ``min_share`` of the item's tokens.
    Consistency is the fraction of an alignment's slots that do not conflict with another slot.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    min_consistency: float = 0.6


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) pair where the document's ``text`` contains the item.

    Each row has the number of ``matched_tokens``, their ``share`` of the item, the minimum ``consistency`` of the
    alignments, and a ``reparameterised`` flag that is true if any slot has a different value.
    """
    docs_df = docs_df.select("doc_id", "text").dropna()
    hits_df = _find_matching_windows(docs_df, benchmark_df, rule.window)

    def when_consistent(value: Column) -> Column:
        return when(col("consistency") >= rule.min_consistency, value)

    variant_scores_df = (
        _with_consistency(_explode_aligned_tokens(hits_df))
        .groupBy(*_DOC_ITEM_KEY, "at")
        .agg(
            F.min(when_consistent(col("consistency"))).alias("consistency"),
            bool_or(when_consistent(col("value") != col("original"))).alias(
                "reparameterised"
            ),
        )
        .groupBy(*_DOC_ITEM_KEY)
        .agg(
            count("*").alias("aligned_tokens"),
            count("consistency").cast("int").alias("matched_tokens"),
            F.min("consistency").alias("consistency"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    # Keep the case variant (original or lowercase) with the most aligned tokens.
    share = (col("matched_tokens") / col("item_tokens")).alias("share")
    best = F.max(
        struct(
            "aligned_tokens", "matched_tokens", share, "consistency", "reparameterised"
        )
    )
    matches_df = (
        variant_scores_df.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
    meets_threshold = (col("matched_tokens") >= rule.min_tokens) | (
        col("share") >= rule.min_share
    )
    return matches_df.filter(meets_threshold).drop("aligned_tokens")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving all other rows unchanged."""
    contaminated_df = checkpoint_to_storage(
        find_contamination(docs_df, benchmark_df, rule).select("doc_id")
    )
    return docs_df.join(
        contaminated_df, docs_df["doc_id"] == contaminated_df["doc_id"], "left_anti"
    )


def canonicalise(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with ``tokens`` and ``template``. Up to three consecutive capitalised words form one name."""

    def to_template_token(token: Column, lowercase: Column) -> Column:
        return (
            when(
                F.ascii(token).between(ord("0"), ord("9"))
                | lowercase.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(lowercase.isin(UNITS), UNIT)
            .when(
                (token != lowercase)
                & ~lowercase.isin(FUNCTION_WORDS)
                & token.rlike(f"^{_CAPITALISED}"),
                NAME,
            )
            .otherwise(lowercase)
        )

    tokens_df = rows.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN), 0)
    ).drop("text")
    return tokens_df.withColumn(
        "template", zip_with("tokens", transform("tokens", lower), to_template_token)
    )


def _find_matching_windows(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int
) -> DataFrame:
    """Return matching document and item window pairs that are seeds, align with a seed, or have identical values."""
    index_df, metrics = checkpoint_with_metrics(
        _build_item_windows(benchmark_df, window_size),
        widths=collect_set(least(F.size("template"), lit(window_size))),
        seed_words=collect_set(
            when(F.size("template") > window_size, _count_literal_tokens())
        ),
        windows=count("*"),
    )
    spans = [
        _sliding_spans(lit(width))
        for width in sorted(metrics["widths"]) or [window_size]
    ]
    spans += [
        _extended_spans(lit(num_words), window_size)
        for num_words in sorted(metrics["seed_words"])
    ]
    windows_df = _extract_windows(canonicalise(_explode_case_variants(docs_df)), spans)
    if metrics["windows"] <= MAX_BROADCAST_WINDOWS:
        windows_df = checkpoint_to_storage(
            _with_values(
                windows_df.join(broadcast(index_df.select("key")), "key", "left_semi")
            )
        )
    else:
        windows_df = _with_values(windows_df)

    # The item determines whether values must match, so emit both join keys for each document window.
    candidates_df = (
        windows_df.withColumn("values_key", explode(array(lit(0), xxhash64("values"))))
        .groupBy("doc_id", "cased", "key", "values_key")
        .agg(sort_array(collect_list(struct("position", "values"))).alias("places"))
    )
    paired_by_rank = array(
        *(
            try_element_at("places", rank_col)
            for rank_col in ("from_first", "from_last")
        )
    )
    is_unique = (col("from_first") == 1) & (col("from_last") == -1)
    occurrences = when(is_unique, col("places")).otherwise(
        array_distinct(array_compact(paired_by_rank))
    )
    joined_df = lookup(
        candidates_df,
        index_df,
        ["cased", "key", "values_key"],
        spread_by="doc_id",
        how="inner",
    )
    hits_df = checkpoint_to_storage(
        joined_df.select("doc_id", *index_df.columns, inline(occurrences))
    )

    shift = (col("position") - col("item_position")).alias("shift")
    seeds_df = (
        hits_df.filter(col("values_key") == 0).select(*_DOC_ITEM_KEY, shift).distinct()
    )
    extensions_df = lookup(
        seeds_df,
        index_df.filter(col("values_key") != 0),
        _DOC_ITEM_KEY[1:],
        spread_by="doc_id",
        how="inner",
    )
    aligned_df = extensions_df.withColumn(
        "position", col("item_position") + col("shift")
    ).drop("shift")
    return hits_df.unionByName(
        aligned_df.join(
            windows_df.drop("template"), ["doc_id", "cased", "position", "key"]
        )
    )


def _explode_case_variants(rows: DataFrame) -> DataFrame:
    """Emit each row twice: once with its original ``text`` (``cased`` is true) and once lowercased."""
    variants_df = rows.withColumn("cased", explode(lit([True, False])))
    return variants_df.withColumn(
        "text", when(col("cased"), col("text")).otherwise(lower("text"))
    )


def _build_item_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    """Build each benchmark item's windows for both case variants.

    Seeds get a row with ``values_key`` 0; non-seed and repeated windows get a row with a hash of their values.
    ``from_first`` numbers an item's identical windows from 1 upwards, and ``from_last`` from -1 downwards.
    """
    is_literal = col("is_literal")
    items_df = (
        benchmark_df.select("item_id", "text")
        .dropna()
        .distinct()
        .withColumn("version", xxhash64("text"))
    )
    flagged_df = items_df.withColumn(
        "is_literal", regexp_count("text", lit(_TOKEN)) < MIN_TEMPLATE_TOKENS
    )
    width = greatest(least(F.size("tokens"), lit(window_size)), lit(1))
    seed_words = greatest(
        least(ceil(width / 2).cast("int"), _count_literal_tokens()), lit(1)
    )
    templates_df = canonicalise(
        _explode_case_variants(flagged_df).filter(~(is_literal & col("cased")))
    ).withColumns({"item_tokens": F.size("tokens"), "seed_words": seed_words})
    windows_df = _with_values(
        _extract_windows(
            templates_df,
            [_sliding_spans(width), _extended_spans(col("seed_words"), window_size)],
        )
    )

    partition_cols = ["item_id", "version", "cased", "key"]
    is_seed = ~is_literal & (_count_literal_tokens() >= col("seed_words"))
    values_keys = array(
        when(is_seed, 0), when(~is_seed | (col("repeats") > 1), xxhash64("values"))
    )
    occurrence_spec = Window.partitionBy(*partition_cols, "values_key")
    return (
        windows_df.withColumn(
            "repeats", count("*").over(Window.partitionBy(*partition_cols))
        )
        .withColumn("values_key", explode(array_compact(values_keys)))
        .withColumn(
            "from_first", row_number().over(occurrence_spec.orderBy("position"))
        )
        .withColumn(
            "from_last",
            col("from_first") - count("*").over(occurrence_spec).cast("int") - 1,
        )
        .withColumnsRenamed({"position": "item_position", "values": "item_values"})
        .drop("version", "is_literal", "seed_words", "repeats")
    )


def _sliding_spans(width: Column) -> Column:
    """Return the ``first`` and ``last`` position of every sliding window of ``width`` tokens in ``template``."""
    size = F.size("template")
    starts = sequence(lit(0), size - width)
    ends = sequence(width - 1, size - 1)
    return when(
        size >= width, arrays_zip(starts.alias("first"), ends.alias("last"))
    ).otherwise(array())


def _extended_spans(words: Column, window_size: int) -> Column:
    """Return the (``first``, ``last``) spans of ``words`` successive literal tokens that exceed ``window_size``."""
    literal_positions = array_compact(
        transform("template", lambda kind, idx: when(~_is_slot(kind), idx))
    )
    spans = arrays_zip(
        literal_positions.alias("first"),
        F.slice(literal_positions, words, F.size("template")).alias("last"),
    )
    return F.filter(spans, lambda span: span["last"] - span["first"] >= window_size)


def _extract_windows(templates_df: DataFrame, spans: list[Column]) -> DataFrame:
    """Return one row per span with its ``position``, ``tokens``, ``template`` and hash ``key``."""
    # Use an outer generator; otherwise Spark would recompute the templates just to check that they have a span.
    spans_df = templates_df.withColumn("spans", concat(*spans)).select(
        *templates_df.columns, inline_outer("spans")
    )
    start = col("first") + 1
    width = col("last") - col("first") + 1
    sliced_df = spans_df.dropna(subset="first").withColumns(
        {name: F.slice(name, start, width) for name in _TOKEN_ARRAY_COLUMNS}
    )
    return (
        sliced_df.withColumn("key", xxhash64("template"))
        .withColumnRenamed("first", "position")
        .drop("last")
    )


def _with_values(windows: DataFrame) -> DataFrame:
    """Replace ``tokens`` with lowercase ``values``, keeping only the last word of multi-word names."""
    # A lambda function would break whole-stage codegen here, making Spark buffer a text's tokens once per window.
    last_words = regexp_replace(array_join("tokens", "\n"), r"(?<!\S)\S++ ", "")
    return windows.withColumn("values", split(lower(last_words), "\n")).drop("tokens")


def _explode_aligned_tokens(hits_df: DataFrame) -> DataFrame:
    """Return one row per item token in each alignment, with the item's ``original`` and the document's ``value``."""
    tokens_df = hits_df.select(
        *_DOC_ITEM_KEY,
        (col("position") - col("item_position")).alias("shift"),
        "item_position",
        posexplode(arrays_zip("template", "item_values", "values")).alias(
            "offset", "token"
        ),
    )
    return tokens_df.select(
        *_ALIGNMENT_KEY,
        (col("item_position") + col("offset")).alias("at"),
        when(_is_slot(col("token.template")), col("token.template")).alias("slot"),
        col("token.item_values").alias("original"),
        col("token.values").alias("value"),
    ).distinct()


def _with_consistency(tokens_df: DataFrame) -> DataFrame:
    """Add the ``consistency`` of each token's alignment. Window partition size is bounded by the item's length."""
    is_slot = col("slot").isNotNull()
    alignment_spec = Window.partitionBy(*_ALIGNMENT_KEY)

    def varies_within(value_col: str, group_col: str) -> Column:
        slot_value = when(is_slot, col(value_col))
        group_spec = Window.partitionBy(*_ALIGNMENT_KEY, group_col)
        return F.min(slot_value).over(group_spec) != F.max(slot_value).over(group_spec)

    has_conflict = is_slot & (
        varies_within("value", "original")
        | ((col("slot") == NAME) & varies_within("original", "value"))
    )
    flagged_df = tokens_df.repartition(*_ALIGNMENT_KEY).withColumn(
        "at_odds", has_conflict
    )
    slot_count = greatest(count("slot").over(alignment_spec), lit(1))
    return flagged_df.withColumn(
        "consistency", 1 - count_if("at_odds").over(alignment_spec) / slot_count
    )


def _count_literal_tokens() -> Column:
    """Count the non-slot tokens in ``template``."""
    return F.size(F.filter("template", lambda kind: ~_is_slot(kind)))


def _is_slot(kind: Column) -> Column:
    return kind.isin(NUMBER, NAME, UNIT)
