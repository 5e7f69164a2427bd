"""Strict JSON parsing implemented with built-in Spark functions.

Spark ignores trailing content after the first JSON value and coerces any value to a string if the
schema asks for one. Here the input must be exactly one object, and a value that does not match its
declared type becomes null without affecting other fields.

A fast path parses directly into the declared types and handles nearly all inputs. If it fails, or
returns a string that may have been coerced from another type, the input is reparsed with a marker
prefixed to every string. Each value is then returned as a *marked value*: a string whose first
character identifies its JSON type. Duplicate keys resolve to the last value, regardless of session config.
Expressions are generated as SQL from the declared shapes, so functions take column names.
"""

from collections import Counter
from collections.abc import Mapping
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pingloom.functions.text import ASCII_WHITE_SPACE

# A shape declares the schema of a JSON value: a SQL type name for a scalar, a one-element list
# for an array of that shape, or a mapping from field name to (JSON key, shape) for an object.
ObjectShape = Mapping[str, tuple[str, "Shape"]]
Shape = str | list | ObjectShape

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"
# The input is wrapped in an envelope with random keys, so it cannot close the envelope and inject another.
_VALUES, _END = (f"k{token_hex(6)}" for _ in range(2))
_STRING_MARKER = "s"
_UNUSED_KEY = "__unused_key__"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_SINGLE_STRING_PATTERN = rf"\A{_STRING_PATTERN}\z"
_AMBIGUOUS_STRING_PATTERN = (
    r'\A(?:[\[{"]|-?[0-9]++(?:\.[0-9]++)?(?:[eE]|\z)|(?:true|false)\z)'
)
_NUMBER_PATTERNS = {
    "bigint": r"\A-?[0-9]++\z",
    "int": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]",
}


def fields(**shapes: Shape | tuple[str, Shape]) -> dict[str, tuple[str, Shape]]:
    """Declare an object shape. Each field is a shape, or ``(JSON key, shape)`` if the key differs from its name.

    At the top level, an array field and an object field may share one key.
    """
    return {
        name: shape if isinstance(shape, tuple) else (name, shape)
        for name, shape in shapes.items()
    }


def shape_to_ddl(shape: ObjectShape) -> str:
    """Convert an object shape to a DDL schema string."""
    return ", ".join(
        f"{name} {_result_type(field_shape)}"
        for name, (_, field_shape) in shape.items()
    )


def parse_object(
    json_col: str, shape: ObjectShape, maybe_encoded: bool = False
) -> Column:
    """Parse JSON into a struct of the declared fields; null unless the input is exactly one JSON object.

    With ``maybe_encoded``, also accept an object that was encoded as a JSON string one or more times.
    """
    fallback = _parse_with_markers(
        _unwrap_json_string_sql(json_col) if maybe_encoded else json_col, shape
    )
    return expr(f"coalesce({_parse_fast_path(json_col, shape)}, {fallback})")


def parse_object_entries(json_col: str) -> Column:
    """Parse exactly one JSON object into ``key`` and marked ``value`` entries, preserving order and duplicate keys."""
    members = "transform(map_entries(value), entry -> struct(substr(entry.key, 2) AS key, entry.value AS value))"
    return expr(
        _parse_single_value(_mark_strings(json_col), "map<string, string>", members)
    )


def convert_marked_value(marked_col: str, shape: Shape) -> Column:
    """Convert a marked value to the declared shape."""
    return expr(_cast_marked_value(marked_col, shape))


def drop_json_key(json_col: str, key: str) -> Column:
    """Remove all top-level occurrences of ``key`` from a JSON object string, preserving other members verbatim."""
    body = f"substr({json_col}, 2, length({json_col}) - 2)"
    tokens = f"""regexp_extract_all({body}, r'{_STRING_PATTERN}|[\\[\\]{{}},]|[^"\\[\\]{{}},]++', 0)"""
    depth_delta = "CASE WHEN piece IN ('{', '[') THEN 1 WHEN piece IN ('}', ']') THEN -1 ELSE 0 END"
    members = f"""aggregate(
        {tokens},
        named_struct('depth', 0, 'member', '', 'done', CAST(array() AS array<string>)),
        (so_far, piece) -> if(
            piece = ',' AND so_far.depth = 0,
            named_struct('depth', 0, 'member', '', 'done', array_append(so_far.done, so_far.member)),
            named_struct('depth', so_far.depth + {depth_delta}, 'member', so_far.member || piece, 'done', so_far.done)),
        so_far -> array_append(so_far.done, so_far.member))"""
    remaining_members = f"filter({members}, member -> json_object_keys('{{' || member || '}}') != array('{key}'))"
    may_have_key = (
        f"""(contains({json_col}, '"{key}"') OR contains({json_col}, r'\\u'))"""
    )
    has_key = (
        f"{may_have_key} AND array_contains(json_object_keys({json_col}), '{key}')"
    )
    return expr(
        f"if({has_key}, '{{' || array_join({remaining_members}, ',') || '}}', {json_col})"
    )


def unwrap_json_string(json_col: str) -> Column:
    """Decode all layers of JSON string encoding and trim surrounding whitespace."""
    return expr(
        f"if(startswith({json_col}, '{{') AND endswith({json_col}, '}}'), {json_col}, {_unwrap_json_string_sql(json_col)})"
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_single_value(json_expr: str, value_type: str, result_expr: str) -> str:
    """Build SQL that parses exactly one JSON value, binds it to ``value`` and evaluates ``result_expr``.

    An appended end marker parses as the second array element only if the input is a single complete value.
    """
    envelope_json = (
        f"""concat('{{"{_VALUES}":[', {json_expr}, ',{{"{_END}":"."}}]}}')"""
    )
    envelope = f"from_json({envelope_json}, '{_VALUES} array<{value_type}>, broken string', {_STRICT_JSON_OPTIONS})"
    values = f"frame.{_VALUES}"
    is_valid = f"frame.broken IS NULL AND size({values}) = 2 AND {values}[1]['{_END}'] IS NOT NULL"
    return _let(
        "frame",
        envelope,
        f"if({is_valid}, {_let('value', f'{values}[0]', result_expr)}, NULL)",
    )


def _parse_fast_path(json_expr: str, shape: ObjectShape) -> str:
    """Build SQL that parses directly into the declared types; null if parsing fails or the result is ambiguous."""
    ((key, key_count),) = Counter(key for key, _ in shape.values()).most_common(1)
    if key_count > 1:
        # Guessing the shared key's type incorrectly is safe: it yields null and triggers the fallback.
        is_object = f"""contains({json_expr}, '"{key}":{{') OR contains({json_expr}, '"{key}": {{')"""
        as_object, as_array = (
            _parse_fast_path(json_expr, _mask_fields(shape, key, shape_type))
            for shape_type in (list, Mapping)
        )
        return f"if({is_object}, {as_object}, {as_array})"
    members = _struct_unless_null(
        "value", {name: f"value.`{key}`" for name, (key, _) in shape.items()}
    )
    renamed = f"CAST({members} AS {_result_type(shape)})"
    value_type = _json_type({**shape, _END: (_END, "string")})
    return _parse_single_value(
        json_expr,
        value_type,
        f"if({_has_ambiguous_string('value', shape)}, NULL, {renamed})",
    )


def _mask_fields(shape: ObjectShape, key: str, shape_type: type) -> ObjectShape:
    return {
        name: (
            (
                _UNUSED_KEY
                if field_key == key and isinstance(field_shape, shape_type)
                else field_key
            ),
            field_shape,
        )
        for name, (field_key, field_shape) in shape.items()
    }


def _has_ambiguous_string(value: str, shape: Shape, depth: int = 0) -> str:
    """Check whether any string in a value may have been coerced from a number, boolean, array or object."""
    if isinstance(shape, str):
        return (
            f"{value} RLIKE r'{_AMBIGUOUS_STRING_PATTERN}'"
            if shape == "string"
            else "false"
        )
    if isinstance(shape, list):
        return f"exists({value}, item{depth} -> {_has_ambiguous_string(f'item{depth}', shape[0], depth + 1)})"
    return " OR ".join(
        _has_ambiguous_string(f"{value}.`{key}`", field_shape, depth)
        for key, field_shape in shape.values()
    )


def _mark_strings(json_expr: str) -> str:
    return (
        f"""regexp_replace({json_expr}, r'{_STRING_PATTERN}', '"{_STRING_MARKER}$1"')"""
    )


def _parse_with_markers(json_expr: str, shape: ObjectShape) -> str:
    value_type = f"struct<{_marked_keys_ddl(shape)}, {_END}: string>"
    return _parse_single_value(
        _mark_strings(json_expr), value_type, _cast_marked_fields("value", shape, 0)
    )


def _cast_marked_value(marked_expr: str, shape: Shape, depth: int = 0) -> str:
    """Build SQL that casts a marked value to the declared shape; null if its JSON type does not match."""
    if shape == "string":
        return f"if(startswith({marked_expr}, '{_STRING_MARKER}'), substr({marked_expr}, 2), NULL)"
    if isinstance(shape, str):
        return f"if({marked_expr} RLIKE r'{_NUMBER_PATTERNS[shape]}', try_cast({marked_expr} AS {shape}), NULL)"
    lambda_var = f"inner{depth}"
    if isinstance(shape, list):
        items = f"from_json(if(startswith({marked_expr}, '['), {marked_expr}, NULL), 'array<string>')"
        return f"transform({items}, {lambda_var} -> {_cast_marked_value(lambda_var, shape[0], depth + 1)})"
    members = f"from_json(if(startswith({marked_expr}, '{{'), {marked_expr}, NULL), 'struct<{_marked_keys_ddl(shape)}>')"
    return _let(lambda_var, members, _cast_marked_fields(lambda_var, shape, depth + 1))


def _cast_marked_fields(value: str, shape: ObjectShape, depth: int) -> str:
    members = {
        name: _cast_marked_value(f"{value}.`{_STRING_MARKER}{key}`", field_shape, depth)
        for name, (key, field_shape) in shape.items()
    }
    return _struct_unless_null(value, members)


def _marked_keys_ddl(shape: ObjectShape) -> str:
    return ", ".join(
        dict.fromkeys(f"`{_STRING_MARKER}{key}`: string" for key, _ in shape.values())
    )


def _struct_unless_null(value: str, members: Mapping[str, str]) -> str:
    pairs = ", ".join(f"'{name}', {member}" for name, member in members.items())
    return f"if({value} IS NULL, NULL, named_struct({pairs}))"


def _unwrap_json_string_sql(json_expr: str) -> str:
    whitespace = f"'{ASCII_WHITE_SPACE}'"
    decoded = f"if(layer RLIKE r'{_SINGLE_STRING_PATTERN}', btrim(CAST(try_parse_json(layer) AS string), {whitespace}), layer)"
    # Each encoding escapes the quotes of all inner layers, so n layers require more than n * n characters.
    iterations = f"sequence(0, int(sqrt(length({json_expr}))))"
    unwrapped = f"""if(startswith(layer, '"'), {decoded}, layer)"""
    return f"aggregate({iterations}, btrim({json_expr}, {whitespace}), (layer, n) -> {unwrapped})"


def _result_type(shape: Shape) -> str:
    if isinstance(shape, str):
        return shape
    return (
        f"array<{_result_type(shape[0])}>"
        if isinstance(shape, list)
        else f"struct<{shape_to_ddl(shape)}>"
    )


def _json_type(shape: Shape) -> str:
    """Return the SQL type of a shape, using JSON keys as field names."""
    if isinstance(shape, str):
        return shape
    if isinstance(shape, list):
        return f"array<{_json_type(shape[0])}>"
    return f"struct<{', '.join(f'`{key}`: {_json_type(field_shape)}' for key, field_shape in shape.values())}>"
