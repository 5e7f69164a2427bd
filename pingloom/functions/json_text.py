"""Serialize typed columns to JSON; the inverse of :mod:`pingloom.functions.strict_json`."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, transform, when

from pingloom.functions.strict_json import ObjectShape, Shape


def to_json_object(shape: ObjectShape) -> Column:
    """Serialize the declared columns to a JSON object using their JSON keys, omitting null and non-finite fields.

    If several fields share a key, the first non-null one is written.
    """
    return to_json(_members(col, shape), {"ignoreNullFields": "true"})


def _members(get_field: Callable[[str], Column], shape: ObjectShape) -> Column:
    members, names_by_key = [], defaultdict(list)
    for name, (key, field_shape) in shape.items():
        value = _apply_json_keys(get_field(name), field_shape)
        for previous_name in names_by_key[key]:
            value = when(get_field(previous_name).isNull(), value)
        names_by_key[key].append(name)
        members.append(value.alias(key))
    return struct(*members)


def _apply_json_keys(value: Column, shape: Shape) -> Column:
    if isinstance(shape, str):
        return when(F.abs(value) < float("inf"), value) if shape == "double" else value
    if isinstance(shape, list):
        return transform(value, lambda item: _apply_json_keys(item, shape[0]))
    return when(value.isNotNull(), _members(value.getField, shape))
