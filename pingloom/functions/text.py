"""String helpers and formatting constants shared by readers and exports."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, when

ASCII_WHITE_SPACE = " \t\n\r\f\v"

# Null placeholder and delimiters used in exports and string keys.
NULL_TEXT = "None"
KEY_SEPARATOR = " ; "
LIST_SEPARATOR = ";"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def to_display_string(value: Column, null_placeholder: str = NULL_TEXT) -> Column:
    """Cast a value to a string, replacing null with a placeholder."""
    return coalesce(value.cast("string"), lit(null_placeholder))


def parse_unsigned_integer(text: Column, max_digits: int | None = 18) -> Column:
    """Parse ASCII digits as a bigint; null for any other input, more than ``max_digits`` digits, or overflow."""
    return when(
        text.rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z"), text.try_cast("bigint")
    )
