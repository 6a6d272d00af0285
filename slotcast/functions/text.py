"""Helpers for normalising text keys and handling comma-separated lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    rtrim,
    split,
    substring,
    upper,
)

from slotcast.functions import ColumnOrName, as_column

# Code points with the Unicode White_Space property. Spark's trim only removes U+0020.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

LIST_SEPARATOR = ", "
MAX_LIST_LENGTH = 200


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def name_key(text: ColumnOrName) -> Column:
    """Trim and lowercase a room, login or folder name for comparison."""
    return lower(strip(text))


def name_key_or_null(text: ColumnOrName) -> Column:
    """Like :func:`name_key`, but return null for blank text."""
    return nullif(name_key(text), lit(""))


def code_key(text: ColumnOrName) -> Column:
    """Uppercase a code and trim trailing spaces to match the timetable database's comparisons."""
    return upper(rtrim(text))


def code_or_empty(text: ColumnOrName) -> Column:
    """Like :func:`code_key`, but map null to an empty string, reserving null for subtotal rows."""
    return fill_null(code_key(text), "")


def fill_null(value: ColumnOrName, default: str) -> Column:
    """Replace null with ``default``. Empty strings are unchanged."""
    return coalesce(value, lit(default))


def render_list(items: ColumnOrName, max_length: int = MAX_LIST_LENGTH) -> Column:
    """Join an array with commas, truncating to the width of the timetable's list columns."""
    return substring(array_join(items, LIST_SEPARATOR), 1, max_length)


def split_list(text: ColumnOrName) -> Column:
    """Split comma-separated text into trimmed, non-empty items."""
    return array_remove(split(strip(text), r"(?U)\s*,\s*"), "")


def ordinal(value: ColumnOrName, order: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``order``, or null if it is absent."""
    position = array_position(lit(list(order)), as_column(value))
    return nullif(position, lit(0))
