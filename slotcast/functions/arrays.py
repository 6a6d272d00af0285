"""Helpers for id arrays, which may be null or contain nulls and duplicates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    collect_set,
    lit,
    sort_array,
)

from slotcast.functions import ColumnOrName


def or_empty(items: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return coalesce(items, array())


def id_set(ids: ColumnOrName) -> Column:
    """Return an array's distinct non-null ids in ascending order; empty for a null array."""
    return sort_array(array_except(or_empty(ids), array(lit(None))))


def sorted_set(value: ColumnOrName) -> Column:
    """Aggregate a group's distinct non-null values into an array in ascending order."""
    return sort_array(collect_set(value))
