"""Match events to recorders by room."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, transform, when

from slotcast.functions.arrays import id_set
from slotcast.functions.text import name_key
from slotcast.operators.joins import lookup_join
from slotcast.operators.ordering import first_per_group

# SQL expression for a recorder's array of room identifiers, by match method.
_ROOMS_BY_MATCH_METHOD = {
    "lookup": "lookup_rooms",
    "external_id": "array(external_id)",
    "name": "array(name)",
}
ALL_MATCH_METHODS = tuple(_ROOMS_BY_MATCH_METHOD)


def recorders_by_room(
    recorders: DataFrame, methods: Sequence[str] = ("name",)
) -> DataFrame:
    """Build a recorder lookup keyed by ``room``, using the first of ``methods`` that matches.

    Returns ``matched_by``, ``n_candidates`` and, if the match is unique, ``recorder_id``.
    Recorders are matched regardless of their state.
    """
    if not methods or not set(methods) <= set(ALL_MATCH_METHODS):
        raise ValueError(
            f"Rooms can be matched by {', '.join(ALL_MATCH_METHODS)}; got {list(methods)}"
        )
    candidates = [
        recorders.select(
            explode(
                id_set(transform(expr(_ROOMS_BY_MATCH_METHOD[method]), name_key))
            ).alias("room"),
            lit(priority).alias("place"),
            lit(method).alias("matched_by"),
            "recorder_id",
        )
        for priority, method in enumerate(methods)
    ]
    rooms = (
        reduce(DataFrame.unionByName, candidates)
        .groupBy("room", "place", "matched_by")
        .agg(
            count("*").alias("n_candidates"),
            when(count("*") == 1, F.min("recorder_id")).alias("recorder_id"),
        )
    )
    return (
        first_per_group(rooms, ["room"], ["place"]) if len(methods) > 1 else rooms
    ).drop("place")


def match_recorder(
    events: DataFrame, recorders: DataFrame, methods: Sequence[str] = ("name",)
) -> DataFrame:
    """Derive the ``room`` join key from ``room_id`` and add the :func:`recorders_by_room` columns."""
    keyed = events.withColumn("room", name_key("room_id"))
    return lookup_join(keyed, recorders_by_room(recorders, methods), "room").fillna(
        0, ["n_candidates"]
    )


def filter_recordable(
    events: DataFrame, recorders: DataFrame, methods: Sequence[str] = ("name",)
) -> DataFrame:
    """Return events whose room has exactly one recorder, adding its ``recorder_id``."""
    matched = match_recorder(events, recorders, methods).filter("n_candidates = 1")
    return matched.select(*events.columns, "recorder_id")
