"""Match sessions to events by name, for imports that have no ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    least,
    left,
    length,
    struct,
    substring_index,
    when,
)

from slotcast.functions.arrays import sorted_set
from slotcast.functions.naming import NAME_SEPARATOR, recording_label, recording_name
from slotcast.functions.times import (
    add_hours,
    parse_day_first,
    seconds_between,
    week_start,
)
from slotcast.operators.joins import lookup_join, sparse_lookup_join
from slotcast.sources.schemas import EVENT_KEY
from slotcast.sources.storage import materialize

# An event starting further than this from a booking is a different event, not a rescheduled one.
MAX_MOVE_HOURS = 72


def match_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the events whose recording name matches a session name.

    Each row has the lowest matching ``session_id``, any duplicates in ``extra_sessions``, and the
    number of events with that name in ``n_events_sharing``.
    """
    name = recording_name("module_ids", "room_id", "start_time").alias("name")
    session_names = sessions.select("name").distinct()
    booked_events = materialize(
        sparse_lookup_join(
            events.select(*EVENT_KEY, name), session_names, "name", "semi"
        )
    )
    event_counts = booked_events.groupBy("name").agg(
        count("*").alias("n_events_sharing")
    )
    # Join before aggregating to collect only the session ids that the result needs.
    bookings = (
        lookup_join(
            sessions.select("name", "session_id"), event_counts, "name", "inner"
        )
        .groupBy("name", "n_events_sharing")
        .agg(sorted_set("session_id").alias("ids"))
    )
    return lookup_join(booked_events, bookings, "name").selectExpr(
        *EVENT_KEY,
        "ids[0] AS session_id",
        "slice(ids, 2, size(ids)) AS extra_sessions",
        "n_events_sharing",
    )


def find_stale_bookings(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the scheduled sessions whose name no longer matches any event.

    The ``action`` is ``move``, to the nearest ``new_start`` of an event with the same modules and
    room, or ``cancel`` if there is none within ``MAX_MOVE_HOURS``.
    """
    name_suffix = substring_index("name", NAME_SEPARATOR, -1)
    label = left("name", length("name") - length(name_suffix) - len(NAME_SEPARATOR))
    bookings = (
        sessions.filter("state = 'Scheduled'")
        .filter(col("name").contains(NAME_SEPARATOR))
        .select(
            "session_id",
            label.alias("label"),
            parse_day_first(name_suffix).alias("booked_start"),
        )
        .filter("booked_start IS NOT NULL")
    )
    event_starts = events.select(
        recording_label("module_ids", "room_id").alias("label"), "start_time"
    )
    event_starts = lookup_join(
        event_starts, bookings.select("label").distinct(), "label", "semi"
    )
    with_nearest_start = lookup_join(
        bookings,
        _find_nearest_starts(bookings, event_starts),
        ["label", "booked_start"],
    )
    return with_nearest_start.filter(
        "new_start IS DISTINCT FROM booked_start"
    ).selectExpr(
        "session_id",
        "label",
        "booked_start",
        "IF(new_start IS NULL, 'cancel', 'move') AS action",
        "new_start",
    )


def _find_nearest_starts(bookings: DataFrame, event_starts: DataFrame) -> DataFrame:
    """Find the nearest ``new_start`` per label and ``booked_start``, taking the earlier on a tie.

    The window is partitioned by label and week. Event starts near a week boundary are replicated
    into the adjacent partition so that matches across the boundary are found.
    """
    weeks = (
        week_start(add_hours("start_time", h))
        for h in (-MAX_MOVE_HOURS, MAX_MOVE_HOURS)
    )
    starts_by_week = event_starts.withColumn(
        "week", explode(array_distinct(array(*weeks)))
    )
    bookings_by_week = bookings.select(
        "label", "booked_start", week_start("booked_start").alias("week")
    )
    timeline = starts_by_week.unionByName(
        bookings_by_week, allowMissingColumns=True
    ).distinct()

    timestamp = coalesce("start_time", "booked_start")
    week_window = Window.partitionBy("label", "week")
    with_adjacent_starts = timeline.withColumns(
        {
            "earlier": F.max("start_time").over(week_window.orderBy(timestamp)),
            "later": F.min("start_time").over(week_window.orderBy(timestamp.desc())),
        }
    )
    candidates = []
    for direction in ("earlier", "later"):
        distance = F.abs(seconds_between("booked_start", direction)).alias("distance")
        candidate = struct(distance, col(direction).alias("start"))
        candidates.append(when(distance <= MAX_MOVE_HOURS * 3600, candidate))
    nearest_start = least(*candidates)["start"].alias("new_start")
    return with_adjacent_starts.filter("booked_start IS NOT NULL").select(
        "label", "booked_start", nearest_start
    )
