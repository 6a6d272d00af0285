"""Propose room moves for slots with events that cannot be recorded.

All of a slot's upcoming events move together, to a room that has exactly one recorder and no
overlapping teaching, session or other move. Vacated rooms are not offered to other slots, so any
subset of the proposals can be accepted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    size,
    sort_array,
    struct,
    when,
)

from slotcast.catalog.model import occupancy, occupancy_during
from slotcast.functions.arrays import or_empty
from slotcast.functions.naming import recording_name
from slotcast.functions.text import name_key_or_null, strip
from slotcast.functions.times import seconds_between, timestamp_literal
from slotcast.operators.admission import admit_in_start_order
from slotcast.operators.intervals import UTC_SPAN, find_overlapped_spans
from slotcast.operators.joins import lookup_join, sparse_lookup_join
from slotcast.operators.ordering import first_per_group
from slotcast.plans.recorders import match_recorder, recorders_by_room
from slotcast.plans.requests import with_recording_end
from slotcast.plans.seating import assign_rooms
from slotcast.settings import ImportSettings
from slotcast.sources.feed import filter_lookahead
from slotcast.sources.schemas import BY_SLOT, EVENT_KEY, SLOT_KEY
from slotcast.sources.storage import materialize, materialize_all
from slotcast.timetable.events import flag_events, build_teaching_events
from slotcast.timetable.model import Timetable, filter_by_date_range


def plan_moves(
    timetable: Timetable,
    recorders: DataFrame,
    sessions: DataFrame,
    settings: ImportSettings,
) -> DataFrame:
    """Return one row per slot with unrecordable events after ``settings.as_of``.

    ``reason`` is ``no_room``, ``no_recorder``, ``ambiguous_recorder`` or ``clash``. ``status`` is
    ``move``, with ``to_room`` and its ``recorder_id``; or ``no_room_found``; or ``overlaps_itself``
    if no single room could record all of the slot's events.
    """
    return _propose_moves(
        *_prepare_move_inputs(timetable, recorders, sessions, settings)
    )


def plan_moves_within_buildings(
    timetable: Timetable,
    recorders: DataFrame,
    sessions: DataFrame,
    room_register: DataFrame,
    settings: ImportSettings,
) -> DataFrame:
    """Like :func:`plan_moves`, but require the same ``building`` and at least the same capacity.

    Class sizes are unknown, so ``seats_needed`` is the capacity of the slot's current room.
    ``status`` is ``room_unknown`` if :func:`get_physical_rooms` does not return that room.
    """
    slots, schedules, rooms = _prepare_move_inputs(
        timetable, recorders, sessions, settings
    )
    physical_rooms = materialize(
        get_physical_rooms(room_register).withColumnRenamed("building", "zone")
    )
    enriched_slots = lookup_join(
        slots.withColumn("room", name_key_or_null("from_room")), physical_rooms, "room"
    )
    enriched_slots, schedules = materialize_all(
        enriched_slots.drop("room"), schedules.join(physical_rooms, "room")
    )
    plan = _propose_moves(
        enriched_slots, schedules, rooms, "zone AS building", "capacity AS seats_needed"
    )
    return plan.withColumn(
        "status", expr("IF(building IS NULL, 'room_unknown', status)")
    )


def get_physical_rooms(room_register: DataFrame) -> DataFrame:
    """Return rooms whose latest record is non-virtual and has a ``building`` and ``capacity``."""
    keyed = room_register.withColumn("room", name_key_or_null("room_id")).filter(
        "room IS NOT NULL"
    )
    latest = first_per_group(keyed, ["room"], [desc("register_id")])
    physical_rooms = latest.filter(
        "NOT is_virtual AND building IS NOT NULL AND capacity > 0"
    )
    return physical_rooms.select("room", "building", "capacity")


def _prepare_move_inputs(
    timetable: Timetable,
    recorders: DataFrame,
    sessions: DataFrame,
    settings: ImportSettings,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the unrecordable slots, the equipped rooms' schedules, and the equipped rooms."""
    today = settings.local_bounds()[0].date()
    events = build_teaching_events(
        filter_by_date_range(timetable, today, None), settings.time_zone
    )
    upcoming = filter_lookahead(events, timestamp_literal(settings.as_of), hours=None)
    upcoming = with_recording_end(upcoming, settings.recovery_minutes).filter(
        "end_utc > start_utc"
    )
    upcoming, rooms = materialize_all(
        match_recorder(upcoming, recorders, settings.match_rooms_by).select(
            *EVENT_KEY,
            *UTC_SPAN,
            "finish_utc",
            "duration",
            "room_id",
            "module_ids",
            "room",
            "n_candidates",
            "recorder_id",
        ),
        _find_equipped_rooms(timetable.entries, recorders, settings),
    )
    slots, schedules = materialize_all(
        _find_unrecordable_slots(upcoming, sessions),
        _build_room_schedules(rooms, upcoming, sessions),
    )
    return slots, schedules, rooms


def _propose_moves(
    slots: DataFrame, schedules: DataFrame, rooms: DataFrame, *extra_exprs: str
) -> DataFrame:
    assignments = assign_rooms(slots.filter("NOT overlaps_itself"), schedules)
    with_counts = slots.withColumn("n_events", size("starts").cast("long"))
    return with_counts.join(
        assignments.join(rooms, "room"), BY_SLOT, "left"
    ).selectExpr(
        *SLOT_KEY,
        "reason",
        "from_room",
        "n_events",
        "lost_minutes",
        """CASE WHEN overlaps_itself THEN 'overlaps_itself'
                WHEN room IS NULL THEN 'no_room_found'
                ELSE 'move' END AS status""",
        "to_room",
        "recorder_id",
        *extra_exprs,
    )


def _find_equipped_rooms(
    entries: DataFrame, recorders: DataFrame, settings: ImportSettings
) -> DataFrame:
    """Return the timetabled rooms that map one-to-one to a recorder."""
    teaching_rooms = entries.groupBy(name_key_or_null("room_id").alias("room")).agg(
        F.min(strip("room_id")).alias("to_room")
    )
    equipped = recorders_by_room(recorders, settings.match_rooms_by).filter(
        "n_candidates = 1"
    )
    by_recorder = teaching_rooms.join(equipped, "room").groupBy("recorder_id")
    room_counts = by_recorder.agg(
        count("*").alias("n_rooms"), expr("min(struct(room, to_room)) one")
    )
    return room_counts.filter("n_rooms = 1").select("one.*", "recorder_id")


def _find_unrecordable_slots(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return slots with events that are neither already booked nor bookable by an import.

    A slot has at most one event per calendar minute, which bounds the collected list of intervals.
    """
    requests = events.filter("n_candidates = 1")
    conflicts = find_overlapped_spans(
        requests, occupancy_during(requests, sessions), ["recorder_id"]
    )
    conflict_free = sparse_lookup_join(
        requests, conflicts, ["recorder_id", *UTC_SPAN], "anti"
    )
    bookable = admit_in_start_order(conflict_free, "recorder_id", EVENT_KEY)

    name_col = recording_name("module_ids", "room_id", "start_time").alias("name")
    session_names = sessions.select("name").distinct()
    booked = sparse_lookup_join(
        events.select(*EVENT_KEY, name_col), session_names, "name", "semi"
    ).drop("name")
    flagged = flag_events(events, bookable.unionByName(booked), "is_recorded")
    reason = expr("""CASE WHEN is_recorded THEN NULL
                            WHEN room IS NULL OR room = '' THEN 'no_room'
                            WHEN n_candidates = 0 THEN 'no_recorder'
                            WHEN n_candidates > 1 THEN 'ambiguous_recorder'
                            ELSE 'clash' END""")
    is_unrecordable = col("reason").isNotNull()
    slots = (
        flagged.withColumn("reason", reason)
        .groupBy(*BY_SLOT)
        .agg(
            F.min(
                when(is_unrecordable, struct("start_time", "reason", "room_id"))
            ).alias("first_lost"),
            F.sum(when(is_unrecordable, col("duration"))).alias("lost_minutes"),
            sort_array(collect_list(_to_minute_range("start_utc", "finish_utc"))).alias(
                "times"
            ),
        )
    )
    return slots.filter("first_lost IS NOT NULL").selectExpr(
        *SLOT_KEY,
        "first_lost.reason",
        "first_lost.room_id AS from_room",
        "lost_minutes",
        "times.starts",
        "times.ends",
        """array_max(transform(times, (span, i) -> get(times, i + 1).starts < span.ends)) IS TRUE
           AS overlaps_itself""",
    )


def _build_room_schedules(
    rooms: DataFrame, events: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Collect the ``starts`` and ``ends`` of the intervals when each room or its recorder is busy.

    The timetable has minute granularity, so intervals that start in the same minute are merged.
    """
    teaching = events.selectExpr("room", "start_utc", "finish_utc AS end_utc")
    recording = lookup_join(occupancy(sessions), rooms, "recorder_id", "inner").select(
        *teaching.columns
    )
    busy_intervals = (
        teaching.unionByName(recording)
        .withColumn("span", _to_minute_range(*UTC_SPAN))
        .groupBy("room", "span.starts")
        .agg(F.max("span.ends").alias("ends"))
    )
    schedules = busy_intervals.groupBy("room").agg(
        collect_list(struct("starts", "ends")).alias("times")
    )
    return rooms.join(schedules, "room", "left").select(
        "room",
        or_empty("times.starts").alias("starts"),
        or_empty("times.ends").alias("ends"),
    )


def _to_minute_range(start: str, end: str) -> Column:
    """Convert an interval to integer epoch minutes, rounded outward, for room assignment tasks."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    start_minute, end_minute = (
        seconds_between(epoch, bound).cast("double") / 60 for bound in (start, end)
    )
    return struct(floor(start_minute).alias("starts"), ceil(end_minute).alias("ends"))
