"""Reschedule or cancel bookings whose events have since been moved or removed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, concat, expr, lit, when

from slotcast.catalog.bookings import admit_requests
from slotcast.functions.arrays import id_set
from slotcast.functions.naming import NAME_SEPARATOR, recording_name, stable_id
from slotcast.functions.times import (
    format_day_first,
    seconds_between,
    timestamp_literal,
)
from slotcast.operators.intervals import UTC_SPAN
from slotcast.operators.joins import lookup_join
from slotcast.operators.ordering import first_per_group
from slotcast.plans.ledger import find_stale_bookings
from slotcast.plans.requests import with_recording_end
from slotcast.settings import ImportSettings
from slotcast.sources.schemas import EVENT_KEY, SLOT_KEY
from slotcast.sources.storage import materialize


def rebook(
    events: DataFrame, sessions: DataFrame, settings: ImportSettings
) -> DataFrame:
    """Return each stale booking's ``status`` and, if moved, its new event, ``name`` and times.

    All stale bookings first release their time slots. Those with no nearby event are ``cancelled``.
    The rest are processed in order of new start time. A booking is ``invalid`` if that time is past
    or the event has no duration, a ``duplicate`` if a retained session has the new name, in
    ``conflict`` if one uses any of its recorders at that time, and otherwise ``moved``.
    """
    stale = materialize(_with_new_events(events, sessions, settings))
    retained_sessions = sessions.join(stale, "session_id", "anti")
    existing_names = retained_sessions.select(
        "name", lit(True).alias("is_taken")
    ).distinct()
    is_upcoming = col("start_utc") >= timestamp_literal(settings.as_of)
    is_valid = is_upcoming & expr("end_utc > start_utc")
    status = (
        when(col("action") == "cancel", "cancelled")
        .when(~is_valid.eqNullSafe(True), "invalid")
        .when(col("is_taken"), "duplicate")
    )
    validated = materialize(
        lookup_join(stale, existing_names, "name").withColumn("status", status)
    )

    move_outcomes = _admit_moves(validated.filter("status IS NULL"), retained_sessions)
    outcomes = move_outcomes.unionByName(validated.filter("status IS NOT NULL"))
    outcomes = outcomes.withColumn(
        "duration_s", seconds_between(*UTC_SPAN).cast("double")
    )
    move_columns = (
        when(col("status") == "moved", col(column)).alias(column)
        for column in (*EVENT_KEY, "name", *UTC_SPAN, "duration_s")
    )
    return outcomes.select("session_id", "status", *move_columns)


def _with_new_events(
    events: DataFrame, sessions: DataFrame, settings: ImportSettings
) -> DataFrame:
    """Return stale bookings with their recorders and the first event matching their new name."""
    recordings = with_recording_end(events, settings.recovery_minutes)
    events = materialize(
        recordings.select(*EVENT_KEY, *UTC_SPAN, "module_ids", "room_id")
    )
    new_name = concat("label", lit(NAME_SEPARATOR), format_day_first("new_start"))
    stale = materialize(
        find_stale_bookings(events, sessions).withColumn("name", new_name)
    )

    name = recording_name("module_ids", "room_id", "start_time").alias("name")
    named_events = events.select(*EVENT_KEY, *UTC_SPAN, name)
    matching_events = lookup_join(
        named_events, stale.select("name").distinct(), "name", "semi"
    )
    recorders = sessions.select(
        "session_id", id_set("recorder_ids").alias("recorder_ids")
    )
    target_events = first_per_group(matching_events, ["name"], SLOT_KEY)
    return lookup_join(stale, target_events, "name").join(recorders, "session_id")


def _admit_moves(moves: DataFrame, retained_sessions: DataFrame) -> DataFrame:
    # Moves to the same event are already mutually exclusive if they all use the same recorders.
    # Otherwise, add a synthetic recorder id for the event so that at most one is admitted.
    has_same_recorders = expr(
        "min(recorder_ids) = max(recorder_ids) AND size(min(recorder_ids)) > 0"
    )
    move_groups = moves.groupBy("name").agg(has_same_recorders.alias("share_recorders"))
    synthetic_recorder_id = when(~col("share_recorders"), stable_id("event", "name"))
    requests = lookup_join(moves, move_groups, "name").withColumn(
        "recorder_ids", id_set(array_append("recorder_ids", synthetic_recorder_id))
    )
    order = ["start_utc", "session_id"]
    decisions = materialize(
        admit_requests(materialize(requests), retained_sessions, order)
    )
    admitted_moves = decisions.filter("is_admitted").selectExpr(
        "name", "session_id AS winner"
    )
    status = expr(
        "IF(is_admitted, 'moved', IF(winner < session_id, 'duplicate', 'conflict'))"
    )
    return (
        lookup_join(decisions, admitted_moves, "name")
        .withColumn("status", status)
        .select(*moves.columns)
    )
