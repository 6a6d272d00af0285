"""Resolve bookings, recurrences and reschedules, accounting for released recorders."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, least, lit, size

from slotcast.catalog.bookings import (
    expand_recurring,
    recording_requests,
    recurrence_rules,
)
from slotcast.catalog.model import filter_calls, session_end
from slotcast.catalog.replay.order import (
    MIN_CALL_ID,
    MAX_CALL_ID,
    with_preceding_max,
    with_valid_until,
)
from slotcast.functions.arrays import id_set
from slotcast.operators.admission import admit_in_priority_order
from slotcast.operators.intervals import UTC_SPAN, explode_by_day
from slotcast.operators.joins import (
    prefilter_by_keys,
    lookup_join,
    sparse_lookup_join,
    where_exists,
)
from slotcast.sources.storage import materialize, materialize_all

_log = logging.getLogger(__name__)

# Convergence has stalled if a pass's change count exceeds both this fraction of the previous
# pass's count and the short chain length.
_STALL_RATIO = 0.75
_SHORT_CHAIN_LENGTH = 6

# A slot request reserves a session's recorders from the requesting call until session deletion.
_SLOT_REQUEST_COLUMNS = [
    "call_id",
    "session_id",
    "recorder_ids",
    *UTC_SPAN,
    "died",
    "is_move",
]
_SLOT_REQUEST_KEY = ["call_id", "session_id"]
_METADATA_COLUMNS = ["call_id", "name", "folder_id", "creator_id", "is_broadcast"]


def resolve_bookings(
    calls: DataFrame, sessions: DataFrame, lives: DataFrame, time_zone: str
) -> DataFrame:
    """Return each slot request, keyed by ``call_id`` and ``session_id``, with ``is_admitted``.

    ``calls`` holds the calls whose required entities exist, and ``lives`` holds all entity
    lifetimes. Unless ``is_move`` is set, a row also has the metadata of the session to be created.
    """
    existing = sessions.select("session_id", "recorder_ids", "start_utc", "duration_s")
    known_sessions = (
        _deletion_call_ids(lives, "session")
        .join(existing, "session_id", "left")
        .withColumns(
            {
                "call_id": lit(MIN_CALL_ID),
                "recorder_ids": id_set("recorder_ids"),
                "end_utc": session_end(),
            }
        )
    )
    folder_deletions = _deletion_call_ids(lives, "folder")
    known_sessions, requests, rules = materialize_all(
        known_sessions,
        lookup_join(
            recording_requests(calls), folder_deletions, "folder_id"
        ).withColumn("is_move", lit(False)),
        lookup_join(
            _rules_with_metadata(calls, sessions), folder_deletions, "folder_id"
        ),
    )

    moves = filter_calls(calls, "update_recording_time").selectExpr(
        "call_id", "target_id AS session_id", *UTC_SPAN, "true AS is_move"
    )
    moves = lookup_join(
        moves, known_sessions.select("session_id", "recorder_ids", "died"), "session_id"
    )
    templates = known_sessions.filter("size(recorder_ids) > 0").selectExpr(
        "session_id AS target_id",
        "recorder_ids",
        "struct(call_id, start_utc, end_utc) AS stored",
    )
    # A stored session may reference a folder that never existed and so is never deleted.
    rules = rules.withColumn("died", coalesce("died", lit(MAX_CALL_ID)))
    one_off_requests, rules = materialize_all(
        requests.select(*_SLOT_REQUEST_COLUMNS).union(
            moves.select(*_SLOT_REQUEST_COLUMNS)
        ),
        lookup_join(
            rules,
            prefilter_by_keys(templates, rules, "target_id"),
            "target_id",
            "inner",
        ),
    )

    decisions = _resolve_until_converged(
        one_off_requests, rules, known_sessions.filter("end_utc IS NOT NULL"), time_zone
    )
    metadata = requests.unionByName(rules, allowMissingColumns=True).select(
        *_METADATA_COLUMNS
    )
    return decisions.join(metadata, "call_id", "left")


def _resolve_until_converged(
    one_off_requests: DataFrame, rules: DataFrame, sessions: DataFrame, time_zone: str
) -> DataFrame:
    """Re-evaluate requests against the previous pass's decisions until they converge.

    A decision depends only on earlier ones, so each pass corrects at least the earliest wrong one.
    After the first pass, only requests on recorders with changed decisions are re-evaluated. If
    convergence stalls, the changes form conflict chains, which are resolved in call order per
    recorder and week.
    """
    decisions = one_off_requests.withColumn("is_admitted", lit(True))
    dirty_recorders, n_changed = None, None
    while True:
        admitted = decisions.filter("is_admitted")
        occurrences = _occurrences(
            _filter_by_recorders(rules, dirty_recorders),
            admitted.filter("is_move"),
            time_zone,
        )
        requests, previous = materialize_all(
            _filter_by_recorders(one_off_requests, dirty_recorders).union(occurrences),
            _filter_by_recorders(decisions, dirty_recorders),
        )
        requested_recorders = (
            None
            if dirty_recorders is None
            else materialize(_distinct_recorders(requests))
        )
        reservations = materialize(
            _reservations(
                _filter_by_recorders(sessions, requested_recorders),
                _filter_by_recorders(admitted, requested_recorders),
            )
        )
        updated = materialize(
            _with_admission_flag(
                requests,
                _conflicting_requests(requests, reservations),
                is_admitted=False,
            )
        )

        row_counts = updated.unionByName(previous).groupBy(*updated.columns).count()
        changed = materialize(row_counts.filter("count = 1"))
        prev_n_changed = n_changed
        n_changed = changed.count()
        _log.info("Booking pass left %d verdicts unsettled", n_changed)
        if not n_changed:
            return decisions
        if prev_n_changed and n_changed > max(
            prev_n_changed * _STALL_RATIO, _SHORT_CHAIN_LENGTH
        ):
            updated = _resolve_conflict_chains(updated, changed, reservations)
        unaffected = decisions.join(previous, _SLOT_REQUEST_KEY, "anti")
        decisions, dirty_recorders = materialize_all(
            unaffected.unionByName(updated), _distinct_recorders(changed)
        )


def _resolve_conflict_chains(
    decisions: DataFrame, changed: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Re-evaluate the changed requests in call order, assuming all other decisions are correct."""
    unresolved = materialize(
        decisions.join(changed, _SLOT_REQUEST_KEY, "semi").drop("is_admitted")
    )
    rejected = _conflicting_requests(
        unresolved, reservations.join(changed, _SLOT_REQUEST_KEY, "anti")
    )
    requests = unresolved.join(rejected, _SLOT_REQUEST_KEY, "anti").selectExpr(
        "struct(call_id, start_utc, session_id) AS turn",
        "recorder_ids AS resources",
        *UTC_SPAN,
        "call_id AS held_from",
        "greatest(died, call_id + 1) AS held_until",
    )
    resolved = _with_admission_flag(
        unresolved, admit_in_priority_order(requests).select("turn.*"), is_admitted=True
    )
    return decisions.join(changed, _SLOT_REQUEST_KEY, "anti").unionByName(resolved)


def _with_admission_flag(
    requests: DataFrame, selected: DataFrame, is_admitted: bool
) -> DataFrame:
    """Set ``is_admitted`` to the given value for ``selected`` requests and negate it for others."""
    flags = selected.select(*_SLOT_REQUEST_KEY, lit(is_admitted).alias("is_admitted"))
    return sparse_lookup_join(requests, flags, _SLOT_REQUEST_KEY).fillna(
        not is_admitted, ["is_admitted"]
    )


def _distinct_recorders(requests: DataFrame) -> DataFrame:
    return requests.select(explode("recorder_ids").alias("recorder_id")).distinct()


def _filter_by_recorders(df: DataFrame, recorders: DataFrame | None) -> DataFrame:
    """Return the rows that reference any of ``recorders``, or all rows if it is ``None``."""
    if recorders is None:
        return df
    exploded = df.withColumn("recorder_id", explode("recorder_ids"))
    matched = lookup_join(exploded, recorders, "recorder_id", "semi").drop(
        "recorder_id"
    )
    # Only rows with multiple recorders can match more than once and need deduplication.
    is_multi_recorder = size("recorder_ids") > 1
    return matched.filter(~is_multi_recorder).unionByName(
        matched.filter(is_multi_recorder).distinct()
    )


def _deletion_call_ids(lives: DataFrame, kind: str) -> DataFrame:
    return lives.filter(col("kind") == kind).selectExpr(f"id AS {kind}_id", "died")


def _rules_with_metadata(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return recurrence rules with their caller and the session's name and folder at call time."""
    fields = ("name", "folder_id")
    initial_values = sessions.withColumn("call_id", lit(MIN_CALL_ID)).selectExpr(
        "session_id AS target_id",
        "call_id",
        *(f"struct(call_id, {field} AS text) AS {field}" for field in fields),
    )
    updates = filter_calls(calls, "update_session").selectExpr(
        "target_id",
        "call_id",
        *(
            f"IF(field = '{field}', struct(call_id, text), NULL) AS {field}"
            for field in fields
        ),
    )
    rules = recurrence_rules(calls)
    history = prefilter_by_keys(initial_values.unionByName(updates), rules, "target_id")
    rules = with_preceding_max(rules, history, "target_id", *fields)
    enriched = rules.withColumns({field: col(f"{field}.text") for field in fields})
    return enriched.withColumnRenamed("caller_id", "creator_id")


def _occurrences(rules: DataFrame, moves: DataFrame, time_zone: str) -> DataFrame:
    """Expand each rule into slot requests, using its session's time slot as of the rule's call."""
    move_history = moves.selectExpr(
        "session_id AS target_id",
        "call_id",
        "struct(call_id, start_utc, end_utc) AS moved",
    )
    series = with_preceding_max(rules, move_history, "target_id", "moved").withColumns(
        {name: coalesce("moved", "stored")[name] for name in UTC_SPAN}
    )
    occurrences = expand_recurring(series.filter("end_utc IS NOT NULL"), time_zone)
    return occurrences.withColumn("is_move", lit(False)).select(*_SLOT_REQUEST_COLUMNS)


def _reservations(sessions: DataFrame, admitted: DataFrame) -> DataFrame:
    """Return each reserved time slot with its validity range, from ``call_id`` to ``until``."""
    moves = admitted.filter("is_move")
    first_moves = moves.groupBy("session_id").agg(F.min("call_id").alias("until"))
    reservations = (
        sessions.join(first_moves, "session_id", "left")
        .unionByName(with_valid_until(moves, "session_id"), allowMissingColumns=True)
        .unionByName(admitted.filter("NOT is_move"), allowMissingColumns=True)
    )
    return reservations.withColumn("until", least("until", "died"))


def _conflicting_requests(requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Return the keys of requests that overlap another session's active reservation."""
    requested, reserved = (
        explode_by_day(df.withColumn("recorder_id", explode("recorder_ids")))
        for df in (requests, reservations)
    )
    is_conflict = expr("""
        other.start_utc < own.end_utc AND own.start_utc < other.end_utc
        AND (other.call_id, other.start_utc) < (own.call_id, own.start_utc)
        AND own.call_id < other.until AND other.session_id <> own.session_id
    """)
    join_keys = ["recorder_id", "day"]
    conflicts = where_exists(
        requested,
        prefilter_by_keys(reserved, requested, join_keys),
        join_keys,
        is_conflict,
    )
    return conflicts.select(*_SLOT_REQUEST_KEY).distinct()
