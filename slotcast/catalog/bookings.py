"""First-come, first-served booking of one-off and recurring recordings, and rescheduling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    timestamp_add,
)

from slotcast.catalog.model import (
    filter_calls,
    occupancy,
    occupancy_during,
    session_end,
)
from slotcast.functions.arrays import id_set, or_empty, sorted_set
from slotcast.functions.naming import EMPTY_GUID, stable_id
from slotcast.functions.times import seconds_between, to_local, to_utc
from slotcast.operators.admission import admit_in_priority_order
from slotcast.operators.intervals import UTC_SPAN, count_overlaps, overlap_join
from slotcast.operators.joins import lookup_join, sparse_lookup_join
from slotcast.operators.ordering import first_per_group
from slotcast.settings import TIME_ZONE
from slotcast.sources.schemas import WEEKDAYS
from slotcast.sources.storage import materialize

_SESSION_SPAN = ("session_start", "session_end")
_DEFAULT_FLAGS = {
    "is_broadcast": False,
    "is_public": False,
    "inherit_viewer_access": True,
}


def recording_requests(calls: DataFrame) -> DataFrame:
    """Return deduplicated ``schedule_recording`` calls, mapped to session columns."""
    return (
        filter_calls(calls, "schedule_recording")
        .withColumn("recorder_ids", id_set("ids"))
        .selectExpr(
            "call_id",
            "text AS name",
            "folder_id",
            "caller_id AS creator_id",
            "flag AS is_broadcast",
            "recorder_ids",
            *UTC_SPAN,
            "(size(ids) > 0 AND forall(ids, id -> id IS NOT NULL)) IS TRUE AS has_recorders",
        )
        .distinct()
        .withColumn("session_id", stable_id("booked session", "call_id"))
    )


def validate_requests(requests: DataFrame, recorders: DataFrame) -> DataFrame:
    """Add ``is_valid``: the duration is positive and recorders are listed, all of which exist."""
    recorder_ids = recorders.select("recorder_id")
    unmatched = lookup_join(
        _explode_recorders(requests, "call_id"), recorder_ids, "recorder_id", "anti"
    )
    invalid_calls = unmatched.select(
        "call_id", lit(True).alias("names_unknown")
    ).distinct()
    is_valid = expr(
        "(has_recorders AND names_unknown IS NULL AND end_utc > start_utc) IS TRUE"
    )
    flagged = requests.join(invalid_calls, "call_id", "left")
    return flagged.select(*requests.columns, is_valid.alias("is_valid"))


def find_conflicts(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return overlapping request-session pairs per recorder, with the overlap in seconds."""
    requested_slots = _explode_recorders(
        requests.filter("end_utc > start_utc"), "call_id"
    )
    occupied_slots = occupancy(sessions, "name").toDF(
        "session_id", "recorder_id", *_SESSION_SPAN, "session_name"
    )
    overlap_s = seconds_between(
        greatest("start_utc", "session_start"), least("end_utc", "session_end")
    )
    return overlap_join(
        requested_slots, occupied_slots, ["recorder_id"], UTC_SPAN, _SESSION_SPAN
    ).select(
        "call_id",
        "recorder_id",
        "session_id",
        "session_name",
        *_SESSION_SPAN,
        overlap_s.cast("double").alias("overlap_s"),
    )


def admit_requests(
    requests: DataFrame, sessions: DataFrame, order_by: list[str]
) -> DataFrame:
    """Add ``is_admitted`` to requests for ``recorder_ids``, ordered by the unique key ``order_by``.

    A request is admitted if it overlaps no session and no previously admitted request. The optional
    ``n_own`` column is the number of overlapping sessions per recorder that belong to the request
    itself and are ignored. ``requests`` is scanned multiple times.
    """
    requests = requests.withColumn("turn", struct(*order_by))
    if "n_own" not in requests.columns:
        requests = requests.withColumn("n_own", lit(0))
    requested_slots = _explode_recorders(requests, "turn", "n_own")
    occupied_slots = occupancy_during(requests, sessions)
    overlap_counts = count_overlaps(
        requested_slots, occupied_slots, ["recorder_id"]
    ).filter("n_overlaps > 0")
    overlapping = lookup_join(
        requested_slots, overlap_counts, ["recorder_id", *UTC_SPAN], "inner"
    )
    candidates = requests.join(
        overlapping.filter("n_overlaps > n_own").select("turn"), "turn", "anti"
    )
    admitted = admit_in_priority_order(
        candidates.selectExpr("turn", "recorder_ids AS resources", *UTC_SPAN)
    )
    decisions = requests.join(
        admitted.withColumn("is_admitted", lit(True)), "turn", "left"
    )
    return decisions.fillna(False, ["is_admitted"]).drop("turn", "n_own")


def book_recordings(
    calls: DataFrame, recorders: DataFrame, sessions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the service's result for each ``schedule_recording`` call, and the new sessions.

    The status is ``invalid``, ``scheduled`` or ``conflict``. For a conflict, the result lists the
    overlapping sessions and previously scheduled calls.
    """
    requests = materialize(validate_requests(recording_requests(calls), recorders))
    decisions = materialize(
        admit_requests(requests.filter("is_valid"), sessions, ["call_id"])
    )
    admitted = decisions.filter("is_admitted")
    rejected = decisions.filter("NOT is_admitted")

    session_conflicts = (
        find_conflicts(rejected, sessions)
        .groupBy("call_id")
        .agg(sorted_set("session_id").alias("sessions"))
    )
    admitted_slots = _explode_recorders(admitted, "call_id").toDF(
        "rival_id", "recorder_id", *_SESSION_SPAN
    )
    call_conflicts = (
        overlap_join(
            _explode_recorders(rejected, "call_id"),
            admitted_slots,
            ["recorder_id"],
            UTC_SPAN,
            _SESSION_SPAN,
        )
        .filter("rival_id < call_id")
        .groupBy("call_id")
        .agg(sorted_set("rival_id").alias("calls"))
    )
    results = (
        decisions.unionByName(requests.filter("NOT is_valid"), allowMissingColumns=True)
        .join(session_conflicts, "call_id", "left")
        .join(call_conflicts, "call_id", "left")
        .select(
            "call_id",
            expr(
                "IF(is_valid, IF(is_admitted, 'scheduled', 'conflict'), 'invalid') AS status"
            ),
            or_empty("sessions").alias("conflicting_sessions"),
            or_empty("calls").alias("conflicting_calls"),
            expr(f"IF(is_admitted, session_id, '{EMPTY_GUID}') AS session_id"),
        )
    )
    return results, to_session_rows(admitted, like=sessions)


def to_session_rows(bookings: DataFrame, like: DataFrame) -> DataFrame:
    """Conform admitted requests to the session table schema, using defaults for missing values."""
    duration = seconds_between(*UTC_SPAN).cast("double")
    scheduled = bookings.withColumns(
        {"duration_s": duration, "state": lit("Scheduled")}
    )
    sessions = (
        like.limit(0)
        .unionByName(scheduled, allowMissingColumns=True)
        .select(*like.columns)
    )
    return sessions.fillna(_DEFAULT_FLAGS).withColumn(
        "viewer_ids", or_empty("viewer_ids")
    )


def recurrence_rules(calls: DataFrame) -> DataFrame:
    """Return deduplicated ``schedule_recurring`` calls with ``week_days`` and ``last_date``."""
    rules = filter_calls(calls, "schedule_recurring").selectExpr(
        "call_id",
        "caller_id",
        "target_id",
        "week_days",
        "CAST(end_utc AS date) AS last_date",
    )
    return rules.distinct()


def expand_recurring(series: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Expand each recurrence rule into one row per ``local_date``, with the occurrence's times.

    ``series`` is :func:`recurrence_rules` joined with the ``start_utc`` and ``end_utc`` of the
    target sessions. Each occurrence preserves the local time of day and the elapsed duration.
    """
    localized = series.withColumn("local_start", to_local("start_utc", time_zone))
    n_days = datediff("last_date", col("local_start").cast("date"))
    days = localized.filter(n_days > 0).withColumn(
        "day", explode(sequence(lit(1), n_days))
    )
    local_start = timestamp_add("DAY", "day", "local_start")
    start_utc = to_utc(local_start, time_zone)
    candidates = days.withColumns(
        {
            "local_date": local_start.cast("date"),
            "start_utc": start_utc,
            "end_utc": start_utc + (col("end_utc") - col("start_utc")),
        }
    )
    weekday = get(lit(list(WEEKDAYS)), F.weekday("local_date"))
    return (
        candidates.filter(array_contains("week_days", weekday))
        .withColumn(
            "session_id", stable_id("repeated session", "call_id", "local_date")
        )
        .drop("local_start", "day", "week_days", "last_date")
    )


def book_recurring(
    calls: DataFrame, sessions: DataFrame, time_zone: str = TIME_ZONE
) -> tuple[DataFrame, DataFrame]:
    """Return the result for each ``schedule_recurring`` occurrence, and the new sessions."""
    templates = (
        sessions.withColumns(
            {"recorder_ids": id_set("recorder_ids"), "end_utc": session_end()}
        )
        .filter("end_utc IS NOT NULL AND size(recorder_ids) > 0")
        .withColumnRenamed("session_id", "target_id")
        .drop("external_id", "status_message")
    )
    series = lookup_join(recurrence_rules(calls), templates, "target_id", "inner")
    occurrences = materialize(expand_recurring(series, time_zone))
    decisions = admit_requests(occurrences, sessions, ["call_id", "local_date"])
    results = decisions.selectExpr(
        "call_id",
        "local_date",
        "target_id",
        *UTC_SPAN,
        "IF(is_admitted, 'scheduled', 'conflict') AS status",
    )
    return results, to_session_rows(decisions.filter("is_admitted"), like=sessions)


def move_sessions(calls: DataFrame, sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply each session's latest ``update_recording_time`` call; return results and sessions.

    A rescheduled session's original slot still blocks other moves in the same batch, so the
    accepted moves can be applied in any order.
    """
    updates = filter_calls(calls, "update_recording_time").filter(
        "target_id IS NOT NULL"
    )
    latest_updates = first_per_group(updates, ["target_id"], [desc("call_id")])
    existing = sessions.select(
        "session_id",
        id_set("recorder_ids").alias("recorder_ids"),
        col("start_utc").alias("session_start"),
        session_end().alias("session_end"),
        "duration_s",
    )
    moves = materialize(
        latest_updates.selectExpr("target_id AS session_id", "call_id", *UTC_SPAN)
        .join(existing, "session_id", "left")
        .selectExpr(
            "*",
            "IF(session_start < end_utc AND start_utc < session_end, 1, 0) AS n_own",
            """CASE WHEN recorder_ids IS NULL THEN 'unknown_session'
                    WHEN (end_utc > start_utc) IS NOT TRUE THEN 'invalid'
                    WHEN size(recorder_ids) = 0 THEN 'moved' END AS status""",
        )
    )
    decisions = admit_requests(
        moves.filter("status IS NULL"), sessions, ["call_id"]
    ).withColumn("status", expr("IF(is_admitted, 'moved', 'conflict')"))
    results = (
        decisions.unionByName(
            moves.filter("status IS NOT NULL"), allowMissingColumns=True
        )
        .withColumn("new_duration_s", seconds_between(*UTC_SPAN).cast("double"))
        .selectExpr(
            "session_id",
            "call_id",
            "status",
            "IF(status = 'moved', start_utc, session_start) AS start_utc",
            "IF(status = 'moved', new_duration_s, duration_s) AS duration_s",
        )
    )
    return results, update_session_times(sessions, results.filter("status = 'moved'"))


def update_session_times(
    sessions: DataFrame, moves: DataFrame, *extra_columns: str
) -> DataFrame:
    """Update session times and ``extra_columns`` from ``moves`` (at most one row per session)."""
    update_columns = ["start_utc", "duration_s", *extra_columns]
    updates = moves.select("session_id", struct(*update_columns).alias("moved"))
    update_exprs = {name: coalesce(f"moved.{name}", name) for name in update_columns}
    return (
        sparse_lookup_join(sessions, updates, "session_id")
        .withColumns(update_exprs)
        .drop("moved")
    )


def _explode_recorders(requests: DataFrame, *columns: str) -> DataFrame:
    """Explode ``recorder_ids`` into one row per request and recorder."""
    return requests.select(
        *columns, explode("recorder_ids").alias("recorder_id"), *UTC_SPAN
    )
