"""Reports on recording coverage, at-risk bookings, recorder availability and service load."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    timestamp_add,
    when,
)

from slotcast.catalog.model import captures_audio, has_failed, occupancy, session_end
from slotcast.functions.arrays import id_set
from slotcast.functions.text import code_or_empty, name_key
from slotcast.functions.times import (
    add_seconds,
    seconds_between,
    timestamp_literal,
    week_start,
)
from slotcast.operators.intervals import (
    UTC_SPAN,
    explode_by_day,
    count_mutual_overlaps,
    build_depth_timeline,
)
from slotcast.operators.joins import lookup_join
from slotcast.plans.recorders import match_recorder
from slotcast.sources.schemas import OUT_OF_ORDER_STATES
from slotcast.sources.storage import materialize


def compute_coverage(
    events: DataFrame, recorders: DataFrame, sessions: DataFrame, as_of: datetime
) -> DataFrame:
    """Count past events, those with a recorder and those recorded, by department and week.

    An event is recorded if one successful session in its room covers at least half of it.
    """
    past_events = events.filter("finish_utc > start_utc").filter(
        col("finish_utc") <= timestamp_literal(as_of)
    )
    duration_s = seconds_between("start_utc", "finish_utc")
    # A session that covers half of an event includes its midpoint, so joining on that day suffices.
    midpoint = add_seconds("start_utc", duration_s.cast("double") / 2)
    matched_events = match_recorder(past_events, recorders).withColumn(
        "day", midpoint.cast("date")
    )

    def covers_half(session: Column) -> Column:
        overlap = least(session["end_utc"], "finish_utc") - greatest(
            session["start_utc"], "start_utc"
        )
        return overlap + overlap >= col("finish_utc") - col("start_utc")

    return (
        lookup_join(
            matched_events,
            materialize(_captures_by_day(recorders, sessions)),
            ["room", "day"],
        )
        .groupBy(
            code_or_empty("dept_id").alias("dept_id"),
            week_start("start_time").alias("week_start"),
        )
        .agg(
            count("*").alias("n_events"),
            count_if(col("n_candidates") > 0).alias("n_equipped"),
            count_if(exists("captures", covers_half)).alias("n_recorded"),
        )
        .withColumn("coverage", expr("n_recorded / n_events"))
    )


def _captures_by_day(recorders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Collect successful session intervals by room and day, treating end times as inclusive.

    Sessions contained in another are dropped, leaving at most one per start time.
    """
    successful_sessions = occupancy(
        sessions.filter((col("state") == "Complete") & ~has_failed())
    )
    recorder_rooms = recorders.select("recorder_id", name_key("name").alias("room"))
    longest_sessions = (
        lookup_join(successful_sessions, recorder_rooms, "recorder_id", "inner")
        .groupBy("room", "start_utc")
        .agg(F.max("end_utc").alias("end_utc"))
        .withColumn("just_after", timestamp_add("MICROSECOND", lit(1), "end_utc"))
    )
    window = Window.partitionBy("room", "day").orderBy("start_utc")
    prev_max_end = F.max("end_utc").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        explode_by_day(longest_sessions, ("start_utc", "just_after"))
        .withColumn("reached", prev_max_end)
        .filter("reached IS NULL OR end_utc > reached")
        .groupBy("room", "day")
        .agg(collect_list(struct(*UTC_SPAN)).alias("captures"))
    )


def find_at_risk_bookings(sessions: DataFrame, recorders: DataFrame) -> DataFrame:
    """Return scheduled session-recorder pairs that may fail to record, with their ``problems``."""
    bookings = sessions.filter("state = 'Scheduled'").select(
        "session_id",
        explode(id_set("recorder_ids")).alias("recorder_id"),
        "start_utc",
        session_end().alias("end_utc"),
    )
    recorder_health = recorders.select(
        "recorder_id", "state", captures_audio().alias("has_audio")
    )
    overlaps = count_mutual_overlaps(occupancy(sessions), ["recorder_id"]).filter(
        "n_overlaps > 0"
    )
    problems = array(
        when(col("has_audio").isNull(), "unknown_recorder"),
        when(col("state").isin(*OUT_OF_ORDER_STATES), "out_of_order"),
        when(~col("has_audio"), "no_audio"),
        when(col("n_overlaps") > 0, "overlap"),
    )
    enriched = lookup_join(
        lookup_join(bookings, recorder_health, "recorder_id"),
        overlaps,
        ["recorder_id", *UTC_SPAN],
    )
    return enriched.select(
        "session_id",
        "recorder_id",
        "start_utc",
        array_compact(problems).alias("problems"),
    ).filter("size(problems) > 0")


def find_free_periods(
    recorders: DataFrame,
    sessions: DataFrame,
    as_of: datetime,
    horizon: timedelta = timedelta(days=14),
    min_duration: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return each recorder's free intervals of at least ``min_duration`` within the horizon."""
    horizon_start = timestamp_literal(as_of)
    horizon_end = timestamp_literal(as_of + horizon)
    min_gap_s = min_duration.total_seconds()
    # No qualifying gap fits between sessions that start within `min_duration` of each other.
    # Merging them leaves at most one row per recorder and time bucket of that size.
    busy_intervals = (
        occupancy(sessions)
        .filter((col("end_utc") > horizon_start) & (col("start_utc") < horizon_end))
        .withColumn("start_utc", greatest("start_utc", horizon_start))
        .groupBy(
            "recorder_id",
            floor(seconds_between(horizon_start, "start_utc") / min_gap_s),
        )
        .agg(F.min("start_utc").alias("free_to"), F.max("end_utc").alias("end_utc"))
        .join(recorders, "recorder_id", "semi")
        .select("recorder_id", "free_to", "end_utc")
    )
    window = Window.partitionBy("recorder_id").orderBy("free_to")
    prev_max_end = F.max("end_utc").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = busy_intervals.union(
        recorders.select("recorder_id", horizon_end, horizon_end)
    ).select(
        "recorder_id",
        coalesce(prev_max_end, horizon_start).alias("free_from"),
        "free_to",
    )
    with_duration = gaps.withColumn(
        "free_s", seconds_between("free_from", "free_to").cast("double")
    )
    return with_duration.filter(col("free_s") >= min_gap_s)


def compute_daily_load(sessions: DataFrame) -> DataFrame:
    """Compute the session count, recorded seconds and peak concurrency for each UTC day."""
    intervals = sessions.filter(size(id_set("recorder_ids")) > 0).select(
        "start_utc", session_end().alias("end_utc")
    )
    timeline = build_depth_timeline(intervals.filter("end_utc IS NOT NULL"), [])
    recorded_s = F.sum(col("depth") * seconds_between("instant", "until"))
    return timeline.groupBy("day").agg(
        F.sum("n_entered").alias("n_sessions"),
        recorded_s.cast("double").alias("recorded_s"),
        F.max("depth").alias("peak"),
        min_by("instant", struct(-col("depth"), "instant")).alias("peak_at"),
    )
