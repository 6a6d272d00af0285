"""Job entry points for the reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from slotcast.reports import clashes, estimates, recordings, rooms, snapshots, teaching
from slotcast.settings import AS_OF, TIME_ZONE
from slotcast.sources.storage import output_folder, write_table
from slotcast.sources.tables import read_table, read_tables
from slotcast.timetable.events import build_teaching_events
from slotcast.timetable.model import filter_by_date_range, scan_timetable


def room_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that overlap in the same room, the usual cause of refused recordings."""
    return rooms.find_double_bookings(_events(spark, data_dir))


def room_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each room's teaching week is booked and how much is actually occupied."""
    return rooms.compute_utilisation(_events(spark, data_dir))


def rooms_to_equip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each department's top ten rooms without a recorder by unrecorded teaching time."""
    return rooms.rank_unequipped_rooms(
        _events(spark, data_dir), read_table(spark, data_dir, "recorders")
    )


def room_recorder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each timetabled room against recorder names and flag likely typos."""
    return rooms.audit_names(*read_tables(spark, data_dir, "timetable", "recorders"))


def lecturer_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a lecturer is timetabled in overlapping events."""
    return clashes.count_daily_clashes(
        _events(spark, data_dir), read_table(spark, data_dir, "timetable")
    )


def lecturer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lecturer's weekly workload and running total, apportioning co-taught events."""
    entries = read_table(spark, data_dir, "timetable")
    return teaching.compute_weekly_workload(_events(spark, data_dir), entries)


def teaching_hours_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and recordable teaching time by set, department and class, with subtotals."""
    recorders = read_table(spark, data_dir, "recorders")
    return teaching.summarize_hours(_events(spark, data_dir), recorders)


def teaching_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams of lecturers connected by co-teaching, each of which could share one folder."""
    return teaching.find_co_teaching_teams(read_table(spark, data_dir, "timetable"))


def capture_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Compute recording coverage of past teaching by department and week."""
    recorders, sessions = read_tables(spark, data_dir, "recorders", "sessions")
    past_timetable = filter_by_date_range(
        scan_timetable(spark, data_dir), None, as_of.date() + timedelta(days=1)
    )
    events = build_teaching_events(past_timetable, time_zone, with_lists=False)
    return recordings.compute_coverage(events, recorders, sessions, as_of)


def bookings_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose recorder is missing, faulty, unresponsive or double-booked."""
    return recordings.find_at_risk_bookings(
        *read_tables(spark, data_dir, "sessions", "recorders")
    )


def recorder_free_periods(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find each recorder's free periods of at least an hour in the next two weeks."""
    return recordings.find_free_periods(
        *read_tables(spark, data_dir, "recorders", "sessions"), as_of
    )


def peak_recording_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily recorded time and peak concurrency for capture service capacity planning."""
    return recordings.compute_daily_load(read_table(spark, data_dir, "sessions"))


def feed_snapshot_diff(
    spark: SparkSession, data_dir: str, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Return the additions, cancellations and changes between consecutive snapshots."""
    return snapshots.diff_snapshots(
        read_table(spark, data_dir, "event_feed"), time_zone
    )


def event_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each event's version history, for point-in-time queries of the importer's input."""
    history = snapshots.build_version_history(read_table(spark, data_dir, "event_feed"))
    return write_table(
        history, f"{output_folder(spark, out_dir, 'reports')}/event_history"
    )


def approx_teaching_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct lecturers, modules and rooms by department, by set and overall."""
    return estimates.estimate_distinct_counts(read_table(spark, data_dir, "timetable"))


def approx_recording_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of recording length by week and state, for storage planning."""
    return estimates.estimate_length_percentiles(
        read_table(spark, data_dir, "sessions")
    )


def approx_session_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users can view each session."""
    tables = read_tables(spark, data_dir, "sessions", "folders", "access_principals")
    return estimates.estimate_session_audiences(*tables)


def approx_catch_all_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catch-all rooms, logins and modules that appear in at least 1% of timetable entries."""
    return estimates.find_frequent_values(read_table(spark, data_dir, "timetable"))


def _events(
    spark: SparkSession, data_dir: str, time_zone: str = TIME_ZONE
) -> DataFrame:
    return build_teaching_events(
        scan_timetable(spark, data_dir), time_zone, with_lists=False
    )
