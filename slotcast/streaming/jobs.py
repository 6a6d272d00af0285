"""Entry points for streaming jobs that process all available data and then stop.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint. ``files_per_batch`` limits
the number of input files per micro-batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.catalog.model import scan_catalog
from slotcast.plans.recorders import filter_recordable
from slotcast.settings import DEFAULT_SETTINGS, ImportSettings
from slotcast.sources.schemas import EVENT_KEY
from slotcast.sources.storage import output_folder
from slotcast.sources.tables import read_table, stream_table
from slotcast.streaming.edits import ChangeRates, EditBursts, LateChangeAlerts
from slotcast.streaming.feed import CurrentEvents, MissedEvents
from slotcast.streaming.service import AccessPeriods, RecorderOutages
from slotcast.streaming.snapshots import BookingSync, SnapshotImport
from slotcast.timetable.events import build_teaching_events
from slotcast.timetable.model import scan_timetable


def incremental_import_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Import event snapshots incrementally, booking each event once, and return all outcomes."""
    path = output_folder(spark, out_dir, "import")
    read_feed = partial(read_table, spark, data_dir, "event_feed")
    job = SnapshotImport(
        spark, path, read_feed, scan_catalog(spark, data_dir), settings
    )
    outcomes = job.catch_up(
        stream_table(spark, data_dir, "event_feed", files_per_batch)
    )
    return outcomes.select(
        "as_of_utc", *EVENT_KEY, "start_utc", "end_utc", "status", "recorder_id"
    )


def stream_booking_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sync bookings with the snapshots, withdrawing and rebooking as events change.

    Returns the full booking history, including the time and reason of any withdrawal.
    """
    path = output_folder(spark, out_dir, "import")
    read_feed = partial(read_table, spark, data_dir, "event_feed")
    job = BookingSync(spark, path, read_feed, scan_catalog(spark, data_dir), settings)
    return job.catch_up(stream_table(spark, data_dir, "event_feed", files_per_batch))


def stream_event_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert feed rows into a table of current events, handling late and duplicate rows."""
    job = CurrentEvents(spark, output_folder(spark, out_dir, "current-events"))
    return job.catch_up(stream_table(spark, data_dir, "event_feed", files_per_batch))


def stream_missed_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Track events that never appeared in an import run's look-ahead window, with the reason."""
    job = MissedEvents(spark, output_folder(spark, out_dir, "missed-events"), settings)
    return job.catch_up(stream_table(spark, data_dir, "event_feed", files_per_batch))


def stream_change_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count timetable edits per hour, set and type as they arrive."""
    job = ChangeRates(spark, output_folder(spark, out_dir, "change-rates"))
    return job.catch_up(stream_table(spark, data_dir, "slot_changes", files_per_batch))


def stream_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each slot's edits into bursts, so it is rebooked per burst instead of per edit."""
    job = EditBursts(spark, output_folder(spark, out_dir, "edit-bursts"))
    return job.catch_up(stream_table(spark, data_dir, "slot_changes", files_per_batch))


def stream_late_change_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert when a slot is edited while it has a recordable event in the look-ahead window."""
    events = build_teaching_events(scan_timetable(spark, data_dir), with_lists=False)
    recordable_events = filter_recordable(
        events, read_table(spark, data_dir, "recorders")
    )
    job = LateChangeAlerts(
        spark, output_folder(spark, out_dir, "late-changes"), recordable_events
    )
    return job.catch_up(stream_table(spark, data_dir, "slot_changes", files_per_batch))


def stream_recorder_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process recorder poll pages as they arrive and report each recorder's outages."""
    job = RecorderOutages(spark, output_folder(spark, out_dir, "outages"))
    return job.catch_up(stream_table(spark, data_dir, "landed_files", files_per_batch))


def stream_access_periods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain an audit trail of access periods and their grantors from incoming service calls."""
    job = AccessPeriods(spark, output_folder(spark, out_dir, "access-periods"))
    return job.catch_up(stream_table(spark, data_dir, "service_calls", files_per_batch))
