"""Job entry points for the import pipeline and its individual steps."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from slotcast.catalog.folders import add_top_level_folders
from slotcast.catalog.model import Catalog, scan_catalog
from slotcast.functions.naming import stable_id
from slotcast.functions.text import name_key
from slotcast.functions.times import timestamp_literal
from slotcast.operators.joins import lookup_join
from slotcast.operators.ordering import first_per_group
from slotcast.plans import ledger, people, portable, rebooking, room_moves
from slotcast.plans.actions import list_actions, list_audiences
from slotcast.plans.delivery import Deliver, ReplayService
from slotcast.plans.folders import closest_folders, new_folders, resolve_folders
from slotcast.plans.importer import ImportRun, events_near_lookahead
from slotcast.plans.recorders import (
    ALL_MATCH_METHODS,
    match_recorder,
    filter_recordable,
)
from slotcast.plans.requests import build_requests, with_recording_end
from slotcast.plans.store import ACTION_TABLES, ImportStore
from slotcast.plans.submit import Submission
from slotcast.settings import DEFAULT_SETTINGS, TIME_ZONE, ImportSettings
from slotcast.sources import events_csv, recorder_pages
from slotcast.sources.database import scan_view
from slotcast.sources.feed import get_latest_events, with_utc_times
from slotcast.sources.schemas import BY_EVENT, EVENT_KEY
from slotcast.sources.storage import (
    in_parallel,
    materialize,
    output_folder,
    write_table,
)
from slotcast.sources.tables import read_table, read_tables, save_snapshot
from slotcast.timetable.events import build_teaching_events
from slotcast.timetable.model import scan_timetable

# Start on the first day of teaching, with an unbounded look-ahead window.
WHOLE_TERM = ImportSettings(as_of=datetime(2024, 1, 8), lookahead_hours=None)
PRIVATE_FOLDERS = ImportSettings(public_folders=False)

_OUTCOME_COLUMNS = [*EVENT_KEY, "start_utc", "end_utc", "status", "recorder_id"]


def timetable_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
    run_id: int | None = None,
) -> DataFrame:
    """Book recordings for the events in the look-ahead window and return each event's outcome.

    Writes the new folders, users, grants and bookings, and the ledger. Runs that share ``out_dir``
    are idempotent. A run takes the next available id, or overwrites run ``run_id`` if given.
    """
    run = _run_timetable_import(spark, data_dir, out_dir, settings, run_id)
    return run.read("outcomes").select(*_OUTCOME_COLUMNS, "session_id")


def timetable_import_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
    run_id: int | None = None,
) -> DataFrame:
    """Run the import and return its actions, read back from the output tables."""
    run = _run_timetable_import(spark, data_dir, out_dir, settings, run_id)
    return list_actions(*(run.read(table) for table in ACTION_TABLES))


def timetable_import_rerun(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
    hours_later: Sequence[int] = (0, 0, 12),
) -> DataFrame:
    """Run the import several times against one ledger and report which run booked each event.

    Runs are numbered from 1 and offset from ``settings.as_of`` by ``hours_later``. By default the
    second repeats the first, and the third looks further ahead. The timetable is expanded once for
    all runs, and runs that have already completed in ``out_dir`` are skipped.
    """
    store = _open_store(spark, out_dir)
    catalog = scan_catalog(spark, data_dir)
    full_span_settings = settings.shifted(min(hours_later)).extended(
        max(hours_later) - min(hours_later)
    )
    events, entries = events_near_lookahead(
        scan_timetable(spark, data_dir), full_span_settings
    )
    events, outcomes_per_run = materialize(events), []
    for run_number, hours in enumerate(hours_later, start=1):
        label = f"rerun-{run_number}-{settings.shifted(hours).as_of:%Y%m%dT%H%M%S}"
        if not store.labelled(label):
            run = ImportRun(store, catalog, settings.shifted(hours), label=label)
            run.import_events(events, entries)
        run_outcomes = store.read("outcomes", [*store.labelled(label)])
        outcomes_per_run.append(run_outcomes.withColumn("run", lit(run_number)))

    outcomes = reduce(DataFrame.unionByName, outcomes_per_run)
    booking_key = [*EVENT_KEY, "session_id"]
    booked = outcomes.filter("status = 'scheduled'").selectExpr(
        *booking_key, "run AS booked_in_run"
    )
    with_booking_run = outcomes.join(booked, booking_key, "left")
    return with_booking_run.select(
        "run", *EVENT_KEY, "status", "booked_in_run", "session_id"
    )


def private_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = PRIVATE_FOLDERS,
) -> DataFrame:
    """Run the import with private folders, sharing each recording with its modules' student groups.

    Returns the viewers of each new session. The grants are stored as actions, to be sent once the
    service has accepted their booking.
    """
    run = _run_timetable_import(spark, data_dir, out_dir, settings)
    catalog = scan_catalog(spark, data_dir)
    return list_audiences(run.read("bookings"), run.read("viewer_grants"), catalog)


def submit_import_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
    deliver: Deliver | None = None,
) -> DataFrame:
    """Run the import, submit its actions, reconcile the ledger and return the receipts.

    ``deliver`` sends the calls to the service. The default replays the ``service_responses`` table.
    """
    store = _open_store(spark, out_dir)
    _run_timetable_import(spark, data_dir, store.path, settings)
    deliver = deliver or ReplayService(read_table(spark, data_dir, "service_responses"))
    submission = Submission(spark, store)
    receipts = submission.send(deliver)
    submission.reconcile()
    return receipts


def ledger_reconcile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
    hours_later: int = 4,
) -> DataFrame:
    """Submit an import, then plan a second run that treats only accepted actions as applied.

    Returns each event's ``receipt`` and accepted ``session_id`` from the first run, its
    ``next_status`` in the second, and whether its folder must still be created (``needs_folder``).
    """
    store = _open_store(spark, out_dir)
    first_run_id = store.next_run_id()
    receipts = submit_import_actions(spark, data_dir, store.path, settings).filter(
        "action = 'book'"
    )
    second_run = _run_timetable_import(
        spark, data_dir, store.path, settings.shifted(hours_later)
    )

    responses = receipts.selectExpr(
        "action_id AS session_id", "status AS receipt", "returned_id"
    )
    booking_receipts = store.read("bookings", [first_run_id]).join(
        responses, "session_id"
    )
    first_outcomes = (
        store.read("outcomes", [first_run_id])
        .select(*EVENT_KEY)
        .join(booking_receipts, EVENT_KEY, "left")
    )
    missing_folders = second_run.read("folders").select(
        name_key("name").alias("folder_key"), "folder_id"
    )
    second_outcomes = lookup_join(
        second_run.read("outcomes"), missing_folders, "folder_key"
    ).selectExpr(
        *EVENT_KEY,
        "status AS next_status",
        "status IN ('scheduled', 'conflict') AND folder_id IS NOT NULL AS needs_folder",
    )
    return first_outcomes.join(second_outcomes, EVENT_KEY, "full").selectExpr(
        *EVENT_KEY,
        "receipt",
        "returned_id AS session_id",
        "next_status",
        "needs_folder IS TRUE AS needs_folder",
    )


def term_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = WHOLE_TERM,
) -> DataFrame:
    """Book the whole teaching calendar in one run, reporting the cause of each conflict."""
    run = _run_timetable_import(spark, data_dir, out_dir, settings)
    return run.read("outcomes").select(*_OUTCOME_COLUMNS, "blocked_by", "session_id")


def landed_files_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the import from a landing folder of CSV event exports and XML recorder lists.

    Uses the latest record for each event and the latest recorder poll for each site.
    """
    store = _open_store(spark, out_dir)
    files, *catalog_tables = read_tables(
        spark, data_dir, "landed_files", "folders", "sessions", "access_principals"
    )
    landing_dir = f"{store.path}/landed"
    ingest_tasks = [
        partial(source.ingest, files, landing_dir)
        for source in (events_csv, recorder_pages)
    ]
    (event_records, _), recorders = in_parallel(spark, ingest_tasks)
    latest_first = [desc("fetched_utc"), desc("file_id"), desc("line_no")]
    events = with_utc_times(
        first_per_group(event_records, BY_EVENT, latest_first), settings.time_zone
    )
    run = ImportRun(
        store,
        Catalog(recorder_pages.get_latest_polls(recorders), *catalog_tables),
        settings,
    )
    run.import_events(events)
    return run.read("outcomes").select(*_OUTCOME_COLUMNS, "session_id")


def import_from_database(
    spark: SparkSession,
    data_dir: str,
    jdbc_url: str,
    relation: str,
    out_dir: str | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
    connections: int = 8,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the import from a database's timetable view, using the catalog in ``data_dir``.

    Only rows near the look-ahead window are fetched. Use ``jdbc_options`` to keep credentials out
    of the URL.
    """
    run = ImportRun(
        _open_store(spark, out_dir), scan_catalog(spark, data_dir), settings
    )
    run.import_view(
        scan_view(spark, jdbc_url, relation, connections, jdbc_options, settings)
    )
    return run.read("outcomes").select(*_OUTCOME_COLUMNS, "session_id")


def room_recorder_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each feed event to a recorder by lookup table, then external id, then name."""
    feed, recorders = read_tables(spark, data_dir, "event_feed", "recorders")
    return match_recorder(
        get_latest_events(feed), recorders, ALL_MATCH_METHODS
    ).selectExpr(
        *EVENT_KEY,
        "room_id",
        "matched_by",
        "n_candidates",
        """CASE WHEN room_id IS NULL THEN 'invalid_event'
                WHEN n_candidates = 0 THEN 'no_recorder'
                WHEN n_candidates = 1 THEN 'matched'
                ELSE 'ambiguous_recorder' END AS status""",
        "recorder_id",
    )


def lecturer_folder_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Get or create the folder of each recordable lecturer list; write the merged folder table."""
    feed, recorders, folders = read_tables(
        spark, data_dir, "event_feed", "recorders", "folders"
    )
    events = filter_recordable(feed, recorders, settings.match_rooms_by)
    resolved = materialize(resolve_folders(events, folders, settings.public_folders))
    merged = add_top_level_folders(folders, new_folders(resolved))
    save_snapshot(spark, data_dir, out_dir, folders=merged)
    return resolved


def lecturer_user_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Get or create an account for each lecturer of a recordable event; write the merged table."""
    feed, recorders, principals = read_tables(
        spark, data_dir, "event_feed", "recorders", "access_principals"
    )
    lecturers = people.split_lecturers(
        filter_recordable(feed, recorders, settings.match_rooms_by)
    )
    resolved = materialize(
        people.resolve_users(lecturers, principals, settings.identity_domain)
    )
    merged = people.add_users(principals, people.new_users(resolved))
    save_snapshot(spark, data_dir, out_dir, access_principals=merged)
    with_existing_ids = resolved.withColumn(
        "user_id", expr("IF(status = 'existing', user_id, NULL)")
    )
    return with_existing_ids.withColumnRenamed("user_id", "existing_id")


def best_folder_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folder whose name best matches each lecturer list in the feed."""
    return closest_folders(*read_tables(spark, data_dir, "event_feed", "folders"))


def private_recording_viewers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the Viewer grants that give students access to their modules' private recordings."""
    feed, recorders, principals = read_tables(
        spark, data_dir, "event_feed", "recorders", "access_principals"
    )
    events = filter_recordable(
        get_latest_events(feed), recorders, settings.match_rooms_by
    )
    grants = people.module_viewers(
        events.select(*EVENT_KEY, "module_ids"), principals
    ).withColumns(
        {"session_id": stable_id("session", *EVENT_KEY), "role": lit("Viewer")}
    )
    saved_grants = write_table(
        grants, f"{output_folder(spark, out_dir, 'import')}/feed_viewer_grants"
    )
    return saved_grants.drop("session_id", "role")


def booking_requests(
    spark: SparkSession, data_dir: str, settings: ImportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a booking request for every feed event with a recorder and a positive duration."""
    feed, recorders = read_tables(spark, data_dir, "event_feed", "recorders")
    events = filter_recordable(
        get_latest_events(feed), recorders, settings.match_rooms_by
    )
    events = with_utc_times(events, settings.time_zone)
    recordings = with_recording_end(events, settings.recovery_minutes)
    return build_requests(recordings.filter("end_utc > start_utc")).selectExpr(
        *EVENT_KEY,
        "name",
        "lecturer_ids AS folder_name",
        "is_broadcast",
        "start_utc",
        "end_utc",
        "recorder_settings",
    )


def ledger_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the event-to-session mapping and report events with duplicate bookings.

    New matches are added to the ledger in ``out_dir``, so later imports there skip those events.
    """
    events = build_teaching_events(scan_timetable(spark, data_dir))
    matches = materialize(
        ledger.match_sessions(events, read_table(spark, data_dir, "sessions"))
    )
    store = _open_store(spark, out_dir)
    new_entries = matches.join(store.ledger(), EVENT_KEY, "anti")
    with store.writing(store.next_run_id()) as write:
        write(ledger=new_entries)
    return matches


def stale_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings whose event was moved or removed, and whether to move or cancel each."""
    events = build_teaching_events(scan_timetable(spark, data_dir))
    return ledger.find_stale_bookings(
        events, read_table(spark, data_dir, "sessions")
    ).drop("label")


def rebook_stale_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ImportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Move each stale booking to its event's new time or delete it, and return the outcomes.

    Stores the moves and deletions as actions to submit, adds the moved sessions to the ledger and
    writes the updated session table. Changes already recorded in ``out_dir`` are not repeated.
    """
    store = _open_store(spark, out_dir)
    sessions = read_table(spark, data_dir, "sessions")
    events = build_teaching_events(scan_timetable(spark, data_dir), settings.time_zone)
    outcomes = materialize(
        rebooking.rebook(events, store.sessions_after(sessions), settings)
    )
    moves = outcomes.filter("status = 'moved'")
    withdrawals = outcomes.filter("status <> 'moved'").withColumns(
        {"withdrawn_as_of": timestamp_literal(settings.as_of), "reason": col("status")}
    )
    with store.writing(store.next_run_id()) as write:
        write(moves=moves, withdrawals=withdrawals, ledger=moves)
    save_snapshot(spark, data_dir, store.path, sessions=store.sessions_after(sessions))
    return outcomes.select("session_id", "status", "name", "start_utc", "duration_s")


def portable_recorder_plan(
    spark: SparkSession, data_dir: str, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Assign the fewest portable recorders per department to cover events in unequipped rooms."""
    events = build_teaching_events(
        scan_timetable(spark, data_dir), time_zone, with_lists=False
    )
    recorders = read_table(spark, data_dir, "recorders")
    return portable.assign_units(portable.find_unequipped_bookings(events, recorders))


def room_move_plan(
    spark: SparkSession, data_dir: str, settings: ImportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose free rooms with recorders for the slots whose upcoming events cannot be recorded."""
    recorders, sessions = read_tables(spark, data_dir, "recorders", "sessions")
    return room_moves.plan_moves(
        scan_timetable(spark, data_dir), recorders, sessions, settings
    )


def building_move_plan(
    spark: SparkSession, data_dir: str, settings: ImportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose rooms with recorders for unrecorded slots, in the same building and no smaller."""
    tables = read_tables(spark, data_dir, "recorders", "sessions", "room_register")
    timetable = scan_timetable(spark, data_dir)
    return room_moves.plan_moves_within_buildings(timetable, *tables, settings)


def _open_store(spark: SparkSession, out_dir: str | None) -> ImportStore:
    return ImportStore(spark, output_folder(spark, out_dir, "import"))


def _run_timetable_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: ImportSettings,
    run_id: int | None = None,
) -> ImportRun:
    run = ImportRun(
        _open_store(spark, out_dir), scan_catalog(spark, data_dir), settings, run_id
    )
    run.import_timetable(scan_timetable(spark, data_dir))
    return run
