"""Jobs on the capture service's catalog and call log.

A job that changes a table writes the new snapshot under ``out_dir``; the source is never modified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotcast.catalog import (
    access,
    annotations,
    bookings,
    deletion,
    folders,
    groups,
    integrity,
    listings,
    searches,
    updates,
)
from slotcast.catalog.model import scan_catalog
from slotcast.catalog.replay.outcome import replay_log
from slotcast.settings import PAGE_SIZE, TIME_ZONE
from slotcast.sources.storage import materialize
from slotcast.sources.tables import read_table, read_tables, save_snapshot


def booking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the existing sessions that overlap each booking request, with the overlap duration."""
    calls, sessions = read_tables(spark, data_dir, "service_calls", "sessions")
    return bookings.find_conflicts(bookings.recording_requests(calls), sessions)


def booking_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Admit booking requests in order, on all their recorders or none; write the new sessions."""
    tables = read_tables(spark, data_dir, "service_calls", "recorders", "sessions")
    results, new_sessions = bookings.book_recordings(*tables)
    save_snapshot(spark, data_dir, out_dir, new_sessions=new_sessions)
    return results


def recurring_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Repeat sessions on chosen weekdays at the same local time; write the conflict-free ones."""
    calls, sessions = read_tables(spark, data_dir, "service_calls", "sessions")
    results, new_sessions = bookings.book_recurring(calls, sessions, time_zone)
    save_snapshot(spark, data_dir, out_dir, new_sessions=new_sessions)
    return results


def reschedule_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reschedule sessions unless the new time conflicts; write the updated session table."""
    calls, sessions = read_tables(spark, data_dir, "service_calls", "sessions")
    results, updated_sessions = bookings.move_sessions(calls, sessions)
    save_snapshot(spark, data_dir, out_dir, sessions=updated_sessions)
    return results


def list_recorders(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return paginated recorder listings, sorted by name and by state."""
    return listings.recorder_listings(
        read_table(spark, data_dir, "recorders"), page_size
    )


def list_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search_text: str = "archive",
    page_size: int = PAGE_SIZE,
    reverse: bool = False,
) -> DataFrame:
    """Paginate each parent's folders by name, size and relevance; write the folder contents."""
    tables = read_tables(spark, data_dir, "folders", "sessions")
    save_snapshot(
        spark, data_dir, out_dir, folder_contents=listings.folder_contents(*tables)
    )
    return listings.folder_listings(*tables, search_text, page_size, reverse)


def list_users(
    spark: SparkSession,
    data_dir: str,
    search_text: str = "an",
    page_size: int = PAGE_SIZE,
    reverse: bool = False,
) -> DataFrame:
    """Return paginated user search results, sorted by key, email, full name and role."""
    principals = read_table(spark, data_dir, "access_principals")
    return listings.user_listings(principals, search_text, page_size, reverse)


def list_groups(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the paginated group listing, with each group's type and member count."""
    return listings.group_listing(
        read_table(spark, data_dir, "access_principals"), page_size
    )


def list_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every session search in the call log, each with its own filters, sort order and page."""
    return searches.search_sessions(
        *read_tables(spark, data_dir, "service_calls", "sessions")
    )


def list_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every note search in the call log against the current notes."""
    calls, sessions = read_tables(spark, data_dir, "service_calls", "sessions")
    return searches.search_notes(calls, annotations.replay_notes(calls, sessions))


def lookup_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every call that looks up recorders, folders, sessions or principals by key."""
    calls = read_table(spark, data_dir, "service_calls")
    return searches.fetch_entities(calls, scan_catalog(spark, data_dir))


def lookup_notes(
    spark: SparkSession, data_dir: str, note_ids: Sequence[str]
) -> DataFrame:
    """Look up current notes by id, including whether their authors have made them public."""
    notes = annotations.replay_notes(
        *read_tables(spark, data_dir, "service_calls", "sessions")
    )
    return searches.fetch_notes(
        spark.createDataFrame(zip(note_ids), "note_id string"), notes
    )


def principal_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folders and sessions each user or group can access, directly or through groups."""
    tables = read_tables(spark, data_dir, "access_principals", "folders", "sessions")
    return access.access_by_principal(*tables)


def resource_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """List who can access each folder and session, including a session's inherited viewers."""
    tables = read_tables(spark, data_dir, "folders", "sessions", "access_principals")
    return access.access_by_resource(*tables)


def apply_access_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay grants and revokes over the stored access lists; write the effective grants."""
    table_names = ("service_calls", "folders", "sessions", "access_principals")
    grants = access.effective_grants(*read_tables(spark, data_dir, *table_names))
    return save_snapshot(spark, data_dir, out_dir, grants=grants)["grants"]


def sync_memberships(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay group calls; write the new groups and the active and removed memberships."""
    calls, principals = read_tables(
        spark, data_dir, "service_calls", "access_principals"
    )
    created = materialize(groups.new_groups(calls, principals))
    memberships = materialize(groups.replay_memberships(calls, principals, created))
    columns = ["group_id", "user_id", "group_type"]
    snapshot = save_snapshot(
        spark,
        data_dir,
        out_dir,
        new_groups=created.drop("ids"),
        memberships=memberships.filter("is_member").selectExpr(
            *columns, "NOT was_member AS is_new"
        ),
        removed_memberships=memberships.filter("was_member AND NOT is_member").select(
            *columns
        ),
    )
    return snapshot["memberships"]


def apply_session_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new sessions, renames, moves, and owner and flag changes into the session table."""
    calls, existing = read_tables(spark, data_dir, "service_calls", "sessions")
    created = updates.new_sessions(calls, existing)
    merged = updates.apply_entity_updates(existing, updates.SESSION, calls, created)
    columns = [
        *updates.SESSION.text_fields,
        "state",
        *updates.SESSION.flag_fields,
        "last_call_id",
    ]
    snapshot = save_snapshot(spark, data_dir, out_dir, sessions=merged)["sessions"]
    return snapshot.select("session_id", *columns)


def apply_folder_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new folders, renames, moves and setting changes into the folder table."""
    calls, existing = read_tables(spark, data_dir, "service_calls", "folders")
    created = updates.new_folders(calls, existing)
    merged = updates.apply_entity_updates(existing, updates.FOLDER, calls, created)
    snapshot = save_snapshot(spark, data_dir, out_dir, folders=merged)["folders"]
    return snapshot.select("folder_id", *updates.FOLDER.fields, "last_call_id")


def apply_principal_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create users, skipping duplicate user keys, and merge changes into users and groups."""
    calls, existing = read_tables(spark, data_dir, "service_calls", "access_principals")
    created = updates.new_users(calls, existing)
    merged = updates.apply_entity_updates(existing, updates.PRINCIPAL, calls, created)
    snapshot = save_snapshot(spark, data_dir, out_dir, access_principals=merged)[
        "access_principals"
    ]
    columns = ["kind", "user_key", *updates.PRINCIPAL.fields, "last_call_id"]
    return snapshot.select("principal_id", *columns)


def apply_recorder_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new external ids into the recorder table and report duplicates."""
    calls, existing = read_tables(spark, data_dir, "service_calls", "recorders")
    merged = updates.apply_entity_updates(existing, updates.RECORDER, calls)
    snapshot = save_snapshot(spark, data_dir, out_dir, recorders=merged)["recorders"]
    return updates.count_shared_external_ids(
        snapshot.select("recorder_id", "external_id", "last_call_id")
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete principals, sessions and folder subtrees, cascading to their dependents.

    Returns the deleted records and writes the remaining ones.
    """
    table_names = ("service_calls", "folders", "sessions", "access_principals")
    deleted, remaining = deletion.delete_with_dependents(
        *read_tables(spark, data_dir, *table_names)
    )
    save_snapshot(spark, data_dir, out_dir, **remaining)
    return deleted


def catalog_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Replay the full call log in order; write the final catalog and return each call's status.

    Each call sees the creations, moves, bookings and deletions of all earlier calls.
    """
    calls = read_table(spark, data_dir, "service_calls")
    statuses, tables = replay_log(calls, scan_catalog(spark, data_dir), time_zone)
    snapshot = save_snapshot(spark, data_dir, out_dir, call_statuses=statuses, **tables)
    return snapshot["call_statuses"]


def catalog_broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every id in the catalog that references a missing folder, recorder, user or group."""
    return integrity.find_broken_references(scan_catalog(spark, data_dir))


def provision_courses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Get or create a folder for each external course; write the folders and the course links."""
    calls, existing = read_tables(spark, data_dir, "service_calls", "folders")
    courses = materialize(folders.resolve_courses(calls, existing))
    save_snapshot(spark, data_dir, out_dir, **folders.course_tables(courses, existing))
    return courses


def course_folder_access(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    providers: Sequence[str] = ("coursehub",),
) -> DataFrame:
    """Grant the providers' groups viewer access to their course folders; write merged folders."""
    table_names = ("service_calls", "folders", "access_principals")
    calls, existing, principals = read_tables(spark, data_dir, *table_names)
    grants = materialize(folders.course_viewers(calls, existing, principals, providers))
    merged = folders.add_viewers(existing, grants.filter("is_new"))
    save_snapshot(spark, data_dir, out_dir, folders=merged)
    return grants


def folder_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's root, depth and full path, or the reason they cannot be resolved."""
    return folders.resolve_folder_paths(read_table(spark, data_dir, "folders"))


def folder_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate folders, sessions and recorded time per folder subtree, for storage reports."""
    return folders.aggregate_subtrees(
        *read_tables(spark, data_dir, "folders", "sessions")
    )


def duplicate_folder_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the merge of top-level folders that name the same lecturers in different ways."""
    return folders.plan_merges(*read_tables(spark, data_dir, "folders", "sessions"))


def align_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize note and caption times to a single timeline per session."""
    return annotations.align_to_timeline(
        *read_tables(spark, data_dir, "service_calls", "sessions")
    )


def current_notes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the current notes."""
    notes = annotations.replay_notes(
        *read_tables(spark, data_dir, "service_calls", "sessions")
    )
    return save_snapshot(spark, data_dir, out_dir, notes=notes)["notes"]


def session_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each session's transcript from its captions, with the longest gap between captions."""
    calls, sessions = read_tables(spark, data_dir, "service_calls", "sessions")
    return annotations.assemble_transcripts(annotations.timed_captions(calls, sessions))
