"""Build the catalog tables that result from a replay.

Once failed calls are filtered out of the log, the remaining calls have no cross-table
dependencies and can be applied with the bulk operators.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, least, lit

from slotcast.catalog import updates
from slotcast.catalog.access import effective_grants
from slotcast.catalog.annotations import replay_notes, timed_captions
from slotcast.catalog.bookings import to_session_rows, update_session_times
from slotcast.catalog.folders import add_top_level_folders, with_new_folder_ids
from slotcast.catalog.groups import new_groups, replay_memberships
from slotcast.catalog.model import Catalog, filter_calls, select_groups
from slotcast.catalog.replay.order import (
    MIN_CALL_ID,
    MAX_CALL_ID,
    with_preceding_max,
    with_valid_until,
)
from slotcast.functions.arrays import or_empty, sorted_set
from slotcast.functions.times import seconds_between
from slotcast.operators.joins import lookup_join, sparse_lookup_join
from slotcast.operators.ordering import first_per_group
from slotcast.sources.storage import materialize, materialize_all


def apply_changes(calls: DataFrame, before: Catalog, lives: DataFrame) -> Catalog:
    """Apply all inserts, updates, deletes, grants and membership changes to the catalog.

    Args:
        calls: Calls that passed reference validation, with unresolved ``ids`` removed.
        before: The catalog before the first call.
        lives: The lifetimes of all entities.
    """

    def merge_changes(
        table: DataFrame, entity: updates.Entity, new_rows: DataFrame | None
    ) -> DataFrame:
        merged = updates.apply_entity_updates(table, entity, calls, new_rows).drop(
            "last_call_id"
        )
        return _drop_deleted(merged, entity.id_column, lives)

    groups = new_groups(calls, before.principals)
    users = updates.requested_users(calls)
    new_principals = users.unionByName(groups.drop("ids"), allowMissingColumns=True)
    with_new_users = before.principals.unionByName(users, allowMissingColumns=True)
    folders, sessions, principals, members = materialize_all(
        merge_changes(
            before.folders, updates.FOLDER, updates.new_folders(calls, before.folders)
        ),
        merge_changes(
            before.sessions,
            updates.SESSION,
            updates.new_sessions(calls, before.sessions),
        ),
        merge_changes(before.principals, updates.PRINCIPAL, new_principals),
        replay_memberships(calls, with_new_users, groups).filter("is_member"),
    )
    grants, course_folders = materialize_all(
        effective_grants(calls, folders, sessions, principals),
        _course_folders(calls, before.folders, lives),
    )

    def select_grants(kind: str, role: str) -> DataFrame:
        matching = grants.filter((col("resource_type") == kind) & (col("role") == role))
        return matching.select("resource_id", "principal_id")

    folders = _replace_list_column(
        folders, "creator_ids", select_grants("folder", "Creator")
    )
    folders = _replace_list_column(
        folders, "viewer_ids", select_grants("folder", "Viewer")
    )
    # Groups cannot be nested, so no call changes a group's own group_ids.
    group_memberships = select_groups(principals).select(
        "group_id", explode("group_ids")
    )
    memberships = members.select("user_id", "group_id").union(group_memberships)
    memberships = lookup_join(
        memberships, select_groups(principals).select("group_id"), "group_id", "semi"
    )
    return Catalog(
        recorders=merge_changes(before.recorders, updates.RECORDER, None),
        folders=add_top_level_folders(folders, course_folders),
        sessions=_replace_list_column(
            sessions, "viewer_ids", select_grants("session", "Viewer")
        ),
        principals=_replace_list_column(
            principals, "group_ids", memberships.select("user_id", "group_id")
        ),
    )


def build_output_tables(
    calls: DataFrame,
    before: Catalog,
    after: Catalog,
    lives: DataFrame,
    slots: DataFrame,
) -> dict[str, DataFrame]:
    """Return the ``after`` tables with admitted ``slots`` applied, plus notes, captions and links."""
    annotation_calls = materialize(
        _with_offsets_from_moves(calls, slots.filter("is_move"))
    )
    remaining_sessions = after.sessions.select("session_id").join(
        before.sessions, "session_id", "left"
    )
    return {
        "recorders": after.recorders,
        "folders": after.folders,
        "sessions": _with_bookings(after.sessions, slots),
        "access_principals": after.principals,
        "notes": _drop_deleted(
            replay_notes(annotation_calls, before.sessions), "note_id", lives
        ),
        "captions": timed_captions(annotation_calls, remaining_sessions),
        "course_links": _course_links(calls, after.folders),
    }


def _drop_deleted(df: DataFrame, id_column: str, lives: DataFrame) -> DataFrame:
    entity_lifetimes = lives.filter(col("kind") == id_column.removesuffix("_id"))
    deleted = entity_lifetimes.filter(col("died") < MAX_CALL_ID).withColumnRenamed(
        "id", id_column
    )
    return sparse_lookup_join(df, deleted.select(id_column), id_column, "anti")


def _replace_list_column(
    table: DataFrame, column: str, entries: DataFrame
) -> DataFrame:
    """Rebuild an array column from ``entries``, a DataFrame of (row id, array element) pairs."""
    id_column = table.columns[0]
    pairs = entries.toDF(id_column, "entry")
    lists = pairs.groupBy(id_column).agg(sorted_set("entry").alias("list"))
    return (
        sparse_lookup_join(table, lists, id_column)
        .withColumn(column, or_empty("list"))
        .drop("list")
    )


def _with_bookings(sessions: DataFrame, slots: DataFrame) -> DataFrame:
    """Apply each session's latest admitted reschedule and append new bookings that still exist."""
    latest_reschedules = first_per_group(
        slots.filter("is_move"), ["session_id"], [desc("call_id")]
    )
    duration_s = seconds_between("start_utc", "end_utc").cast("double")
    new_bookings = slots.filter(f"NOT is_move AND died = {MAX_CALL_ID}")
    updated = update_session_times(
        sessions, latest_reschedules.withColumn("duration_s", duration_s)
    )
    return updated.unionByName(to_session_rows(new_bookings, like=sessions))


def _with_offsets_from_moves(calls: DataFrame, reschedules: DataFrame) -> DataFrame:
    """Return note and caption calls, deriving missing offsets from the latest prior reschedule."""
    ops = (
        "create_note",
        "create_caption",
        "edit_note",
        "delete_note",
        "set_notes_public",
    )
    needs_offset = expr("offset_s IS NULL AND start_utc IS NOT NULL")
    start_times = reschedules.selectExpr(
        "session_id", "call_id", "struct(call_id, start_utc) AS moved"
    )
    calls_with_start = with_preceding_max(
        filter_calls(calls, *ops).filter(needs_offset),
        start_times,
        "session_id",
        "moved",
    )
    offset = seconds_between("moved.start_utc", "start_utc").cast("double")
    other_calls = filter_calls(calls, *ops).filter(~needs_offset)
    return other_calls.unionByName(
        calls_with_start.withColumn("offset_s", offset).drop("moved")
    )


def _course_folders(
    calls: DataFrame, existing_folders: DataFrame, lives: DataFrame
) -> DataFrame:
    """Create a folder for each course whose external id matches no folder at request time."""
    external_id_history = existing_folders.select(
        "folder_id", lit(MIN_CALL_ID).alias("call_id"), "external_id"
    ).union(
        filter_calls(calls, "update_folder")
        .filter("field = 'external_id'")
        .select("target_id", "call_id", "text")
    )
    lifetime_ends = lives.filter("kind = 'folder'").selectExpr(
        "id AS folder_id", "died"
    )
    validity_intervals = (
        lookup_join(
            with_valid_until(external_id_history, "folder_id"),
            lifetime_ends,
            "folder_id",
        )
        .filter("external_id IS NOT NULL")
        .withColumn("covered_until", least("until", "died"))
    )
    course_calls = filter_calls(calls, "provision_course", "set_course_folders")
    unmatched = with_preceding_max(
        course_calls.select("external_id", "call_id", "text"),
        validity_intervals,
        "external_id",
        "covered_until",
    ).filter("covered_until IS NULL OR covered_until < call_id")
    first_unmatched = first_per_group(unmatched, ["external_id"], ["call_id"])
    return with_new_folder_ids(
        first_unmatched, existing_folders, "course folder", "external_id"
    ).selectExpr(
        "new_id AS folder_id", "text AS name", "external_id", "false AS is_public"
    )


def _course_links(calls: DataFrame, folders: DataFrame) -> DataFrame:
    link_calls = filter_calls(calls, "set_course_folders")
    latest_calls = first_per_group(link_calls, ["external_id"], [desc("call_id")])
    links = latest_calls.select("external_id", explode("ids").alias("folder_id"))
    return lookup_join(links, folders.select("folder_id"), "folder_id", "semi").select(
        *links.columns
    )
