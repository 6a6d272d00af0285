"""Cascading deletes for folders, sessions and principals.

Deleting a folder cascades to its subtree and the sessions in it. Notes are deleted with their
session or author, and grants and memberships with either entity they reference. Deleting a user
does not delete their sessions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, lit

from slotcast.catalog.folders import nearest_marked_ancestors
from slotcast.catalog.model import filter_calls, stored_grants
from slotcast.functions.arrays import id_set
from slotcast.operators.joins import lookup_join
from slotcast.sources.storage import materialize


def delete_with_dependents(
    calls: DataFrame, folders: DataFrame, sessions: DataFrame, principals: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply all delete calls as one batch; return the removed records and the updated tables.

    Each removed record has a ``kind`` and an ``id``. For a grant or membership, ``id`` is the
    resource or group, and ``principal_id`` is the grantee or member.
    """
    entities = materialize(_removed_entities(calls, folders, sessions, principals))
    entries = materialize(_removed_entries(folders, sessions, principals, entities))
    # A membership is stored on the member's row but reported under the group's id.
    relationships = entries.selectExpr(
        "kind",
        "IF(kind = 'membership', entry, owner_id) AS id",
        "IF(kind = 'membership', owner_id, entry) AS principal_id",
    )
    removed = entities.union(_removed_notes(calls, entities)).unionByName(
        relationships, allowMissingColumns=True
    )
    updated_tables = {
        "folders": _apply_deletions(
            folders, "folder", ["creator_ids", "viewer_ids"], entities, entries
        ),
        "sessions": _apply_deletions(
            sessions, "session", ["viewer_ids"], entities, entries
        ),
        "access_principals": _apply_deletions(
            principals, "principal", ["group_ids"], entities, entries
        ),
    }
    return removed, updated_tables


def _removed_entities(
    calls: DataFrame, folders: DataFrame, sessions: DataFrame, principals: DataFrame
) -> DataFrame:
    """Return the ``kind`` and ``id`` of each folder, session and principal to delete."""

    def get_target_ids(op: str, column: str) -> DataFrame:
        return filter_calls(calls, op).select(explode("ids").alias(column)).distinct()

    subtrees = nearest_marked_ancestors(
        folders, get_target_ids("delete_folders", "folder_id")
    )
    session_folders = sessions.select("session_id", "folder_id")
    removed_sessions = lookup_join(
        session_folders, subtrees.select("folder_id"), "folder_id", "semi"
    ).unionByName(
        session_folders.join(
            get_target_ids("delete_sessions", "session_id"), "session_id", "semi"
        )
    )
    removed_principals = principals.join(
        get_target_ids("delete_principals", "principal_id"), "principal_id", "semi"
    )
    return (
        subtrees.selectExpr("'folder' AS kind", "folder_id AS id")
        .union(removed_sessions.selectExpr("'session'", "session_id").distinct())
        .union(removed_principals.selectExpr("'principal'", "principal_id"))
    )


def _removed_notes(calls: DataFrame, entities: DataFrame) -> DataFrame:
    notes = filter_calls(calls, "create_note").filter("target_id IS NOT NULL")
    notes = notes.select("target_id", "session_id", "caller_id")
    session_matches = lookup_join(
        notes, _ids(entities, "session", "session_id"), "session_id", "semi"
    )
    author_matches = lookup_join(
        notes, _ids(entities, "principal", "caller_id"), "caller_id", "semi"
    )
    removed = session_matches.unionByName(author_matches)
    return removed.selectExpr("'note' AS kind", "target_id AS id").distinct()


def _removed_entries(
    folders: DataFrame, sessions: DataFrame, principals: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return each ACL or group list ``entry`` whose owner or referenced principal is deleted."""
    grants = stored_grants(folders, sessions).selectExpr(
        "resource_type || '_' || lower(role) AS kind",
        "resource_type AS owner_kind",
        "resource_id AS owner_id",
        "principal_id AS entry",
    )
    memberships = principals.select(
        lit("membership"),
        lit("principal"),
        "principal_id",
        explode(id_set("group_ids")),
    )
    removed_owners = entities.selectExpr(
        "kind AS owner_kind", "id AS owner_id", "true AS owner_goes"
    )
    removed_principals = _ids(entities, "principal", "entry").withColumn(
        "entry_goes", lit(True)
    )
    entries = grants.union(memberships).join(
        removed_owners, ["owner_id", "owner_kind"], "left"
    )
    return lookup_join(entries, removed_principals, "entry").filter(
        "owner_goes OR entry_goes"
    )


def _apply_deletions(
    table: DataFrame,
    kind: str,
    array_columns: list[str],
    entities: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Drop deleted rows and deleted array entries, leaving the arrays otherwise unchanged."""
    id_column = f"{kind}_id"
    removed_by_owner = (
        entries.filter((col("owner_kind") == kind) & col("owner_goes").isNull())
        .groupBy(col("owner_id").alias(id_column))
        .agg(collect_set("entry").alias("lost"))
    )
    filtered_arrays = {
        name: expr(f"filter({name}, entry -> array_contains(lost, entry) IS NOT TRUE)")
        for name in array_columns
    }
    remaining = table.join(_ids(entities, kind, id_column), id_column, "anti")
    return (
        remaining.join(removed_by_owner, id_column, "left")
        .withColumns(filtered_arrays)
        .drop("lost")
    )


def _ids(entities: DataFrame, kind: str, alias: str) -> DataFrame:
    return entities.filter(col("kind") == kind).select(col("id").alias(alias))
