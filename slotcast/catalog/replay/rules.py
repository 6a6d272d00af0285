"""Argument and referential integrity rules for each operation."""

from collections.abc import Sequence
from dataclasses import dataclass

from slotcast.catalog import updates

READ_OPS = (
    "list_sessions",
    "list_notes",
    "get_recorders",
    "get_folders",
    "get_sessions",
    "get_principals",
)
DELETE_OPS = ("delete_folders", "delete_sessions", "delete_principals")


@dataclass(frozen=True)
class Rule:
    """Preconditions that a call must satisfy to be applied.

    Attributes:
        well_formed: SQL predicate that validates the call's arguments.
        needs: Required references, as pairs of entity kind and SQL id expression. Each non-null
            id must refer to an existing entity of that kind.
        lists: The entity kind that the call's ``ids`` refer to.
        creates: Whether the call creates a new entity with ``target_id`` as its id.
    """

    well_formed: str = "target_id IS NOT NULL"
    needs: Sequence[tuple[str, str]] = ()
    lists: str | None = None
    creates: bool = False


def _update_condition(entity: updates.Entity) -> str:
    return f"target_id IS NOT NULL AND {entity.is_update}"


_FOLDER_ACCESS = Rule(
    "target_id IS NOT NULL AND role IN ('Creator', 'Viewer')",
    [("folder", "target_id")],
    "principal",
)
_SESSION_ACCESS = Rule(needs=[("session", "target_id")], lists="principal")
_MEMBERS = Rule(needs=[("Internal", "target_id")], lists="user")
_ON_SESSION = Rule("session_id IS NOT NULL", [("session", "session_id")])

RULES = {
    "add_folder": Rule(needs=[("folder", "folder_id")], creates=True),
    "add_session": Rule(
        "target_id IS NOT NULL AND folder_id IS NOT NULL",
        [("folder", "folder_id")],
        creates=True,
    ),
    "create_user": Rule("target_id IS NOT NULL AND text IS NOT NULL", creates=True),
    "create_group": Rule(lists="user", creates=True),
    "create_note": Rule(
        "target_id IS NOT NULL AND session_id IS NOT NULL",
        _ON_SESSION.needs,
        creates=True,
    ),
    "update_folder": Rule(
        _update_condition(updates.FOLDER),
        [("folder", "target_id"), ("folder", "IF(field = 'parent_id', text, NULL)")],
    ),
    "update_session": Rule(
        _update_condition(updates.SESSION),
        [("session", "target_id"), ("folder", "IF(field = 'folder_id', text, NULL)")],
    ),
    "update_principal": Rule(
        _update_condition(updates.PRINCIPAL), [("principal", "target_id")]
    ),
    "update_recorder": Rule(
        _update_condition(updates.RECORDER), [("recorder", "target_id")]
    ),
    "schedule_recording": Rule(
        """folder_id IS NOT NULL AND end_utc > start_utc
           AND size(ids) > 0 AND forall(ids, id -> id IS NOT NULL)""",
        [("folder", "folder_id")],
        "recorder",
    ),
    "schedule_recurring": Rule(needs=[("session", "target_id")]),
    "update_recording_time": Rule(
        "target_id IS NOT NULL AND end_utc > start_utc", [("session", "target_id")]
    ),
    "grant_folder": _FOLDER_ACCESS,
    "revoke_folder": _FOLDER_ACCESS,
    "grant_session": _SESSION_ACCESS,
    "revoke_session": _SESSION_ACCESS,
    "add_members": _MEMBERS,
    "remove_members": _MEMBERS,
    "sync_user": Rule(needs=[("user", "target_id")]),
    "delete_folders": Rule("true", lists="folder"),
    "delete_sessions": Rule("true", lists="session"),
    "delete_principals": Rule("true", lists="principal"),
    "provision_course": Rule("external_id IS NOT NULL"),
    "set_course_folders": Rule("external_id IS NOT NULL", lists="folder"),
    "create_caption": _ON_SESSION,
    "set_notes_public": _ON_SESSION,
    "edit_note": Rule(needs=[("note", "target_id")]),
    "delete_note": Rule(needs=[("note", "target_id")]),
}
