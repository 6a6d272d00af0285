"""Merge inserts and field updates into the catalog tables.

Updates are last-write-wins per field, so the log is aggregated to one row per entity before it
is joined to the table.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, lower, struct, when

from slotcast.catalog.model import filter_calls
from slotcast.functions.text import name_key
from slotcast.functions.times import add_hours, timestamp_literal
from slotcast.operators.admission import admit_in_priority_order
from slotcast.operators.joins import lookup_join, sparse_lookup_join
from slotcast.operators.ordering import first_per_group


@dataclass(frozen=True)
class Entity:
    """A catalog entity type, its updatable columns, and which of them cannot be set to null."""

    id_column: str
    update_op: str
    text_fields: tuple[str, ...]
    flag_fields: tuple[str, ...] = ()
    required_fields: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """All columns that can be updated."""
        return self.text_fields + self.flag_fields

    @property
    def is_update(self) -> str:
        """SQL predicate that checks that a call sets an updatable field to an allowed value."""
        conditions = (
            (
                f"field = '{field}' AND {'text' if field in self.text_fields else 'flag'} IS NOT NULL"
                if field in self.required_fields
                else f"field = '{field}'"
            )
            for field in self.fields
        )
        return f"({' OR '.join(conditions)})"


_SESSION_FLAGS = ("is_broadcast", "is_public", "inherit_viewer_access")

SESSION = Entity(
    "session_id",
    "update_session",
    text_fields=("name", "description", "external_id", "folder_id", "creator_id"),
    flag_fields=_SESSION_FLAGS,
    required_fields=("folder_id", "creator_id", *_SESSION_FLAGS),
)
FOLDER = Entity(
    "folder_id",
    "update_folder",
    text_fields=("name", "description", "external_id", "parent_id"),
    flag_fields=(
        "is_public",
        "allow_public_notes",
        "allow_session_download",
        "enable_podcast",
    ),
)
PRINCIPAL = Entity(
    "principal_id",
    "update_principal",
    text_fields=("first_name", "last_name", "email", "bio", "system_role"),
    flag_fields=("email_notifications", "is_public"),
)
RECORDER = Entity("recorder_id", "update_recorder", text_fields=("external_id",))


def apply_entity_updates(
    table: DataFrame,
    entity: Entity,
    calls: DataFrame,
    new_rows: DataFrame | None = None,
) -> DataFrame:
    """Insert new rows, apply all field updates and add each row's ``last_call_id``.

    Args:
        table: The existing rows.
        entity: The entity type stored in the table.
        calls: The call log. An update may set null, except in a required field.
        new_rows: Rows to insert, with the ``call_id`` that created each. Earlier calls are ignored.
    """
    all_rows = table.withColumn("call_id", lit(None).cast("long"))
    if new_rows is not None:
        all_rows = all_rows.unionByName(new_rows, allowMissingColumns=True)

    def get_latest_update(field: str) -> Column:
        value = col("text" if field in entity.text_fields else "flag").alias("value")
        update = when(col("field") == field, struct("call_id", value))
        return F.max(update).alias(f"new_{field}")

    updates = (
        filter_calls(calls, entity.update_op)
        .filter(entity.is_update)
        .groupBy(col("target_id").alias(entity.id_column))
        .agg(
            F.max("call_id").alias("updated_at"), *map(get_latest_update, entity.fields)
        )
    )
    updated_columns = {
        field: expr(f"""IF(new_{field} IS NULL OR new_{field}.call_id < call_id,
                             {field}, new_{field}.value)""") for field in entity.fields
    }
    merged = sparse_lookup_join(all_rows, updates, entity.id_column).withColumns(
        updated_columns
    )
    return merged.select(
        *table.columns, greatest("call_id", "updated_at").alias("last_call_id")
    )


def new_sessions(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the sessions created by ``add_session`` calls, ignoring calls without a folder."""
    added = _first_calls(
        calls.filter("folder_id IS NOT NULL"), "add_session"
    ).selectExpr(
        "target_id AS session_id",
        "text AS name",
        "folder_id",
        "caller_id AS creator_id",
        "flag IS TRUE AS is_broadcast",
        "false AS is_public",
        "false AS inherit_viewer_access",
        "'Created' AS state",
        "call_id",
    )
    return added.join(sessions, "session_id", "anti")


def new_folders(calls: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the folders created by ``add_folder`` calls."""
    added = _first_calls(calls, "add_folder").selectExpr(
        "folder_id AS parent_id",
        "target_id AS folder_id",
        "text AS name",
        "flag AS is_public",
        "call_id",
    )
    return added.join(folders, "folder_id", "anti")


def requested_users(calls: DataFrame) -> DataFrame:
    """Return a user row for each ``create_user`` call that has both an id and a user key."""
    requests = filter_calls(calls, "create_user").filter(
        "target_id IS NOT NULL AND text IS NOT NULL"
    )
    return requests.selectExpr(
        "target_id AS principal_id",
        "'user' AS kind",
        "text AS user_key",
        "role AS system_role",
        "call_id",
    ).distinct()


def new_users(calls: DataFrame, principals: DataFrame) -> DataFrame:
    """Return the users created by ``create_user`` calls, enforcing unique ids and user keys.

    A call rejected for a duplicate id leaves its key available to later calls, and vice versa.
    This is modelled as admission control, with each request needing two resources at once.
    """
    requests = requested_users(calls).withColumn("key", lower("user_key"))
    candidates = lookup_join(
        requests, principals.select("principal_id"), "principal_id", "anti"
    )
    candidates = lookup_join(
        candidates,
        principals.selectExpr("lower(user_key) AS key").distinct(),
        "key",
        "anti",
    )
    placeholder_start = timestamp_literal(datetime(2000, 1, 1))
    admitted = admit_in_priority_order(
        candidates.select(
            col("call_id").alias("turn"),
            expr("array('id:' || principal_id, 'key:' || key)").alias("resources"),
            placeholder_start.alias("start_utc"),
            add_hours(placeholder_start, 1).alias("end_utc"),
        )
    )
    return requests.join(admitted.toDF("call_id"), "call_id", "semi").drop("key")


def count_shared_external_ids(recorders: DataFrame) -> DataFrame:
    """Add ``n_sharing``: the number of recorders with the same external id, including this one."""
    keyed = recorders.withColumn("key", name_key("external_id"))
    counts = keyed.groupBy("key").agg(count("*").alias("n_sharing"))
    return lookup_join(keyed, counts, "key").fillna(0, ["n_sharing"]).drop("key")


def _first_calls(calls: DataFrame, op: str) -> DataFrame:
    calls_with_target = filter_calls(calls, op).filter("target_id IS NOT NULL")
    return first_per_group(calls_with_target, ["target_id"], ["call_id"])
