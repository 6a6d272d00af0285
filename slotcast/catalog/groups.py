"""Group creation and membership updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, explode, expr, lit, max_by

from slotcast.catalog.model import (
    filter_calls,
    select_groups,
    memberships,
    select_users,
)
from slotcast.functions.arrays import id_set
from slotcast.operators.joins import many_to_many_join, lookup_join
from slotcast.operators.ordering import first_per_group


def new_groups(calls: DataFrame, principals: DataFrame) -> DataFrame:
    """Return newly created groups as principal rows with their ``call_id`` and member ``ids``."""
    create_calls = filter_calls(calls, "create_group").filter("target_id IS NOT NULL")
    groups = first_per_group(create_calls, ["target_id"], ["call_id"]).selectExpr(
        "target_id AS principal_id",
        "'group' AS kind",
        "'None' AS system_role",
        "text AS group_name",
        "IF(provider IS NULL, 'Internal', 'External') AS group_type",
        "provider",
        "IF(provider IS NULL, NULL, external_id) AS external_id",
        "call_id",
        "ids",
    )
    return groups.join(principals, "principal_id", "anti")


def replay_memberships(
    calls: DataFrame, principals: DataFrame, created_groups: DataFrame
) -> DataFrame:
    """Return all past and current group-user memberships, with ``was_member`` and ``is_member``.

    Members of Internal groups are added and removed individually, with last-write-wins per pair.
    A sync overwrites all of a user's External memberships, so only their latest sync applies.

    Args:
        calls: The call log.
        principals: The users eligible for membership, and the groups that existed initially.
        created_groups: Output of :func:`new_groups`. Calls that predate a group are ignored for it.
    """
    group_columns = ["group_id", "group_type", "external_id"]
    added_groups = select_groups(created_groups).selectExpr(
        *group_columns, "call_id AS created_at"
    )
    groups = (
        select_groups(principals)
        .select(*group_columns)
        .unionByName(added_groups, allowMissingColumns=True)
    )
    syncs = first_per_group(
        filter_calls(calls, "sync_user"), ["target_id"], [desc("call_id")]
    )
    syncs = syncs.withColumnRenamed("target_id", "user_id")

    users = select_users(principals).select("user_id")
    changes = lookup_join(
        _member_changes(calls, created_groups, syncs, groups), users, "user_id", "semi"
    )
    pairs = (
        changes.unionByName(memberships(principals), allowMissingColumns=True)
        .groupBy("group_id", "user_id")
        .agg(
            bool_or(col("call_id").isNull()).alias("was_member"),
            F.max("call_id").alias("changed_at"),
            max_by("joins", "call_id").alias("joins"),
        )
    )
    pairs = pairs.join(
        syncs.selectExpr("user_id", "call_id AS synced_at"), "user_id", "left"
    )
    return lookup_join(
        pairs, groups.select("group_id", "group_type"), "group_id", "inner"
    ).selectExpr(
        "group_id",
        "user_id",
        "group_type",
        "was_member",
        """IF(group_type = 'External' AND synced_at IS NOT NULL,
              (changed_at >= synced_at) IS TRUE, joins IS NOT FALSE) AS is_member""",
    )


def _member_changes(
    calls: DataFrame, created_groups: DataFrame, syncs: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return member additions (``joins``) and removals for groups existing as of ``call_id``."""
    user_id = explode(id_set("ids")).alias("user_id")
    is_addition = lit(True).alias("joins")
    initial_members = select_groups(created_groups).select(
        "group_id", user_id, "call_id", is_addition
    )

    edits = filter_calls(calls, "add_members", "remove_members").select(
        col("target_id").alias("group_id"),
        user_id,
        "call_id",
        expr("op = 'add_members' AS joins"),
    )
    edits = lookup_join(
        edits, groups.filter("group_type = 'Internal'"), "group_id", "inner"
    )

    external_id = explode(id_set("ids")).alias("external_id")
    sync_requests = syncs.select("user_id", external_id, "call_id", is_addition)
    synced = many_to_many_join(
        sync_requests, groups.filter("group_type = 'External'"), "external_id"
    )

    valid_changes = edits.unionByName(synced).filter(
        "created_at IS NULL OR created_at < call_id"
    )
    return initial_members.unionByName(valid_changes.select(*initial_members.columns))
