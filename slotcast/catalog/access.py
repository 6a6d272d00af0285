"""Access control for folders and sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    col,
    explode,
    expr,
    max_by,
    sort_array,
    when,
)

from slotcast.catalog.model import (
    GRANT,
    filter_calls,
    folder_grants,
    memberships,
    session_grants,
    stored_grants,
)
from slotcast.functions.arrays import id_set, or_empty, sorted_set
from slotcast.operators.joins import many_to_many_join, lookup_join
from slotcast.sources.schemas import ACCESS_ROLES
from slotcast.sources.storage import materialize

ACCESS_OPS = ("grant_folder", "revoke_folder", "grant_session", "revoke_session")


def access_by_principal(
    principals: DataFrame, folders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return each principal's grants, with a direct-grant flag and the groups that confer them."""
    grants = stored_grants(folders, sessions)
    direct = lookup_join(
        grants, principals.select("principal_id"), "principal_id", "semi"
    )
    inherited = many_to_many_join(
        memberships(principals).withColumnRenamed("user_id", "principal_id"),
        grants.withColumnRenamed("principal_id", "group_id"),
        "group_id",
    )
    return (
        direct.unionByName(inherited, allowMissingColumns=True)
        .groupBy("principal_id", "resource_type", "resource_id", "role")
        .agg(
            bool_or(col("group_id").isNull()).alias("is_direct"),
            sorted_set("group_id").alias("via_groups"),
        )
    )


def access_by_resource(
    folders: DataFrame, sessions: DataFrame, principals: DataFrame
) -> DataFrame:
    """Return the users and groups with creator or viewer access to each folder and session.

    A session always inherits its folder's creators, and inherits its viewers only if enabled.
    """
    acl_columns = ["creator_users", "creator_groups", "viewer_users", "viewer_groups"]
    folder_acls = materialize(
        folders.selectExpr("folder_id AS resource_id", "is_public")
        .join(_access_lists(folder_grants(folders), principals), "resource_id", "left")
        .withColumns({name: or_empty(name) for name in acl_columns})
    )
    parent_acls = folder_acls.selectExpr(
        "resource_id AS folder_id", "struct(*) AS folder"
    )
    direct_acls = sessions.selectExpr(
        "session_id AS resource_id",
        "folder_id",
        "is_public",
        "inherit_viewer_access AS inherits",
    ).join(_access_lists(session_grants(sessions), principals), "resource_id", "left")

    def merge_inherited(name: str) -> Column:
        inherited = when(col("inherits"), col(f"folder.{name}"))
        return sort_array(array_union(or_empty(name), or_empty(inherited)))

    session_acls = lookup_join(direct_acls, parent_acls, "folder_id").withColumns(
        {
            **{name: or_empty(f"folder.{name}") for name in acl_columns[:2]},
            **{name: merge_inherited(name) for name in acl_columns[2:]},
        }
    )
    output_columns = ["resource_id", *acl_columns, "is_public"]
    return folder_acls.selectExpr(
        "'folder' AS resource_type", *output_columns, "false AS public_by_folder"
    ).union(
        session_acls.selectExpr(
            "'session'", *output_columns, "(inherits AND folder.is_public) IS TRUE"
        )
    )


def _access_lists(grants: DataFrame, principals: DataFrame) -> DataFrame:
    """Collect each resource's direct ACLs by role and kind; size is bounded by the stored lists."""
    valid_grants = lookup_join(
        grants, principals.select("principal_id", "kind"), "principal_id", "inner"
    )
    aggregations = [
        sorted_set(
            expr(f"IF(role = '{role}' AND kind = '{kind}', principal_id, NULL)")
        ).alias(f"{role.lower()}_{kind}s")
        for role in ACCESS_ROLES
        for kind in ("user", "group")
    ]
    return valid_grants.groupBy("resource_id").agg(*aggregations)


def access_commands(calls: DataFrame) -> DataFrame:
    """Explode grant and revoke calls into one row per call and grant. Supports streaming input."""
    exploded = filter_calls(calls, *ACCESS_OPS).withColumn(
        "principal_id", explode(id_set("ids"))
    )
    return exploded.selectExpr(
        "substring_index(op, '_', -1) AS resource_type",
        "target_id AS resource_id",
        "principal_id",
        "IF(endswith(op, 'session'), 'Viewer', role) AS role",
        "startswith(op, 'grant') AS is_grant",
        "call_id",
        "called_utc",
        "caller_id",
    ).filter("resource_id IS NOT NULL AND role IS NOT NULL")


def effective_grants(
    calls: DataFrame, folders: DataFrame, sessions: DataFrame, principals: DataFrame
) -> DataFrame:
    """Apply grant and revoke calls to the stored grants, with last-write-wins per grant."""
    commands = access_commands(calls).filter(col("role").isin(*ACCESS_ROLES))
    resources = folders.selectExpr(
        "'folder' AS resource_type", "folder_id AS resource_id"
    ).union(sessions.selectExpr("'session'", "session_id"))
    history = stored_grants(folders, sessions).unionByName(
        lookup_join(commands, resources, resources.columns, "semi"),
        allowMissingColumns=True,
    )
    latest_state = history.groupBy(*GRANT).agg(
        F.max("call_id").alias("last_call_id"),
        max_by("is_grant", "call_id").alias("is_granted"),
    )
    active_grants = latest_state.filter("is_granted IS NOT FALSE")
    valid_grants = lookup_join(
        active_grants, principals.select("principal_id"), "principal_id", "semi"
    )
    return valid_grants.select(*GRANT, "last_call_id")
