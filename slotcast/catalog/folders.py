"""Folder creation and folder hierarchy operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    count,
    desc,
    explode,
    format_string,
    lit,
    lower,
    max_by,
    min_by,
    substring,
    when,
    zeroifnull,
)

from slotcast.catalog.model import (
    filter_calls,
    select_groups,
    has_length,
    sessions_per_folder,
)
from slotcast.functions.arrays import id_set, or_empty, sorted_set
from slotcast.functions.naming import stable_id
from slotcast.functions.text import LIST_SEPARATOR, fill_null, split_list
from slotcast.operators.graphs import find_roots, subtree_totals
from slotcast.operators.joins import many_to_many_join, lookup_join
from slotcast.operators.ordering import first_per_group


def with_new_folder_ids(
    requests: DataFrame, folders: DataFrame, kind: str, key: str
) -> DataFrame:
    """Add a deterministic ``new_id`` that does not collide with any existing folder id.

    The id is a hash of ``key`` followed by a counter. The counter is only incremented if a folder
    created for the same key has since been renamed.
    """
    prefix_length, counter_length = 32, 4
    counter = conv(substring("folder_id", prefix_length + 1, counter_length), 16, 10)
    next_counters = folders.groupBy(
        substring("folder_id", 1, prefix_length).alias("stem")
    ).agg((F.max(counter.try_cast("long")) + 1).alias("counter"))
    with_prefix = requests.withColumn(
        "stem", substring(stable_id(kind, key), 1, prefix_length)
    )
    new_id = format_string(f"%s%0{counter_length}x", "stem", zeroifnull("counter"))
    return with_prefix.join(next_counters, "stem", "left").select(
        *requests.columns, new_id.alias("new_id")
    )


def add_top_level_folders(folders: DataFrame, new_folders: DataFrame) -> DataFrame:
    """Append new folders to the folder table, with default settings and no grants."""
    settings = ("allow_public_notes", "allow_session_download", "enable_podcast")
    empty_ids = array().cast("array<string>")
    defaults = dict.fromkeys(settings, lit(False)) | {
        "creator_ids": empty_ids,
        "viewer_ids": empty_ids,
    }
    return folders.unionByName(
        new_folders.withColumns(defaults), allowMissingColumns=True
    )


def resolve_courses(calls: DataFrame, folders: DataFrame) -> DataFrame:
    """Get or create the folder of each external course, and list the folders linked to it."""
    is_link_call = col("op") == "set_course_folders"
    courses = (
        filter_calls(calls, "provision_course", "set_course_folders")
        .filter("external_id IS NOT NULL")
        .groupBy("external_id")
        .agg(
            min_by("text", "call_id").alias("first_name"),
            max_by(id_set("ids"), when(is_link_call, col("call_id"))).alias(
                "last_links"
            ),
        )
    )
    existing = folders.groupBy("external_id").agg(
        F.min("folder_id").alias("existing_id"),
        min_by("name", "folder_id").alias("stored_name"),
    )
    requested_links = courses.select(
        "external_id", explode("last_links").alias("folder_id")
    )
    links = (
        lookup_join(requested_links, folders.select("folder_id"), "folder_id", "semi")
        .groupBy("external_id")
        .agg(sorted_set("folder_id").alias("links"))
    )
    resolved = courses.join(existing, "external_id", "left").join(
        links, "external_id", "left"
    )
    return with_new_folder_ids(
        resolved, folders, "course folder", "external_id"
    ).selectExpr(
        "external_id",
        "IF(existing_id IS NULL, 'created', 'existing') AS status",
        "existing_id",
        "IF(existing_id IS NULL, first_name, stored_name) AS name",
        "IF(last_links IS NULL, NULL, coalesce(links, array())) AS linked_folders",
        "IF(existing_id IS NULL, new_id, NULL) AS new_id",
    )


def course_tables(courses: DataFrame, folders: DataFrame) -> dict[str, DataFrame]:
    """Return ``folders`` with new private course folders appended, and ``course_links``."""
    new_folders = courses.filter("status = 'created'").selectExpr(
        "new_id AS folder_id", "name", "external_id", "false AS is_public"
    )
    links = courses.select("external_id", explode("linked_folders").alias("folder_id"))
    return {
        "folders": add_top_level_folders(folders, new_folders),
        "course_links": links,
    }


def course_viewers(
    calls: DataFrame,
    folders: DataFrame,
    principals: DataFrame,
    providers: Sequence[str],
) -> DataFrame:
    """Match groups from ``providers`` to existing course folders; ``is_new`` flags new grants.

    ``found_by`` is ``external_id`` for a direct match, or else ``link`` for one set by the calls.
    """
    courses = resolve_courses(calls, folders)
    linked = courses.selectExpr(
        "external_id", "explode(linked_folders) AS folder_id", "'link' way"
    )
    course_folders = linked.union(
        folders.selectExpr("external_id", "folder_id", "'external_id'")
    )
    course_folders = course_folders.filter("external_id IS NOT NULL").groupBy(
        "external_id", "folder_id"
    )
    groups = select_groups(principals).filter(col("provider").isin(*providers))
    pairs = many_to_many_join(
        groups.select("group_id", "external_id"),
        course_folders.agg(F.min("way").alias("found_by")),
        "external_id",
    )
    existing_grants = folders.select(
        "folder_id", explode(id_set("viewer_ids")).alias("group_id")
    )
    existing_grants = existing_grants.withColumn("is_new", lit(False))
    return pairs.join(existing_grants, ["group_id", "folder_id"], "left").fillna(
        True, ["is_new"]
    )


def add_viewers(folders: DataFrame, grants: DataFrame) -> DataFrame:
    """Append each ``group_id`` in the new ``grants`` to its folder's viewer list."""
    new_viewers = grants.groupBy("folder_id").agg(sorted_set("group_id").alias("added"))
    viewer_ids = coalesce(concat(or_empty("viewer_ids"), "added"), "viewer_ids")
    return (
        folders.join(new_viewers, "folder_id", "left")
        .withColumn("viewer_ids", viewer_ids)
        .drop("added")
    )


def resolve_folder_paths(folders: DataFrame) -> DataFrame:
    """Resolve each folder's root, depth and path; null if an ancestor is missing or in a cycle."""
    nodes = folders.select("folder_id", "parent_id", fill_null("name", ""))
    return find_roots(nodes.toDF("node", "parent", "path")).selectExpr(
        "node AS folder_id",
        "status",
        "IF(status = 'rooted', top, NULL) AS root_id",
        "IF(status = 'rooted', depth, NULL) AS depth",
        "IF(status = 'rooted', path, NULL) AS path",
    )


def nearest_marked_ancestors(folders: DataFrame, marked: DataFrame) -> DataFrame:
    """Map ``marked`` folders and their descendants to the nearest marked one (``ancestor_id``)."""
    flags = marked.select("folder_id", lit(True).alias("is_marked"))
    nodes = folders.join(flags, "folder_id", "left").selectExpr(
        "folder_id AS node", "IF(is_marked, NULL, parent_id) AS parent"
    )
    node_roots = (
        find_roots(nodes)
        .filter("status = 'rooted'")
        .selectExpr("node", "top AS folder_id")
    )
    marked_subtrees = lookup_join(node_roots, flags, "folder_id", "semi")
    return marked_subtrees.selectExpr("node AS folder_id", "folder_id AS ancestor_id")


def aggregate_subtrees(folders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Roll up folder counts, session counts and recorded seconds over each folder's subtree."""
    session_stats = sessions.groupBy("folder_id").agg(
        count("*").alias("n_sessions"),
        F.sum(when(has_length(), col("duration_s"))).alias("total_s"),
        F.max("start_utc").alias("latest_start"),
    )
    nodes = folders.join(session_stats, "folder_id", "left").selectExpr(
        "folder_id AS node",
        "parent_id AS parent",
        "1L AS n_folders",
        "zeroifnull(n_sessions) AS n_sessions",
        "zeroifnull(total_s) AS total_s",
        "latest_start",
    )
    totals = subtree_totals(
        nodes, ["n_folders", "n_sessions", "total_s"], ["latest_start"]
    )
    return totals.withColumnRenamed("node", "folder_id")


def plan_merges(folders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Plan merges of duplicate top-level folders, whose names list the same lecturers.

    The folder with the most sessions is the merge target, which minimizes session moves.
    """
    logins = id_set(split_list(lower("name")))
    candidates = (
        folders.filter("parent_id IS NULL")
        .select(
            "folder_id",
            array_join(logins, LIST_SEPARATOR).alias("signature"),
            "creator_ids",
        )
        .filter("signature <> ''")
        .join(sessions_per_folder(sessions), "folder_id", "left")
        .fillna(0, ["n_sessions"])
    )
    targets = first_per_group(
        candidates, ["signature"], [desc("n_sessions"), "folder_id"]
    )
    targets = targets.selectExpr(
        "signature", "folder_id AS survivor_id", "creator_ids AS kept"
    )
    missing_creators = array_except(id_set("creator_ids"), or_empty("kept")).alias(
        "creators_to_add"
    )
    duplicates = lookup_join(candidates, targets, "signature").filter(
        "folder_id <> survivor_id"
    )
    return duplicates.select(
        "folder_id", "signature", "survivor_id", "n_sessions", missing_creators
    )
