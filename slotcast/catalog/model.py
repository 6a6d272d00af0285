"""Catalog tables and helpers that explode their id arrays into rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, shiftright, when

from slotcast.functions import ColumnOrName
from slotcast.functions.arrays import id_set
from slotcast.functions.times import add_seconds
from slotcast.operators.joins import lookup_join
from slotcast.sources.tables import read_tables

GRANT = ["resource_type", "resource_id", "principal_id", "role"]


@dataclass(frozen=True)
class Catalog:
    """A snapshot of the capture service."""

    recorders: DataFrame
    folders: DataFrame
    sessions: DataFrame
    principals: DataFrame


def scan_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the catalog tables from ``data_dir``."""
    table_names = ("recorders", "folders", "sessions", "access_principals")
    return Catalog(*read_tables(spark, data_dir, *table_names))


def filter_calls(calls: DataFrame, *ops: str) -> DataFrame:
    """Filter calls to the given operations. Redelivered calls are not deduplicated."""
    return calls.filter(col("op").isin(*ops))


def call_bucket(call_id: ColumnOrName) -> Column:
    """Bucket call ids into ranges of 65,536 so a hot key's calls can be scanned in parallel."""
    return shiftright(call_id, 16)


def select_users(principals: DataFrame) -> DataFrame:
    """Select user principals, renaming their id to ``user_id``."""
    return principals.filter("kind = 'user'").withColumnRenamed(
        "principal_id", "user_id"
    )


def select_groups(principals: DataFrame) -> DataFrame:
    """Select group principals, renaming their id to ``group_id``."""
    return principals.filter("kind = 'group'").withColumnRenamed(
        "principal_id", "group_id"
    )


def listed_memberships(principals: DataFrame) -> DataFrame:
    """Return each distinct ``group_id`` listed per ``user_id``, even if the group is missing."""
    return select_users(principals).select(
        explode(id_set("group_ids")).alias("group_id"), "user_id"
    )


def memberships(principals: DataFrame) -> DataFrame:
    """Return the ``group_id`` and ``user_id`` of each membership in an existing group."""
    groups = select_groups(principals).select("group_id")
    return lookup_join(listed_memberships(principals), groups, "group_id", "semi")


def groups_with_sizes(principals: DataFrame) -> DataFrame:
    """Return the groups with their member count as ``n_members``."""
    sizes = (
        listed_memberships(principals)
        .groupBy("group_id")
        .agg(count("*").alias("n_members"))
    )
    return (
        select_groups(principals)
        .join(sizes, "group_id", "left")
        .fillna(0, ["n_members"])
    )


def folder_grants(folders: DataFrame) -> DataFrame:
    """Explode folders' creator and viewer lists into distinct grants."""
    creators = _grants(folders, "folder", "creator_ids", "Creator")
    return creators.unionByName(_grants(folders, "folder", "viewer_ids", "Viewer"))


def session_grants(sessions: DataFrame) -> DataFrame:
    """Explode sessions' viewer lists into distinct grants."""
    return _grants(sessions, "session", "viewer_ids", "Viewer")


def stored_grants(folders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return every grant in the catalog, whether or not its principal exists."""
    return folder_grants(folders).unionByName(session_grants(sessions))


def sessions_per_folder(sessions: DataFrame) -> DataFrame:
    """Count the sessions directly in each folder as ``n_sessions``, omitting folders with none."""
    return sessions.groupBy("folder_id").agg(count("*").alias("n_sessions"))


def has_failed() -> Column:
    """Check whether a session's capture failed."""
    return expr("startswith(status_message, 'Failed') IS TRUE")


def captures_audio() -> Column:
    """Check whether a recorder has an audio device that is capturing."""
    return expr(
        "exists(devices, d -> d.device_type = 'Audio' AND d.is_capturing) IS TRUE"
    )


def has_length() -> Column:
    """Check whether a session's ``duration_s`` is positive and finite."""
    return expr("duration_s > 0 AND duration_s < double('Infinity')")


def session_end() -> Column:
    """Return a session's end time, or null if it lacks a start time or a valid duration."""
    # Clamp to timestamp limits: microsecond precision and a range of a few thousand years.
    clamped_duration = expr("least(greatest(duration_s, 1e-6), 1e11)")
    return when(has_length(), add_seconds("start_utc", clamped_duration))


def occupancy(sessions: DataFrame, *columns: str) -> DataFrame:
    """Return the reserved interval per session and recorder, regardless of session state."""
    timed_sessions = sessions.filter(has_length() & col("start_utc").isNotNull())
    return timed_sessions.select(
        "session_id",
        explode(id_set("recorder_ids")).alias("recorder_id"),
        "start_utc",
        session_end().alias("end_utc"),
        *columns,
    )


def occupancy_during(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the :func:`occupancy` rows that overlap the overall time range of ``requests``."""
    return occupancy(sessions).filter(
        (col("end_utc") > requests.agg(F.min("start_utc")).scalar())
        & (col("start_utc") < requests.agg(F.max("end_utc")).scalar())
    )


def _grants(
    resources: DataFrame, resource_type: str, ids_column: str, role: str
) -> DataFrame:
    return resources.select(
        lit(resource_type).alias("resource_type"),
        col(f"{resource_type}_id").alias("resource_id"),
        explode(id_set(ids_column)).alias("principal_id"),
        lit(role).alias("role"),
    )
