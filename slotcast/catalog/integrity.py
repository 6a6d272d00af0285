"""Referential integrity checks for the catalog."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from slotcast.catalog.model import Catalog
from slotcast.functions.arrays import id_set
from slotcast.operators.joins import lookup_join


def find_broken_references(catalog: Catalog) -> DataFrame:
    """Return foreign keys that match no folder, recorder, user or group of the expected kind."""
    folders = catalog.folders.withColumn("owner_id", col("folder_id"))
    sessions = catalog.sessions.withColumn("owner_id", col("session_id"))
    principals = catalog.principals.withColumn("owner_id", col("principal_id"))
    references = [
        _extract_references(folders, "folders.parent_id", "folder"),
        _extract_references(folders, "folders.creator_ids", "principal"),
        _extract_references(folders, "folders.viewer_ids", "principal"),
        _extract_references(sessions, "sessions.folder_id", "folder"),
        _extract_references(sessions, "sessions.recorder_ids", "recorder"),
        _extract_references(sessions, "sessions.creator_id", "principal", kind="user"),
        _extract_references(sessions, "sessions.viewer_ids", "principal"),
        _extract_references(
            principals, "access_principals.group_ids", "principal", kind="group"
        ),
    ]
    targets = (
        principals.selectExpr("'principal' AS target", "principal_id AS id", "kind")
        .union(folders.selectExpr("'folder'", "folder_id", "'folder'"))
        .union(catalog.recorders.selectExpr("'recorder'", "recorder_id", "'recorder'"))
    )
    joined = lookup_join(reduce(DataFrame.union, references), targets, ["target", "id"])
    broken = joined.filter("kind IS NULL OR kind <> wanted_kind")
    return broken.selectExpr("reference", "owner_id", "id AS missing_id")


def _extract_references(
    table: DataFrame, qualified_name: str, target: str, kind: str | None = None
) -> DataFrame:
    column = qualified_name.partition(".")[2]
    ids = col(column) if column.endswith("_ids") else array(column)
    return table.select(
        lit(qualified_name).alias("reference"),
        "owner_id",
        lit(target).alias("target"),
        explode(id_set(ids)).alias("id"),
        lit(kind).cast("string").alias("wanted_kind"),
    )
