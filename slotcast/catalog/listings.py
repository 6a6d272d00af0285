"""Sorted, paginated listings of recorders, folders, users and groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    exists,
    inline,
    length,
    lit,
    lower,
    struct,
    when,
)

from slotcast.catalog.model import groups_with_sizes, sessions_per_folder, select_users
from slotcast.functions.text import ordinal
from slotcast.operators.paging import page_count, paginate
from slotcast.settings import PAGE_SIZE
from slotcast.sources.schemas import RECORDER_STATES, SYSTEM_ROLES


def recorder_listings(recorders: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """List all recorders, sorted by ``Name`` and by ``State``."""
    exploded = _explode_sort_keys(
        recorders.select("recorder_id", "name", "state"),
        _sort_key("Name", text=lower("name")),
        _sort_key("State", number=ordinal("state", RECORDER_STATES)),
    )
    return _paginate(exploded, "recorder_id", page_size).select(
        "sort_by",
        "recorder_id",
        "name",
        "state",
        "position",
        "page_number",
        "total",
        page_count("total", page_size).alias("total_pages"),
    )


def folder_listings(
    folders: DataFrame,
    sessions: DataFrame,
    search_text: str,
    page_size: int = PAGE_SIZE,
    reverse: bool = False,
) -> DataFrame:
    """Build three paginated listings per parent folder.

    ``Name`` lists all folders, ``Sessions`` lists public folders by session count, and
    ``Relevance`` lists folders whose name contains the search text, ranking prefix matches first
    and then shorter names.
    """
    child_counts = folders.groupBy(col("parent_id").alias("folder_id")).agg(
        count("*").alias("n_children")
    )
    with_counts = (
        folders.join(child_counts, "folder_id", "left")
        .join(sessions_per_folder(sessions), "folder_id", "left")
        .fillna(0, ["n_children", "n_sessions"])
    )
    query = lower(lit(search_text))
    relevance = when(lower("name").startswith(query), 0).otherwise(2**32) + length(
        "name"
    )
    exploded = _explode_sort_keys(
        with_counts.select(
            "folder_id", "parent_id", "name", "is_public", "n_children", "n_sessions"
        ),
        _sort_key("Name", text=lower("name")),
        when(col("is_public"), _sort_key("Sessions", number=-col("n_sessions"))),
        when(lower("name").contains(query), _sort_key("Relevance", number=relevance)),
    )
    pages = _paginate(
        exploded.drop("name", "is_public"),
        "folder_id",
        page_size,
        reverse,
        ["parent_id"],
    )
    return pages.selectExpr(
        "sort_by AS listing",
        "folder_id",
        "parent_id",
        "position",
        "page_number",
        "total",
        "n_children",
        "n_sessions",
    )


def folder_contents(folders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per child folder and session of each folder."""
    children = folders.filter("parent_id IS NOT NULL").selectExpr(
        "parent_id AS folder_id", "'folder' AS item_type", "folder_id AS item_id"
    )
    return children.union(sessions.selectExpr("folder_id", "'session'", "session_id"))


def user_listings(
    principals: DataFrame,
    search_text: str,
    page_size: int = PAGE_SIZE,
    reverse: bool = False,
) -> DataFrame:
    """List users whose key, email or name contains the search text, in four sort orders."""
    has_name = coalesce("first_name", "last_name").isNotNull()
    full_name = when(has_name, concat_ws(" ", "first_name", "last_name"))
    query = lower(lit(search_text))
    search_fields = array("user_key", "email", "full_name")
    matches = (
        select_users(principals)
        .withColumn("full_name", full_name)
        .filter(exists(search_fields, lambda value: lower(value).contains(query)))
    )
    exploded = _explode_sort_keys(
        matches,
        _sort_key("UserKey", text=lower("user_key")),
        _sort_key("Email", text=lower("email")),
        _sort_key("FullName", text=lower("full_name")),
        _sort_key("Role", number=ordinal("system_role", SYSTEM_ROLES)),
    ).select("user_id", "full_name", "sort_by", "sort_text", "sort_number")
    pages = _paginate(exploded, "user_id", page_size, reverse)
    return pages.select(
        "sort_by", "user_id", "full_name", "position", "page_number", "total"
    )


def group_listing(principals: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """List all groups by name, with their member counts."""
    columns = [
        "group_id",
        "group_name",
        "group_type",
        "provider",
        "is_public",
        "n_members",
    ]
    order_by = [lower("group_name").asc_nulls_last(), "group_id"]
    pages = paginate(
        groups_with_sizes(principals).select(*columns), [], order_by, page_size
    )
    return pages.select(*columns, "position", "page_number", "total")


def _sort_key(
    name: str, text: Column | None = None, number: Column | None = None
) -> Column:
    """Build a text or numeric sort key. Keys share a struct type, so one sort handles them all."""
    return struct(
        lit(name).alias("sort_by"),
        lit(text).cast("string").alias("sort_text"),
        lit(number).cast("long").alias("sort_number"),
    )


def _explode_sort_keys(df: DataFrame, *sort_keys: Column) -> DataFrame:
    """Explode each row into one row per non-null sort key."""
    return df.select("*", inline(array(*sort_keys))).filter("sort_by IS NOT NULL")


def _paginate(
    df: DataFrame,
    id_column: str,
    page_size: int,
    reverse: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Paginate each listing. Nulls sort last and ties sort by ascending id, even in ``reverse``."""
    sort_fn = desc_nulls_last if reverse else asc_nulls_last
    order_by = [sort_fn("sort_text"), sort_fn("sort_number"), id_column]
    return paginate(df, ["sort_by", *partition_by], order_by, page_size)
