"""Compute entity lifetimes: the calls that create (``born``) and delete (``died``) each ``id``.

All functions expect well-formed, deduplicated calls.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
)

from slotcast.catalog.folders import nearest_marked_ancestors
from slotcast.catalog.model import filter_calls
from slotcast.catalog.replay.order import (
    MIN_CALL_ID,
    MAX_CALL_ID,
    fixed_point,
    exists_at,
    with_valid_until,
)
from slotcast.operators.joins import lookup_join, sparse_lookup_join
from slotcast.operators.ordering import first_per_group
from slotcast.sources.storage import materialize

_PREEXISTING_CALL_ID_SQL = f"{MIN_CALL_ID}L"


def lifetimes_for_join(lifetimes: DataFrame, id_column: str, alias: str) -> DataFrame:
    """Select lifetimes as a struct named ``alias``, with ``id_column`` as the join key."""
    return lifetimes.select(
        col("id").alias(id_column), struct("born", "died").alias(alias)
    )


def principal_lifetimes(calls: DataFrame, principals: DataFrame) -> DataFrame:
    """Compute user and group lifetimes, with ``sort`` set to ``user`` or the group type."""
    existing = principals.selectExpr(
        "principal_id AS id",
        f"{_PREEXISTING_CALL_ID_SQL} AS born",
        "lower(user_key) AS key",
        "IF(kind = 'group', group_type, kind) AS sort",
    )
    create_calls = _first_create_calls(
        calls, existing, "create_user", "create_group"
    ).selectExpr(
        "id",
        "call_id",
        "IF(op = 'create_user', lower(text), NULL)",
        "IF(op = 'create_user', 'user', IF(provider IS NULL, 'Internal', 'External'))",
    )
    lifetimes = materialize(
        _with_deletion(existing.union(create_calls), calls, "delete_principals")
    )

    # Each pass assigns every user key to its next owner.
    needs_key = expr(f"born > {_PREEXISTING_CALL_ID_SQL} AND key IS NOT NULL")
    accepted = [lifetimes.filter(~needs_key)]
    pending = lifetimes.filter(needs_key)
    while True:
        reserved_keys = (
            accepted[-1].groupBy("key").agg(F.max("died").alias("held_until"))
        )
        pending = lookup_join(pending, reserved_keys, "key").filter(
            "held_until IS NULL OR held_until < born"
        )
        pending = materialize(pending.drop("held_until"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, accepted).drop("key")
        accepted.append(first_per_group(pending, ["key"], ["born"]))


def folder_lifetimes(calls: DataFrame, folders: DataFrame) -> DataFrame:
    """Compute folder lifetimes, which end when the folder or its parent at the time is deleted.

    A folder that no call creates, moves or deletes inherits the deletion of its nearest modified
    ancestor. Only modified folders take part in the iteration, regardless of the tree's depth.
    """
    existing = folders.selectExpr("folder_id AS id", "parent_id AS home_id")
    initial_parents = _initial_parents(calls, existing, "add_folder")
    moves = _moves(calls, "update_folder", "parent_id")
    direct_lifetimes = _with_deletion(
        initial_parents.selectExpr("id", "call_id AS born"), calls, "delete_folders"
    )
    moved_ids = moves.select("id", lit(True).alias("is_moved")).distinct()
    modified = materialize(
        direct_lifetimes.join(moved_ids, "id", "left")
        .filter(
            f"is_moved OR born > {_PREEXISTING_CALL_ID_SQL} OR died < {MAX_CALL_ID}"
        )
        .drop("is_moved")
    )

    ancestors = nearest_marked_ancestors(
        initial_parents.selectExpr("id AS folder_id", "home_id AS parent_id"),
        modified.selectExpr("id AS folder_id"),
    )
    with_ancestors = materialize(
        initial_parents.select("id").join(
            ancestors.toDF("id", "leader_id"), "id", "left"
        )
    )
    parents = with_ancestors.selectExpr(
        "id AS home_id", "leader_id", "true AS home_exists"
    )
    placements = lookup_join(
        initial_parents.union(moves), modified, "id", "inner"
    ).filter("call_id >= born")
    placements = materialize(lookup_join(placements, parents, "home_id"))

    def propagate_deletions(lifetimes: DataFrame) -> DataFrame:
        with_parents = _with_parent_lifetimes(placements, lifetimes)
        # Track each deletion's cascade path so that a cycle cannot sustain a spurious deletion.
        should_cascade = _is_parent_deleted() & ~array_contains(
            "home.through", col("id")
        )
        inherited = expr("struct(home.died, array_append(home.through, id) AS through)")
        direct = struct("died", array("id").alias("through"))
        deletions = (
            _effective_placements(with_parents)
            .groupBy("id", "born")
            .agg(
                F.min(least(direct, when(should_cascade, inherited))).alias("death"),
                F.min("call_id").alias("first_stay"),
            )
        )
        return deletions.filter("first_stay = born").select("id", "born", "death.*")

    converged = fixed_point(
        modified.withColumn("through", array("id")), propagate_deletions
    )
    resolved = _with_parent_lifetimes(parents, converged).filter("home IS NOT NULL")
    return resolved.selectExpr("home_id AS id", "home.born", "home.died")


def _with_parent_lifetimes(df: DataFrame, ancestor_lifetimes: DataFrame) -> DataFrame:
    """Add ``home``, the lifetime of parent ``home_id``, derived from its ancestor ``leader_id``."""
    ancestors = ancestor_lifetimes.selectExpr(
        "id AS leader_id", "struct(born, died, through) AS leader"
    )
    parent_lifetime = expr(f"""
        CASE WHEN home_id = leader_id THEN leader
             WHEN home_exists THEN struct(
                 {_PREEXISTING_CALL_ID_SQL} AS born, coalesce(leader.died, {MAX_CALL_ID}) AS died, leader.through)
        END""")
    return (
        lookup_join(df, ancestors, "leader_id")
        .withColumn("home", parent_lifetime)
        .drop("leader")
    )


def session_lifetimes(
    calls: DataFrame, sessions: DataFrame, folders: DataFrame
) -> DataFrame:
    """Compute the lifetimes of existing and new sessions, given the :func:`folder_lifetimes`."""
    existing = sessions.selectExpr("session_id AS id", "folder_id AS home_id")
    initial_parents = _initial_parents(calls, existing, "add_session")
    direct_lifetimes = _with_deletion(
        initial_parents.selectExpr("id", "call_id AS born"), calls, "delete_sessions"
    )
    moves = _moves(calls, "update_session", "folder_id")
    placements = lookup_join(
        initial_parents.union(moves), direct_lifetimes, "id", "inner"
    )
    with_parents = lookup_join(
        placements.filter("call_id >= born"),
        lifetimes_for_join(folders, "home_id", "home"),
        "home_id",
    )
    # Only a move ends a placement, and few sessions are ever moved.
    moved_ids = moves.select("id", lit(True).alias("is_moved")).distinct()
    with_parents = materialize(sparse_lookup_join(with_parents, moved_ids, "id"))
    unmoved = _valid_placements(with_parents.filter("is_moved IS NULL")).withColumn(
        "until", lit(MAX_CALL_ID)
    )
    placements = _effective_placements(with_parents.filter("is_moved")).unionByName(
        unmoved
    )
    lifetimes = placements.groupBy("id", "born").agg(
        F.min(least("died", when(_is_parent_deleted(), col("home.died")))).alias(
            "died"
        ),
        F.min("call_id").alias("first_stay"),
    )
    return lifetimes.filter("first_stay = born").drop("first_stay")


def note_lifetimes(
    calls: DataFrame, sessions: DataFrame, principals: DataFrame
) -> DataFrame:
    """Compute note lifetimes from :func:`session_lifetimes` and :func:`principal_lifetimes`."""
    create_calls = first_per_group(
        filter_calls(calls, "create_note"), ["target_id"], ["call_id"]
    )
    notes = create_calls.selectExpr(
        "target_id AS id", "call_id AS born", "session_id", "caller_id"
    )
    notes = _with_deletion(
        notes, calls.withColumn("ids", array("target_id")), "delete_note"
    )
    notes = lookup_join(
        notes, lifetimes_for_join(sessions, "session_id", "session"), "session_id"
    )
    notes = lookup_join(
        notes, lifetimes_for_join(principals, "caller_id", "author"), "caller_id"
    )
    return notes.filter(exists_at("session", "born")).selectExpr(
        "id",
        "born",
        "least(died, session.died, IF(author.died > born, author.died, NULL)) AS died",
    )


def _first_create_calls(calls: DataFrame, existing: DataFrame, *ops: str) -> DataFrame:
    """Return the first create call for each ``id`` that is not in ``existing``."""
    create_calls = filter_calls(calls, *ops).withColumnRenamed("target_id", "id")
    return first_per_group(create_calls, ["id"], ["call_id"]).join(
        existing, "id", "anti"
    )


def _initial_parents(calls: DataFrame, existing: DataFrame, op: str) -> DataFrame:
    """Return each existing or new ``id`` with its creating ``call_id`` and parent ``home_id``."""
    create_calls = _first_create_calls(calls, existing, op).selectExpr(
        "id", "call_id", "folder_id AS home_id"
    )
    return create_calls.unionByName(existing.withColumn("call_id", lit(MIN_CALL_ID)))


def _with_deletion(entities: DataFrame, calls: DataFrame, op: str) -> DataFrame:
    """Add ``died``: the first delete call for an entity after its creation (``born``)."""
    delete_calls = filter_calls(calls, op).select(explode("ids").alias("id"), "call_id")
    deletions = (
        lookup_join(delete_calls, entities.select("id", "born"), "id", "inner")
        .filter("call_id > born")
        .groupBy("id")
        .agg(F.min("call_id").alias("died"))
    )
    return entities.join(deletions, "id", "left").withColumn(
        "died", coalesce("died", lit(MAX_CALL_ID))
    )


def _moves(calls: DataFrame, op: str, field: str) -> DataFrame:
    updates = filter_calls(calls, op).filter(col("field") == field)
    return updates.selectExpr("target_id AS id", "call_id", "text AS home_id")


def _effective_placements(placements: DataFrame) -> DataFrame:
    """Return the valid placements, each with the call that ends it as ``until``."""
    return with_valid_until(_valid_placements(placements), "id")


def _valid_placements(placements: DataFrame) -> DataFrame:
    """Keep placements that predate the log, have no parent, or whose parent exists at the call."""
    is_preexisting_or_root = expr(
        f"call_id = {_PREEXISTING_CALL_ID_SQL} OR home_id IS NULL"
    )
    return placements.filter(is_preexisting_or_root | exists_at("home"))


def _is_parent_deleted() -> Column:
    """Check whether the parent folder is deleted while the placement is in effect."""
    return expr("call_id < home.died AND home.died < until")
