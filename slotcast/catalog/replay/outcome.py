"""Replay a call log to compute each call's status and the final catalog state."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from slotcast.catalog.model import Catalog
from slotcast.catalog.replay import lifetimes, tables
from slotcast.catalog.replay.bookings import resolve_bookings
from slotcast.catalog.replay.order import MIN_CALL_ID, MAX_CALL_ID, exists_at
from slotcast.catalog.replay.rules import DELETE_OPS, READ_OPS, RULES
from slotcast.functions.arrays import id_set, or_empty
from slotcast.operators.joins import lookup_join, sparse_lookup_join
from slotcast.settings import TIME_ZONE
from slotcast.sources.storage import in_parallel, materialize

_REFERENCES_TYPE = "array<struct<kind: string, id: string, is_listed: boolean>>"


def replay_log(
    calls: DataFrame, catalog: Catalog, time_zone: str = TIME_ZONE
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replay the call log and return each call's ``status`` and the resulting catalog tables.

    In order of precedence, the status is ``read_only``, ``invalid`` (unknown operation or
    invalid arguments), ``not_found``, ``duplicate`` (the new id or user key already exists),
    ``conflict`` (none of the requested time slots is available) or ``applied``.
    """
    well_formed = _by_op(
        {op: rule.well_formed for op, rule in RULES.items()}
    ).eqNullSafe(True)
    skip_status = when(col("op").isin(*READ_OPS), "read_only").when(
        ~well_formed, "invalid"
    )
    call_log = materialize(calls.distinct().withColumn("status", skip_status))
    well_formed_calls = call_log.filter("status IS NULL")

    lifetimes_df = _all_lifetimes(well_formed_calls, catalog)
    checked_calls = materialize(_validate_references(well_formed_calls, lifetimes_df))
    valid_calls = checked_calls.filter("status IS NULL")
    slots, updated_catalog = in_parallel(
        calls.sparkSession,
        [
            partial(
                resolve_bookings, valid_calls, catalog.sessions, lifetimes_df, time_zone
            ),
            partial(tables.apply_changes, valid_calls, catalog, lifetimes_df),
        ],
    )

    bookings = slots.groupBy("call_id").agg(bool_or("is_admitted").alias("has_booked"))
    statuses = (
        checked_calls.unionByName(call_log.filter("status IS NOT NULL"))
        .join(bookings, "call_id", "left")
        .selectExpr(
            "call_id",
            "op",
            "coalesce(status, IF(NOT has_booked, 'conflict', 'applied')) AS status",
        )
    )
    return statuses, tables.build_output_tables(
        valid_calls, catalog, updated_catalog, lifetimes_df, slots.filter("is_admitted")
    )


def _all_lifetimes(calls: DataFrame, catalog: Catalog) -> DataFrame:
    """Return all entity lifetimes by ``kind``. Each principal also appears under its subtype."""
    principals, folders = in_parallel(
        calls.sparkSession,
        [
            partial(lifetimes.principal_lifetimes, calls, catalog.principals),
            lambda: materialize(lifetimes.folder_lifetimes(calls, catalog.folders)),
        ],
    )
    sessions = materialize(
        lifetimes.session_lifetimes(calls, catalog.sessions, folders)
    )
    recorders = catalog.recorders.select(
        "recorder_id", lit(MIN_CALL_ID), lit(MAX_CALL_ID)
    )
    lifetimes_by_kind = [
        (explode(array(lit("principal"), "sort")), principals),
        (lit("folder"), folders),
        (lit("session"), sessions),
        (lit("note"), lifetimes.note_lifetimes(calls, sessions, principals)),
        (lit("recorder"), recorders.toDF("id", "born", "died")),
    ]
    dfs = (
        df.select(kind.alias("kind"), "id", "born", "died")
        for kind, df in lifetimes_by_kind
    )
    return materialize(reduce(DataFrame.union, dfs))


def _validate_references(calls: DataFrame, lifetimes_df: DataFrame) -> DataFrame:
    """Mark failing calls as ``not_found`` or ``duplicate``, and drop unresolved ``ids``."""
    op = col("op")
    is_create = op.isin(*(name for name, rule in RULES.items() if rule.creates))
    has_id_list = op.isin(*(name for name, rule in RULES.items() if rule.lists))
    entities = lifetimes_df.selectExpr("kind", "id", "struct(born, died) life")
    missing_refs = lookup_join(
        _explode_references(calls), entities, ["kind", "id"]
    ).filter(~exists_at("life"))
    successful_creates = lifetimes_df.filter(col("born") > MIN_CALL_ID).selectExpr(
        "born AS call_id"
    )
    create_calls = calls.filter(is_create).selectExpr("call_id", "true AS is_barren")
    # Most calls have no errors, so the sparse join below avoids shuffling them.
    errors = (
        missing_refs.unionByName(
            create_calls.join(successful_creates, "call_id", "anti"),
            allowMissingColumns=True,
        )
        .groupBy("call_id")
        .agg(
            bool_or(expr("NOT is_listed OR kind = 'recorder'")).alias("misses"),
            collect_list(when(col("is_listed"), col("id"))).alias("lost_ids"),
            bool_or("is_barren").alias("is_barren"),
        )
    )
    resolved_ids = array_except(id_set("ids"), or_empty("lost_ids"))
    is_empty_delete = op.isin(*DELETE_OPS) & (size(resolved_ids) == 0)
    joined = sparse_lookup_join(calls, errors, "call_id")
    return joined.withColumns(
        {
            "status": when(col("misses") | is_empty_delete, "not_found").when(
                is_create & col("is_barren"), "duplicate"
            ),
            "ids": when(has_id_list, resolved_ids).otherwise(col("ids")),
        }
    ).select(*calls.columns)


def _explode_references(calls: DataFrame) -> DataFrame:
    """Return one row per call and entity reference, whether required or listed in ``ids``."""
    required_by_op, list_kind_by_op = {}, {}
    for op, rule in RULES.items():
        refs = ", ".join(
            f"struct('{kind}', {id_} AS id, false)" for kind, id_ in rule.needs
        )
        required_by_op[op] = f"CAST(array({refs}) AS {_REFERENCES_TYPE})"
        if rule.lists:
            list_kind_by_op[op] = f"'{rule.lists}'"
    listed_refs = transform(
        id_set("ids"), lambda id_: struct(_by_op(list_kind_by_op), id_, lit(True))
    )
    refs = inline(concat(_by_op(required_by_op), listed_refs.cast(_REFERENCES_TYPE)))
    return calls.select("call_id", refs).filter("kind IS NOT NULL AND id IS NOT NULL")


def _by_op(expressions: Mapping[str, str]) -> Column:
    cases = " ".join(f"WHEN '{op}' THEN {sql}" for op, sql in expressions.items())
    return expr(f"CASE op {cases} END")
