"""Helpers for point-in-time lookups and fixed-point iteration in call order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from slotcast.catalog.model import call_bucket
from slotcast.operators.ordering import with_preceding_aggregates
from slotcast.sources.storage import materialize

# Sentinel call ids that sort after and before every call in the log.
MAX_CALL_ID = 2**63 - 1
MIN_CALL_ID = -MAX_CALL_ID


def exists_at(lifetime: str, call_id: str = "call_id") -> Column:
    """Check whether an entity exists at a call, given its ``born``/``died`` lifetime struct."""
    return expr(
        f"({lifetime}.born < {call_id} AND {call_id} <= {lifetime}.died) IS TRUE"
    )


def with_valid_until(versions: DataFrame, key: str) -> DataFrame:
    """Add ``until``: the ``call_id`` of the key's next version, which replaces this one."""
    negated_call_id = -col("call_id")
    with_next_call = with_preceding_aggregates(
        versions,
        [key],
        call_bucket(negated_call_id),
        [negated_call_id],
        maxima={"until": negated_call_id},
    )
    return with_next_call.withColumn("until", coalesce(-col("until"), lit(MAX_CALL_ID)))


def with_preceding_max(
    calls: DataFrame, history: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Add to each call the maximum of each column over earlier ``history`` rows for its key."""
    timeline = calls.withColumn("is_call", lit(True)).unionByName(
        history.select(key, "call_id", *columns), allowMissingColumns=True
    )
    maxima = {column: col(column) for column in columns}
    with_maxima = with_preceding_aggregates(
        timeline, [key], call_bucket("call_id"), ["call_id"], maxima=maxima
    )
    return with_maxima.filter("is_call").drop("is_call")


def fixed_point(state: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` to a DataFrame of distinct rows until it converges.

    If each row depends only on earlier ones, every pass corrects at least the earliest wrong row,
    so the result is unique. It takes as many passes as the length of the longest dependency chain.
    """
    while True:
        next_state = materialize(step(state))
        row_counts = next_state.unionByName(state).groupBy(*next_state.columns).count()
        if row_counts.filter("count = 1").isEmpty():
            return next_state
        state = next_state
