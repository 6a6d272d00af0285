"""First-come, first-served admission of booking requests for resources.

A request is admitted unless it overlaps a previously admitted one. Rejected requests block
nothing, so each decision depends on earlier ones and cannot be computed with a window function.
Both operators are exact. Intervals are half-open, from ``start_utc`` to a later ``end_utc``.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_add,
    try_element_at,
    unix_date,
    when,
)

from slotcast.functions.times import midnight
from slotcast.operators.intervals import explode_by_day
from slotcast.operators.joins import lookup_join, sparse_lookup_join
from slotcast.operators.ordering import MAX_PUSHED_LIMIT, first_per_group, top_per_group
from slotcast.sources.storage import materialize

_log = logging.getLogger(__name__)

_QUEUE_KEY = ["resource", "week"]
_CLAIM_COLUMNS = ["resources", "start_utc", "end_utc", "held_from", "held_until"]
_REQUEST_COLUMNS = ["turn", *_CLAIM_COLUMNS, "n_queues"]


def admit_in_start_order(
    requests: DataFrame, resource_col: str, tie_break: Sequence[str]
) -> DataFrame:
    """Admit single-resource requests in order of start time.

    Returns the ``tie_break`` columns of the admitted requests. They must uniquely identify a request.

    Only the first of several requests with the same start can be admitted, so each resource and day
    has at most one candidate per timestamp, regardless of request volume. Days depend on each other
    only through bookings that cross midnight. Those are resolved first from daily summaries, and
    then all days are processed independently.
    """
    day = col("start_utc").cast("date").alias("day")
    dated_requests = requests.select(
        resource_col, day, "start_utc", "end_utc", *tie_break
    )
    candidates = first_per_group(
        dated_requests.repartition(resource_col, "day"),
        [resource_col, "day", "start_utc"],
        tie_break,
    )
    daily_queues = candidates.groupBy(resource_col, "day").agg(
        sort_array(collect_list(struct("start_utc", "end_utc", *tie_break))).alias(
            "queue"
        )
    )
    daily_queues = materialize(daily_queues)
    with_carryover = sparse_lookup_join(
        daily_queues,
        _find_overnight_carryover(daily_queues, resource_col),
        [resource_col, "day"],
    )
    admitted = _select_non_overlapping(
        col("queue"), free_from=coalesce("busy_until", midnight("day"))
    )
    return with_carryover.select(inline(admitted)).select(*tie_break)


def _find_overnight_carryover(daily_queues: DataFrame, resource_col: str) -> DataFrame:
    """Return ``busy_until`` for each day that starts during a booking from an earlier day."""
    day_end = midnight(date_add("day", 1))
    overnight_queues = daily_queues.filter(array_max("queue.end_utc") > day_end)
    end_states = overnight_queues.groupBy(resource_col).agg(
        sort_array(flatten(collect_list(_day_end_states(col("queue"), day_end)))).alias(
            "queue"
        )
    )
    # Treat each end state as one long request, from its start to the end of its day or later.
    selected = _select_non_overlapping(
        col("queue"), free_from=get("queue", 0)["start_utc"]
    )
    covered_days = explode_by_day(end_states.select(resource_col, inline(selected)))
    return covered_days.filter("day > CAST(start_utc AS date)").select(
        resource_col, "day", col("end_utc").alias("busy_until")
    )


def _day_end_states(queue: Column, day_end: Column) -> Column:
    """Compute a day's possible end states, depending on when the resource becomes free.

    A resource that is free by a state's ``start_utc``, but not by that of the previous state, is
    next free at its ``end_utc``. Most start times lead to the same state, so there are very few.
    """

    def prepend_state(states: Column, request: Column) -> Column:
        next_state = get(
            F.filter(states, lambda state: state["start_utc"] >= request["end_utc"]), 0
        )
        end = coalesce(next_state["end_utc"], greatest(request["end_utc"], day_end))
        new_state = struct(
            request["start_utc"].alias("start_utc"), end.alias("end_utc")
        )
        is_duplicate = get(states, 0)["end_utc"] == end
        return when(is_duplicate, states).otherwise(concat(array(new_state), states))

    empty_states = array().cast(
        "array<struct<start_utc: timestamp_ntz, end_utc: timestamp_ntz>>"
    )
    return aggregate(reverse(queue), empty_states, prepend_state)


def _select_non_overlapping(queue: Column, free_from: Column) -> Column:
    """Greedily select non-overlapping requests from a queue sorted by start time."""

    def admit_if_free(admitted: Column, request: Column) -> Column:
        next_free = coalesce(try_element_at(admitted, lit(-1))["end_utc"], free_from)
        return when(
            request["start_utc"] >= next_free, array_append(admitted, request)
        ).otherwise(admitted)

    return aggregate(queue, _empty_array_like(queue), admit_if_free)


def admit_in_priority_order(
    requests: DataFrame, queue_length: int = MAX_PUSHED_LIMIT
) -> DataFrame:
    """Admit requests in priority order, granting each one all of its resources or none.

    ``requests`` has a unique, orderable ``turn`` and a non-empty sorted set of ``resources``.
    Returns the ``turn`` of the admitted requests. If bookings can be released, ``held_from`` and
    ``held_until`` give each one's half-open validity interval on a second time axis; requests
    conflict only if those intervals also overlap.

    Each pass evaluates the head of every (resource, week) queue, admits the requests that no
    earlier request can still displace, and drops those that conflict with them. The rest wait for
    the next pass, so ``queue_length`` bounds task memory without affecting the result. When few
    remain, or a dependency chain stalls progress, the earliest are resolved in one queue instead.
    """
    if "held_from" not in requests.columns:
        requests = requests.withColumns({"held_from": lit(0), "held_until": lit(1)})
    # Deduplicate identical requests, since only the first can be admitted.
    waiting = materialize(
        requests.groupBy(*_CLAIM_COLUMNS).agg(F.min("turn").alias("turn"))
    )
    admitted = [waiting.limit(0)]
    n_waiting, is_stalled = waiting.count(), False
    while n_waiting > queue_length:
        admit_fn = _admit_earliest if is_stalled else _admit_per_queue
        admitted.append(materialize(admit_fn(waiting, queue_length)))
        waiting = materialize(_drop_conflicting(waiting, admitted[-1]))
        n_before, n_waiting = n_waiting, waiting.count()
        is_stalled = not is_stalled and n_before - n_waiting < queue_length
        _log.info("Admission pass left %d of %d requests waiting", n_waiting, n_before)
    if n_waiting:
        admitted.append(materialize(_admit_earliest(waiting, queue_length)))
    return reduce(DataFrame.unionByName, (batch.select("turn") for batch in admitted))


def _explode_to_queues(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per (resource, week) queue, counted in ``n_queues``."""
    last_instant = timestamp_add("MICROSECOND", lit(-1), "end_utc")
    # Epoch day 0 is a Thursday; the offset moves week boundaries to Sunday night, when little is booked.
    first_week, last_week = (
        floor((unix_date(ts.cast("date")) + 3) / 7)
        for ts in (col("start_utc"), last_instant)
    )
    return (
        requests.withColumn(
            "n_queues", size("resources") * (last_week - first_week + 1)
        )
        .withColumn("resource", explode("resources"))
        .withColumn("week", explode(sequence(first_week, last_week)))
    )


def _admit_per_queue(waiting: DataFrame, queue_length: int) -> DataFrame:
    """Admit the requests that are conflict-free in all of their queues."""
    queue_heads = top_per_group(
        _explode_to_queues(waiting), _QUEUE_KEY, ["turn"], queue_length
    )
    queues = queue_heads.groupBy(*_QUEUE_KEY).agg(_collect_queue())
    conflict_free_counts = (
        queues.select(inline(_filter_conflict_free(col("queue"))))
        .groupBy(*_REQUEST_COLUMNS)
        .count()
    )
    return conflict_free_counts.filter("count = n_queues").select(*waiting.columns)


def _admit_earliest(waiting: DataFrame, queue_length: int) -> DataFrame:
    """Run admission on the globally earliest requests, which do not depend on any others."""
    earliest = (
        waiting.orderBy("turn").limit(queue_length).withColumn("n_queues", lit(1))
    )
    queue = earliest.agg(_collect_queue())
    return queue.select(inline(_filter_conflict_free(col("queue")))).select(
        *waiting.columns
    )


def _collect_queue() -> Column:
    # The flag must be nullable to match the expression that later replaces it.
    request = struct(*_REQUEST_COLUMNS, lit(None).cast("boolean").alias("is_opposed"))
    return sort_array(collect_list(request)).alias("queue")


def _filter_conflict_free(queue: Column) -> Column:
    """Keep the requests in a queue that conflict with no earlier, still admissible request.

    A conflict-free request that belongs to no other queue is guaranteed admission, so requests that
    conflict with it are rejected and cannot block later ones.
    """

    def add_candidate(candidates: Column, request: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            shares_resource = arrays_overlap(other["resources"], request["resources"])
            return _overlaps(other, request) & shares_resource

        def is_rejected_by(other: Column) -> Column:
            return (
                ~other["is_opposed"] & (other["n_queues"] == 1) & conflicts_with(other)
            )

        flagged = request.withField("is_opposed", exists(candidates, conflicts_with))
        return when(exists(candidates, is_rejected_by), candidates).otherwise(
            array_append(candidates, flagged)
        )

    candidates = aggregate(queue, _empty_array_like(queue), add_candidate)
    return F.filter(candidates, lambda request: ~request["is_opposed"])


def _drop_conflicting(waiting: DataFrame, admitted: DataFrame) -> DataFrame:
    """Drop the newly admitted requests, and any that conflict with them, from ``waiting``."""
    span = struct("start_utc", "end_utc", "held_from", "held_until")
    bookings = (
        _explode_to_queues(admitted)
        .groupBy(*_QUEUE_KEY)
        .agg(collect_list(span).alias("taken"))
    )
    conflicting = lookup_join(
        _explode_to_queues(waiting), bookings, _QUEUE_KEY, "inner"
    ).filter(exists("taken", lambda booking: _overlaps(booking, span)))
    return waiting.join(conflicting.select("turn"), "turn", "anti")


def _overlaps(left: Column, right: Column) -> Column:
    def overlaps_on(start: str, end: str) -> Column:
        return (left[start] < right[end]) & (right[start] < left[end])

    return overlaps_on("start_utc", "end_utc") & overlaps_on("held_from", "held_until")


def _empty_array_like(items: Column) -> Column:
    """Return an empty array of the same type as ``items``."""
    return F.slice(items, 1, 0)
