"""Assign each slot to a room that is free for all of its intervals.

Optimal assignment is a hard packing problem, so this module uses a greedy heuristic. Each zone's
rooms are partitioned into pools, and each pool assigns its share of the slots in descending order
of ``lost_minutes``. The requirements of unassigned slots are then checked against every pool in
their zone, and the slots are redistributed to pools with vacancies until none remain. A slot
therefore stays unassigned only if it fits in no eligible room.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from slotcast.functions.naming import stable_id
from slotcast.operators.joins import lookup_join, sparse_lookup_join
from slotcast.operators.ordering import first_per_group, number_rows
from slotcast.shipping import ship_package
from slotcast.sources.schemas import BY_SLOT, SLOT_KEY
from slotcast.sources.storage import materialize
from slotcast.sources.tables import empty_table

_ROOMS_PER_POOL = 100
_SLOTS_PER_TASK = 20_000

_REQUIREMENT_COLUMNS = ("zone", "capacity", "starts", "ends")
_DEFAULT_CONSTRAINTS = {"zone": "", "capacity": 0}
_ASSIGNMENT_SCHEMA = "set_id string, slot_id bigint, room string, pool bigint"


def assign_rooms(slots: DataFrame, diaries: DataFrame) -> DataFrame:
    """Return the ``room`` assigned to each slot, omitting unassigned slots.

    Both inputs may have ``zone`` and ``capacity`` columns. A slot is then assigned only to a room
    in the same zone with at least its capacity. Slots with a null zone are never assigned.

    Args:
        slots: Each slot's ``lost_minutes`` and intervals, as integer arrays ``starts`` and ``ends``.
        diaries: Room schedules, with each ``room``'s busy intervals in the same array format.
    """
    spark = slots.sparkSession
    assignments = empty_table(spark, _ASSIGNMENT_SCHEMA)
    slots = _select_requirements(slots, *SLOT_KEY, "lost_minutes")
    diaries = _select_requirements(diaries, "room")
    pool_counts = materialize(_count_pools(slots, diaries))
    pending = lookup_join(slots, pool_counts, "zone", "inner").withColumn(
        "need", stable_id("need", *_REQUIREMENT_COLUMNS)
    )
    pending = materialize(pending)
    if pending.isEmpty():
        return assignments
    rooms = lookup_join(diaries, pool_counts, "zone", "inner")
    numbered_rooms = number_rows(rooms, ["zone"], [F.hash("room"), "room"])
    pools = materialize(
        numbered_rooms.select(*diaries.columns, _pool_id(col("position")).alias("pool"))
    )

    ship_package(spark)
    pooled_slots = pending.withColumn("pool", _pool_id(xxhash64(*SLOT_KEY)))
    vacancies, active_pools = None, pools
    while True:
        cogrouped = pooled_slots.groupBy("pool").cogroup(active_pools.groupBy("pool"))
        new_assignments = materialize(
            cogrouped.applyInPandas(_assign_rooms_in_pool, _ASSIGNMENT_SCHEMA)
        )
        assignments = assignments.unionByName(new_assignments)
        # Most slots get a room, so anti-join on keys alone to avoid shuffling the interval arrays.
        unassigned_keys = materialize(
            pending.select(*SLOT_KEY).join(new_assignments, BY_SLOT, "anti")
        )
        if unassigned_keys.isEmpty():
            return assignments
        pools = materialize(
            pools.unionByName(
                new_assignments.join(pending, BY_SLOT).select(*pools.columns)
            )
        )
        pending = materialize(
            sparse_lookup_join(pending, unassigned_keys, BY_SLOT, "semi")
        )
        vacancies = materialize(_find_vacancies(pending, pools, vacancies))
        if vacancies.isEmpty():
            return assignments
        pooled_slots = materialize(_distribute_to_pools(pending, vacancies))
        active_pools = _filter_referenced_pools(pools, pooled_slots)


def _filter_referenced_pools(pools: DataFrame, df: DataFrame) -> DataFrame:
    """Filter room schedules to the pools referenced in ``df``."""
    return lookup_join(pools, materialize(df.select("pool").distinct()), "pool", "semi")


def _select_requirements(df: DataFrame, *columns: str) -> DataFrame:
    defaults = {
        name: lit(value)
        for name, value in _DEFAULT_CONSTRAINTS.items()
        if name not in df.columns
    }
    return df.withColumns(defaults).select(*columns, *_REQUIREMENT_COLUMNS)


def _count_pools(slots: DataFrame, diaries: DataFrame) -> DataFrame:
    """Compute ``n_pools`` for each ``zone`` that has both slots and rooms."""
    counts = slots.groupBy("zone").count().join(diaries.groupBy("zone").count(), "zone")
    required_pools = (
        f"ceil(greatest(n_rooms / {_ROOMS_PER_POOL}, n_slots / {_SLOTS_PER_TASK}))"
    )
    zone_sizes = counts.toDF("zone", "n_slots", "n_rooms")
    return zone_sizes.selectExpr("zone", f"least(n_rooms, {required_pools}) AS n_pools")


def _pool_id(bucket_key: Column) -> Column:
    """Bucket an integer into one of a ``zone``'s ``n_pools`` pools and return the pool ID."""
    return xxhash64("zone", pmod(bucket_key, "n_pools"))


def _find_vacancies(
    pending: DataFrame, pools: DataFrame, previous: DataFrame | None
) -> DataFrame:
    """Count free rooms (``n_free``) per requirement (``need``) and ``pool``.

    Availability only shrinks, so only the ``previous`` vacancies are rechecked when given.
    """
    requirements = first_per_group(pending, ["need"], SLOT_KEY).select(
        "need", *_REQUIREMENT_COLUMNS, "n_pools"
    )
    requirements = materialize(requirements)
    n_tasks = ceil(count("*") / _SLOTS_PER_TASK).alias("n_tasks")
    task_counts = materialize(requirements.groupBy("zone").agg(n_tasks))
    requirements = lookup_join(requirements, task_counts, "zone", "inner")
    if previous is None:
        candidates = requirements.withColumn(
            "pool", explode(expr("sequence(0L, n_pools - 1)"))
        )
        candidates = candidates.withColumn("pool", _pool_id(col("pool")))
    else:
        candidates = lookup_join(
            previous.select("need", "pool"), requirements, "need", "inner"
        )
        pools = _filter_referenced_pools(pools, candidates)
    pools = lookup_join(pools, task_counts, "zone", "inner")
    candidates = candidates.withColumn("task", pmod(xxhash64("need"), "n_tasks"))
    replicated_pools = pools.withColumn(
        "task", explode(expr("sequence(0L, n_tasks - 1)"))
    )
    candidates, replicated_pools = (
        df.drop("n_tasks").groupBy("pool", "task")
        for df in (candidates, replicated_pools)
    )
    cogrouped = candidates.cogroup(replicated_pools)
    counts = cogrouped.applyInPandas(
        _count_free_rooms, "need string, pool bigint, n_free bigint"
    )
    return counts.where("n_free > 0")


def _distribute_to_pools(pending: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Route each ``need``'s slots to pools, one per free room, highest ``lost_minutes`` first."""
    ranked_slots = number_rows(pending, ["need"], [desc("lost_minutes"), *SLOT_KEY])
    pool_window = Window.partitionBy("need").orderBy(F.hash("need", "pool"), "pool")
    cumulative = vacancies.withColumn("last", F.sum("n_free").over(pool_window))
    required_pools = cumulative.join(pending.groupBy("need").count(), "need").where(
        "last - n_free < count"
    )
    positions = required_pools.withColumn(
        "position", explode(expr("sequence(last - n_free + 1, last)"))
    )
    return ranked_slots.join(positions, ["need", "position"]).select(
        *pending.columns, "pool"
    )


class _RoomPool:
    """Room occupancy matrix over the time segments between consecutive slot endpoints."""

    def __init__(self, slots: pd.DataFrame, diaries: pd.DataFrame) -> None:
        self._instants = np.unique(np.concatenate([*slots["starts"], *slots["ends"]]))
        self.rooms, room_indices = np.unique(
            diaries["room"].to_numpy(), return_inverse=True
        )
        # A room also has a row per assigned slot. None exceeds the room's capacity, so take the max.
        self.capacities = diaries["capacity"].groupby(room_indices).max().to_numpy()
        self.taken = np.zeros((len(self._instants) + 1, len(self.rooms)), dtype=bool)
        for room_idx, starts, ends in zip(
            room_indices, diaries["starts"], diaries["ends"], strict=True
        ):
            self.taken[self.stretches(starts, ends), room_idx] = True

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the indices of the time segments that the given intervals overlap."""
        start_indices = np.searchsorted(self._instants, starts, "right")
        counts = np.searchsorted(self._instants, ends, "left") + 1 - start_indices
        return np.repeat(start_indices + counts - counts.cumsum(), counts) + np.arange(
            counts.sum()
        )

    def free_rooms(self, segments: np.ndarray, capacity: int) -> np.ndarray:
        """Return the indices of rooms that have enough capacity and are free in all ``segments``."""
        return np.flatnonzero(
            (self.capacities >= capacity) & ~self.taken[segments].any(axis=0)
        )


def _count_free_rooms(asked: pd.DataFrame, diaries: pd.DataFrame) -> pd.DataFrame:
    if asked.empty:
        return pd.DataFrame()
    pool = _RoomPool(asked, diaries)
    segments = map(pool.stretches, asked["starts"], asked["ends"])
    free_rooms = map(pool.free_rooms, segments, asked["capacity"])
    return asked[["need", "pool"]].assign(n_free=list(map(len, free_rooms)))


def _assign_rooms_in_pool(slots: pd.DataFrame, diaries: pd.DataFrame) -> pd.DataFrame:
    """Assign each slot to the smallest suitable room, highest ``lost_minutes`` first.

    Ties on capacity go to the most occupied room.
    """
    if slots.empty:
        return pd.DataFrame()
    pool, assignments = _RoomPool(slots, diaries), []
    occupancy = pool.taken.sum(axis=0)
    sorted_slots = slots.sort_values(
        ["lost_minutes", *SLOT_KEY], ascending=[False, True, True]
    )
    for slot in sorted_slots.itertuples():
        segments = pool.stretches(slot.starts, slot.ends)
        free_rooms = pool.free_rooms(segments, slot.capacity)
        if free_rooms.size:
            room_idx = free_rooms[
                np.lexsort((-occupancy[free_rooms], pool.capacities[free_rooms]))[0]
            ]
            pool.taken[segments, room_idx] = True
            occupancy[room_idx] += segments.size
            assignments.append(
                (slot.set_id, slot.slot_id, pool.rooms[room_idx], slot.pool)
            )
    return pd.DataFrame(assignments, columns=[*SLOT_KEY, "room", "pool"])
