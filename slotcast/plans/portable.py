"""Assign portable recorders to teaching events in rooms without a recorder."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from slotcast.functions.text import code_or_empty
from slotcast.operators.graphs import find_roots
from slotcast.operators.intervals import UTC_SPAN, build_depth_timeline
from slotcast.operators.joins import lookup_join, sparse_lookup_join
from slotcast.operators.ordering import number_rows
from slotcast.plans.recorders import match_recorder
from slotcast.plans.requests import with_recording_end
from slotcast.shipping import ship_package
from slotcast.sources.schemas import EVENT_KEY
from slotcast.sources.storage import materialize, materialize_all

_LINKS_PER_TASK = 250_000


def find_unequipped_bookings(events: DataFrame, recorders: DataFrame) -> DataFrame:
    """Return the recordings needed in rooms without a recorder, with their department."""
    unequipped = match_recorder(events, recorders).where(
        "room <> '' AND n_candidates = 0"
    )
    bookings = with_recording_end(unequipped).where("end_utc > start_utc")
    return bookings.select(
        *EVENT_KEY, code_or_empty("dept_id").alias("dept_id"), *UTC_SPAN
    )


def assign_units(
    bookings: DataFrame, links_per_task: int = _LINKS_PER_TASK
) -> DataFrame:
    """Assign each booking a ``unit``, using no more than its department's ``units_needed``.

    A department needs k units, where k is its peak number of concurrent bookings. If units are
    reused in FIFO order, the (i + k)-th booking to start gets the unit of the i-th booking to end,
    which is always free by then. Two sorts therefore link the bookings into k chains, one per
    unit, avoiding a sequential scan of each department's calendar.
    ``links_per_task`` affects the execution plan, not the result.
    """
    bookings = materialize(bookings)
    endpoints = bookings.selectExpr(
        "*", "stack(2, true, start_utc, false, end_utc) AS (is_start, instant)"
    )
    # Starts and ends are ranked separately, but span the same position range for each department.
    ranked_endpoints = number_rows(
        endpoints, ["is_start"], ["dept_id", "instant", *EVENT_KEY]
    )
    position_ranges = ranked_endpoints.groupBy("dept_id").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    concurrency_by_dept = build_depth_timeline(bookings, ["dept_id"]).groupBy("dept_id")
    ranked_bookings, departments = materialize_all(
        ranked_endpoints.groupBy(*bookings.columns).agg(
            F.max(expr("IF(is_start, position, NULL)")).alias("node"),
            F.max(expr("IF(is_start, NULL, position)")).alias("end_rank"),
        ),
        concurrency_by_dept.agg(F.max("depth").alias("units_needed")).join(
            position_ranges, "dept_id"
        ),
    )
    ranked_bookings = lookup_join(ranked_bookings, departments, "dept_id")
    links = ranked_bookings.where("end_rank + units_needed <= last").selectExpr(
        "end_rank + units_needed AS node", "node AS parent"
    )
    return ranked_bookings.join(
        _find_chain_roots(links, links_per_task), "node", "left"
    ).selectExpr(
        *bookings.columns, "units_needed", "coalesce(top, node) - first + 1 AS unit"
    )


def _find_chain_roots(links: DataFrame, links_per_task: int) -> DataFrame:
    """Find the root (``top``) of each ``node``'s chain.

    Paths are compressed locally within each range of nodes, so only links between ranges need a
    distributed traversal.
    """
    ship_package(links.sparkSession)
    bucketed_links = links.withColumn("stretch", expr(f"node DIV {links_per_task:d}"))
    compressed_links = materialize(
        bucketed_links.groupBy("stretch").applyInPandas(
            _compress_local_paths, "node bigint, parent bigint"
        )
    )
    boundary_nodes = compressed_links.selectExpr("parent AS node").distinct()
    roots = find_roots(
        sparse_lookup_join(compressed_links, boundary_nodes, "node", "semi")
    ).selectExpr("node parent", "top")
    return lookup_join(compressed_links, roots, "parent").selectExpr(
        "node", "coalesce(top, parent) AS top"
    )


def _compress_local_paths(links: pd.DataFrame) -> pd.DataFrame:
    """Point each node at its first ancestor with no parent in ``links``, by pointer jumping.

    Requires ``parent < node`` for every link.
    """
    nodes, parents = links.sort_values("node")[["node", "parent"]].to_numpy().T
    for _ in range(len(nodes).bit_length()):
        parent_indices = np.searchsorted(nodes, parents)
        parents = np.where(
            nodes[parent_indices] == parents, parents[parent_indices], parents
        )
    return pd.DataFrame({"node": nodes, "parent": parents})
