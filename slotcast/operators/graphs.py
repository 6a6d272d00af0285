"""Hierarchy traversal and connected components, in a number of passes logarithmic in depth."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from slotcast.operators.joins import fits_broadcast, lookup_join
from slotcast.sources.storage import materialize

PATH_SEPARATOR = "/"

# A hop against a broadcast table needs no shuffle, so each pass takes several.
_BROADCAST_HOPS = 5


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node``'s ``parent`` chain by pointer jumping.

    Returns ``node``, ``status``, ``top`` and ``depth``. The status is ``rooted`` if the chain ends
    at a node without a parent, which becomes ``top``; ``orphaned`` if it ends at a missing parent,
    whose id becomes ``top``; and ``looped`` if it enters a cycle. If ``nodes`` has a ``path``
    column, the paths along each chain are concatenated from the root down.
    """
    state = materialize(
        nodes.withColumns(
            {
                "status": when(col("parent").isNull(), "rooted"),
                "top": coalesce("parent", "node"),
                "depth": col("parent").isNotNull().cast("int"),
            }
        ).drop("parent")
    )
    resolved = [state.filter("status IS NOT NULL")]
    unresolved = state.filter("status IS NULL")
    n_unresolved = None
    while n_unresolved != 0:
        all_nodes = reduce(DataFrame.unionByName, resolved, unresolved)
        ancestors = all_nodes.select(
            col("node").alias("via"), struct("*").alias("above")
        )
        for _ in range(_BROADCAST_HOPS if fits_broadcast(ancestors) else 1):
            unresolved = _jump_pointers(unresolved, ancestors)
        state = materialize(unresolved)
        resolved.append(state.filter("status IS NOT NULL"))
        unresolved = state.filter("status IS NULL")
        # An acyclic chain has nodes at every depth, so each pass resolves some until only cycles remain.
        n_before = n_unresolved
        n_unresolved = unresolved.count()
        if n_unresolved == n_before:
            break
    return reduce(
        DataFrame.unionByName, resolved, unresolved.withColumn("status", lit("looped"))
    )


def _jump_pointers(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the known chain of its current ``top`` node."""
    # Resolved nodes join on their own id and ignore the match, to avoid skew on a shared root.
    joined = lookup_join(
        nodes.selectExpr("*", "IF(status IS NULL, top, node) AS via"), ancestors, "via"
    )
    update_exprs = {
        "top": "above.top",
        "depth": "above.depth + depth",
        "path": f"above.path || '{PATH_SEPARATOR}' || path",
    }
    return joined.selectExpr(
        "node",
        "coalesce(status, IF(above IS NULL, 'orphaned', above.status)) AS status",
        *(
            f"IF(status IS NULL AND above IS NOT NULL, {expr}, {name}) AS {name}"
            for name, expr in update_exprs.items()
            if name in nodes.columns
        ),
    )


def subtree_totals(
    nodes: DataFrame, sums: Sequence[str], maxima: Sequence[str]
) -> DataFrame:
    """Aggregate columns over each ``node`` and all of its descendants, as given by ``parent``.

    In pass k, every node sends its partial aggregates to its ancestor 2**k levels up, so no list of
    ancestors or descendants is ever built. All nodes in a cycle share the totals of that cycle and
    its descendants.
    """
    measures = [*sums, *maxima]
    agg_exprs = [
        *(F.sum(n).alias(n) for n in sums),
        *(F.max(n).alias(n) for n in maxima),
    ]

    nodes = materialize(nodes)
    senders = nodes.filter("parent IS NOT NULL").withColumn("lowest", col("node"))
    contributions = nodes.select("node", *measures)
    prev_counts = None
    while True:
        messages = senders.selectExpr("parent AS node", *measures)
        contributions = contributions.unionByName(messages)
        senders = materialize(_double_ancestor_distance(senders, messages, agg_exprs))
        counts = senders.agg(
            count("*"), count_distinct("parent"), count_if("is_lowered")
        )
        n_senders, n_targets, n_lowered = counts.first()
        if n_senders == 0 or (prev_counts == (n_senders, n_targets) and n_lowered == 0):
            break
        prev_counts = (n_senders, n_targets)

    tree_totals = (
        contributions.groupBy("node").agg(*agg_exprs).join(nodes, "node", "semi")
    )
    if n_senders == 0:
        return tree_totals
    # Every remaining sender points to a cycle node, and every cycle node has a sender pointing to it.
    cycle_ids = senders.selectExpr("node AS parent", "lowest AS loop")
    members = lookup_join(
        senders.select("node", "parent"), cycle_ids, "parent", "inner"
    )
    cycle_nodes = members.selectExpr("parent AS node", "loop").distinct()
    cycle_totals = (
        nodes.drop("parent").join(members, "node").groupBy("loop").agg(*agg_exprs)
    )
    cycle_node_totals = lookup_join(cycle_nodes, cycle_totals, "loop").drop("loop")
    return tree_totals.join(cycle_nodes, "node", "anti").unionByName(cycle_node_totals)


def _double_ancestor_distance(
    senders: DataFrame, messages: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Merge incoming messages and point each sender twice as far up, dropping those that cannot.

    ``lowest`` is the smallest id visited so far; in a cycle it becomes the cycle's id.
    """
    aggregated = (
        senders.unionByName(messages, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *agg_exprs,
            F.max("parent").alias("via"),
            F.max("lowest").alias("lowest_below"),
        )
        .filter("via IS NOT NULL")
    )
    ancestors = senders.selectExpr("node AS via", "parent", "lowest AS lowest_above")
    return lookup_join(aggregated, ancestors, "via", "inner").selectExpr(
        "* EXCEPT (via, lowest_below, lowest_above)",
        "least(lowest_below, lowest_above) AS lowest",
        "lowest_above < lowest_below AS is_lowered",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of ``edges`` (columns ``one`` and ``other``).

    Returns ``node`` and ``component``, the smallest node in its component, for every node that is
    not itself the smallest. Each pass hooks every node to its smallest neighbour and contracts the
    resulting trees, which at least halves the graph every two passes.
    """
    label_history = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        parents = edges.groupBy(col("one").alias("node")).agg(
            F.min("other").alias("parent")
        )
        labels = find_roots(parents).selectExpr("node", "top AS component")
        label_history.append(labels)
        contracted = _relabel(_relabel(edges, "one", labels), "other", labels)
        edges = materialize(_normalize_edges(contracted))

    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for prev_labels in reversed(label_history):
        components = materialize(
            _relabel(prev_labels, "component", components).unionByName(components)
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.selectExpr(
        "greatest(one, other) AS one", "least(one, other) AS other"
    )
    return oriented.filter("one <> other").distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        col("node").alias(column), col("component").alias("_merged")
    )
    relabeled = lookup_join(df, mapping, column).withColumn(
        column, coalesce("_merged", column)
    )
    return relabeled.select(*df.columns)
