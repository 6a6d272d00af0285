"""Ranking and running aggregates that avoid collecting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from slotcast.functions import ColumnOrName
from slotcast.operators.joins import fits_broadcast
from slotcast.sources.storage import materialize

# Up to this rank Spark applies a per-group limit before the shuffle as well as after it.
MAX_PUSHED_LIMIT = 1000


def top_per_group(
    df: DataFrame,
    group: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Each task shuffles at most ``limit`` rows per group, so hot groups cost no more than others.
    """
    if limit > MAX_PUSHED_LIMIT:
        raise ValueError(
            f"limit must not exceed {MAX_PUSHED_LIMIT}; use number_rows instead"
        )
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def first_per_group(
    df: DataFrame, group: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group, order, 1).drop("rank")


def range_partition_and_sort(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a ``place`` id that increases with ``order``, which must have no ties between distinct rows.

    Ids are consecutive within each range partition (``_range``). The result is materialized because
    the partition boundaries can change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def number_rows(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the group's ``total`` row count.

    ``order`` must have no ties. With an empty ``group`` the whole table is numbered. Rows are
    numbered within each range partition; only the counts are combined across partitions.
    """
    sorted_df = range_partition_and_sort(df, [*group, *order])
    sorted_df = sorted_df.withColumn("_run", struct("_range", *group))
    runs = sorted_df.groupBy("_run").agg(
        F.min("place").alias("_first"), count("*").alias("_size")
    )
    group_window = Window.partitionBy(col("_run").withField("_range", lit(0)))
    running_count = F.sum("_size").over(group_window.orderBy("_first"))
    offsets = runs.select(
        "_run",
        (running_count - col("_size") - col("_first") + 1).alias("_offset"),
        F.sum("_size").over(group_window).alias("total"),
    )
    if not fits_broadcast(sorted_df):
        # Spark cannot tell that the offsets table is small, and would reshuffle all rows to join it.
        offsets = materialize(offsets)
    position = expr("place + _offset").alias("position")
    return sorted_df.join(offsets, "_run").select(*df.columns, position, "total")


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    block: Column,
    order: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add sums and maxima over the rows that precede each row in its group.

    ``block`` splits the sort order into ranges, such as days, and must be non-decreasing along it.
    Unless the table is small, each block is aggregated separately and joined to one row of
    subtotals from the group's earlier blocks; ``df`` is then read twice.
    """
    sums, maxima = sums or {}, maxima or {}
    df = df.withColumns({**sums, **maxima})

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        totals = {name: zeroifnull(F.sum(name).over(preceding_window)) for name in sums}
        return totals | {name: F.max(name).over(preceding_window) for name in maxima}

    if group and fits_broadcast(df):
        return df.withColumns(
            aggregate_preceding(Window.partitionBy(*group).orderBy(*order))
        )

    # The hash only speeds up sorting. Wrapping the key in a struct makes the join null-safe.
    block_key = ["_hash", "_cell"]
    df = df.withColumn("_cell", struct(block.alias("_block"), *group))
    df = df.withColumn("_hash", xxhash64("_cell"))
    subtotals = df.groupBy(*block_key).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    group_window = Window.partitionBy(col("_cell").withField("_block", lit(0)))
    carryover = subtotals.withColumns(
        aggregate_preceding(group_window.orderBy("_cell._block"))
    )
    joined = df.join(
        carryover.select(*block_key, struct(*sums, *maxima).alias("_carried")),
        block_key,
    )

    within_block = aggregate_preceding(Window.partitionBy(*block_key).orderBy(*order))
    results = {name: within_block[name] + col(f"_carried.{name}") for name in sums}
    results |= {
        name: greatest(within_block[name], f"_carried.{name}") for name in maxima
    }
    return joined.withColumns(results).drop(*block_key, "_carried")


def signals_to_periods(
    signals: DataFrame, group: Sequence[str], block: Column
) -> DataFrame:
    """Sessionize on/off signals into one row per period in which a group was on.

    ``signals`` has ``is_on`` and a ``signal`` that is unique and ordered within its group. The
    result has the period's ``first_on`` and ``last_on`` signal, the on-signal count ``n_on``, and the
    ``off`` signal that ended it, if any. ``block`` is as in :func:`with_preceding_aggregates`.
    """
    is_on = col("is_on")
    with_period = with_preceding_aggregates(
        signals, group, block, ["signal"], sums={"period": (~is_on).cast("int")}
    )
    periods = with_period.groupBy(*group, "period").agg(
        F.min(when(is_on, col("signal"))).alias("first_on"),
        F.max(when(is_on, col("signal"))).alias("last_on"),
        count_if(is_on).alias("n_on"),
        F.max(when(~is_on, col("signal"))).alias("off"),
    )
    return periods.filter("n_on > 0").drop("period")
