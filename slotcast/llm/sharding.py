"""Corpus sharding that minimizes the largest shard while keeping identical texts together.

Groups of identical texts are ordered by their minimum id and given cumulative byte offsets. A
capacity is feasible if greedily filling shards up to it fits the corpus into the available shards,
and a binary search finds the smallest such capacity.

The feasibility check only needs the last group boundary before a few offsets. It runs on a sparse
boundary index, which gives optimistic estimates in unresolved ranges. Spark then refines the ranges
that the answer depends on, until none remain. The index grows with the number of shards and the
logarithm of the number of groups, and the result is exact.
"""

from bisect import bisect_left, bisect_right
from functools import reduce
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    get,
    length,
    lit,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from slotcast.operators.joins import lookup_join
from slotcast.operators.ordering import (
    range_partition_and_sort,
    with_preceding_aggregates,
)
from slotcast.sources.storage import materialize

_FIRST = attrgetter("first")


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    row_overhead: int = 16,
    outline_detail: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Slots are consecutive within a shard. The size is the UTF-8 byte length of the full ``text``
    plus ``row_overhead``; null text is treated as empty. A group larger than the capacity gets its
    own shard so that the others stay balanced, and no shard is empty unless there are fewer groups
    than shards. Null ids sort first and duplicate rows each get a slot. Other columns are ignored,
    and empty input returns an empty result. ``outline_detail`` trades the number of Spark jobs
    against the size of the boundary index and does not affect the result.
    """
    if n_shards < 1 or row_overhead < 1 or outline_detail < 2:
        raise ValueError(
            "n_shards and row_overhead must be positive, and outline_detail above 1"
        )
    offsets = _with_cumulative_offsets(documents, row_overhead)
    boundaries = offsets.filter("opens_group").select("bytes_before", "rows_before")
    n_bytes = offsets.agg(F.sum("size")).first()[0]
    splits = (
        _BoundaryIndex(boundaries, n_bytes, outline_detail).cuts(n_shards)
        if n_bytes
        else [0]
    )

    shard_starts = sorted(boundaries.filter(col("bytes_before").isin(splits)).collect())
    start_rows = lit([row["rows_before"] for row in shard_starts] or [0]).cast(
        "array<bigint>"
    )
    shard = (
        size(F.filter(start_rows, lambda start_row: start_row <= col("rows_before")))
        - 1
    )
    slot = col("rows_before") - get(start_rows, "shard")
    sharded = offsets.withColumn("shard", shard).withColumn("slot", slot)
    return sharded.select("doc_id", "size", "text_crc32", "shard", "slot")


def _with_cumulative_offsets(documents: DataFrame, row_overhead: int) -> DataFrame:
    """Compute cumulative byte and row offsets, dropping the text. A group may span partitions."""
    content = coalesce("text", lit("")).cast("binary")
    hashed = documents.select(
        "doc_id",
        (length(content).cast("bigint") + row_overhead).alias("size"),
        crc32(content).alias("text_crc32"),
        unhex(sha2(content, 256)).alias("digest"),
    )
    hashed = materialize(hashed)
    min_ids = hashed.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    ordered = range_partition_and_sort(
        lookup_join(hashed, min_ids, "digest"), ["first_id", "digest", "doc_id"]
    )

    group_key = struct("first_id", "digest")
    offsets = with_preceding_aggregates(
        ordered,
        group=[],
        block=col("_range"),
        order=["place"],
        sums={"bytes_before": col("size"), "rows_before": lit(1)},
        maxima={"group_before": group_key},
    )
    flagged = offsets.withColumn(
        "opens_group", ~group_key.eqNullSafe(col("group_before"))
    )
    return materialize(
        flagged.drop("digest", "first_id", "group_before", "place", "_range")
    )


class _BoundaryRange(NamedTuple):
    """A range of ``count`` boundaries where only the ``first`` and ``last`` offsets are known."""

    first: int
    last: int
    count: int


class _BoundaryIndex:
    """A sparse index of group boundaries, stored as sorted ranges and refined on demand."""

    def __init__(self, boundaries: DataFrame, n_bytes: int, fanout: int) -> None:
        self._boundaries = boundaries.select(col("bytes_before").alias("at"))
        self._total, self._detail = n_bytes, fanout
        full_range = self._boundaries.agg(
            F.min("at"), F.max("at"), F.count("*")
        ).first()
        self._stretches = [
            _BoundaryRange(*full_range),
            _BoundaryRange(n_bytes, n_bytes, 1),
        ]

    def cuts(self, n_shards: int) -> list[int]:
        """Return each shard's starting byte offset under the smallest feasible capacity."""

        def is_feasible(capacity: int) -> bool:
            return self._fill(capacity, n_shards)[0][-1] == self._total

        while True:
            capacity = bisect_left(range(self._total), True, lo=1, key=is_feasible)
            offsets, unresolved = self._fill(capacity, n_shards)
            if not unresolved:
                break
            self._refine(unresolved)

        # Move a split point earlier if later shards would otherwise be empty.
        last_groups = self._boundaries.orderBy(desc("at")).limit(n_shards).collect()
        return list(map(min, offsets, sorted(row["at"] for row in last_groups)))

    def _fill(
        self, capacity: int, n_shards: int
    ) -> tuple[list[int], set[_BoundaryRange]]:
        """Fill shards greedily, returning optimistic offsets and the unresolved ranges they hit."""
        offsets, unresolved = [0], set()
        while len(offsets) <= n_shards and offsets[-1] < self._total:
            limit = offsets[-1] + capacity
            interval = self._stretches[
                bisect_right(self._stretches, limit, key=_FIRST) - 1
            ]
            end = interval.last if limit >= interval.last else interval.first
            if interval.first < limit < interval.last and interval.count > 2:
                unresolved.add(interval)
                end = limit
            offsets.append(max(end, self._next_known(offsets[-1])))
        return offsets, unresolved

    def _next_known(self, offset: int) -> int:
        next_index = bisect_right(self._stretches, offset, key=_FIRST)
        interval = self._stretches[next_index - 1]
        return (
            interval.last
            if interval.last > offset
            else self._stretches[next_index].first
        )

    def _refine(self, intervals: set[_BoundaryRange]) -> None:
        """Split each range into a bounded number of subranges, or into individual boundaries."""

        def get_bin_width(interval: _BoundaryRange) -> int:
            n_bins = min(self._detail, interval.count // self._detail)
            return (interval.last - interval.first) // n_bins + 1 if n_bins > 1 else 1

        def build_bin_case(interval: _BoundaryRange) -> tuple[Column, Column]:
            offset = col("at")
            bin_start = offset - (offset - interval.first) % get_bin_width(interval)
            return offset.between(interval.first, interval.last), bin_start

        first_case, *other_cases = map(build_bin_case, intervals)
        bin_start = reduce(
            lambda acc, case: acc.when(*case), other_cases, when(*first_case)
        )
        binned = self._boundaries.withColumn("start", bin_start).filter(
            "start IS NOT NULL"
        )
        bins = (
            binned.groupBy("start")
            .agg(F.min("at"), F.max("at"), F.count("*"))
            .drop("start")
        )
        unchanged = [
            interval for interval in self._stretches if interval not in intervals
        ]
        self._stretches = sorted(
            unchanged + [_BoundaryRange(*row) for row in bins.collect()]
        )
