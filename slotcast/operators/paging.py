"""Pagination of sorted results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from slotcast.functions import ColumnOrName, as_column
from slotcast.operators.joins import many_to_many_join, lookup_join
from slotcast.operators.ordering import (
    number_rows,
    range_partition_and_sort,
    with_preceding_aggregates,
)
from slotcast.settings import PAGE_SIZE
from slotcast.sources.storage import materialize

# Matches are counted in blocks of 4,096 consecutive items.
_BLOCK_BITS = 12
_LAST_BLOCK = 2**63 - 1


def page_count(total: ColumnOrName, page_size: int = PAGE_SIZE) -> Column:
    """Return the number of pages needed for ``total`` items."""
    return ceil(as_column(total) / page_size)


def paginate(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[ColumnOrName],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add a 1-based ``position``, a 0-based ``page_number`` and the row ``total`` per group."""
    numbered = number_rows(df, group_keys, order)
    return numbered.withColumn("page_number", expr(f"(position - 1) DIV {page_size:d}"))


def assign_page_buckets(
    items: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnOrName],
    cell: Sequence[ColumnOrName],
) -> DataFrame:
    """Sort the items and split each ``cell`` group into exponentially growing buckets.

    A cell's first bucket holds its first 64 items, and each later upper bound is eight times the
    previous one. Returns ``columns``, the global sort key ``place`` and the bucket key ``shelf``:
    a struct of the cell's columns and ``n_before``, the cell's item count in earlier buckets.
    """
    sorted_items = range_partition_and_sort(items, order).withColumn(
        "shelf", struct(*cell)
    )
    # The hash only speeds up sorting.
    sorted_items = sorted_items.withColumn("hash", xxhash64("shelf"))
    group_keys = ["hash", "shelf"]
    ranked = with_preceding_aggregates(
        sorted_items, group_keys, col("_range"), ["place"], sums={"rank": lit(1)}
    )
    bucket_offset = expr(
        "IF(rank < 64, 0, shiftleft(1L, int((length(bin(rank)) - 1) DIV 3) * 3))"
    )
    bucketed = ranked.withColumn(
        "shelf", col("shelf").withField("n_before", bucket_offset)
    )
    return materialize(bucketed.select("shelf", "place", *columns))


def summarize_page_buckets(bucketed: DataFrame) -> DataFrame:
    """Aggregate ``n_items`` and ``first_place`` per bucket, adding ``shelf`` fields as columns."""
    aggregates = count("*").alias("n_items"), F.min("place").alias("first_place")
    return bucketed.groupBy("shelf").agg(*aggregates).select("*", "shelf.*")


class PageRequests:
    """A batch of calls, each requesting one page of search results.

    Calls with identical criteria share one search, which is run once.

    Attributes:
        searches: The distinct criteria, each with a ``search_id`` and a ``depth``, the highest
            position requested.
    """

    def __init__(self, calls: DataFrame, criteria: Sequence[Column]) -> None:
        """``calls`` has ``call_id`` and a ``listing`` with ``page_number`` and ``page_size``."""
        offset = col("listing.page_number").cast("long") * col("listing.page_size")
        self._calls = calls.filter(
            "listing.page_number >= 0 AND listing.page_size > 0"
        ).select(
            "call_id",
            struct(*criteria).alias("criteria"),
            (offset + 1).alias("first"),
            (offset + col("listing.page_size")).alias("last"),
        )
        self._searches = materialize(
            self._calls.groupBy("criteria").agg(
                F.min("call_id").alias("search_id"), F.max("last").alias("depth")
            )
        )
        self.searches = self._searches.select("search_id", "depth", "criteria.*")

    def answer(
        self,
        candidate_buckets: DataFrame,
        items: DataFrame,
        id_column: str,
        filter_matches: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the pages as ``call_id``, ``id_column``, match ``position`` and match ``total``.

        A search that matches an entire cell scans only the buckets within its depth and sums the
        item counts of the rest. The full set of matches is never sorted or shuffled: matches are
        counted per block of consecutive items, and only the blocks the pages need are ranked.

        Args:
            candidate_buckets: One row per search in :attr:`searches` and bucket (``shelf``) that
                may contain matches, with the bucket's ``n_items`` and ``first_place``, and
                ``takes_all``, which is true if the search matches the entire cell.
            items: The result of :func:`assign_page_buckets`.
            id_column: The column that identifies an item.
            filter_matches: Filters the join of candidate buckets and items. It may also increase
                an item's ``place``.
        """

        def find_matches(probes: DataFrame) -> DataFrame:
            return filter_matches(many_to_many_join(items, probes, "shelf"))

        candidate_buckets = materialize(candidate_buckets)
        can_skip = expr("takes_all AND shelf.n_before >= depth")
        probes = candidate_buckets.filter(~can_skip)
        block = shiftright("place", _BLOCK_BITS).alias("block")
        scanned_counts = find_matches(probes).select(
            "search_id", block, lit(1).alias("count")
        )
        unscanned_counts = candidate_buckets.filter(can_skip).select(
            "search_id", lit(_LAST_BLOCK), "n_items"
        )
        search_window = Window.partitionBy("search_id")
        block_counts = (
            scanned_counts.union(unscanned_counts)
            .groupBy("search_id", "block")
            .agg(F.sum("count").alias("count"))
        )
        block_offsets = block_counts.select(
            "search_id",
            "block",
            (F.sum("count").over(search_window.orderBy("block")) - col("count")).alias(
                "skipped"
            ),
            F.sum("count").over(search_window).alias("total"),
        )
        needed_blocks = materialize(
            block_offsets.join(self._searches, "search_id").filter("skipped < depth")
        )

        last_blocks = needed_blocks.groupBy("search_id").agg(
            F.max("block").alias("last_block")
        )
        is_needed = shiftright("first_place", _BLOCK_BITS) <= col("last_block")
        pruned_probes = materialize(
            lookup_join(probes, last_blocks, "search_id", "inner").filter(is_needed)
        )
        top_matches = find_matches(pruned_probes).filter(block <= col("last_block"))
        rank_in_block = row_number().over(
            Window.partitionBy("search_id", "block").orderBy("place")
        )
        ranked = (
            top_matches.select("search_id", block, "place", id_column)
            .join(needed_blocks, ["search_id", "block"])
            .select(
                "search_id",
                id_column,
                (col("skipped") + rank_in_block).alias("position"),
            )
        )

        totals = needed_blocks.filter("skipped = 0").select(
            "criteria", "search_id", "total"
        )
        calls = lookup_join(self._calls.distinct(), totals, "criteria", "inner").filter(
            "first <= total"
        )
        positions = explode(sequence("first", least("last", "total"))).alias("position")
        requested_positions = calls.select("call_id", "search_id", "total", positions)
        pages = requested_positions.join(ranked, ["search_id", "position"])
        return pages.select("call_id", id_column, "position", "total")
