"""Change detection and version history for events across feed snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from slotcast.functions.times import add_hours, to_utc, week_start
from slotcast.operators.joins import lookup_join
from slotcast.operators.ordering import with_preceding_aggregates
from slotcast.settings import TIME_ZONE
from slotcast.sources.feed import filter_valid_keys, deduplicate_per_snapshot
from slotcast.sources.schemas import BY_EVENT, EVENT_KEY
from slotcast.sources.storage import materialize

# A snapshot contains the events that start within this many hours before and after its timestamp.
HOURS_BEFORE, HOURS_AFTER = 6, 36

# Changes to these columns must be propagated to the booking.
TRACKED_COLUMNS = ["room_id", "duration", "module_ids", "lecturer_ids"]


def diff_snapshots(feed: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Return the events ``added``, ``cancelled`` or ``changed`` since the previous snapshot.

    Only events within the time range covered by both snapshots are compared.
    """
    snapshot_pairs = with_preceding_aggregates(
        feed.select("as_of_utc").distinct(),
        group=[],
        block=week_start("as_of_utc"),
        order=["as_of_utc"],
        maxima={"earlier": col("as_of_utc")},
    ).filter("earlier IS NOT NULL")
    pair_lookup = snapshot_pairs.selectExpr(
        "earlier",
        "as_of_utc AS later",
        "explode(array(earlier, as_of_utc)) AS as_of_utc",
    )
    in_common_range = to_utc("start_time", time_zone).between(
        add_hours("later", -HOURS_BEFORE), add_hours("earlier", HOURS_AFTER)
    )

    def get_latest_values(snapshot_col: str) -> Column:
        return F.max(
            when(
                col("as_of_utc") == col(snapshot_col),
                struct("feed_id", *TRACKED_COLUMNS),
            )
        )

    compared = (
        lookup_join(
            filter_valid_keys(feed), materialize(pair_lookup), "as_of_utc", "inner"
        )
        .filter(in_common_range)
        .groupBy(*BY_EVENT, "later")
        .agg(
            get_latest_values("earlier").alias("old"),
            get_latest_values("later").alias("new"),
        )
    )
    change_type = expr(
        "IF(old IS NULL, 'added', IF(new IS NULL, 'cancelled', 'changed'))"
    )
    changed_columns = [
        when(
            (change_type == "changed")
            & expr(f"old.{name} IS DISTINCT FROM new.{name}"),
            name,
        )
        for name in sorted(TRACKED_COLUMNS)
    ]
    return compared.select(
        col("later").alias("as_of_utc"),
        *EVENT_KEY,
        change_type.alias("change"),
        array_compact(array(*changed_columns)).alias("changed_columns"),
        col("old.room_id").alias("old_room_id"),
        col("new.room_id").alias("new_room_id"),
    ).filter("change <> 'changed' OR size(changed_columns) > 0")


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each event, using snapshot times as validity bounds.

    An event has at most one row per snapshot after deduplication, which bounds the size of its
    window partition.
    """
    event_window = Window.partitionBy(*BY_EVENT).orderBy("as_of_utc")
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = struct(*TRACKED_COLUMNS)
    flagged = deduplicate_per_snapshot(feed).withColumns(
        {
            "is_new": ~tracked_values.eqNullSafe(
                lag(tracked_values).over(event_window)
            ),
            "sighting": row_number().over(event_window),
            "n_sightings": count("*").over(full_window),
        }
    )
    next_version_row = coalesce(
        lead("sighting").over(event_window), col("n_sightings") + 1
    )
    return flagged.filter("is_new").select(
        *EVENT_KEY,
        row_number().over(event_window).alias("version"),
        *TRACKED_COLUMNS,
        col("as_of_utc").alias("valid_from"),
        lead("as_of_utc").over(event_window).alias("valid_to"),
        (next_version_row - col("sighting")).alias("n_snapshots"),
    )
