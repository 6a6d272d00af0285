"""The event feed: snapshots of the timetable view as the importer receives them.

An event can have duplicates within and across snapshots. A higher ``feed_id`` indicates a more
recent export.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from slotcast.functions.times import add_hours, to_utc
from slotcast.operators.ordering import first_per_group
from slotcast.settings import LOOKAHEAD_HOURS, TIME_ZONE
from slotcast.sources.schemas import BY_EVENT


def filter_valid_keys(feed: DataFrame) -> DataFrame:
    """Drop rows with a null ``slot_id``, which cannot identify an event."""
    return feed.filter("slot_id IS NOT NULL")


def get_latest_events(feed: DataFrame) -> DataFrame:
    """Return the latest exported record for each event."""
    return first_per_group(filter_valid_keys(feed), BY_EVENT, [desc("feed_id")])


def deduplicate_per_snapshot(feed: DataFrame) -> DataFrame:
    """Deduplicate events within each snapshot, keeping the latest exported record."""
    return first_per_group(
        filter_valid_keys(feed), [*BY_EVENT, "as_of_utc"], [desc("feed_id")]
    )


def with_utc_times(events: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Add ``start_utc`` and ``finish_utc`` to events that have only wall-clock times."""
    return events.withColumns(
        {
            "start_utc": to_utc("start_time", time_zone),
            "finish_utc": to_utc("finish_time", time_zone),
        }
    )


def filter_lookahead(
    events: DataFrame, as_of: Column, hours: int | None = LOOKAHEAD_HOURS
) -> DataFrame:
    """Keep events with ``start_utc`` between ``as_of`` and ``hours`` later, inclusive."""
    if hours is None:
        return events.filter(col("start_utc") >= as_of)
    return events.filter(col("start_utc").between(as_of, add_hours(as_of, hours)))
