"""Expand weekly slots into dated events.

Each slot produces many events, so all shuffles happen at the slot level. The expansion runs
last and is a narrow transformation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
)

from slotcast.functions.naming import NO_LECTURER, NO_MODULE
from slotcast.functions.text import fill_null
from slotcast.functions.times import (
    event_date,
    event_finish,
    event_start,
    minute_of_day,
)
from slotcast.operators.joins import lookup_join, repartition_if_small
from slotcast.operators.ordering import first_per_group
from slotcast.settings import TIME_ZONE
from slotcast.sources.feed import with_utc_times
from slotcast.sources.schemas import BY_EVENT, BY_SLOT, EVENT_KEY, ROOM_EVENT_TYPES
from slotcast.timetable.changes import count_change_types
from slotcast.timetable.lists import build_slot_lists
from slotcast.timetable.model import (
    PATTERN_KEY,
    Timetable,
    filter_first_entry,
    join_classification,
    join_patterns,
    normalize_slot_rows,
    get_pattern_dates,
)

_EVENT_COLUMNS = [
    *EVENT_KEY,
    "duration",
    "finish_time",
    "start_utc",
    "finish_utc",
    "room_id",
    "class_id",
    "classification_name",
    "mod_grp_code",
    "module_ids",
    "dept_id",
    "lecturer_ids",
]

# Conflicting entries for an event are resolved by sorting on these columns and keeping the first.
_DETAIL_COLUMNS = [
    "room_id",
    "duration",
    "class_id",
    "classification_name",
    "mod_grp_code",
    "dept_id",
]


def build_room_events(timetable: Timetable, changes: DataFrame) -> DataFrame:
    """Build the timetable view by expanding each first entry to all of its scheduled dates.

    To match the timetable database, an event appears once per change type recorded for its slot,
    and at least once. Use :func:`build_teaching_events` for deduplicated events.
    """
    slot_attributes = (
        build_slot_lists(timetable.entries)
        .join(count_change_types(changes), BY_SLOT, "left")
        .withColumnRenamed("set_id", "set_key")
    )
    first_entries = filter_first_entry(timetable.entries)
    entries = repartition_if_small(
        lookup_join(first_entries, slot_attributes, ["slot_id", "set_key"]).distinct(),
        source=first_entries,
    )
    slots = join_classification(entries, timetable.classifications).withColumns(
        {
            "start_minute": minute_of_day("start_time"),
            "module_ids": fill_null("module_ids", NO_MODULE),
            "lecturer_ids": fill_null("lecturer_ids", NO_LECTURER),
            "copies": coalesce("n_change_types", lit(1)),
        }
    )
    events = _add_event_times(
        join_patterns(slots, get_pattern_dates(timetable).distinct(), timetable)
    )
    replicated = events.withColumn("copy", explode(sequence(lit(1), "copies")))
    return replicated.select(*ROOM_EVENT_TYPES)


def build_teaching_events(
    timetable: Timetable, time_zone: str = TIME_ZONE, *, with_lists: bool = True
) -> DataFrame:
    """Return one event per set, slot and local start time, with both local and UTC timestamps.

    ``with_lists`` adds ``module_ids`` and ``lecturer_ids``, at the cost of a second scan.
    """
    slots = _get_candidate_entries(timetable)
    if with_lists:
        slots = slots.join(build_slot_lists(timetable.entries), BY_SLOT)

    # Exclude dates already covered by a higher-priority entry with the same slot and start time.
    higher_priority_window = (
        Window.partitionBy(*BY_SLOT, "start_minute")
        .orderBy(*_build_dedup_order(*PATTERN_KEY))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_dates = slots.withColumn(
        "taken", collect_list("dates").over(higher_priority_window)
    ).withColumn("map_date", expr("explode(array_except(dates, flatten(taken)))"))
    events = with_utc_times(_add_event_times(slot_dates), time_zone)
    return events.selectExpr(
        *(name for name in _EVENT_COLUMNS if name in events.columns)
    )


def deduplicate_events(view: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Deduplicate a precomputed timetable view to match :func:`build_teaching_events`."""
    valid_events = normalize_slot_rows(view).filter("start_time IS NOT NULL")
    dedup_order = _build_dedup_order("finish_time", "module_ids", "lecturer_ids")
    events = with_utc_times(
        first_per_group(valid_events, BY_EVENT, dedup_order), time_zone
    )
    return events.select(*_EVENT_COLUMNS)


def flag_events(
    events: DataFrame, selected_events: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each event is in ``selected_events``.

    Unlike a join on the event key, this colocates each slot's events, so the shuffle compresses
    well and the output is already partitioned for grouping by slot.
    """
    markers = selected_events.select(*EVENT_KEY, lit(True).alias("_is_mark")).dropna()
    combined = events.withColumn("_is_mark", lit(False)).unionByName(
        markers, allowMissingColumns=True
    )
    is_selected = F.max("_is_mark").over(Window.partitionBy(*BY_EVENT))
    flagged = combined.repartition(*BY_SLOT).withColumn(flag_column, is_selected)
    return flagged.filter("NOT _is_mark").drop("_is_mark")


def _get_candidate_entries(timetable: Timetable) -> DataFrame:
    """Return first entries with their ``dates``, deduplicated by slot, start time and pattern."""
    first_entries = filter_first_entry(normalize_slot_rows(timetable.entries))
    entries = (
        join_classification(first_entries, timetable.classifications)
        .withColumn("start_minute", minute_of_day("start_time"))
        .filter("start_minute IS NOT NULL")
    )
    dates = collect_set(event_date("map_date")).alias("dates")
    dates_by_pattern = get_pattern_dates(timetable).groupBy(*PATTERN_KEY).agg(dates)
    # All downstream grouping keys include the slot key, so a single shuffle is enough.
    repartitioned = entries.repartition(*BY_SLOT)
    deduplicated = first_per_group(
        repartitioned, [*BY_SLOT, "start_minute", *PATTERN_KEY], _build_dedup_order()
    )
    return join_patterns(deduplicated, dates_by_pattern, timetable)


def _build_dedup_order(*tiebreakers: str) -> list[Column]:
    return [asc_nulls_last(name) for name in (*_DETAIL_COLUMNS, *tiebreakers)]


def _add_event_times(slot_dates: DataFrame) -> DataFrame:
    with_start_time = slot_dates.withColumn(
        "start_time", event_start("map_date", "start_minute")
    )
    return with_start_time.withColumn(
        "finish_time", event_finish("start_time", "duration")
    )
