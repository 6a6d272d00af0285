"""Timetable data model and the joins between its tables.

A slot is a weekly teaching period, identified by its set and slot ID. It has one entry for each
combination of module and lecturer; the first entry defines its time and room. To match the
timetable database, set, class and type comparisons ignore case and trailing spaces.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from slotcast.functions.text import code_key
from slotcast.functions.times import event_date
from slotcast.operators.joins import fits_broadcast, sparse_lookup_join
from slotcast.sources.schemas import BY_SLOT
from slotcast.sources.storage import materialize
from slotcast.sources.tables import read_tables

# The classification type that applies to slots. Other types reuse the same class IDs.
SLOT_CLASS_TYPE = "TT_SLOT"

# The join key that maps a first entry to its scheduled dates.
PATTERN_KEY = ["set_key", "week_id", "week_day"]


@dataclass(frozen=True)
class Timetable:
    """The four source tables from which events are derived."""

    entries: DataFrame
    calendar: DataFrame
    week_map: DataFrame
    classifications: DataFrame


def scan_timetable(spark: SparkSession, data_dir: str) -> Timetable:
    """Read the timetable tables from ``data_dir``."""
    table_names = ("timetable", "calendar_map", "week_map", "classifications")
    return Timetable(*read_tables(spark, data_dir, *table_names))


def normalize_slot_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``set_id`` or ``slot_id`` and normalize ``set_id`` for comparison."""
    valid_rows = df.filter("set_id IS NOT NULL AND slot_id IS NOT NULL")
    return valid_rows.withColumn("set_id", code_key("set_id"))


def filter_first_entry(entries: DataFrame) -> DataFrame:
    """Keep the entries that define a slot's time and room, adding ``set_key`` and ``class_key``."""
    join_keys = {"set_key": code_key("set_id"), "class_key": code_key("classif")}
    return entries.filter("slot_entry = 1").withColumns(join_keys)


def filter_slot_type(classifications: DataFrame) -> DataFrame:
    """Return the distinct slot classifications, keyed by ``set_key`` and ``class_key``."""
    return (
        classifications.filter(code_key("type") == SLOT_CLASS_TYPE)
        .select(
            code_key("set_id").alias("set_key"),
            code_key("class_id").alias("class_key"),
            "class_id",
            classifications["name"].alias("classification_name"),
        )
        .distinct()
    )


def join_classification(
    first_entries: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Add ``class_id`` and ``classification_name``, dropping unclassified entries."""
    return first_entries.join(
        filter_slot_type(classifications), ["set_key", "class_key"]
    )


def get_pattern_weeks(week_map: DataFrame) -> DataFrame:
    """Return the ``week_num`` values of each week pattern, keyed by ``set_key`` and ``week_id``."""
    weeks = week_map.filter("week_number IS NOT NULL").withColumn(
        "set_key", code_key("set_id")
    )
    return weeks.selectExpr("set_key", "week_id", "week_number AS week_num")


def get_pattern_dates(timetable: Timetable) -> DataFrame:
    """Return the ``map_date`` values for each :data:`PATTERN_KEY`, preserving source duplicates.

    The calendar is joined to the week patterns before the slots, so a slot is only ever joined
    to its scheduled dates.
    """
    calendar_days = timetable.calendar.withColumn(
        "set_key", code_key("set_id")
    ).selectExpr("set_key", "week_num", "day_posn AS week_day", "map_date")
    pattern_dates = get_pattern_weeks(timetable.week_map).join(
        calendar_days, ["set_key", "week_num"]
    )
    return pattern_dates.drop("week_num")


def join_patterns(
    slots: DataFrame, pattern_dates: DataFrame, timetable: Timetable, how: str = "inner"
) -> DataFrame:
    """Join slots to a lookup from :func:`get_pattern_dates`, broadcast if its sources are small.

    Spark overestimates the lookup as the product of its two source table sizes, even though each
    week has only seven days.
    """
    can_broadcast = fits_broadcast(timetable.calendar) and fits_broadcast(
        timetable.week_map
    )
    return slots.join(
        broadcast(pattern_dates) if can_broadcast else pattern_dates, PATTERN_KEY, how
    )


def filter_by_slots(timetable: Timetable, slots: DataFrame) -> Timetable:
    """Filter to the given distinct slots, materializing their entries in one pass for reuse."""
    entries = sparse_lookup_join(
        normalize_slot_rows(timetable.entries), slots, BY_SLOT, "semi"
    )
    return replace(timetable, entries=materialize(entries))


def filter_by_date_range(
    timetable: Timetable, start_date: date | None, end_date: date | None
) -> Timetable:
    """Filter the calendar to an inclusive date range. ``None`` leaves that side unbounded."""
    lower_bound = start_date or date.min
    upper_bound = end_date or date.max
    is_in_range = event_date("map_date").between(
        lower_bound.isoformat(), upper_bound.isoformat()
    )
    return replace(timetable, calendar=timetable.calendar.filter(is_in_range))


def filter_active_slots(timetable: Timetable) -> Timetable:
    """Keep only slots with at least one scheduled date. Worthwhile when the calendar is short."""
    first_entries = filter_first_entry(normalize_slot_rows(timetable.entries))
    active_entries = join_patterns(
        first_entries, get_pattern_dates(timetable).distinct(), timetable, "semi"
    )
    return filter_by_slots(timetable, active_entries.select(*BY_SLOT).distinct())
