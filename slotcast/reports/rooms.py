"""Room usage and equipment reports. ``room`` is the normalised key of a non-blank ``room_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, desc, expr, weekday

from slotcast.functions.arrays import or_empty, sorted_set
from slotcast.functions.text import code_or_empty, name_key_or_null
from slotcast.functions.times import midnight, seconds_between, week_start
from slotcast.operators.intervals import (
    WALL_CLOCK_SPAN,
    count_mutual_overlaps,
    split_at_midnight,
)
from slotcast.operators.joins import lookup_join
from slotcast.operators.ordering import top_per_group
from slotcast.operators.search import one_edit_join
from slotcast.plans.recorders import recorders_by_room
from slotcast.sources.schemas import EVENT_KEY
from slotcast.sources.storage import materialize

# The teaching week: the hours that start at these times, Monday to Friday.
OPEN_HOURS = range(9, 18)
OPEN_DAYS = 5


def filter_room_events(events: DataFrame) -> DataFrame:
    """Keep events with a room and a positive duration, adding the ``room`` key."""
    with_room_key = events.withColumn("room", name_key_or_null("room_id"))
    return with_room_key.filter("duration > 0 AND room IS NOT NULL")


def find_double_bookings(events: DataFrame) -> DataFrame:
    """Return events that overlap others in the same room, with the overlap count and minutes."""
    bookings = materialize(
        filter_room_events(events).select(*EVENT_KEY, "finish_time", "room")
    )
    overlaps = count_mutual_overlaps(bookings, ["room"], WALL_CLOCK_SPAN).filter(
        "n_overlaps > 0"
    )
    return lookup_join(
        bookings, overlaps, ["room", *WALL_CLOCK_SPAN], "inner"
    ).selectExpr(
        *EVENT_KEY,
        "room",
        "n_overlaps AS n_clashes",
        "shared_s DIV 60 AS clash_minutes",
    )


def compute_utilisation(events: DataFrame) -> DataFrame:
    """Compute booked minutes, occupied minutes and utilisation per room and teaching week.

    Each hour is encoded as a bitmask of its minutes, so a bitwise OR merges overlapping events
    before the shuffle and no sort is needed.
    """
    segments = split_at_midnight(filter_room_events(events), WALL_CLOCK_SPAN).filter(
        weekday("day") < OPEN_DAYS
    )
    minute_offsets = {
        bound: (seconds_between(midnight("day"), bound).cast("long") / 60).cast("int")
        for bound in ("piece_start", "piece_end")
    }
    hour_masks = {
        f"hour_{hour}": _occupied_minutes_bitmask(hour) for hour in OPEN_HOURS
    }
    daily_usage = (
        segments.withColumns(minute_offsets)
        .withColumns(hour_masks)
        .groupBy("room", "day")
        .agg(
            F.sum(sum(bit_count(mask_col) for mask_col in hour_masks)).alias("booked"),
            sum(bit_count(bit_or(mask_col)) for mask_col in hour_masks).alias(
                "occupied"
            ),
        )
    )
    weekly_usage = daily_usage.groupBy(
        "room", week_start("day").alias("week_start")
    ).agg(
        F.sum("booked").alias("booked_minutes"),
        F.sum("occupied").alias("occupied_minutes"),
    )
    utilisation = col("occupied_minutes") / (OPEN_DAYS * len(OPEN_HOURS) * 60)
    return weekly_usage.filter("booked_minutes > 0").withColumn(
        "utilisation", utilisation
    )


def _occupied_minutes_bitmask(hour: int) -> Column:
    """Build a bitmask of the minutes of ``hour`` between ``piece_start`` and ``piece_end``."""
    start_bit, end_bit = (
        f"shiftleft(1L, least(greatest({bound} - {hour * 60}, 0), 60))"
        for bound in ("piece_start", "piece_end")
    )
    return expr(f"{end_bit} - {start_bit}")


def rank_unequipped_rooms(
    events: DataFrame, recorders: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each department's ``top_n`` rooms without a recorder, ranked by teaching minutes."""
    grouped = filter_room_events(events).groupBy(
        code_or_empty("dept_id").alias("dept_id"), "room"
    )
    usage = grouped.agg(
        count("*").alias("n_events"), F.sum("duration").alias("minutes")
    )
    unequipped = materialize(usage.join(recorders_by_room(recorders), "room", "anti"))
    dept_totals = unequipped.groupBy("dept_id").agg(
        F.sum("minutes").alias("all_minutes")
    )
    ranked = top_per_group(unequipped, ["dept_id"], [desc("minutes"), "room"], top_n)
    return ranked.join(dept_totals, "dept_id").selectExpr(
        "dept_id",
        "room",
        "rank",
        "n_events",
        "minutes",
        "minutes / all_minutes AS share",
    )


def audit_names(entries: DataFrame, recorders: DataFrame) -> DataFrame:
    """Match each timetabled room to recorders by name and report the match status.

    For an unmatched room, ``suggestions`` lists the recorders that match no room and whose name is
    at edit distance one from the room's.
    """
    rooms = materialize(
        entries.groupBy(name_key_or_null("room_id").alias("room"))
        .agg(count("*").alias("n_entries"))
        .filter("room IS NOT NULL")
    )
    recorder_rooms = recorders.select(
        name_key_or_null("name").alias("room"), "recorder_id"
    )
    recorder_names = recorder_rooms.select("room").filter("room IS NOT NULL").distinct()
    fuzzy_matches = one_edit_join(
        rooms.join(recorder_names, "room", "anti").selectExpr("room AS term"),
        recorder_names.join(rooms, "room", "anti").selectExpr("room AS text"),
    )
    exact_matches = (
        lookup_join(recorder_rooms, rooms.select("room"), "room", "semi")
        .groupBy("room")
        .agg(sorted_set("recorder_id").alias("placed"))
    )
    suggestions = (
        lookup_join(
            recorder_rooms.withColumnRenamed("room", "text"),
            fuzzy_matches,
            "text",
            "inner",
        )
        .groupBy(col("term").alias("room"))
        .agg(sorted_set("recorder_id").alias("suggested"))
    )
    status = expr("""CASE WHEN placed IS NULL THEN 'no_recorder'
                            WHEN size(placed) = 1 THEN 'matched'
                            ELSE 'ambiguous_recorder' END""")
    audited = rooms.join(exact_matches, "room", "left").join(
        suggestions, "room", "left"
    )
    return audited.select(
        "room",
        "n_entries",
        status.alias("status"),
        or_empty("placed").alias("recorder_ids"),
        or_empty("suggested").alias("suggestions"),
    )
