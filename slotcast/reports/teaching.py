"""Teaching workload and co-teaching reports. Only events with a positive duration are counted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    collect_list,
    count,
    count_distinct,
    expr,
    grouping_id,
    inline,
    struct,
)

from slotcast.functions.text import code_key, code_or_empty, name_key_or_null, name_key
from slotcast.functions.times import week_start
from slotcast.operators.graphs import connected_components
from slotcast.operators.joins import many_to_many_join, lookup_join
from slotcast.plans.recorders import recorders_by_room
from slotcast.sources.schemas import BY_SLOT
from slotcast.sources.storage import materialize
from slotcast.timetable.lists import get_slot_logins


def compute_weekly_workload(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute weekly teaching minutes per login: total, split among co-teachers, and cumulative."""
    slot_weeks = (
        events.filter("duration > 0")
        .groupBy(*BY_SLOT, week_start("start_time").alias("week_start"))
        .agg(count("*").alias("n_events"), F.sum("duration").alias("minutes"))
    )
    # Collect each slot's weeks into one row for the join. The calendar bounds the array size.
    week_struct = struct("week_start", "n_events", "minutes")
    slots = slot_weeks.groupBy(*BY_SLOT).agg(collect_list(week_struct).alias("weeks"))
    slot_logins = materialize(get_slot_logins(entries))
    team_sizes = slot_logins.groupBy(*BY_SLOT).agg(count("*").alias("n_logins"))
    weekly_workload = (
        many_to_many_join(slots.join(team_sizes, BY_SLOT), slot_logins, BY_SLOT)
        .select("login", "n_logins", inline("weeks"))
        .groupBy("login", "week_start")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("minutes").alias("minutes"),
            F.sum(expr("minutes / n_logins")).alias("shared_minutes"),
        )
    )
    running_window = Window.partitionBy("login").orderBy("week_start")
    return weekly_workload.withColumn(
        "running_minutes", F.sum("minutes").over(running_window)
    )


def summarize_hours(events: DataFrame, recorders: DataFrame) -> DataFrame:
    """Roll up teaching time by set, department and class. ``level`` counts the grouping columns."""
    room_totals = (
        events.filter("duration > 0")
        .groupBy(
            "set_id",
            code_or_empty("dept_id").alias("dept_id"),
            code_key("class_id").alias("class_id"),
            name_key("room_id").alias("room"),
        )
        .agg(count("*").alias("n_events"), F.sum("duration").alias("minutes"))
    )
    return (
        room_totals.join(recorders_by_room(recorders), "room", "left")
        .rollup("set_id", "dept_id", "class_id")
        .agg(
            (3 - bit_count(grouping_id())).alias("level"),
            F.sum("n_events").alias("n_events"),
            F.sum("minutes").alias("minutes"),
            count_distinct(expr("nullif(room, '')")).alias("n_rooms"),
            F.sum(expr("IF(n_candidates = 1, minutes, 0)")).alias("recordable_minutes"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def find_co_teaching_teams(entries: DataFrame) -> DataFrame:
    """Group logins into connected components by shared slot. ``team_id`` is the smallest login."""
    slot_logins = get_slot_logins(entries)
    # A star graph per slot gives the same components as linking all pairs of its logins.
    hubs = slot_logins.groupBy(*BY_SLOT).agg(F.min("login").alias("other"))
    edges = lookup_join(slot_logins, hubs, BY_SLOT, "inner").selectExpr(
        "login AS one", "other"
    )
    components = connected_components(edges).withColumnRenamed("node", "login")

    all_logins = (
        entries.select(name_key_or_null("lecturer_id").alias("login"))
        .dropna()
        .distinct()
    )
    members = materialize(
        all_logins.join(components, "login", "left").selectExpr(
            "login", "coalesce(component, login) AS team_id"
        )
    )
    team_sizes = members.groupBy("team_id").agg(count("*").alias("team_size"))
    return lookup_join(members, team_sizes, "team_id").select(
        "login", "team_id", "team_size"
    )
