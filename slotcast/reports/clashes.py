"""Find the days on which a lecturer is timetabled in overlapping events.

A sweep line counts overlapping pairs without enumerating them: each event pairs with all events
active when it starts. Events of non-skewed slots are replicated to each of the slot's logins. To
avoid that fan-out for skewed slots, logins with the same set of skewed slots are grouped into a
team with one shared timeline, against which their other events are counted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last, struct, to_json, zeroifnull

from slotcast.functions.arrays import sorted_set
from slotcast.functions.naming import stable_id
from slotcast.operators.intervals import (
    WALL_CLOCK_SPAN,
    explode_day_endpoints,
    build_depth_timeline,
)
from slotcast.operators.joins import many_to_many_join, lookup_join
from slotcast.sources.schemas import BY_SLOT
from slotcast.sources.storage import materialize, materialize_all
from slotcast.timetable.lists import get_slot_logins

# Event count at which a slot is treated as skewed; above that of a slot running daily for a year.
SKEW_THRESHOLD = 400


def count_daily_clashes(
    events: DataFrame, entries: DataFrame, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return the number of overlapping event pairs and the first overlap time per login and day.

    Only events with a positive duration count. ``skew_threshold`` affects the query plan, not the
    result.
    """
    intervals, logins = materialize_all(
        events.filter("duration > 0").select(*BY_SLOT, *WALL_CLOCK_SPAN),
        get_slot_logins(entries),
    )
    skewed_slots = materialize(
        intervals.groupBy(*BY_SLOT).count().filter(col("count") >= skew_threshold)
    )
    login_events = many_to_many_join(
        lookup_join(intervals, skewed_slots, BY_SLOT, "anti"), logins, BY_SLOT
    )
    pair_counts = _count_pairs_within(
        build_depth_timeline(login_events, ["login"], WALL_CLOCK_SPAN, sparse=True),
        "login",
    )
    if not skewed_slots.isEmpty():
        teams, timelines = _build_team_timelines(
            intervals, lookup_join(logins, skewed_slots, BY_SLOT, "semi")
        )
        team_counts = many_to_many_join(
            teams,
            _aggregate_by_day(_count_pairs_within(timelines, "team"), "team"),
            "team",
        )
        cross_counts = _count_pairs_across(
            lookup_join(login_events, teams, "login", "inner"), timelines
        )
        pair_counts = pair_counts.unionByName(team_counts.drop("team")).unionByName(
            cross_counts
        )
    return _aggregate_by_day(pair_counts, "login").withColumnRenamed(
        "day", "clash_date"
    )


def _aggregate_by_day(pair_counts: DataFrame, group_key: str) -> DataFrame:
    aggregates = F.sum("n_pairs").alias("n_pairs"), F.min("first_overlap").alias(
        "first_overlap"
    )
    return pair_counts.groupBy(group_key, "day").agg(*aggregates).filter("n_pairs > 0")


def _count_pairs_within(timeline: DataFrame, group_key: str) -> DataFrame:
    n_pairs = (
        "n_started * (depth - n_started) + n_started * (n_started - 1) DIV 2 AS n_pairs"
    )
    return timeline.selectExpr(
        group_key, "day", n_pairs, "instant first_overlap"
    ).filter("n_pairs > 0")


def _build_team_timelines(
    intervals: DataFrame, skewed_slot_logins: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the login-to-``team`` mapping and the timeline of each team's skewed slots."""
    team_id = stable_id("team", to_json(sorted_set(struct(*BY_SLOT)))).alias("team")
    teams = materialize(skewed_slot_logins.groupBy("login").agg(team_id))
    representatives = teams.groupBy("team").agg(F.min("login").alias("login"))
    events = many_to_many_join(
        intervals,
        lookup_join(skewed_slot_logins, representatives, "login", "inner"),
        BY_SLOT,
    )
    return teams, materialize(build_depth_timeline(events, ["team"], WALL_CLOCK_SPAN))


def _count_pairs_across(login_events: DataFrame, timelines: DataFrame) -> DataFrame:
    """Count the team events that are active when a login's event starts, or that start during it."""
    join_keys = ["team", "day", "instant", "enters"]
    endpoints = materialize(explode_day_endpoints(login_events, WALL_CLOCK_SPAN))
    merged = (
        endpoints.select(*join_keys)
        .distinct()
        .unionByName(timelines, allowMissingColumns=True)
    )
    # Order for equal timestamps: login event ends, then team event starts, then login event starts.
    tie_breaker = expr("CASE enters WHEN false THEN 0 WHEN true THEN 2 ELSE 1 END")
    day_window = Window.partitionBy("team", "day")
    preceding_window = day_window.orderBy("instant", tie_breaker)
    following_window = day_window.orderBy(desc("instant"), tie_breaker.desc())
    timeline_stats = merged.select(
        *join_keys,
        zeroifnull(last("depth", ignorenulls=True).over(preceding_window)).alias(
            "running"
        ),
        zeroifnull(F.sum("n_started").over(preceding_window)).alias("started"),
        F.min(expr("IF(n_started > 0, instant, NULL)"))
        .over(following_window)
        .alias("next_start"),
    )
    return lookup_join(endpoints, timeline_stats, join_keys).selectExpr(
        "login",
        "day",
        "IF(enters, IF(is_first_day, running, 0) - started, started) AS n_pairs",
        """CASE WHEN enters AND is_first_day AND running > 0 THEN instant
                WHEN enters AND next_start < piece_end THEN next_start END AS first_overlap""",
    )
