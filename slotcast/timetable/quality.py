"""Data quality reporting for timetable rows and slots that produce no events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    lit,
    try_element_at,
    when,
)

from slotcast.functions.text import code_key
from slotcast.functions.times import minute_of_day
from slotcast.sources.schemas import SLOT_KEY
from slotcast.sources.storage import write_table
from slotcast.timetable.model import (
    PATTERN_KEY,
    Timetable,
    filter_slot_type,
    normalize_slot_rows,
    get_pattern_dates,
    get_pattern_weeks,
)

# The join keys that must be non-null in each table.
REQUIRED_KEYS = {
    "timetable": ("set_id", "slot_id"),
    "calendar_map": ("set_id", "week_num", "day_posn"),
    "week_map": ("set_id", "week_id", "week_number"),
    "classifications": ("set_id", "class_id", "type"),
    "slot_changes": ("set_id", "slot_id"),
}

# Target number of distinct rows per task when counting duplicates.
_ROWS_PER_TASK = 500_000

# One failure reason for each check that an entry must pass to produce an event, in check order.
_DROP_REASONS = ("no_first_entry", "no_class", "no_weeks", "no_dates", "bad_time")


def load_table(
    df: DataFrame, table_name: str, out_dir: str, rows_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Load one timetable table and return a single row of counts computed from the written output.

    Valid rows go to ``loaded/<table_name>``, partitioned by ``set_key``; invalid rows go to
    ``quarantine/<table_name>`` with a ``reason``. One split of a compressed file can hold millions
    of rows, so they are repartitioned to bound task size before sorting by set or counting
    duplicates.
    """
    has_keys = expr(
        " AND ".join(f"{key} IS NOT NULL" for key in REQUIRED_KEYS[table_name])
    )
    reason = when(~has_keys, "missing_key")
    if table_name == "timetable":
        reason = reason.when(minute_of_day("start_time").isNull(), "bad_time")
    valid_rows = df.filter(reason.isNull()).hint(
        "rebalance", *REQUIRED_KEYS[table_name]
    )
    valid_rows = valid_rows.withColumn("set_key", code_key("set_id"))
    invalid_rows = df.withColumn("reason", reason).filter("reason IS NOT NULL")

    loaded = write_table(
        valid_rows, f"{out_dir}/loaded/{table_name}", partition_by=["set_key"]
    )
    quarantined = write_table(invalid_rows, f"{out_dir}/quarantine/{table_name}")
    repartitioned = loaded.repartition(loaded.count() // rows_per_task + 1, *df.columns)
    row_counts = (
        repartitioned.groupBy(*df.columns)
        .count()
        .selectExpr("'loaded' AS reason", "count")
    )
    return row_counts.unionByName(quarantined.groupBy("reason").count()).selectExpr(
        f"'{table_name}' AS table_name",
        "zeroifnull(sum(count)) AS n_rows",
        "zeroifnull(sum(count) FILTER (WHERE reason = 'missing_key')) AS n_missing_key",
        "zeroifnull(sum(count) FILTER (WHERE reason = 'bad_time')) AS n_bad_time",
        "zeroifnull(sum(count) FILTER (WHERE reason = 'loaded')) AS n_loaded",
        "zeroifnull(sum(count - 1) FILTER (WHERE reason = 'loaded')) AS n_repeated",
    )


def explain_dropped_slots(timetable: Timetable) -> DataFrame:
    """Return slots with no events. ``reason`` names the first check that leaves no entries."""
    entries = normalize_slot_rows(timetable.entries).withColumns(
        {"set_key": col("set_id"), "class_key": code_key("classif")}
    )
    for flag, lookup, join_key in (
        (
            "has_class",
            filter_slot_type(timetable.classifications),
            ["set_key", "class_key"],
        ),
        ("has_weeks", get_pattern_weeks(timetable.week_map), ["set_key", "week_id"]),
        ("has_dates", get_pattern_dates(timetable), PATTERN_KEY),
    ):
        lookup_keys = lookup.select(*join_key, lit(True).alias(flag)).distinct()
        entries = entries.join(lookup_keys, join_key, "left")

    failure_flags = array(
        expr("slot_entry IS DISTINCT FROM 1"),
        *(col(flag).isNull() for flag in ("has_class", "has_weeks", "has_dates")),
        minute_of_day("start_time").isNull(),
        lit(True),
    )
    slots = entries.groupBy(*SLOT_KEY).agg(
        F.max(array_position(failure_flags, True)).cast("int").alias("furthest"),
        count("*").alias("n_entries"),
    )
    reason = try_element_at(lit(list(_DROP_REASONS)), "furthest").alias("reason")
    return slots.select(*SLOT_KEY, reason, "n_entries").filter("reason IS NOT NULL")
